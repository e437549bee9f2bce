"""What-if repricing: rate, utilization and contract changes, and benchmark alignment.

Every scenario is linear in a few sums per provider and service category. :func:`aggregate_exposure` computes
them in one pass over the claims, so any number of scenarios can be priced from that much smaller table.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_list, desc, expr, lit

from tallyward.functions.expressions import double_literal, named_columns, quoted
from tallyward.functions.money import difference, high_precision_sum, sum_or_zero
from tallyward.operators.claims.measures import summarise
from tallyward.operators.ranking import RankSpec, with_rank_stats
from tallyward.operators.relational import fill_boards, aggregate_as_scalar, union_all
from tallyward.sources.scratch import materialize

EXPOSURE_KEY = ("provider_id", "provider_name", "service_category")
LEADERBOARD_SIZES = {
    "all_scenarios": 15,
    "rate_plus_utilization": 12,
    "benchmark_variance": 12,
}

RATE_CHANGE = "rate_change"
UTILIZATION_CHANGE = "utilization_change"
CONTRACT_CHANGE = "provider_contract_change"
BENCHMARK_ALIGNMENT = "benchmark_alignment"

_BASELINE_AND_SIMULATED_COLUMNS = (
    "baseline_paid_amount",
    "simulated_paid_amount",
    "baseline_benchmark_variance",
    "simulated_benchmark_variance",
)
_RELATIVE_IMPACTS = {
    "percent_impact": "try_divide(dollar_impact, baseline_paid_amount)",
    "pmpm_impact": "try_divide(dollar_impact, member_months)",
}
_ROLLUP_AGGREGATES = {
    "total_claims": "sum(total_claims)",
    "member_months": "max(member_months)",
    **{
        column: sum_or_zero(column)
        for column in (
            *_BASELINE_AND_SIMULATED_COLUMNS,
            "dollar_impact",
            "benchmark_variance_impact",
        )
    },
}
_IMPACT_REPORT_COLUMNS = (
    "total_claims",
    "member_months",
    *_BASELINE_AND_SIMULATED_COLUMNS,
    "dollar_impact",
    *(f"{sql} AS {name}" for name, sql in _RELATIVE_IMPACTS.items()),
    "benchmark_variance_impact",
)


def _impact_sort_key(impact_col: str) -> str:
    """Return a sort key for descending absolute impact. Values equal to six decimal places tie."""
    return f"-round(abs({impact_col}), 6)"


def aggregate_exposure(claims: DataFrame) -> DataFrame:
    """Aggregate scenario inputs by provider and service category. Payable claims are those not denied."""
    is_payable = "denial_flag = 0"
    paid_to_allowed_ratio = "coalesce(try_divide(paid_amount, allowed_amount), 0D)"
    baseline_measures = [
        ("total_paid", "baseline_paid_amount"),
        ("benchmark_variance_amount", "baseline_benchmark_variance"),
    ]
    return summarise(
        claims,
        EXPOSURE_KEY,
        ["total_claims", "member_months", "total_allowed", *baseline_measures],
        payable_allowed=sum_or_zero("allowed_amount", where=is_payable),
        payable_benchmark=high_precision_sum(
            f"if({is_payable}, medicare_benchmark_amount, 0D)"
        ),
        paid_at_benchmark=high_precision_sum(
            f"medicare_benchmark_amount * {paid_to_allowed_ratio}"
        ),
    )


def _build_scenario(
    exposures: DataFrame,
    scenario_type: str,
    name: str,
    paid_delta: str,
    allowed_delta: str,
    *extra_cols: str,
) -> DataFrame:
    """Build a scenario from paid and allowed amount deltas. Adding 0 normalizes -0.0 to 0.0."""
    impact_df = exposures.select(
        "*",
        *named_columns(
            dollar_impact=f"{paid_delta} + 0D",
            benchmark_variance_impact=f"{allowed_delta} + 0D",
        ),
    )
    scenario_cols = named_columns(
        simulated_paid_amount="baseline_paid_amount + dollar_impact",
        simulated_benchmark_variance="baseline_benchmark_variance + benchmark_variance_impact",
        scenario_name=quoted(name),
        scenario_type=quoted(scenario_type),
    )
    output_cols = [
        *EXPOSURE_KEY,
        *_IMPACT_REPORT_COLUMNS,
        "scenario_name",
        "scenario_type",
        *extra_cols,
    ]
    return impact_df.select("*", *scenario_cols).selectExpr(*output_cols)


def _clamp_change(change: float) -> str:
    """Return ``change`` as a SQL literal, clamped to a minimum of -1 (a 100% reduction)."""
    return double_literal(max(change, -1))


def rate_change(exposures: DataFrame, change: float = 0.05) -> DataFrame:
    """Simulate a proportional change in the allowed and paid amounts of all payable claims."""
    clamped_change = _clamp_change(change)
    name = f"Reimbursement rate change {100 * change:+g}%"
    return _build_scenario(
        exposures,
        RATE_CHANGE,
        name,
        f"baseline_paid_amount * {clamped_change}",
        f"payable_allowed * {clamped_change}",
    )


def utilization_change(exposures: DataFrame, change: float = 0.10) -> DataFrame:
    """Change the volume of care, which scales the allowed amounts of denied claims too."""
    clamped_change = _clamp_change(change)
    name = f"Utilization change {100 * change:+g}%"
    return _build_scenario(
        exposures,
        UTILIZATION_CHANGE,
        name,
        f"baseline_paid_amount * {clamped_change}",
        f"total_allowed * {clamped_change}",
    )


def contract_change(
    exposures: DataFrame,
    change: float = -0.05,
    provider_ids: Collection[str] | None = None,
    best_paid: int = 5,
) -> DataFrame:
    """Simulate a rate change for ``provider_ids``.

    Defaults to the top ``best_paid`` providers by paid amount, which requires a second scan of ``exposures``.
    """
    if provider_ids is None:
        provider_paid_df = exposures.groupBy("provider_id").agg(
            *named_columns(paid=sum_or_zero("baseline_paid_amount"))
        )
        top_providers_df = provider_paid_df.orderBy(desc("paid"), "provider_id").limit(
            best_paid
        )
        is_affected = array_contains(
            top_providers_df.agg(collect_list("provider_id")).scalar(),
            col("provider_id"),
        )
    else:
        is_affected = col("provider_id").isin(list(provider_ids))
    change_expr = f"affected_provider_flag * {_clamp_change(change)}"
    return _build_scenario(
        exposures.withColumn("affected_provider_flag", is_affected.cast("int")),
        CONTRACT_CHANGE,
        f"Provider contract change {100 * change:+g}%",
        f"baseline_paid_amount * {change_expr}",
        f"payable_allowed * {change_expr}",
        "affected_provider_flag",
    )


def benchmark_alignment(exposures: DataFrame, share: float = 1.0) -> DataFrame:
    """Reprice payable claims at ``share`` times the benchmark, preserving each claim's paid-to-allowed ratio."""
    factor = double_literal(max(share, 0))
    return _build_scenario(
        exposures,
        BENCHMARK_ALIGNMENT,
        f"Benchmark alignment {100 * share:g}%",
        difference(f"paid_at_benchmark * {factor}", "baseline_paid_amount"),
        difference(f"payable_benchmark * {factor}", "payable_allowed"),
    )


def build_standard_scenarios(exposures: DataFrame) -> dict[str, DataFrame]:
    """Build the four monthly report scenarios, keyed by display name. ``exposures`` should be materialized."""
    return {
        "Rate Change +5%": rate_change(exposures),
        "Utilization +10%": utilization_change(exposures),
        "Top Provider Contract -5%": contract_change(exposures),
        "Medicare Benchmark Alignment": benchmark_alignment(exposures),
    }


def with_risk_rank(scenario: DataFrame) -> DataFrame:
    """Add ``risk_rank``, the dense rank of the absolute dollar impact, largest first."""
    columns = list(scenario.columns)
    columns.insert(columns.index("scenario_name"), "risk.dense AS risk_rank")
    return with_rank_stats(
        scenario, risk=RankSpec(_impact_sort_key("dollar_impact"))
    ).selectExpr(*columns)


def summarize_service_impact(scenarios: Iterable[DataFrame]) -> DataFrame:
    """Aggregate each scenario's impact by service category."""
    group_cols = ["scenario_type", "service_category", "scenario_name"]
    return (
        union_all(scenarios)
        .groupBy(*group_cols)
        .agg(*named_columns(**_ROLLUP_AGGREGATES))
        .selectExpr(*group_cols, *_IMPACT_REPORT_COLUMNS)
    )


def summary(scenarios: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per scenario, named by its key, with totals and the most affected provider service."""
    combined_df = union_all(
        df.withColumn("scenario_name", lit(name)) for name, df in scenarios.items()
    )
    top_impact_expr = f"min(struct({_impact_sort_key('dollar_impact')}, {', '.join(EXPOSURE_KEY)}, dollar_impact))"
    totals_df = combined_df.groupBy("scenario_name").agg(
        *named_columns(**_ROLLUP_AGGREGATES, top=top_impact_expr)
    )
    return totals_df.selectExpr(
        "scenario_name",
        "baseline_paid_amount",
        "simulated_paid_amount",
        "dollar_impact",
        *(f"coalesce({sql}, 0D) AS {name}" for name, sql in _RELATIVE_IMPACTS.items()),
        "benchmark_variance_impact",
        "top.provider_name AS top_affected_provider",
        "top.provider_id AS top_affected_provider_id",
        "top.dollar_impact AS top_provider_dollar_impact",
    )


def get_top_exposures(scenarios: Iterable[DataFrame]) -> DataFrame:
    """Return the largest exposures across all scenarios, for rate plus utilization, and by benchmark variance."""
    combined_df = union_all(scenarios)
    key_cols = ["scenario_type", *EXPOSURE_KEY]
    provider_cols = ["provider_id", "provider_name"]
    rate_utilization_df = combined_df.filter(
        col("scenario_type").isin(RATE_CHANGE, UTILIZATION_CHANGE)
    ).dropna(subset=provider_cols)
    alignment_df = combined_df.filter(f"scenario_type = {quoted(BENCHMARK_ALIGNMENT)}")
    leaderboards = {
        "all_scenarios": combined_df.selectExpr(*key_cols, "dollar_impact AS impact"),
        "rate_plus_utilization": rate_utilization_df.groupBy(*provider_cols).agg(
            *named_columns(impact=sum_or_zero("dollar_impact"))
        ),
        "benchmark_variance": alignment_df.selectExpr(
            *key_cols, "benchmark_variance_impact AS impact"
        ),
    }
    candidates_df = union_all(
        df.withColumn("board", lit(name)) for name, df in leaderboards.items()
    )
    return fill_boards(
        candidates_df, LEADERBOARD_SIZES, [_impact_sort_key("impact"), *key_cols]
    )


def compute_sensitivity(
    claims: DataFrame, rate: float = 0.05, utilization: float = 0.10
) -> DataFrame:
    """Compute rate and utilization change impacts by provider name, plus a grand total row with a null name.

    The impacts are additive, not compounded. Claims with a null name or region count only toward enrollment.
    """
    attributed_df = claims.withColumn(
        "provider_name", expr("if(region IS NULL, NULL, provider_name)")
    )
    aggregated_df = materialize(
        summarise(
            attributed_df,
            ["provider_name"],
            ["member_months", ("total_paid", "baseline_paid")],
        )
    )
    providers_df = aggregated_df.dropna(subset="provider_name").drop("member_months")
    baselines_df = union_all(
        [
            providers_df,
            providers_df.agg(
                *named_columns(baseline_paid=sum_or_zero("baseline_paid"))
            ),
        ]
    )
    impact_cols = named_columns(
        rate_impact=f"baseline_paid * {double_literal(rate)} + 0D",
        utilization_impact=f"baseline_paid * {double_literal(utilization)} + 0D",
        combined_pmpm_impact=f"try_divide(baseline_paid * {double_literal(rate + utilization)} + 0D, book.member_months)",
    )
    enrollment = aggregate_as_scalar(aggregated_df, member_months="max(member_months)")
    return baselines_df.withColumn("book", enrollment).select(
        "provider_name", "baseline_paid", *impact_cols
    )
