"""Provider KPIs, scores and leaderboards.

The provider table grows with claim volume, so ranks and percentiles use the distributed operators.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyward.functions.expressions import (
    bucketize,
    multiselect_filter,
    case_when,
    named_columns,
    quoted,
    at_least,
    named_struct,
    rows,
)
from tallyward.functions.money import (
    difference,
    exact_sum,
    high_precision_sum,
    from_units,
    to_units,
)
from tallyward.operators.claims.measures import (
    VOLUME_AND_AMOUNT_MEASURES,
    summarise,
    variance_pct,
)
from tallyward.operators.histogram import build_histograms
from tallyward.operators.ranking import (
    RankSpec,
    compute_exact_quantiles,
    with_rank_stats,
)
from tallyward.operators.relational import fill_boards, aggregate_as_scalar, window

PROVIDER_KEY = ("provider_id", "provider_name", "region")
RISK_TIERS = {"Critical": 70, "High": 45, "Moderate": 25}
DEVIATION_SEVERITIES = {"Critical": 0.35, "High": 0.20, "Moderate": 0.10}
LEADERBOARD_SIZES = {"paid": 10, "benchmark_variance": 12, "risk": 12, "watchlist": 15}

# Benchmarks are weighted means rather than whole cents, so equal variances tie only after rounding.
_DEVIATION = "round(abs(benchmark_variance_pct), 12)"
# Components of both risk scores, as (SQL expression, weight). The weights sum to 100.
_RISK_MEASURES = {
    "cost": ("average_cost_per_claim", 25),
    "denial": ("denial_rate", 25),
    "pmpm": ("pmpm_contribution", 20),
    "benchmark": (_DEVIATION, 20),
    "paid": ("total_paid", 10),
}
RISK_REPORT_COLUMNS = (
    *PROVIDER_KEY,
    "provider_risk_score",
    "provider_risk_tier",
    "reimbursement_deviation_score",
    "reimbursement_deviation_severity",
    "high_cost_provider_flag",
)
_COST_PER_CLAIM = ("paid_per_claim", "average_cost_per_claim")
_PMPM_CONTRIBUTION = ("pmpm", "pmpm_contribution")


def provider_kpis(claims: DataFrame) -> DataFrame:
    """Compute volume, cost, denial and benchmark KPIs by provider ID, name and region.

    To match the benchmarking report, benchmark KPIs span all of a provider's regions and include only
    claims with a non-null service category and payer.
    """
    benchmark_filter = "service_category IS NOT NULL AND payer IS NOT NULL"
    rate_measures = [
        _COST_PER_CLAIM,
        ("paid_to_billed_rate", "reimbursement_rate"),
        ("allowed_to_billed_rate", "allowed_rate"),
        "denial_rate",
        _PMPM_CONTRIBUTION,
    ]
    regional_df = summarise(
        claims.dropna(subset=PROVIDER_KEY),
        PROVIDER_KEY,
        [*VOLUME_AND_AMOUNT_MEASURES, "member_months", *rate_measures],
        allowed_here=exact_sum("allowed_amount", where=benchmark_filter),
        benchmark_here=high_precision_sum(
            "medicare_benchmark_amount", where=benchmark_filter
        ),
    )
    provider_window = window(["provider_id", "provider_name"])
    provider_total_cols = named_columns(
        allowed=from_units(f"sum({to_units('allowed_here')}) {provider_window}"),
        benchmark=from_units(f"sum({to_units('benchmark_here')}) {provider_window}"),
    )
    variance_cols = named_columns(
        benchmark_variance_amount=difference("allowed", "benchmark"),
        medicare_benchmark_total="benchmark",
        benchmark_variance_pct=variance_pct("allowed", "benchmark"),
    )
    variance_df = regional_df.select("*", *provider_total_cols).select(
        "*", *variance_cols
    )
    return variance_df.drop("allowed_here", "benchmark_here", "allowed", "benchmark")


def with_efficiency(kpis: DataFrame) -> DataFrame:
    """Add ``efficiency_score`` (lower is better), its dense ``efficiency_rank`` and ``financial_risk``.

    The score is a weighted sum of percentiles: cost per claim (35%), denial rate (20%), PMPM contribution (25%)
    and benchmark deviation (20%). Ties get their average rank. The score is null if any measure is null.
    """
    rank_specs = {
        "cost": RankSpec("average_cost_per_claim"),
        "denial": RankSpec("denial_rate"),
        "pmpm": RankSpec("pmpm_contribution", within="pmpm_contribution IS NULL"),
        "deviation": RankSpec(_DEVIATION, within="benchmark_variance_pct IS NULL"),
    }
    cost, denial, pmpm, deviation = (
        f"CAST({name}.below + 1 + {name}.through AS DECIMAL(38, 0))"
        for name in rank_specs
    )
    # Doubled average ranks are integers, so summing over a common denominator is exact and equal scores tie.
    numerator = (
        f"(35 * {cost} + 20 * {denial}) * pmpm.size * deviation.size"
        f" + 25 * {pmpm} * cost.size * deviation.size"
        f" + 20 * {deviation} * cost.size * pmpm.size"
    )
    score_expr = (
        f"double({numerator}) / (200D * cost.size * pmpm.size * deviation.size)"
    )
    has_all_measures = (
        "pmpm_contribution IS NOT NULL AND benchmark_variance_pct IS NOT NULL"
    )
    scored_df = with_rank_stats(kpis, **rank_specs).select(
        *kpis.columns,
        *named_columns(efficiency_score=f"if({has_all_measures}, {score_expr}, NULL)"),
    )
    high_risk_conditions = [
        at_least("efficiency_score", 0.75),
        at_least("denial_rate", 0.18),
        at_least(_DEVIATION, 0.30),
    ]
    rank_and_risk_cols = named_columns(
        efficiency_rank="if(efficiency_score IS NULL, NULL, score.dense)",
        financial_risk=case_when(
            {
                "High": " OR ".join(high_risk_conditions),
                "Medium": at_least("efficiency_score", 0.55),
            },
            "Low",
        ),
    )
    ranked_df = with_rank_stats(
        scored_df, score=RankSpec("efficiency_score", within="efficiency_score IS NULL")
    )
    return ranked_df.select(*scored_df.columns, *rank_and_risk_cols)


def with_risk_scores(kpis: DataFrame) -> DataFrame:
    """Add a 0-100 risk score from min-max scaled measures, its tier, deviation metrics and a high-cost flag.

    ``kpis`` is scanned several times, so pass a materialized DataFrame.
    """
    bounds = {
        f"{agg}_{name}": f"{agg}({sql})"
        for name, (sql, _) in _RISK_MEASURES.items()
        for agg in ("min", "max")
    }

    def min_max_scale(name: str, measure: str) -> str:
        low = f"_bounds.min_{name}"
        high = f"_bounds.max_{name}"
        return f"if({high} > {low}, ({measure} - {low}) / ({high} - {low}), 0D)"

    weighted_sum = " + ".join(
        f"{weight} * {min_max_scale(name, sql)}"
        for name, (sql, weight) in _RISK_MEASURES.items()
    )
    paid_p90_df = compute_exact_quantiles(kpis, "total_paid", interpolate=True, p90=0.9)
    with_stats_df = kpis.withColumns(
        {
            "_bounds": aggregate_as_scalar(kpis, **bounds),
            "_high_cost": paid_p90_df.scalar(),
        }
    )
    scored_df = with_stats_df.select(
        "*", *named_columns(provider_risk_score=f"round(round({weighted_sum}, 10), 2)")
    )
    risk_cols = named_columns(
        provider_risk_tier=bucketize(
            "provider_risk_score", RISK_TIERS, otherwise="Low"
        ),
        reimbursement_deviation_score="least(100 * coalesce(abs(benchmark_variance_pct), 0D), 100D)",
        reimbursement_deviation_severity=bucketize(
            "abs(benchmark_variance_pct)", DEVIATION_SEVERITIES, "Normal"
        ),
        high_cost_provider_flag="int(total_paid >= _high_cost)",
    )
    return scored_df.select(*kpis.columns, "provider_risk_score", *risk_cols)


def compute_percentile_risk_scores(claims: DataFrame) -> DataFrame:
    """Compute provider risk scores from percent ranks, so a single outlier cannot compress the scale."""
    measures = [
        _COST_PER_CLAIM,
        "denial_rate",
        _PMPM_CONTRIBUTION,
        "benchmark_variance_pct",
        "total_paid",
    ]
    rank_specs = {name: RankSpec(sql) for name, (sql, _) in _RISK_MEASURES.items()}
    denominator = "greatest(cost.size - 1, 1)"
    weighted_sum = " + ".join(
        f"{weight} * {name}.below" for name, (_, weight) in _RISK_MEASURES.items()
    )
    score_expr = f"({weighted_sum}) / {denominator}"
    return with_rank_stats(
        summarise(claims, PROVIDER_KEY, measures), **rank_specs
    ).select(
        *PROVIDER_KEY,
        *named_columns(
            **{f"{name}_rank": f"{name}.below / {denominator}" for name in rank_specs}
        ),
        *named_columns(
            provider_risk_score=f"round({score_expr}, 2)",
            provider_risk_tier=bucketize(score_expr, RISK_TIERS, "Low"),
        ),
    )


def build_leaderboards(
    scored_providers: DataFrame,
    regions: Collection[str] = (),
    tiers: Collection[str] = (),
) -> DataFrame:
    """Return the top providers by paid amount, benchmark variance and risk score, plus a watchlist.

    The ``regions`` and ``tiers`` filters apply only to the watchlist.
    """
    measures = {
        "paid": "total_paid",
        "benchmark_variance": "round(benchmark_variance_pct, 12)",
        "risk": "provider_risk_score",
        "watchlist": "if(watched, provider_risk_score, NULL)",
    }
    unpivot_expr = rows(
        named_struct(board=quoted(leaderboard), metric_value=measure)
        for leaderboard, measure in measures.items()
    )
    flagged_df = scored_providers.withColumn(
        "watched",
        multiselect_filter("region", regions)
        & multiselect_filter("provider_risk_tier", tiers),
    )
    candidates_df = flagged_df.selectExpr(*PROVIDER_KEY, unpivot_expr).dropna(
        subset="metric_value"
    )
    return fill_boards(
        candidates_df, LEADERBOARD_SIZES, ["metric_value DESC", *PROVIDER_KEY]
    )


def denial_rate_histogram(claims: DataFrame, bins: int = 14) -> DataFrame:
    """Build a histogram of provider denial rates."""
    denial_rates_df = summarise(
        claims.dropna(subset=PROVIDER_KEY), PROVIDER_KEY, ["denial_rate"]
    )
    histogram_df = build_histograms(
        denial_rates_df.select(
            *named_columns(series="'denial_rate'", value="denial_rate")
        ),
        f"{bins:d}",
    )
    return histogram_df.drop("series").withColumnRenamed(
        "value_count", "provider_count"
    )
