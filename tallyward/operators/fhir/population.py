"""Gold reports that rank claims, patients and providers across the population."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import double_literal, case_when, named_columns
from tallyward.functions.money import array_sum, exact_sum, to_units
from tallyward.operators.fhir import silver
from tallyward.operators.fhir.bronze import ROW_KEY
from tallyward.operators.fhir.reimbursement import (
    CLAIM_COUNT,
    NUMBERED_LINE_COUNT,
    PATIENT_COUNT,
    SERVICE_COUNT,
    explode_provider_lines,
)
from tallyward.operators.ranking import RankSpec, with_running_totals, with_rank_stats
from tallyward.operators.relational import join_null_safe

HIGH_COST_THRESHOLD = 0.95

# Rules for selecting a claim's cost basis. The first match is used, so each claim type has a fallback.
_COST_BASES = {
    "provider_paid_amount": "claim_type_code = 'CARRIER' AND provider_paid_amount > 0",
    "covered_paid_amount": "claim_type_code = 'OUTPATIENT' AND covered_paid_amount > 0",
    "allowed_amount": "claim_type_code IN ('CARRIER', 'OUTPATIENT')",
    "part_d_total_drug_cost": "claim_type_code = 'PDE' AND array_contains(lines.reports_drug_cost, true)",
    "part_d_plan_paid_amount": "claim_type_code = 'PDE'",
}
_TOP_PERCENTS = (1, 5, 10, 20)


def with_cost_basis(claims: DataFrame) -> DataFrame:
    """Add the cost basis name and amount; the amount is null for unsupported types and claims without lines."""
    line_totals = named_columns(
        **{
            basis: f"coalesce({array_sum('lines', f'it.{basis}')}, 0D)"
            for basis in _COST_BASES
        }
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {basis}" for basis, condition in _COST_BASES.items()
    )
    basis_columns = named_columns(
        cost_basis_name=case_when(_COST_BASES, otherwise=silver.UNSUPPORTED),
        cost_basis_amount=f"CASE WHEN size(lines) = 0 THEN NULL {when_clauses} END",
    )
    return claims.select("*", *line_totals).select(*claims.columns, *basis_columns)


def compute_claim_costs(resources: DataFrame) -> DataFrame:
    """Return the type-specific cost basis of each claim that has lines."""
    claim_costs = with_cost_basis(silver.claims(resources).filter("size(lines) > 0"))
    return claim_costs.select(
        *ROW_KEY,
        "eob_id",
        "patient_id",
        "claim_type_code",
        "cost_basis_name",
        "cost_basis_amount",
    )


def flag_high_cost_claims(
    costs: DataFrame, threshold: float = HIGH_COST_THRESHOLD
) -> DataFrame:
    """Add cost percentiles by claim type and by cost basis, and flag type percentiles at or above ``threshold``."""
    ranked = with_rank_stats(
        costs,
        in_type=RankSpec("cost_basis_amount", within="claim_type_code"),
        in_basis=RankSpec("cost_basis_amount", within="cost_basis_name"),
    )
    percentiles = named_columns(
        claim_type_percentile="in_type.through / in_type.size",
        overall_percentile_if_comparable="in_basis.through / in_basis.size",
        high_cost_flag=f"in_type.through / in_type.size >= {double_literal(threshold)}",
    )
    return ranked.select(*costs.columns, *percentiles)


def aggregate_patient_spending(costs: DataFrame) -> DataFrame:
    """Return the total cost basis and claim count per patient, excluding claims with a null cost."""
    aggregations = named_columns(
        total_cost_basis=exact_sum("cost_basis_amount"), claim_count=CLAIM_COUNT
    )
    return (
        costs.dropna(subset="cost_basis_amount")
        .groupBy("patient_id")
        .agg(*aggregations)
    )


def with_spending_shares(spending: DataFrame) -> DataFrame:
    """Add top-percent flags and the cumulative share of total spending, ranking patients by descending cost.

    The top 1% flag is only set when there are at least 100 patients.
    """
    flags = {
        f"top_{p}_pct_flag": f"(patients_so_far - 1) * 100 < patients_in_all * {p}"
        for p in _TOP_PERCENTS
    }
    flags["top_1_pct_flag"] += " AND patients_in_all >= 100"
    share_expr = "if(spend_in_all > 0, spend_so_far / spend_in_all, NULL)"
    order_by = ["-total_cost_basis", "patient_id"]
    running_totals = with_running_totals(
        spending, order_by, patients="1", spend=to_units("total_cost_basis")
    )
    return running_totals.select(
        *spending.columns, *named_columns(**flags, cumulative_spend_share=share_expr)
    )


def compute_spending_concentration(
    spending: DataFrame, utilization: DataFrame, active_months: DataFrame
) -> DataFrame:
    """Return each patient's spending and utilization, with their cost percentile and cumulative spending share."""
    count_columns = [
        "claim_line_count",
        "unique_provider_count",
        "unique_service_count",
    ]
    joined = join_null_safe(
        spending,
        utilization.select("patient_id", *count_columns),
        ["patient_id"],
        "left",
    )
    patient_metrics = joined.join(active_months, "patient_id", "left").select(
        *spending.columns,
        *named_columns(
            **{
                column: f"coalesce({column}, 0)"
                for column in (*count_columns, "active_months")
            }
        ),
        *named_columns(
            cost_per_active_month="try_divide(total_cost_basis, active_months)"
        ),
    )
    ranked = with_rank_stats(patient_metrics, spend=RankSpec("total_cost_basis"))
    percentile = named_columns(population_percentile="spend.through / spend.size")
    return with_spending_shares(ranked.select(*patient_metrics.columns, *percentile))


def aggregate_provider_activity(
    resources: DataFrame, *, line_grain: bool = False
) -> DataFrame:
    """Aggregate volume and attributable cost by provider, role and source.

    Cost is attributed once per claim, and only for claims with a single provider. ``line_grain`` counts it once
    per line instead, which overstates cost and is only meant for reconciling with reports built that way.
    """
    attribution_filter = (
        "sole_provider" if line_grain else "sole_provider AND line_place = 0"
    )
    group_keys = named_columns(
        provider_identifier="coalesce(provider_identifier, provider_reference)",
        provider_role="provider_role_code",
        provider_source="provider_source",
    )
    aggregations = named_columns(
        patient_count=PATIENT_COUNT,
        claim_count=CLAIM_COUNT,
        claim_line_count=NUMBERED_LINE_COUNT,
        unique_service_count=SERVICE_COUNT,
        attributable_cost_basis_total=exact_sum(
            "cost_basis_amount", where=attribution_filter
        ),
    )
    averages = named_columns(
        average_cost_per_claim="try_divide(attributable_cost_basis_total, claim_count)",
        average_cost_per_patient="try_divide(attributable_cost_basis_total, patient_count)",
    )
    provider_lines = explode_provider_lines(
        with_cost_basis(silver.claims(resources)), "cost_basis_amount"
    )
    return provider_lines.groupBy(*group_keys).agg(*aggregations).select("*", *averages)


def with_provider_percentiles(activity: DataFrame) -> DataFrame:
    """Add each provider's percentile by volume and by attributable cost."""
    ranked = with_rank_stats(
        activity,
        volume=RankSpec("claim_count"),
        cost=RankSpec("attributable_cost_basis_total"),
    )
    percentiles = named_columns(
        provider_volume_percentile="volume.through / volume.size",
        provider_cost_percentile="cost.through / cost.size",
    )
    return ranked.select(*activity.columns, *percentiles)
