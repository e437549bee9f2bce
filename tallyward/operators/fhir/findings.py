"""Summary metrics and distributions computed from the Gold tables."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, quoted
from tallyward.operators.fhir.quality import (
    LINES_WITH_FINANCIAL_DATA,
    LINES_WITH_SERVICE_CODES,
)
from tallyward.operators.histogram import build_histograms
from tallyward.operators.ranking import compute_exact_quantiles
from tallyward.operators.relational import combine_single_rows, union_all

_METRICS = (
    "mean_patient_cost_basis",
    "median_patient_cost_basis",
    "p90_patient_cost_basis",
    "p95_patient_cost_basis",
    "top_10_spending_share",
    "top_20_spending_share",
    "mean_claims_per_beneficiary",
    "median_claims_per_beneficiary",
    "p90_claims_per_beneficiary",
    "mean_claim_lines_per_beneficiary",
    "mean_unique_services_per_beneficiary",
    "mean_unique_providers_per_beneficiary",
    "high_utilization_patient_count",
    "high_utilization_patient_percentage",
    "member_month_count",
    "high_cost_claim_count",
    "high_cost_claim_rate",
)


def population_metrics(
    concentration: DataFrame,
    utilization: DataFrame,
    member_months: DataFrame,
    high_cost: DataFrame,
) -> DataFrame:
    """Return one row of spending, concentration, utilization and high-cost claim metrics. Null metrics become 0.

    The two patient tables are scanned several times, so materialize them first.
    """
    spending_aggs = named_columns(
        patients="count(*)",
        mean_patient_cost_basis="avg(total_cost_basis)",
        top_10_spending_share="max(cumulative_spend_share) FILTER (WHERE top_10_pct_flag)",
        top_20_spending_share="max(cumulative_spend_share) FILTER (WHERE top_20_pct_flag)",
    )
    cost_quantiles = compute_exact_quantiles(
        concentration,
        "total_cost_basis",
        median_patient_cost_basis=0.5,
        p90_patient_cost_basis=0.9,
        p95_patient_cost_basis=0.95,
    )
    claim_quantiles = compute_exact_quantiles(
        utilization, "double(claim_count)", median=0.5, p90=0.9
    )
    utilization_aggs = named_columns(
        mean_claims_per_beneficiary="avg(claim_count)",
        median_claims_per_beneficiary="max(typical.median)",
        p90_claims_per_beneficiary="max(typical.p90)",
        mean_claim_lines_per_beneficiary="avg(claim_line_count)",
        mean_unique_services_per_beneficiary="avg(unique_service_count)",
        mean_unique_providers_per_beneficiary="avg(unique_provider_count)",
        high_utilization_patient_count="count_if(claim_count >= typical.p90)",
    )
    high_cost_aggs = named_columns(
        high_cost_claim_count="count_if(high_cost_flag)",
        high_cost_claim_rate="avg(int(high_cost_flag))",
    )
    metrics = combine_single_rows(
        [
            concentration.agg(*spending_aggs),
            cost_quantiles,
            utilization.withColumn(
                "typical", claim_quantiles.selectExpr("struct(*)").scalar()
            ).agg(*utilization_aggs),
            member_months.agg(
                *named_columns(
                    member_month_count="count(DISTINCT struct(patient_id, coverage_month))"
                )
            ),
            high_cost.agg(*high_cost_aggs),
        ]
    )
    high_utilization_share = named_columns(
        high_utilization_patient_percentage="try_divide(high_utilization_patient_count, patients)"
    )
    return metrics.select("*", *high_utilization_share).select(*_METRICS).fillna(0)


def build_population_histograms(
    spending: DataFrame, utilization: DataFrame, providers: DataFrame
) -> DataFrame:
    """Build histograms of patient spending, claims per patient and claims per provider, with 5 to 15 bins each."""
    series = {
        "patient_cost": (spending, "total_cost_basis"),
        "patient_claims": (utilization, "claim_count"),
        "provider_claims": (providers, "claim_count"),
    }
    values = union_all(
        table.select(*named_columns(series=quoted(name), value=f"double({column})"))
        for name, (table, column) in series.items()
    )
    return build_histograms(
        values, bin_count="least(greatest(floor(sqrt(count(*))), 5), 15)"
    )


def compare_claim_types(
    summary: DataFrame, high_cost: DataFrame, pmpm: DataFrame, quality: DataFrame
) -> DataFrame:
    """Compare claim types by high-cost claim count, mean PMPM and completeness.

    Mean PMPM is the first non-zero average among drug cost, provider paid and covered paid, in that order.
    """
    rate_columns = ["pmpm_drug_cost", "pmpm_provider_paid", "pmpm_covered_paid"]
    facts = union_all(
        [
            summary.select("claim_type_code", "claim_count", "claim_line_count"),
            high_cost.filter("high_cost_flag").select(
                "claim_type_code", "high_cost_flag"
            ),
            pmpm.select("claim_type_code", *rate_columns),
            quality.select("claim_type_code", "metric_name", "percentage"),
        ]
    )
    measures = named_columns(
        claim_count="max(claim_count)",
        claim_line_count="max(claim_line_count)",
        high_cost_claim_count="count(high_cost_flag)",
        mean_pmpm="coalesce({}, 0D)".format(
            ", ".join(f"nullif(avg({rate}), 0D)" for rate in rate_columns)
        ),
        service_code_completeness=f"max(percentage) FILTER (WHERE metric_name = {quoted(LINES_WITH_SERVICE_CODES)})",
        financial_completeness=f"max(percentage) FILTER (WHERE metric_name = {quoted(LINES_WITH_FINANCIAL_DATA)})",
    )
    return (
        facts.groupBy("claim_type_code")
        .agg(*measures)
        .dropna(subset="claim_line_count")
    )
