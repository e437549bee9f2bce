"""Queries for the Gold tables built from the deduplicated dataset, and the findings derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.fhir import (
    findings,
    membership,
    population,
    reconciliation,
    reimbursement,
    silver,
)
from tallyward.operators.fhir.demographics import demographic_costs
from tallyward.operators.fhir.gold import GoldTableBuilder
from tallyward.operators.fhir.population import HIGH_COST_THRESHOLD
from tallyward.plans.fhir_population import write_population_metrics
from tallyward.plans.inputs import staged_layers
from tallyward.queries.locations import fhir_locations
from tallyward.queries.silver import (
    build_materialized_report,
    resources,
    silver_claim_line_financial,
    resources_without_amounts,
)
from tallyward.session import run_concurrently
from tallyward.sources.scratch import materialize, new_scratch_path
from tallyward.sources.sinks import TableWriter


def _build_gold_table(
    spark: SparkSession, data_dir: str, name: str, *parts: str
) -> DataFrame:
    """Build a Gold table that requires multiple passes over the given claim parts."""
    return build_materialized_report(
        resources(spark, data_dir, *parts),
        lambda staged_df: GoldTableBuilder(staged_df).table(name),
    )


def gold_claim_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and amounts by claim type."""
    return reimbursement.claim_type_summary(
        resources(spark, data_dir, "lines", "providers")
    )


def gold_financial_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts by adjudication code and claim type."""
    return _build_gold_table(spark, data_dir, "gold_financial_components", "financials")


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentile amounts by financial category and claim type."""
    return reimbursement.estimate_cost_percentiles(
        silver_claim_line_financial(spark, data_dir)
    )


def gold_service_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize utilization and cost by service or drug code."""
    return reimbursement.service_cost(resources(spark, data_dir, "lines", "providers"))


def top_service_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 services and drugs by utilization."""
    return reimbursement.get_top_services(
        silver.extract_claim_lines(resources_without_amounts(spark, data_dir, "lines"))
    )


def gold_provider_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize provider activity, attributing amounts only from single-provider claims."""
    return reimbursement.provider_reimbursement(
        resources(spark, data_dir, "lines", "providers")
    )


def gold_patient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims, services, providers and amounts by patient."""
    return reimbursement.patient_utilization(
        resources(spark, data_dir, "lines", "providers")
    )


def gold_monthly_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and each payment type by month and claim type."""
    return reimbursement.monthly_reimbursement(resources(spark, data_dir, "lines"))


def monthly_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count FHIR claims per month across all claim types."""
    monthly_df = reimbursement.monthly_reimbursement(
        resources_without_amounts(spark, data_dir, "lines")
    )
    return reimbursement.sum_monthly_claim_counts(monthly_df)


def gold_high_cost_claims(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_COST_THRESHOLD
) -> DataFrame:
    """Compute each claim's cost basis and flag high-cost claims within each claim type."""
    return population.flag_high_cost_claims(
        population.compute_claim_costs(resources(spark, data_dir, "lines")), threshold
    )


def gold_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member months by patient and coverage type."""
    coverage_periods = resources_without_amounts(spark, data_dir).select(
        *membership.MEMBERSHIP_COLUMNS
    )
    return membership.member_months(materialize(coverage_periods))


def gold_pmpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per member per month (PMPM) amounts for each payment type, by claim type."""
    return _build_gold_table(spark, data_dir, "gold_pmpm", "lines")


def pmpm_opening_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 12 PMPM rows ordered by month and claim type, as cited in the findings."""
    return membership.get_earliest_pmpm_rows(gold_pmpm(spark, data_dir))


def patient_demographic_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per member month by claim type and patient age band, gender and state."""
    return build_materialized_report(
        resources(spark, data_dir, "lines"), demographic_costs
    )


def gold_spending_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all patients by spending and compute the highest-cost patients' share of the total."""
    return _build_gold_table(
        spark, data_dir, "gold_spending_concentration", "lines", "providers"
    )


def gold_provider_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's percentile rank by volume and attributable cost."""
    activity = population.aggregate_provider_activity(
        resources(spark, data_dir, "lines", "providers")
    )
    return population.with_provider_percentiles(activity)


def gold_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data completeness by claim type."""
    return _build_gold_table(
        spark, data_dir, "gold_quality_summary", "lines", "financials", "providers"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts and amounts across Bronze, Silver and Gold."""
    with staged_layers(spark, **fhir_locations(data_dir)) as (bronze_df, resources_df):
        tables = silver.tables(resources_df) | GoldTableBuilder(resources_df).tables(
            reconciliation.GOLD_TABLES
        )
        return materialize(reconciliation.reconcile(bronze_df, tables))


def population_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row of spending, concentration, utilization and high-cost claim metrics, and write it as JSON."""

    def compute_metrics(staged_df: DataFrame) -> DataFrame:
        claim_costs = population.compute_claim_costs(staged_df)
        tasks = {
            "concentration": lambda: population.with_spending_shares(
                population.aggregate_patient_spending(claim_costs)
            ),
            "utilization": lambda: materialize(
                reimbursement.patient_utilization(staged_df)
            ),
            "member_months": lambda: membership.member_months(staged_df),
            "high_cost": lambda: population.flag_high_cost_claims(claim_costs),
        }
        return findings.population_metrics(**run_concurrently(spark, tasks))

    metrics = build_materialized_report(
        resources(spark, data_dir, "lines", "providers"), compute_metrics
    )
    return write_population_metrics(
        TableWriter(output or new_scratch_path(spark, "population-metrics")), metrics
    )


def population_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of patient spending, claims per patient and claims per provider."""

    def build_histograms(staged_df: DataFrame) -> DataFrame:
        return findings.build_population_histograms(
            population.aggregate_patient_spending(
                population.compute_claim_costs(staged_df)
            ),
            reimbursement.patient_utilization(staged_df),
            population.aggregate_provider_activity(staged_df),
        )

    return build_materialized_report(
        resources(spark, data_dir, "lines", "providers"), build_histograms
    )


def claim_type_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claim types by high-cost claims, typical PMPM and completeness."""
    required_tables = [
        "gold_claim_type_summary",
        "gold_high_cost_claims",
        "gold_pmpm",
        "gold_quality_summary",
    ]
    resources_df = resources(spark, data_dir, "lines", "financials", "providers")
    return build_materialized_report(
        resources_df,
        lambda staged_df: findings.compare_claim_types(
            *GoldTableBuilder(staged_df).tables(required_tables).values()
        ),
    )
