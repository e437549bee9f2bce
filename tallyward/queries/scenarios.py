"""Queries for what-if repricing of benchmarked claims."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.claims import scenarios
from tallyward.queries.claims import claims_benchmarked, claims_clean
from tallyward.sources.scratch import materialize


def _exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.aggregate_exposure(claims_benchmarked(spark, data_dir))


def _standard_scenarios(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return scenarios.build_standard_scenarios(materialize(_exposures(spark, data_dir)))


def scenario_rate_change(
    spark: SparkSession, data_dir: str, change: float = 0.05
) -> DataFrame:
    """Rank provider services by exposure to a reimbursement rate change."""
    return scenarios.with_risk_rank(
        scenarios.rate_change(_exposures(spark, data_dir), change)
    )


def scenario_utilization_change(
    spark: SparkSession, data_dir: str, change: float = 0.10
) -> DataFrame:
    """Rank provider services by exposure to a utilization change."""
    return scenarios.with_risk_rank(
        scenarios.utilization_change(_exposures(spark, data_dir), change)
    )


def scenario_contract_change(
    spark: SparkSession,
    data_dir: str,
    change: float = -0.05,
    provider_ids: Collection[str] | None = None,
) -> DataFrame:
    """Simulate a contract change for the given providers, defaulting to the top five by paid amount."""
    exposures = materialize(_exposures(spark, data_dir))
    return scenarios.with_risk_rank(
        scenarios.contract_change(exposures, change, provider_ids)
    )


def scenario_benchmark_alignment(
    spark: SparkSession, data_dir: str, benchmark_ratio: float = 1.0
) -> DataFrame:
    """Rank provider services by exposure to repricing at ``benchmark_ratio`` times the benchmark."""
    return scenarios.with_risk_rank(
        scenarios.benchmark_alignment(_exposures(spark, data_dir), benchmark_ratio)
    )


def scenario_service_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the impact of the four standard scenarios by service category."""
    return scenarios.summarize_service_impact(
        _standard_scenarios(spark, data_dir).values()
    )


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total impact and the most affected provider for each standard scenario."""
    return scenarios.summary(_standard_scenarios(spark, data_dir))


def scenario_top_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers with the largest exposure across the standard scenarios."""
    return scenarios.get_top_exposures(_standard_scenarios(spark, data_dir).values())


def scenario_sensitivity(
    spark: SparkSession,
    data_dir: str,
    rate_change: float = 0.05,
    utilization_change: float = 0.10,
) -> DataFrame:
    """Compute the cost impact of combined rate and utilization changes, per provider and overall."""
    return scenarios.compute_sensitivity(
        claims_clean(spark, data_dir), rate_change, utilization_change
    )
