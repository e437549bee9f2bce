"""Queries for cleaned and benchmarked claims and their summaries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.claims import (
    benchmarks,
    cleaning,
    forecast,
    growth,
    member_sketches,
    reimbursement,
    summaries,
)
from tallyward.sources.benchmark_files import (
    read_fee_schedule,
    read_provider_services,
    services_from_csv_lines,
)
from tallyward.sources.scratch import new_scratch_path
from tallyward.sources.sinks import TableWriter
from tallyward.sources.tables import read_table


def claims_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed into one typed, consistent row per claim."""
    return cleaning.clean_claims(read_table(spark, data_dir, "claim_extract"))


def fee_schedule_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rate for each procedure code."""
    return benchmarks.get_current_rates(
        read_fee_schedule(spark, f"{data_dir}/fee_schedule.parquet")
    )


def provider_service_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, standardize and validate the public statistics per provider and service."""
    return benchmarks.clean_services(
        read_provider_services(spark, f"{data_dir}/provider_services.parquet")
    )


def provider_service_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load provider service statistics from CSV files whose headers vary by source."""
    lines, aliases = (
        read_table(spark, data_dir, name)
        for name in ("benchmark_csv_lines", "header_aliases")
    )
    return services_from_csv_lines(lines, aliases)


def provider_service_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service-weighted benchmark prices per procedure, by state and overall."""
    return benchmarks.compute_service_benchmarks(provider_service_load(spark, data_dir))


def claims_benchmarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned claims with the best available benchmark price, its source and variances from it."""
    rates = fee_schedule_rates(spark, data_dir)
    services = provider_service_load(spark, data_dir)
    return benchmarks.with_benchmarks(claims_clean(spark, data_dir), rates, services)


def claims_summary_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, cost and denials by each of the seven reporting dimensions."""
    return summaries.summarize_by_dimension(claims_clean(spark, data_dir))


def claims_summary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, cost and denials by service category, payer and region."""
    return summaries.claims_summary(
        claims_clean(spark, data_dir), summaries.SEGMENT_COLUMNS
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost, denials, paid amount per member per month (PMPM) and claims per 1,000 members."""
    return summaries.monthly_trends(claims_clean(spark, data_dir))


def pmpm_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's PMPM change to providers, split into claim volume and cost-per-claim effects."""
    return growth.pmpm_growth_drivers(claims_clean(spark, data_dir))


def pmpm_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PMPM by month, payer, region and service category."""
    return summaries.pmpm_by_segment(claims_clean(spark, data_dir))


def utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visits and cost per member and per visit, by month and service category."""
    return summaries.utilization_summary(claims_clean(spark, data_dir))


def utilization_monthly_rollup(
    spark: SparkSession, data_dir: str, categories: Collection[str] = ()
) -> DataFrame:
    """Roll up utilization to one row per month across the given service categories (all by default)."""
    return summaries.roll_up_utilization(
        utilization_summary(spark, data_dir), categories
    )


def high_utilization_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provider and service category pairs by visits per 1,000 members, descending."""
    return summaries.rank_segments_by_utilization(claims_clean(spark, data_dir))


def denial_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denial concentration and the associated financial exposure."""
    return summaries.summarize_denials(claims_clean(spark, data_dir))


def reimbursement_benchmarking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare allowed and benchmark amounts by provider, service, region and payer."""
    return reimbursement.benchmarking(claims_benchmarked(spark, data_dir))


def benchmark_variance_by_service(
    spark: SparkSession, data_dir: str, categories: Collection[str] = ()
) -> DataFrame:
    """Compute the average benchmark variance by service category."""
    return reimbursement.variance_by_service(
        reimbursement_benchmarking(spark, data_dir), categories
    )


def reimbursement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid-to-billed and allowed-to-billed ratios by provider and month."""
    return reimbursement.monthly_rates(claims_clean(spark, data_dir))


def reimbursement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reimbursement rates and benchmark variance by month, provider and service category."""
    return reimbursement.trend(claims_benchmarked(spark, data_dir))


def cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank service, provider and payer combinations by share of total paid amount, descending."""
    return reimbursement.cost_drivers(claims_benchmarked(spark, data_dir))


def top_cost_drivers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top cost drivers for the dashboard."""
    return reimbursement.cost_drivers(claims_benchmarked(spark, data_dir), limit)


def forecast_monthly_metrics(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast paid amount, claim volume and PMPM for the next ``horizon`` months."""
    return forecast.forecast(monthly_trends(spark, data_dir), horizon)


def forecast_by_month(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Pivot the forecast to one row per month and one column per metric."""
    return forecast.pivot_forecast(forecast_monthly_metrics(spark, data_dir, horizon))


def forecast_backtest(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Backtest the forecast using each historical month as the forecast origin."""
    return forecast.backtest(monthly_trends(spark, data_dir), horizon)


def approx_member_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct members for every rollup of month and payer, using sketches written to ``output``."""
    writer = TableWriter(output or new_scratch_path(spark, "member-sketches"))
    sketches = writer.table(
        "member_sketches",
        member_sketches.member_sketches(claims_clean(spark, data_dir)),
    )
    return member_sketches.rollup_member_sketches(sketches)
