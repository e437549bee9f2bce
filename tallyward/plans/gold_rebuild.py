"""Validate stored Silver tables and rebuild Gold from them without reading the source JSON."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.fhir import quality, stored_silver
from tallyward.operators.fhir.gold import GoldTableBuilder
from tallyward.operators.fhir.population import HIGH_COST_THRESHOLD
from tallyward.operators.metrics import compute_control_totals, aggregate_section
from tallyward.operators.relational import union_all
from tallyward.plans.fhir_run import get_table_path
from tallyward.session import run_concurrently
from tallyward.sources.scratch import materialize, staging
from tallyward.sources.sinks import TableWriter


def read_silver(
    spark: SparkSession, silver: str, table_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Read the seven Silver tables from a FHIR job's ``silver`` directory."""
    return {
        name: spark.read.load(f"{silver}/{name.removeprefix('silver_')}", table_format)
        for name in stored_silver.SILVER_TABLES
    }


def run_quality_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the 14 quality checks on flat Silver tables, including checks for orphaned lines and diagnoses."""
    return quality.run_silver_checks(stored_silver.nest(tables))


def check(spark: SparkSession, silver: str, table_format: str = "parquet") -> DataFrame:
    """Run the quality checks on stored Silver tables without writing any output."""
    return run_quality_checks(read_silver(spark, silver, table_format))


def run(
    spark: SparkSession,
    silver: str,
    output: str,
    table_format: str = "parquet",
    high_cost_threshold: float = HIGH_COST_THRESHOLD,
) -> DataFrame:
    """Rebuild the quality results and the 12 Gold tables from stored Silver, leaving Silver unchanged.

    Returns metrics keyed by ``section`` and ``name``: row counts per Gold table, high-cost claim counts per
    claim type, and failure counts per check, both with and without the headers of cancelled claims.
    """
    writer = TableWriter(output, table_format)
    tables = read_silver(spark, silver, table_format)
    with staging(spark) as stage:
        # Separate tasks write each resource type, so files are split by type without the sort partitionBy needs.
        resources = stage(stored_silver.nest(tables))
        without_cancelled_headers = stored_silver.drop_headers(
            resources, "claim_status = 'cancelled'"
        )
        gold_builder = GoldTableBuilder(
            resources.dropna(subset="resource_type"),
            high_cost_threshold,
            lambda name, df: writer.table(get_table_path(name), df),
        )
        write_tasks = {
            "gold": gold_builder.tables,
            "checks": lambda: writer.table(
                "quality/silver_quality_checks", quality.run_silver_checks(resources)
            ),
            "purged": lambda: materialize(
                quality.run_silver_checks(without_cancelled_headers)
            ),
        }
        results = run_concurrently(spark, write_tasks)
    sections = [
        aggregate_section(
            compute_control_totals(results["gold"]),
            "gold_rows",
            "table_name",
            "sum(row_count)",
        ),
        aggregate_section(
            results["gold"]["gold_high_cost_claims"],
            "high_cost",
            "claim_type_code",
            "count_if(high_cost_flag)",
        ),
        aggregate_section(
            results["checks"], "quality", "check_name", "sum(failure_count)"
        ),
        aggregate_section(
            results["purged"],
            "quality_without_cancelled",
            "check_name",
            "sum(failure_count)",
        ),
    ]
    return writer.table("metrics/rebuild_counts", union_all(sections))
