"""Run end-to-end jobs on a directory of raw tables. ``output`` defaults to a new shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans import (
    catalog,
    claims_reporting,
    fhir_analytics,
    fhir_ingest,
    fhir_population,
    fhir_profile,
    fhir_reimbursement,
    sql_reports,
)
from tallyward.queries.locations import (
    get_benchmark_paths,
    claim_locations,
    decisions_location,
    fhir_locations,
)
from tallyward.sources.scratch import new_scratch_path


def claims_reporting_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all flat-claims reports and return the row count and paid total of each."""
    output = output or new_scratch_path(spark, "claims-reporting")
    return claims_reporting.run(spark, output=output, **claim_locations(data_dir))


def fhir_profile_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the landed FHIR files and return a summary of their contents."""
    output = output or new_scratch_path(spark, "fhir-profile")
    return fhir_profile.run(spark, output=output, **fhir_locations(data_dir))


def fhir_bronze_silver_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Bronze, Silver and the quality results, and return the output counts."""
    output = output or new_scratch_path(spark, "fhir-ingest")
    return fhir_ingest.run(spark, output=output, **fhir_locations(data_dir))


def fhir_gold_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write Bronze, Silver and Gold, and return the job metrics."""
    output = output or new_scratch_path(spark, "fhir-gold")
    return fhir_reimbursement.run(spark, output=output, **fhir_locations(data_dir))


def fhir_population_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated layers and manifests, and return the row count and submitted total of each."""
    output = output or new_scratch_path(spark, "fhir-population")
    return fhir_population.run(spark, output=output, **fhir_locations(data_dir))


def sql_report_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the SQL views, write the 22 standard reports and return the row count of each."""
    output = output or new_scratch_path(spark, "sql-reports")
    return sql_reports.run(
        spark, output=output, **claim_locations(data_dir), **fhir_locations(data_dir)
    )


def catalog_publish_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the claims, Bronze, Silver and Gold tables in the session catalog and return their row counts."""
    output = output or new_scratch_path(spark, "catalog")
    return catalog.run(
        spark, output=output, **claim_locations(data_dir), **fhir_locations(data_dir)
    )


def fhir_analytics_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the flat-claims reports for FHIR claims and return the row count and control total of each."""
    input_paths = {
        "decisions": decisions_location(data_dir),
        **fhir_locations(data_dir),
        **get_benchmark_paths(data_dir),
    }
    return fhir_analytics.run(
        spark, output=output or new_scratch_path(spark, "fhir-analytics"), **input_paths
    )
