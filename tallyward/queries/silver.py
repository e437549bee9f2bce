"""Queries for the deduplicated Silver tables, their data quality checks and their manifests."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.claims.summaries import monthly_trends
from tallyward.operators.fhir import claims_fact, outcomes, quality, silver
from tallyward.plans.fhir_population import (
    write_beneficiary_manifest,
    write_dataset_manifest,
)
from tallyward.plans.inputs import load_curated_resources, staged_layers
from tallyward.queries.locations import decisions_location, fhir_locations
from tallyward.sources.scratch import materialize, new_scratch_path, staging
from tallyward.sources.sinks import TableWriter
from tallyward.sources.tables import read_optional


def resources(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    """Load the first ingested record of each valid resource, with typed columns and the requested claim parts."""
    return load_curated_resources(spark, parts=parts, **fhir_locations(data_dir))


def resources_without_amounts(
    spark: SparkSession, data_dir: str, *parts: str
) -> DataFrame:
    """Like :func:`resources`, but skip the dictionary, which is only needed for amounts."""
    return load_curated_resources(spark, fhir_locations(data_dir)["files"], parts=parts)


def build_materialized_report(
    resources_df: DataFrame, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize a multi-scan report, staging the resources so each scan can prune by resource type and column."""
    with staging(resources_df.sparkSession) as stage:
        return materialize(build_report(stage(resources_df, "resource_type")))


def silver_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient demographics with one selected address per patient."""
    return silver.extract_patients(resources_without_amounts(spark, data_dir))


def silver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed coverage periods for each patient."""
    return silver.extract_coverages(resources_without_amounts(spark, data_dir))


def silver_claim_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per claim."""
    return silver.extract_claim_headers(resources_without_amounts(spark, data_dir))


def silver_claim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim lines with a preferred service code and eight amount columns."""
    return silver.extract_claim_lines(resources(spark, data_dir, "lines"))


def silver_claim_line_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line adjudication with its financial category."""
    return silver.extract_claim_line_financials(
        resources(spark, data_dir, "financials")
    )


def silver_claim_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnoses for each claim."""
    return silver.extract_claim_diagnoses(
        resources_without_amounts(spark, data_dir, "diagnoses")
    )


def silver_claim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's care team, falling back to the claim-level provider."""
    return silver.extract_claim_providers(
        resources_without_amounts(spark, data_dir, "providers")
    )


def silver_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen structure, completeness and mapping checks."""
    return quality.run_silver_checks(resources(spark, data_dir, *silver.CLAIM_PARTS))


def fhir_linkage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that claims reference known patients and coverages and fall within a coverage period."""
    return build_materialized_report(
        resources_without_amounts(spark, data_dir), quality.linkage
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a JSON manifest of the dataset's size, provenance, claim mix, code systems and provider mix."""
    writer = TableWriter(output or new_scratch_path(spark, "dataset-manifest"))
    with staged_layers(spark, **fhir_locations(data_dir)) as layers:
        return write_dataset_manifest(writer, *layers)


def beneficiary_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a CSV manifest of each patient's coverage and claims."""
    writer = TableWriter(output or new_scratch_path(spark, "beneficiary-manifest"))
    return build_materialized_report(
        resources_without_amounts(spark, data_dir, "lines"),
        partial(write_beneficiary_manifest, writer),
    )


def _with_outcomes(
    spark: SparkSession, data_dir: str, resources_df: DataFrame
) -> DataFrame:
    return outcomes.with_outcomes(
        resources_df,
        read_optional(spark, decisions_location(data_dir), outcomes.DECISION_COLUMNS),
    )


def fhir_claim_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each FHIR claim's IDs, dates and outcome: approved, denied, cancelled, undecided or unusable."""
    resources_df = resources_without_amounts(spark, data_dir, "lines", "providers")
    return outcomes.build_outcome_report(_with_outcomes(spark, data_dir, resources_df))


def fhir_claims_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FHIR claims conformed to the cleaned flat claims schema."""
    resources_df = resources(spark, data_dir, *claims_fact.REQUIRED_PARTS)
    return build_materialized_report(
        resources_df,
        lambda df: claims_fact.build_flat_claims(
            _with_outcomes(spark, data_dir, df), df
        ),
    )


def fhir_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat claims monthly trend report from FHIR claims."""
    return monthly_trends(fhir_claims_fact(spark, data_dir))
