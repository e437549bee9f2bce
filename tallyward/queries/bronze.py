"""Queries for raw FHIR resource ingestion, data profiling and extraction status."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.fhir import (
    bronze,
    codings,
    extraction,
    json_paths,
    paging,
    profiling,
)
from tallyward.sources.fhir_files import read_fhir_files
from tallyward.sources.tables import read_table


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed FHIR files."""
    return read_fhir_files(spark, f"{data_dir}/fhir_files.parquet")


def load_adjudication_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the adjudication code lookup table."""
    return read_table(spark, data_dir, "adjudication_codes")


def load_bronze(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Load Bronze with all columns, including duplicate rows."""
    return bronze.explode_bundles(load_landed_files(spark, data_dir), run_id)


def bronze_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated row per resource or Bundle entry, retaining invalid rows with their errors."""
    return load_bronze(spark, data_dir).drop(
        *bronze.PROVENANCE_TAGS, *bronze.PROVENANCE_ALIASES
    )


def bronze_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provenance for the first delivery of each resource and for every invalid row."""
    validation_columns = [
        "resource_type",
        "resource_id",
        "valid_resource",
        "validation_error",
    ]
    deduplicated_df = bronze.deduplicate(load_bronze(spark, data_dir))
    return deduplicated_df.select(
        *bronze.ROW_KEY, "source_system", *bronze.PROVENANCE_TAGS, *validation_columns
    )


def bronze_ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the discovered, invalid, inserted and skipped records of an ingestion run."""
    run_id = bronze.new_run_id()
    return bronze.build_ingestion_audit(load_bronze(spark, data_dir, run_id), run_id)


def bronze_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by source system, dataset, resource type and error, including duplicates."""
    return bronze.count_by_type(load_bronze(spark, data_dir))


def bronze_invalid_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid file or Bundle entry with its position and validation error."""
    return bronze.get_invalid_rows(load_bronze(spark, data_dir))


def profile_claim_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw claims by claim type."""
    return profiling.count_claims_by_type(load_bronze(spark, data_dir))


def profile_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the structure and missing rate of every JSON path in the raw resources."""
    return json_paths.profile_paths(load_bronze(spark, data_dir))


def profile_field_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of 14 analytical fields in the raw claims, by claim type."""
    return profiling.compute_field_availability(
        load_bronze(spark, data_dir), load_adjudication_dictionary(spark, data_dir)
    )


def profile_financial_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mapped and unmapped adjudication codes in the raw claims."""
    return profiling.summarize_financial_codes(
        load_bronze(spark, data_dir), load_adjudication_dictionary(spark, data_dir)
    )


def profile_code_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of all codings in the raw claims, including non-preferred ones."""
    return profiling.build_code_inventory(load_bronze(spark, data_dir))


def profile_service_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every service and drug coding from the raw claims, with its claim and item."""
    return codings.extract_service_codings(load_bronze(spark, data_dir))


def profile_diagnosis_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every diagnosis coding from the raw claims, with its claim and diagnosis types."""
    return codings.extract_diagnosis_codings(load_bronze(spark, data_dir))


def profile_adjudication_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every adjudication coding from the raw claims, with its claim, item and amount."""
    return codings.extract_adjudication_codings(load_bronze(spark, data_dir))


def profile_provider_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the location and format of provider references in the raw claims."""
    return profiling.summarize_provider_references(load_bronze(spark, data_dir))


def fhir_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search pagination chain as complete, broken or cyclic."""
    return paging.build_page_chains(load_landed_files(spark, data_dir))


def extraction_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beneficiaries that a resumed extraction still needs to fetch."""
    targets, extraction_log = (
        read_table(spark, data_dir, name)
        for name in ("extraction_targets", "extraction_log")
    )
    return extraction.get_pending_targets(targets, extraction_log)
