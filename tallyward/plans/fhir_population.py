"""FHIR population job. Resources are deduplicated to avoid double-counting patients and spend."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import double_literal, named_columns, named_struct
from tallyward.operators.fhir import findings, manifests
from tallyward.operators.fhir.population import HIGH_COST_THRESHOLD
from tallyward.operators.metrics import (
    nest_records,
    nest_sections,
    compute_control_totals,
)
from tallyward.plans.fhir_run import FhirRun
from tallyward.session import run_concurrently
from tallyward.sources.fhir_files import DEFAULT_SOURCE_SYSTEM, read_fhir_files
from tallyward.sources.scratch import materialize
from tallyward.sources.sinks import TableWriter


def write_beneficiary_manifest(
    publisher: TableWriter, resources: DataFrame
) -> DataFrame:
    """Write the beneficiary manifest as a table and a CSV export, and return it."""
    manifest = publisher.table(
        "manifest/beneficiary_manifest", manifests.build_beneficiary_manifest(resources)
    )
    publisher.csv("exports/beneficiary_manifest", manifest)
    return manifest


def write_dataset_manifest(
    publisher: TableWriter, bronze: DataFrame, resources: DataFrame
) -> DataFrame:
    """Write the dataset manifest as JSON and return it as a DataFrame."""
    manifest = materialize(manifests.dataset_manifest(bronze, resources))
    date_range_aggs = {
        "service_date_min": "min(service_date_min)",
        "service_date_max": "max(service_date_max)",
    }
    publisher.json(
        "metrics/dataset_manifest",
        nest_sections(manifest, manifests.SECTIONS, **date_range_aggs),
    )
    return manifest


def write_population_metrics(publisher: TableWriter, metrics: DataFrame) -> DataFrame:
    """Write the population metrics as JSON and return the materialized DataFrame."""
    materialized = materialize(metrics)
    publisher.json("metrics/population_metrics", materialized)
    return materialized


def _write_documents(job: FhirRun, resources: DataFrame) -> None:
    def build_metrics() -> DataFrame:
        return findings.population_metrics(
            job.tables["gold_spending_concentration"],
            job.tables["gold_patient_utilization"],
            job.tables["gold_member_months"],
            job.tables["gold_high_cost_claims"],
        )

    tasks = {
        "beneficiaries": lambda: write_beneficiary_manifest(job.publisher, resources),
        "dataset": lambda: write_dataset_manifest(job.publisher, job.bronze, resources),
        "metrics": lambda: write_population_metrics(job.publisher, build_metrics()),
        "reconciliation": job.write_reconciliation,
        "quality": lambda: job.export(
            "silver_quality_checks", job.tables["silver_quality_checks"]
        ),
    }
    with job.timed("documents"):
        job.tables["beneficiary_manifest"] = run_concurrently(job.spark, tasks)[
            "beneficiaries"
        ]


def _write_run_metrics(job: FhirRun) -> DataFrame:
    layer = named_columns(
        layer="if(table_name = 'beneficiary_manifest', 'manifest', substring_index(table_name, '_', 1))"
    )
    totals = compute_control_totals(
        job.tables, ["submitted_amount", "total_submitted_amount"]
    ).select(*layer, "*")
    written = job.publisher.table("metrics/control_totals", totals)
    durations = named_struct(
        **{stage: double_literal(elapsed) for stage, elapsed in job.seconds.items()}
    )
    job.publisher.json(
        "metrics/run",
        nest_records(written, "tables").select("*", *named_columns(seconds=durations)),
    )
    return written


def run(
    spark: SparkSession,
    files: str,
    dictionary: str,
    output: str,
    table_format: str = "parquet",
    high_cost_threshold: float = HIGH_COST_THRESHOLD,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Build deduplicated Bronze, Silver and Gold layers, with manifests and population metrics.

    Returns the row count and total submitted amount read back from each table.
    """
    job = FhirRun(spark, TableWriter(output, table_format), deduplicate=True)
    with job.through_silver(
        read_fhir_files(spark, files, source_system), dictionary
    ) as resources:
        job.write_gold(resources, high_cost_threshold)
        _write_documents(job, resources)
    return _write_run_metrics(job)
