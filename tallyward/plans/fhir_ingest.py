"""FHIR ingestion job. Duplicate resources are retained so that the data quality checks can report them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns
from tallyward.operators.fhir.reconciliation import reconcile_line_counts
from tallyward.operators.fhir.silver import UNSUPPORTED
from tallyward.operators.metrics import (
    nest_sections,
    compute_control_totals,
    unpivot_metrics,
)
from tallyward.operators.relational import combine_single_rows, union_all
from tallyward.plans.fhir_run import FhirRun, get_table_path
from tallyward.session import run_concurrently
from tallyward.sources.fhir_files import DEFAULT_SOURCE_SYSTEM, read_fhir_files
from tallyward.sources.sinks import TableWriter

_CLAIM_TYPE_COUNTS = {
    "claim_count": "count(*)",
    "line_item_count": "sum(line_item_count)",
    "diagnosis_count": "sum(diagnosis_count)",
}


def _build_count_metrics(
    tables: Mapping[str, DataFrame], claim_types: DataFrame
) -> DataFrame:
    row_counts = compute_control_totals(
        {get_table_path(name): df for name, df in tables.items()}
    ).select(
        *named_columns(
            section="split_part(table_name, '/', 1)",
            name="split_part(table_name, '/', 2)",
            value="row_count",
        )
    )
    counts_by_type = claim_types.withColumnRenamed("claim_type_code", "name").unpivot(
        "name", None, "section", "value"
    )
    unsupported = tables["silver_claim_line_financial"].filter(
        f"mapping_status = '{UNSUPPORTED}'"
    )
    unknown_code_count = unsupported.agg(
        *named_columns(
            unknown_adjudication_code_count="count(DISTINCT struct(adjudication_code))"
        )
    )
    return union_all(
        [row_counts, counts_by_type, unpivot_metrics(unknown_code_count, "summary")]
    )


def run(
    spark: SparkSession,
    files: str,
    dictionary: str,
    output: str,
    table_format: str = "parquet",
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Ingest FHIR files into Bronze and seven Silver tables, with an audit and data quality results.

    Returns count metrics for the written data, keyed by ``section`` and ``name``.
    """
    job = FhirRun(spark, TableWriter(output, table_format), deduplicate=False)
    with job.through_silver(read_fhir_files(spark, files, source_system), dictionary):
        headers = job.tables["silver_claim_header"]
        lines = job.tables["silver_claim_line"]
    claim_types = headers.groupBy("claim_type_code").agg(
        *named_columns(**_CLAIM_TYPE_COUNTS)
    )

    def write_summary() -> DataFrame:
        counts = job.publisher.table(
            "metrics/ingest_counts", _build_count_metrics(job.tables, claim_types)
        )
        sections = nest_sections(
            counts, ["bronze", "silver", *_CLAIM_TYPE_COUNTS, "summary"]
        )
        job.publisher.json(
            "metrics/ingest_summary",
            combine_single_rows([sections, reconcile_line_counts(headers, lines)]),
        )
        return counts

    tasks = {
        "counts": write_summary,
        "quality": lambda: job.export(
            "silver_quality_checks", job.tables["silver_quality_checks"]
        ),
        "types": lambda: job.export("silver_claim_type_summary", claim_types),
    }
    return run_concurrently(spark, tasks)["counts"]
