"""FHIR reimbursement job: build the same layers as the ingestion job, retaining duplicates, plus Gold."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns
from tallyward.operators.fhir.population import HIGH_COST_THRESHOLD
from tallyward.operators.fhir.silver import UNSUPPORTED
from tallyward.operators.metrics import (
    nest_records,
    nest_sections,
    compute_control_totals,
    unpivot_metrics,
    aggregate_section,
)
from tallyward.operators.relational import combine_single_rows, union_all
from tallyward.plans.fhir_run import FhirRun
from tallyward.session import run_concurrently
from tallyward.sources.fhir_files import DEFAULT_SOURCE_SYSTEM, read_fhir_files
from tallyward.sources.sinks import TableWriter

_SECTIONS = (
    "gold_table_counts",
    "claim_types",
    "service_code_systems",
    "quality",
    "summary",
)


def _build_metrics(job: FhirRun) -> DataFrame:
    gold = {name: df for name, df in job.tables.items() if name.startswith("gold_")}
    lines = job.tables["silver_claim_line"]
    financials = job.tables["silver_claim_line_financial"]
    summary_metrics = [
        job.bronze.agg(*named_columns(resource_count="count(*)")),
        lines.agg(*named_columns(unique_service_codes="count(DISTINCT service_code)")),
        gold["gold_high_cost_claims"].agg(
            *named_columns(high_cost_claim_count="count_if(high_cost_flag)")
        ),
        financials.agg(
            *named_columns(
                unsupported_financial_code_count=f"count_if(mapping_status = '{UNSUPPORTED}')"
            )
        ),
    ]
    pooled_rate = "coalesce(try_divide(sum(numerator), sum(denominator)), 0D)"
    return union_all(
        [
            aggregate_section(
                compute_control_totals(gold),
                "gold_table_counts",
                "table_name",
                "sum(row_count)",
            ),
            aggregate_section(
                gold["gold_claim_type_summary"],
                "claim_types",
                "claim_type_code",
                "sum(claim_count)",
            ),
            aggregate_section(lines, "service_code_systems", "service_code_system"),
            aggregate_section(
                gold["gold_quality_summary"], "quality", "metric_name", pooled_rate
            ),
            *(unpivot_metrics(metric, "summary") for metric in summary_metrics),
        ]
    )


def _write_metrics(job: FhirRun) -> DataFrame:
    metrics = job.publisher.table("metrics/reimbursement_figures", _build_metrics(job))
    type_summary = job.tables["gold_claim_type_summary"]
    totals_by_type = type_summary.select(
        "claim_type_code", type_summary.colRegex("`total_.*|service_date_.*`")
    )
    summary = combine_single_rows(
        [
            nest_sections(metrics, _SECTIONS),
            nest_records(totals_by_type, "money_by_claim_type"),
        ]
    )
    job.publisher.json("metrics/reimbursement_summary", summary)
    return metrics


def run(
    spark: SparkSession,
    files: str,
    dictionary: str,
    output: str,
    table_format: str = "parquet",
    high_cost_threshold: float = HIGH_COST_THRESHOLD,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Process FHIR files through Bronze and Silver into twelve reconciled Gold tables.

    Returns the job metrics, keyed by ``section`` and ``name``.
    """
    job = FhirRun(spark, TableWriter(output, table_format), deduplicate=False)
    with job.through_silver(
        read_fhir_files(spark, files, source_system), dictionary
    ) as resources:
        job.write_gold(resources, high_cost_threshold)
    tasks = {
        "metrics": lambda: _write_metrics(job),
        "reconciliation": job.write_reconciliation,
    }
    return run_concurrently(spark, tasks)["metrics"]
