"""Publish the claims, Bronze, Silver and Gold tables to the session catalog.

Table registrations outlive the application only if the catalog is backed by a metastore.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns, quoted
from tallyward.operators.fhir.bronze import PROVENANCE_ALIASES
from tallyward.operators.fhir.population import HIGH_COST_THRESHOLD
from tallyward.operators.relational import union_all
from tallyward.plans import sql_reports
from tallyward.plans.fhir_run import PARTITIONING, FhirRun, get_table_path
from tallyward.plans.inputs import load_benchmarked_claims
from tallyward.session import run_concurrently
from tallyward.sources.fhir_files import DEFAULT_SOURCE_SYSTEM, read_fhir_files
from tallyward.sources.sinks import TableWriter

DEFAULT_SCHEMA_PREFIX = "tallyward_"

_CLAIMS_TABLE = "claims_clean"
_VIEW_REFERENCE_PATTERN = re.compile(
    rf"\b(FROM|JOIN) ({_CLAIMS_TABLE}|(?:silver|gold)_\w+)\b"
)


def _location(name: str) -> str:
    return f"claims/{name}" if name == _CLAIMS_TABLE else get_table_path(name)


def qualify_table_name(name: str, schema_prefix: str = DEFAULT_SCHEMA_PREFIX) -> str:
    """Return the qualified table name, using one schema per layer, e.g. ``tallyward_silver.claim_line``."""
    return schema_prefix + _location(name).replace("/", ".")


def get_report_queries(schema_prefix: str = DEFAULT_SCHEMA_PREFIX) -> dict[str, str]:
    """Return the Spark SQL for the 22 standard reports, rewritten to query the published tables."""
    return {
        report: _VIEW_REFERENCE_PATTERN.sub(
            lambda match: f"{match[1]} {qualify_table_name(match[2], schema_prefix)}",
            query,
        )
        for report, query in sql_reports.report_texts().items()
    }


def _count_table_rows(spark: SparkSession, name: str, schema_prefix: str) -> DataFrame:
    df, (layer, table_name) = spark.table(
        qualify_table_name(name, schema_prefix)
    ), _location(name).split("/")
    provenance_aggs = {
        f"{c}_count": f"count({c})" if c in df.columns else "bigint(NULL)"
        for c in PROVENANCE_ALIASES
    }
    return df.agg(
        *named_columns(
            layer=quoted(layer),
            table_name=quoted(table_name),
            row_count="count(*)",
            **provenance_aggs,
        )
    )


def run(
    spark: SparkSession,
    claims: str,
    files: str,
    dictionary: str,
    output: str,
    fee_schedule: str | None = None,
    provider_services: str | None = None,
    table_format: str = "parquet",
    schema_prefix: str = DEFAULT_SCHEMA_PREFIX,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Write benchmarked claims and the deduplicated FHIR layers, and register all 23 tables in the catalog.

    Existing registrations are replaced only after every table is written; unrelated tables are unaffected.
    Returns row counts per table and non-null counts for Bronze's provenance columns, read from the catalog.
    """
    if not re.fullmatch(r"\w*", schema_prefix, re.ASCII):
        raise ValueError(
            "A schema prefix may hold only letters, digits and underscores."
        )
    job = FhirRun(spark, TableWriter(output, table_format), deduplicate=True)

    def write_claims() -> DataFrame:
        benchmarked = load_benchmarked_claims(
            spark, claims, fee_schedule, provider_services, multiline=multiline
        )
        return job.publisher.table(_location(_CLAIMS_TABLE), benchmarked)

    def write_layers() -> None:
        with job.through_silver(
            read_fhir_files(spark, files, source_system), dictionary
        ) as resources:
            job.write_gold(resources, HIGH_COST_THRESHOLD, export=False)

    written = run_concurrently(
        spark, {_CLAIMS_TABLE: write_claims, "layers": write_layers}
    )
    tables = {_CLAIMS_TABLE: written[_CLAIMS_TABLE], **job.tables}
    for name, df in tables.items():
        job.publisher.register(
            _location(name),
            df,
            qualify_table_name(name, schema_prefix),
            PARTITIONING.get(name, ()),
        )
    counts = union_all(_count_table_rows(spark, name, schema_prefix) for name in tables)
    return job.publisher.table("metrics/publication", counts)
