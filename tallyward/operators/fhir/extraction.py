"""Derive extraction progress from worker status reports."""

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, quoted
from tallyward.operators.relational import first_per_key

ALIAS_PREFIX = "cms-sandbox-"
MANIFEST_SCHEMA = (
    "beneficiary_alias STRING, entry_id BIGINT, source_dataset STRING, source_type STRING, extraction_status STRING,"
    " patient_resource_count INT, coverage_count INT, eob_count INT, error_text STRING, updated_at TIMESTAMP"
)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report row for each beneficiary alias, regardless of input order or duplicates."""
    return first_per_key(
        reports, ["beneficiary_alias"], ["updated_at DESC", "entry_id DESC"]
    )


def get_pending_targets(
    targets: DataFrame, reports: DataFrame, alias_prefix: str = ALIAS_PREFIX
) -> DataFrame:
    """Return target beneficiaries whose latest report is missing or not ``completed``, with the last status and error."""
    target_ids = targets.select("beneficiary_id").dropna().distinct()
    aliased_targets = target_ids.select(
        "*",
        *named_columns(
            beneficiary_alias=f"concat({quoted(alias_prefix)}, beneficiary_id)"
        ),
    )
    latest_report = (
        "max_by(struct(extraction_status, error_text), struct(updated_at, entry_id))"
    )
    status_by_alias = reports.groupBy("beneficiary_alias").agg(
        *named_columns(newest=latest_report, reports="count(*)")
    )
    status_columns = named_columns(
        last_status="newest.extraction_status",
        last_error="newest.error_text",
        report_count="coalesce(reports, 0)",
    )
    targets_with_status = aliased_targets.join(
        status_by_alias, "beneficiary_alias", "left"
    ).select(*aliased_targets.columns, *status_columns)
    return targets_with_status.filter("last_status IS DISTINCT FROM 'completed'")
