"""Persistent extraction state, used to resume an interrupted extraction."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.operators.fhir.extraction import (
    MANIFEST_SCHEMA,
    get_latest_reports,
    get_pending_targets,
)
from tallyward.operators.validation import require_columns
from tallyward.sources.sinks import TableWriter
from tallyward.sources.snapshots import SnapshotStore
from tallyward.sources.tables import empty_table, read_csv_or_parquet


@dataclass(frozen=True)
class ExtractionManifest:
    """Manifest stored under ``root``, with one entry per beneficiary alias. No state is cached between calls."""

    spark: SparkSession
    root: str

    def entries(self) -> DataFrame:
        """Return the latest manifest snapshot, or an empty DataFrame if none exists."""
        snapshots = SnapshotStore(self.spark, self.root)
        if versions := snapshots.versions():
            return snapshots.read(versions[-1])
        return empty_table(self.spark, StructType.fromDDL(MANIFEST_SCHEMA))

    def upsert(self, reports: DataFrame) -> DataFrame:
        """Upsert a batch of status reports, then write and return the updated manifest.

        The latest report for an alias replaces its entire entry, so late-arriving and replayed batches are safe.
        """
        snapshots = SnapshotStore(self.spark, self.root)
        existing_entries = self.entries()
        require_columns(
            reports.columns, existing_entries.columns, "batch of status reports"
        )
        merged = get_latest_reports(
            existing_entries.unionByName(reports.select(*existing_entries.columns))
        )
        return snapshots.write(max(snapshots.versions(), default=0) + 1, merged)


def run(spark: SparkSession, reports: str, targets: str, output: str) -> DataFrame:
    """Upsert new extraction status reports and list the beneficiaries still pending extraction.

    Updates the ``manifest``, then writes and returns the ``pending`` targets.
    """
    manifest = ExtractionManifest(spark, f"{output}/manifest").upsert(
        spark.read.parquet(reports)
    )
    pending = get_pending_targets(read_csv_or_parquet(spark, targets), manifest).drop(
        "report_count"
    )
    return TableWriter(output).csv("pending", pending)
