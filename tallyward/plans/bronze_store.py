"""Incremental, deduplicated ingestion of FHIR resources into a Bronze table."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns, quoted
from tallyward.functions.parsing import utc_date
from tallyward.operators.fhir import bronze
from tallyward.operators.relational import (
    broadcast_if_small,
    aggregate_as_scalar,
    union_all,
)
from tallyward.session import run_concurrently
from tallyward.sources.fhir_files import DEFAULT_SOURCE_SYSTEM, read_fhir_files
from tallyward.sources.key_index import KeyIndex
from tallyward.sources.scratch import staging
from tallyward.sources.snapshots import SnapshotStore

_MERGE_KEY = "to_json(array({}))".format(
    ", ".join(f"string({key_expr})" for key_expr in bronze.DEDUPLICATION_KEY)
)
_INDEX_COLUMNS = ("merge_key", "ingestion_run_id")


@dataclass(frozen=True)
class BronzeStore:
    """Parquet store under ``root``: ``resources``, a ``keys`` index, ingested ``files`` and an ``audit`` log.

    Each run attempt appends one version of resources. Rows to insert are determined from the keys of the
    existing versions, not from the run history. Runs are therefore idempotent: a retry after a failure at
    any point inserts only the missing rows. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def merge(self, files: DataFrame, run_id: str) -> None:
        """Insert invalid rows and the first occurrence of each resource, skipping rows that are already stored."""
        version = self._index_new_versions()
        with staging(self.spark) as stage:
            incoming_rows = stage(
                bronze.explode_bundles(files, run_id).select(
                    "*", *named_columns(merge_key=_MERGE_KEY)
                )
            )
            existing_keys = self._keys.lookup(incoming_rows, before=version)
            existing_keys = (
                incoming_rows.select(*_INDEX_COLUMNS).limit(0)
                if existing_keys is None
                else broadcast_if_small(existing_keys)
            )
            new_rows = bronze.deduplicate(
                incoming_rows.join(existing_keys, "merge_key", "left_anti")
            ).drop("merge_key")
            file_aggs = named_columns(
                discovered="count(*)", invalid="count_if(NOT valid_resource)"
            )
            tasks = {
                "resources": lambda: self._resources.write(version, new_rows),
                "files": lambda: self._record(
                    "files",
                    run_id,
                    incoming_rows.groupBy(*bronze.FILE_COLUMNS).agg(*file_aggs),
                ),
            }
            stored_rows = union_all(
                [run_concurrently(self.spark, tasks)["resources"], existing_keys]
            )
            tasks = {
                "keys": self._index_new_versions,
                "audit": lambda: self._record(
                    "audit",
                    run_id,
                    _build_audit_row(incoming_rows, stored_rows, run_id),
                ),
            }
            run_concurrently(self.spark, tasks)

    def resources(self) -> DataFrame:
        """Return all stored Bronze rows."""
        return self._resources.read(*self._resources.versions())

    def audit(self) -> DataFrame:
        """Return the audit log, with one row per run."""
        return self._records("audit")

    def daily_intake(self) -> DataFrame:
        """Return file and resource ingestion counts by UTC ingest date and source system."""
        files = self._records("files").dropDuplicates(["source_file"])
        inserted = self.resources().select(
            "source_system", "ingested_at", *named_columns(inserted="1")
        )
        count_aggs = named_columns(
            file_count="count(source_file)",
            resources_discovered="sum(discovered)",
            resources_inserted="count(inserted)",
            resources_skipped_as_duplicates="sum(discovered) - count(inserted)",
            invalid_resource_count="sum(invalid)",
        )
        ingest_date = named_columns(ingest_date=utc_date("ingested_at"))
        return (
            union_all([files, inserted])
            .groupBy(*ingest_date, "source_system")
            .agg(*count_aggs)
        )

    @property
    def _resources(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/resources")

    @property
    def _keys(self) -> KeyIndex:
        return KeyIndex(SnapshotStore(self.spark, f"{self.root}/keys"), "merge_key")

    def _index_new_versions(self) -> int:
        """Index any unindexed versions, including those from interrupted runs, and return the next version number."""
        versions = self._resources.versions()
        last_indexed = max(self._keys.snapshots.versions(), default=-1)
        for version in (version for version in versions if version > last_indexed):
            df = self._resources.read(version).select(
                "*", *named_columns(merge_key=_MERGE_KEY)
            )
            self._keys.add(version, df.select(*_INDEX_COLUMNS))
        return max(versions, default=-1) + 1

    def _record(self, dataset: str, run_id: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(
            f"{self.root}/{dataset}/run-{quote(run_id, safe='')}"
        )

    def _records(self, dataset: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.root}/{dataset}", recursiveFileLookup=True
        )


def _build_audit_row(
    incoming_rows: DataFrame, stored_rows: DataFrame, run_id: str
) -> DataFrame:
    """Build the run's audit row, counting rows written by any attempt of this run as inserted."""
    inserted_count = aggregate_as_scalar(
        stored_rows.filter(f"ingestion_run_id = {quoted(run_id)}"), rows="count(*)"
    )["rows"]
    audit = bronze.build_ingestion_audit(incoming_rows, run_id).withColumn(
        "resources_inserted", inserted_count
    )
    return audit.withColumn(
        "resources_skipped_as_duplicates",
        audit.resource_count - audit.resources_inserted,
    )


def run(
    spark: SparkSession,
    files: str,
    output: str,
    run_id: str | None = None,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Merge newly landed FHIR files into a stored Bronze table.

    ``output`` is the root path of a :class:`BronzeStore`. Returns the audit log of all its runs.
    """
    store = BronzeStore(spark, output)
    store.merge(
        read_fhir_files(spark, files, source_system), run_id or bronze.new_run_id()
    )
    return store.audit()
