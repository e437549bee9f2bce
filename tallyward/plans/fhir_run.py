"""Pipeline stages shared by the FHIR jobs: write and reconcile the Bronze, Silver and Gold layers."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns
from tallyward.functions.parsing import truncate_to_month
from tallyward.operators.fhir import bronze, quality, silver
from tallyward.operators.fhir.gold import GoldTableBuilder
from tallyward.operators.fhir.reconciliation import reconcile
from tallyward.operators.metrics import nest_records
from tallyward.operators.relational import combine_single_rows
from tallyward.session import run_concurrently
from tallyward.sources.scratch import materialize, staging
from tallyward.sources.sinks import TableWriter
from tallyward.sources.tables import read_csv_or_parquet

_LOG = logging.getLogger(__name__)
_STORED_NAMES = {
    "bronze_resources": "fhir_resources",
    "bronze_deduplicated": "fhir_resources",
    "silver_quality_checks": "data_quality_results",
    "gold_financial_components": "financial_component_summary",
    "gold_service_cost": "service_cost_summary",
    "gold_pmpm": "pmpm_summary",
    "gold_spending_concentration": "patient_spending_concentration",
    "gold_provider_population": "provider_population_summary",
    "gold_quality_summary": "fhir_data_quality_summary",
}
# Invalid rows can have arbitrary resource types, so they share a single partition.
_RESOURCE_KIND_PARTITIONING = {
    "resource_kind": "if(valid_resource, resource_type, 'invalid')"
}
# Derived partition columns for the largest tables.
PARTITIONING = {
    "bronze_resources": _RESOURCE_KIND_PARTITIONING,
    "bronze_deduplicated": _RESOURCE_KIND_PARTITIONING,
    "silver_claim_line": {"service_month": truncate_to_month("service_date")},
}


def get_table_path(name: str) -> str:
    """Return a table's path relative to the output root, e.g. ``silver/claim_line`` for ``silver_claim_line``."""
    layer, _, table = name.partition("_")
    return f"{layer}/{_STORED_NAMES.get(name, table)}"


def write_tables(
    spark: SparkSession, publisher: TableWriter, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write tables concurrently with their configured paths and partitioning, and return the written tables."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return publisher.table(get_table_path(name), df, PARTITIONING.get(name))

    return run_concurrently(
        spark, {name: partial(write_table, name, df) for name, df in tables.items()}
    )


class FhirRun:
    """A FHIR job run. ``tables`` holds the outputs read back from storage; ``seconds`` holds stage durations."""

    def __init__(
        self, spark: SparkSession, publisher: TableWriter, *, deduplicate: bool
    ) -> None:
        self.spark = spark
        self.publisher = publisher
        self.tables: dict[str, DataFrame] = {}
        self.seconds: dict[str, float] = {}
        self._deduplicate = deduplicate
        self._bronze_name = "bronze_deduplicated" if deduplicate else "bronze_resources"

    @property
    def bronze(self) -> DataFrame:
        """The Bronze table written by this run."""
        return self.tables[self._bronze_name]

    @contextmanager
    def timed(self, stage: str) -> Iterator[None]:
        """Record and log the duration of the enclosed block."""
        start_time = time.monotonic()
        yield
        self.seconds[stage] = round(time.monotonic() - start_time, 3)
        _LOG.info("Stage %s took %.1f s", stage, self.seconds[stage])

    @contextmanager
    def through_silver(
        self, files: DataFrame, dictionary_path: str
    ) -> Iterator[DataFrame]:
        """Write Bronze, the ingestion audit, Silver and the data quality results.

        Yields the staged, normalized resources, which are only valid inside the ``with`` block.
        """
        code_dictionary = read_csv_or_parquet(self.spark, dictionary_path)
        run_id = bronze.new_run_id()
        with self.timed("bronze"):
            self._write_bronze(bronze.explode_bundles(files, run_id), run_id)
        with staging(self.spark) as stage:
            with self.timed("silver"):
                resources = stage(
                    silver.normalise(self.bronze, code_dictionary), "resource_type"
                )
                self._write(
                    {
                        "silver_quality_checks": quality.run_silver_checks(resources),
                        **silver.tables(resources),
                    }
                )
            yield resources

    def write_gold(
        self, resources: DataFrame, high_cost_threshold: float, *, export: bool = True
    ) -> None:
        """Write the twelve Gold tables, also exporting each as CSV if ``export`` is true."""

        def write_table(name: str, df: DataFrame) -> DataFrame:
            written = self.publisher.table(get_table_path(name), df)
            if export:
                self.export(name, written)
            return written

        with self.timed("gold"):
            self.tables |= GoldTableBuilder(
                resources, high_cost_threshold, write_table
            ).tables()

    def export(self, name: str, df: DataFrame) -> None:
        """Write a table as CSV under ``exports``."""
        self.publisher.csv(f"exports/{name}", df)

    def write_reconciliation(self) -> None:
        """Write the reconciliation checks and overall status. Mismatches are logged but do not fail the job."""
        checks = materialize(reconcile(self.bronze, self.tables).drop("all_reconcile"))
        status = checks.agg(
            *named_columns(status="if(every(reconciles), 'passed', 'failed')")
        )
        self.publisher.json(
            "metrics/reconciliation",
            combine_single_rows([status, nest_records(checks, "checks")]),
        )
        if failed_checks := [
            check.check_name for check in checks.filter("NOT reconciles").collect()
        ]:
            _LOG.warning("The layers do not reconcile in: %s", ", ".join(failed_checks))

    def _write_bronze(self, incoming_rows: DataFrame, run_id: str) -> None:
        """Write Bronze and the ingestion audit, parsing the files only once.

        The audit counts duplicates, so it reads the rows materialized before deduplication.
        """
        with staging(self.spark) as stage:
            if self._deduplicate:
                raw_rows = stage(incoming_rows)
                pending_tables = {self._bronze_name: bronze.deduplicate(raw_rows)}
            else:
                self._write({self._bronze_name: incoming_rows})
                raw_rows, pending_tables = self.bronze, {}
            self._write(
                pending_tables
                | {
                    "bronze_ingestion_audit": bronze.build_ingestion_audit(
                        raw_rows, run_id
                    )
                }
            )

    def _write(self, tables: Mapping[str, DataFrame]) -> None:
        self.tables |= write_tables(self.spark, self.publisher, tables)
