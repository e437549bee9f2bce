"""FHIR profiling job: inspect the contents of landed files before defining any mappings."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.fhir import bronze, profiling
from tallyward.operators.metrics import nest_records
from tallyward.operators.relational import combine_single_rows
from tallyward.session import run_concurrently
from tallyward.sources.fhir_files import read_fhir_files
from tallyward.sources.scratch import staging
from tallyward.sources.sinks import TableWriter
from tallyward.sources.tables import read_csv_or_parquet


def run(spark: SparkSession, files: str, dictionary: str, output: str) -> DataFrame:
    """Profile the contents of landed FHIR files.

    Writes ``invalid_entries``, ``field_availability``, a JSON ``summary`` and the ``figures`` metrics table.
    Returns the metrics table.
    """
    publisher = TableWriter(output)
    code_dictionary = read_csv_or_parquet(spark, dictionary)
    with staging(spark) as stage:
        bronze_rows = stage(bronze.explode_bundles(read_fhir_files(spark, files)))

        def write_summary() -> DataFrame:
            metrics = publisher.table(
                "figures", profiling.summary(bronze_rows, code_dictionary)
            )
            claim_types = nest_records(
                profiling.count_claims_by_type(bronze_rows), "eob_types"
            )
            publisher.json("summary", combine_single_rows([metrics, claim_types]))
            return metrics

        tasks = {
            "summary": write_summary,
            "invalid": lambda: publisher.csv(
                "invalid_entries", bronze.get_invalid_rows(bronze_rows)
            ),
            "fields": lambda: publisher.csv(
                "field_availability",
                profiling.compute_field_availability(bronze_rows, code_dictionary),
            ),
        }
        return run_concurrently(spark, tasks)["summary"]
