"""Ingest FHIR files continuously into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyward.plans.bronze_store import BronzeStore
from tallyward.sources.fhir_files import FHIR_FILES_SCHEMA
from tallyward.sources.tables import ensure_parallelism
from tallyward.streaming.landing import for_each_batch, read_landing


def start(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that merges FHIR files from the landing directory into the Bronze table.

    Duplicates must be dropped however late they arrive, which rules out a watermark. The :class:`BronzeStore` at
    ``output`` holds the deduplication state instead, avoiding unbounded state store growth.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        BronzeStore(batch_df.sparkSession, output).merge(
            ensure_parallelism(batch_df), run_id=f"stream-{batch_id}"
        )

    return for_each_batch(
        read_landing(spark, landing, FHIR_FILES_SCHEMA, files_per_batch),
        merge_batch,
        output,
        interval,
    )
