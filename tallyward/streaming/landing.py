"""Helpers for streaming Parquet files from a landing directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_landing(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered every ``interval`` (e.g. ``"5 minutes"``) or by ``availableNow`` if unset.

    Checkpoints are stored under ``root``. A restart may replay the last batch, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{root}/progress")
    )
