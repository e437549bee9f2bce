"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is stored there survives the loss of an executor, and reading it again gives the same rows.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns
from tallyward.sources.filesystem import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CHECKPOINT_DIR_LOCK = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and urlsplit(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(sc.master)
            )
        return sc.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyward-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in a plan that reads it several times."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and its size."""

    frame: DataFrame
    size: int


def materialize_with_size(df: DataFrame, row_size: str = "1") -> MaterializedFrame:
    """Materialize a DataFrame and sum ``row_size`` in the same pass. The default gives the row count."""
    observed_df = df.observe(
        "size", *named_columns(size=f"coalesce(sum({row_size}), 0)")
    )
    materialized_df = materialize(observed_df)
    # Read the metric directly: an Observation would block on a listener event, which a busy cluster may drop.
    return MaterializedFrame(
        materialized_df,
        observed_df._jdf.queryExecution().observedMetrics().apply("size").getLong(0),
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        filesystem, path = resolve_path(spark, scratch_dir)
        filesystem.delete(path, True)


def write_and_reload(df: DataFrame, location: str, *partitions: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new location and read it back."""
    df.write.parquet(location, partitionBy=partitions)
    return df.sparkSession.read.schema(df.schema).parquet(location)


class Stage(Protocol):
    """A callable that writes a DataFrame, partitioned by the given columns, and reads it back."""

    def __call__(self, df: DataFrame, *partitions: str) -> DataFrame: ...


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages DataFrames as Parquet. The staged files are deleted on exit.

    Unlike a checkpoint, Parquet supports column pruning in downstream steps, which benefits wide
    tables that are reused throughout a job.
    """
    with scratch_folder(spark, "staging") as staging_dir:
        yield lambda df, *partitions: write_and_reload(
            df, f"{staging_dir}/{uuid.uuid4().hex}", *partitions
        )
