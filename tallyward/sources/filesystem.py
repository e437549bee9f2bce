"""File listing helpers built on the Hadoop FileSystem API, so they support any location Spark can read."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a single file rather than a directory or glob pattern."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.isFile(path)


def listed_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input files as ``file_path``, normalized to match the paths in its ``_metadata``."""
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).selectExpr(
        "replace(value, ':///', ':/') AS file_path"
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted file and directory paths that match a glob pattern."""
    filesystem, path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def first_data_file(spark: SparkSession, location: str | None) -> str | None:
    """Return the first data file name at or under a location, or ``None`` if the location is unset, missing or empty."""
    if not location:
        return None
    filesystem, path = resolve_path(spark, location)
    return next(
        (
            name
            for root in filesystem.globStatus(path) or ()
            for name in _iter_data_files(filesystem, root)
        ),
        None,
    )


def _iter_data_files(filesystem: JavaObject, status: JavaObject) -> Iterator[str]:
    """Lazily yield the names of non-empty files, skipping the hidden paths that Spark's readers ignore."""
    if status.isDirectory():
        children = filesystem.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(("_", ".")):
                yield from _iter_data_files(filesystem, child)
    elif status.getLen() > 0:
        yield status.getPath().getName()
