"""Parquet and CSV readers and file scan helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyward.functions.expressions import named_columns
from tallyward.operators.ranking import with_running_totals
from tallyward.operators.relational import broadcast_if_small
from tallyward.sources.filesystem import first_data_file
from tallyward.sources.scratch import materialize

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    schema = StructType()
    for column in columns:
        schema.add(column, "string")
    return schema


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether a location or its first data file has a ``.parquet`` extension."""
    return location.endswith(".parquet") or (
        first_data_file(spark, location) or ""
    ).endswith(".parquet")


def read_csv(
    spark: SparkSession, location: str, *, multiline: bool = True
) -> DataFrame:
    """Read CSV files that share a header, with every column typed as a string.

    Columns with an empty or duplicate header get an ``_ignored_`` placeholder name. If there are none, Spark
    also rejects files with a mismatched header. Disable ``multiline`` if no cell contains a line break,
    since Spark cannot split a large file in multiline mode.
    """
    options = {**CSV_DIALECT, "multiLine": multiline}
    header = list(
        spark.read.options(**options).csv(location, header=False).first() or ()
    )
    columns: dict[str, str] = {}
    for index, name in enumerate(header):
        unique_name = (
            name if name and name.lower() not in columns else f"_ignored_{index}"
        )
        columns[unique_name.lower()] = unique_name
    reader = spark.read.options(
        **options, enforceSchema=list(columns.values()) != header
    )
    return reader.schema(text_schema(columns.values())).csv(location)


def read_csv_or_parquet(
    spark: SparkSession, location: str, *, multiline: bool = True
) -> DataFrame:
    """Read a location as Parquet if detected, otherwise as CSV using :func:`read_csv`."""
    if is_parquet(spark, location):
        return spark.read.parquet(location)
    return read_csv(spark, location, multiline=multiline)


def read_optional(
    spark: SparkSession,
    location: str | None,
    columns: Iterable[str],
    *,
    multiline: bool = True,
) -> DataFrame:
    """Like :func:`read_csv_or_parquet`, but return an empty DataFrame with the given columns if the input is missing."""
    if first_data_file(spark, location) is None:
        return empty_table(spark, text_schema(columns))
    return read_csv_or_parquet(spark, location, multiline=multiline)


def has_enough_partitions(scan: DataFrame) -> bool:
    """Return whether a scan has enough partitions to use at least half of the cores."""
    return (
        2 * scan.rdd.getNumPartitions()
        >= scan.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that would use fewer than half of the cores. Larger scans are not shuffled."""
    return (
        scan
        if has_enough_partitions(scan)
        else scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)
    )


def with_row_numbers(scan: DataFrame) -> DataFrame:
    """Add the file path (``_file``), per-file row number (``_row_in_file``) and global row number (``_row``) to a scan.

    Row numbers start at 1, with files ordered by path. Rows are numbered within each file split and then
    offset by the row count of the preceding splits, which avoids sorting the rows themselves.
    """
    position_columns = named_columns(
        _file="_metadata.file_path",
        _split="_metadata.file_block_start",
        _id="monotonically_increasing_id()",
    )
    indexed_df = materialize(scan.select("*", *position_columns))
    splits_df = indexed_df.groupBy("_file", "_split").agg(
        *named_columns(last_id="max(_id)", size="count(*)")
    )
    cumulative_df = with_running_totals(
        with_running_totals(splits_df, ["_file", "_split"], rows="size"),
        ["_split"],
        ["_file"],
        own="size",
    )
    offsets_df = cumulative_df.select(
        "_file",
        "_split",
        *named_columns(
            _shift="rows_so_far - last_id", _own_shift="own_so_far - last_id"
        ),
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets_df), ["_file", "_split"])
    row_number_columns = named_columns(
        _row_in_file="_id + _own_shift", _row="_id + _shift"
    )
    return joined_df.select("*", *row_number_columns).drop(
        "_split", "_id", "_shift", "_own_shift"
    )
