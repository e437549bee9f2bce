"""Read raw FHIR JSON into a DataFrame with one row per file."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns, quoted
from tallyward.operators.relational import union_all
from tallyward.sources.filesystem import is_file, listed_files
from tallyward.sources.tables import is_parquet, ensure_parallelism, with_row_numbers

FHIR_FILES_SCHEMA = (
    "source_file STRING, source_system STRING, ingested_at TIMESTAMP, file_text STRING"
)
DEFAULT_SOURCE_SYSTEM = "fhir_files"
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSIONS = ("", ".gz", ".bz2", ".zst", ".deflate", ".lz4", ".snappy")


def read_fhir_files(
    spark: SparkSession, location: str, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Read a file with any name, a directory of JSON and NDJSON files, or a Parquet table in ``FHIR_FILES_SCHEMA``.

    Directory scans include ``.json`` and ``.ndjson`` files (case-insensitive, optionally compressed).
    Rows are tagged with ``source_system`` and use the file modification time as ``ingested_at``. A JSON file is
    read whole by one task; NDJSON is split, with each line treated as a file named ``<path>#<line>``.
    Zero-byte files get an empty ``file_text`` and the current timestamp.
    """
    if is_parquet(spark, location):
        return ensure_parallelism(spark.read.parquet(location))
    if not is_file(spark, location):
        dfs = [
            read(spark, location, _suffix_glob(suffix))
            for suffix, read in (
                (".json", _read_whole_files),
                (".ndjson", _read_file_lines),
            )
        ]
    elif location.lower().endswith(
        tuple(f".ndjson{compression}" for compression in _COMPRESSIONS)
    ):
        dfs = [_read_file_lines(spark, location, "*")]
    else:
        dfs = [_read_whole_files(spark, location, "*")]
    text_columns = named_columns(
        file_text=f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM value)"
    )
    return union_all(dfs).select(
        "source_file",
        *named_columns(source_system=quoted(source_system)),
        "ingested_at",
        *text_columns,
    )


def _suffix_glob(suffix: str) -> str:
    """Build a case-insensitive glob for the suffix, with an optional compression extension."""
    pattern = f"*{suffix}{{{','.join(_COMPRESSIONS)}}}"
    return "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in pattern
    )


def _read_whole_files(spark: SparkSession, location: str, names: str) -> DataFrame:
    files_df = spark.read.text(
        location, wholetext=True, recursiveFileLookup=True, pathGlobFilter=names
    )
    metadata_columns = named_columns(
        source_file="_metadata.file_path",
        ingested_at="_metadata.file_modification_time",
    )
    return files_df.select(*metadata_columns, "value").unionByName(
        _list_empty_files(spark, location, names)
    )


def _read_file_lines(spark: SparkSession, location: str, names: str) -> DataFrame:
    lines_df = spark.read.text(location, recursiveFileLookup=True, pathGlobFilter=names)
    if lines_df.isEmpty():
        return _list_empty_files(spark, location, names)
    numbered_df = with_row_numbers(
        lines_df.select(
            *named_columns(ingested_at="_metadata.file_modification_time"), "value"
        )
    )
    source_columns = named_columns(
        source_file="format_string('%s#%012d', _file, _row_in_file)"
    )
    non_blank_df = numbered_df.filter("trim(value) != ''").select(
        *source_columns, "ingested_at", "value"
    )
    return non_blank_df.unionByName(_list_empty_files(spark, location, names))


def _list_empty_files(spark: SparkSession, location: str, names: str) -> DataFrame:
    """Find zero-byte files, which Spark lists but omits from scans. No file content is read."""
    scan = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True, pathGlobFilter=names
    )
    empty_files_df = listed_files(scan).join(
        scan.selectExpr("_metadata.file_path"), "file_path", "left_anti"
    )
    return empty_files_df.select(
        *named_columns(
            source_file="file_path", ingested_at="current_timestamp()", value="''"
        )
    )
