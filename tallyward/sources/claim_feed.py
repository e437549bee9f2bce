"""Schema and reader for the flat claim feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyward.functions.parsing import number
from tallyward.operators.claims.cleaning import CLAIM_COLUMNS
from tallyward.operators.validation import require_columns
from tallyward.sources.tables import read_csv_or_parquet, with_row_numbers

# Dates and amounts remain strings until cleaning so that rejected rows can be reported with their raw values.
_TYPES = {
    "row_id": "BIGINT",
    "received_at": "TIMESTAMP",
    **dict.fromkeys(CLAIM_COLUMNS, "STRING"),
    "denial_flag": "INT",
}
CLAIM_FEED_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in _TYPES.items()
)


def read_claim_feed(
    spark: SparkSession, location: str, *, multiline: bool = True
) -> DataFrame:
    """Read the feed from Parquet or CSV with headers and cast it to ``CLAIM_FEED_SCHEMA``, without type inference.

    Columns may appear in any order. If ``row_id`` is missing, rows are numbered in file order. If
    ``received_at`` is missing, it defaults to each file's modification time.
    """
    feed_df = read_csv_or_parquet(spark, location, multiline=multiline)
    require_columns(feed_df.columns, CLAIM_COLUMNS, "claim feed")
    if "received_at" not in feed_df.columns:
        feed_df = feed_df.selectExpr(
            "*", "_metadata.file_modification_time AS received_at"
        )
    if "row_id" not in feed_df.columns:
        feed_df = with_row_numbers(feed_df).withColumnRenamed("_row", "row_id")
    feed_df = feed_df.withColumn("denial_flag", expr(number("denial_flag")))
    return feed_df.selectExpr(
        *(
            f"try_cast({name} AS {data_type}) AS {name}"
            for name, data_type in _TYPES.items()
        )
    )
