"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyward.functions.expressions import named_columns, named_struct, rows

# Identifies rows even when ids are duplicated or null. Rows with the same id and text count as one document.
ROW_KEY = "concat_ws(':', bigint(doc_id), xxhash64(string(text)))"

# Word delimiters: the space and the ASCII control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_TASKS = 100_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 2 MB for the rest of the session, unless a limit is already configured.

    Spark defaults to 64 MB, and the JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "2m")


def task_count(total_bytes: int, task_bytes: int) -> int:
    """Return the number of tasks needed for about ``task_bytes`` each, for work that streams in bounded memory.

    The count is capped at 100,000 because Spark tracks a shuffle block per pair of tasks. Past the cap, tasks grow.
    """
    return min(max(math.ceil(total_bytes / task_bytes), 1), _MAX_TASKS)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with intermediate columns. Null text becomes empty."""
    return documents.select(
        *named_columns(doc_id="bigint(doc_id)", text="coalesce(string(text), '')")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, plus the ``row_key`` used to join results back to the input rows."""
    return documents.select(
        *named_columns(
            row_key=ROW_KEY, doc_id="bigint(doc_id)", text="coalesce(string(text), '')"
        )
    )


def wrap_rows_with_key(documents: DataFrame, key_expr: str = ROW_KEY) -> DataFrame:
    """Wrap each row in a ``document`` struct and add its ``row_key``."""
    return documents.select(*named_columns(row_key=key_expr, document="struct(*)"))


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimizer may inline a plain projection into a later lambda function or filter, where it would run
    once per array element. Generator output is never inlined.
    """
    return df.selectExpr("*", rows([named_struct(**expressions)]))


def with_ordered_id(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a long id that increases in the given order, with gaps. Materialize the result before reusing it."""
    return df.orderBy(*order_by).select(
        "*", *named_columns(**{id_column: "monotonically_increasing_id()"})
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values that appear more than once in a column, with their counts as ``occurrences``."""
    return (
        df.groupBy(column)
        .agg(*named_columns(occurrences="count(*)"))
        .filter("occurrences > 1")
    )
