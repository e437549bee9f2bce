"""Skew-tolerant deduplication, top-N selection, lookup joins and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyward.functions.expressions import named_columns, quoted, named_struct
from tallyward.sources.scratch import materialize, materialize_with_size

BROADCAST_BYTES_SETTING = "spark.tallyward.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16
# Per-row overhead in a broadcast hash table, excluding field data.
_BYTES_PER_ROW = 48
# Number of 64-bit words in the duplicate-key bitmap. Caps the broadcast size regardless of table size.
_BITMAP_WORDS = 2**19


def window(
    partition_by: Sequence[str], order: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def get_top_rows(frame: DataFrame, limit: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows by ``order`` (ascending, nulls first), with a one-based ``position``."""
    keyed = frame.select(
        *named_columns(place=f"struct({', '.join(order)})", entry="struct(*)")
    )
    top_rows = (
        keyed.orderBy("place")
        .limit(limit)
        .agg(*named_columns(leaders="array_sort(collect_list(struct(*))).entry"))
    )
    return top_rows.selectExpr("posexplode(leaders)").selectExpr(
        "pos + 1 AS position", "col.*"
    )


def _get_top_n_per_group(
    frame: DataFrame, group_keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``_position``.

    Spark applies a limit on ``row_number`` in every map task before the shuffle, so even a heavily skewed
    group shuffles only ``limit`` rows per task.
    """
    return frame.select(
        "*", *named_columns(_position=f"row_number() {window(group_keys, order)}")
    ).filter(f"_position <= {limit:d}")


def first_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order``. Null keys compare equal, and key skew is tolerated.

    Spark sorts fastest on an eight-byte key prefix, which ids often share, so a hash is prepended to the key.
    """
    return _get_top_n_per_group(
        frame, [f"xxhash64({', '.join(key)})", *key], order, 1
    ).drop("_position")


def first_per_key_in_place(
    frame: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, optimized for a wide materialized table with few duplicate keys.

    The input is scanned three times. Duplicate key hashes are recorded in a bitmap, and only rows that match it
    are shuffled. False positives are shuffled unnecessarily, but are still compared on the full key.
    """
    word_index = f"pmod(shiftright(_hash, 6), {_BITMAP_WORDS})"
    bit_index = "int(pmod(_hash, 64))"
    hashed = frame.select("*", *named_columns(_hash=f"xxhash64({', '.join(key)})"))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(*named_columns(_word=word_index)).agg(
            *named_columns(_marks=f"bit_or(shiftleft(1L, {bit_index}))")
        )
    )
    probed = hashed.select("*", *named_columns(_word=word_index)).join(
        broadcast(bitmap), "_word", "left"
    )
    bit_value = f"bit_get(coalesce(_marks, 0L), {bit_index})"
    unique_rows, possible_duplicates = (
        probed.filter(f"{bit_value} = {value}").select(*frame.columns)
        for value in (0, 1)
    )
    return unique_rows.unionByName(first_per_key(possible_duplicates, key, order))


def fill_boards(
    candidates: DataFrame, limits: Mapping[str, int], order: Sequence[str]
) -> DataFrame:
    """Return the top candidates per leaderboard (``board``), up to its limit, with a one-based ``position``."""
    limit_expr = "map({})[board]".format(
        ", ".join(f"{quoted(board)}, {limit:d}" for board, limit in limits.items())
    )
    top_rows = _get_top_n_per_group(
        candidates, ["board"], order, max(limits.values())
    ).filter(f"_position <= {limit_expr}")
    return top_rows.selectExpr(
        "board", "_position AS position", "* EXCEPT (board, _position)"
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and pick the join strategy from its measured size.

    A small table is broadcast, so the other side is never shuffled. A larger one uses a sort-merge join with
    plain shuffles on both sides, which lets adaptive query execution (AQE) split skewed partitions.
    """
    threshold_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    materialized = materialize_with_size(
        lookup, " + ".join([str(_BYTES_PER_ROW), *map(_field_size_expr, lookup.schema)])
    )
    return materialized.frame.hint(
        "broadcast" if materialized.size <= threshold_bytes else "merge"
    )


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        content = f"`{field.name}`"
    elif isinstance(field.dataType, AtomicType):
        return str(_BYTES_PER_FIELD)
    else:
        content = f"to_json(`{field.name}`)"
    return f"{_BYTES_PER_FIELD} + coalesce(octet_length({content}), 0)"


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared column names using null-safe equality."""
    right_aliases = {column: f"_right_{column}" for column in on}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def combine_single_rows(frames: Iterable[DataFrame]) -> DataFrame:
    """Combine DataFrames with disjoint columns and at most one row each into exactly one row."""
    unioned = union_all(frames)
    return unioned.agg(
        *named_columns(**{column: f"max({column})" for column in unioned.columns})
    )


def aggregate_as_scalar(frame: DataFrame, **aggregates: str) -> Column:
    """Return global aggregates as a struct-valued scalar subquery that any row can reference without a join."""
    return frame.agg(expr(named_struct(**aggregates))).scalar()
