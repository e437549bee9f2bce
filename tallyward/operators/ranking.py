"""Exact ranks, running totals and quantiles that never sort a large group in one task.

A window over a whole table, or over a skewed group, runs in a single task. These operators range-partition
the rows into slices, evaluate the window within each slice, and add the totals of the preceding slices as
an offset. The slice count scales with the measured row count, so a small table uses a single slice.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tallyward.functions.expressions import named_columns, quoted, named_struct, rows
from tallyward.operators.relational import broadcast_if_small, join_null_safe, window
from tallyward.sources.scratch import (
    MaterializedFrame,
    materialize,
    materialize_with_size,
)

ROWS_PER_SLICE_SETTING = "spark.tallyward.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 200_000
_MAX_SLICES = 20_000

_FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_UNBOUNDED = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _compute_slice_count(materialized: MaterializedFrame) -> int:
    rows_per_slice = int(
        materialized.frame.sparkSession.conf.get(
            ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)
        )
    )
    return min(max(math.ceil(materialized.size / rows_per_slice), 1), _MAX_SLICES)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    group_keys: Sequence[str] = (),
    **amounts: str,
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_in_all`` for each non-null amount.

    ``order_by`` lists sort expressions (ascending, nulls first) that must uniquely order the rows of each group.
    """
    materialized = materialize_with_size(df.select("*", *named_columns(_slice="0")))
    slice_count = _compute_slice_count(materialized)
    slice_keys = [*group_keys, "_slice"]
    running_totals = {
        name: f"sum({amount}) {window(slice_keys, order_by, _FRAME_THROUGH_CURRENT)}"
        for name, amount in amounts.items()
    }
    if slice_count == 1:
        sliced = materialized.frame
        group_totals = {
            name: f"sum({sql}) {window(slice_keys, order_by, _FRAME_UNBOUNDED)}"
            for name, sql in amounts.items()
        }
    else:
        partitioned = materialized.frame.repartitionByRange(
            slice_count, *group_keys, *map(expr, order_by)
        )
        # Range bounds are sampled, so materialize the slice ids to keep them consistent on both sides of the join.
        partitioned = materialize(
            partitioned.withColumn("_slice", spark_partition_id())
        )
        sliced = join_null_safe(
            partitioned,
            _compute_slice_offsets(partitioned, group_keys, amounts),
            slice_keys,
        )
        running_totals = {
            name: f"_{name}_before + {sql}" for name, sql in running_totals.items()
        }
        group_totals = {name: f"_{name}_in_all" for name in amounts}
    return sliced.select(
        *df.columns,
        *named_columns(
            **{f"{name}_so_far": sql for name, sql in running_totals.items()}
        ),
        *named_columns(**{f"{name}_in_all": sql for name, sql in group_totals.items()}),
    )


def _compute_slice_offsets(
    partitioned: DataFrame, group_keys: Sequence[str], amounts: dict[str, str]
) -> DataFrame:
    """Compute the total of the preceding slices and the group total, with at most one row per group and slice."""
    subtotals = partitioned.groupBy(*group_keys, "_slice").agg(
        *named_columns(**{f"_{name}": f"sum({sql})" for name, sql in amounts.items()})
    )
    preceding_window, group_window = (
        window(group_keys, ["_slice"], frame)
        for frame in (_FRAME_BEFORE_CURRENT, _FRAME_UNBOUNDED)
    )
    return subtotals.select(
        *group_keys,
        "_slice",
        *named_columns(
            **{
                f"_{name}_before": f"coalesce(sum(_{name}) {preceding_window}, 0)"
                for name in amounts
            }
        ),
        *named_columns(
            **{f"_{name}_in_all": f"sum(_{name}) {group_window}" for name in amounts}
        ),
    )


@dataclass(frozen=True)
class RankSpec:
    """A ranking by numeric ``value`` (ascending, nulls first), partitioned into cohorts by ``within``."""

    value: str
    within: str = "'all'"


def with_rank_stats(df: DataFrame, **rankings: RankSpec) -> DataFrame:
    """Add one struct column per ranking, with the statistics needed to derive any kind of rank.

    Within the cohort, ``below`` counts rows with a smaller value, ``through`` counts rows with a smaller or
    equal value, ``size`` is the total row count, and ``dense`` is the one-based dense rank.
    """
    keyed = df.select(
        "*",
        *named_columns(
            **{
                f"_{name}_cohort": f"string({ranking.within})"
                for name, ranking in rankings.items()
            }
        ),
        *named_columns(
            **{
                f"_{name}_value": f"double({ranking.value})"
                for name, ranking in rankings.items()
            }
        ),
    )
    materialized = materialize_with_size(keyed)
    rank_fn = (
        _rank_stats_by_window
        if _compute_slice_count(materialized) == 1
        else _rank_stats_by_value_counts
    )
    return rank_fn(materialized.frame, list(rankings)).select(*df.columns, *rankings)


def _rank_stats_by_window(keyed: DataFrame, names: Sequence[str]) -> DataFrame:
    def rank_stats_expr(name: str) -> str:
        partition_by = [f"_{name}_cohort"]
        order_by = [f"_{name}_value"]
        return named_struct(
            below=f"rank() {window(partition_by, order_by)} - 1L",
            through=f"count(*) {window(partition_by, order_by)}",
            size=f"count(*) {window(partition_by, order_by, _FRAME_UNBOUNDED)}",
            dense=f"bigint(dense_rank() {window(partition_by, order_by)})",
        )

    return keyed.select(
        "*", *named_columns(**{name: rank_stats_expr(name) for name in names})
    )


def _rank_stats_by_value_counts(keyed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rank the distinct values and join the results back, so any number of ties is sorted as a single row."""
    unpivot_expr = rows(
        named_struct(
            ranking=quoted(name), cohort=f"_{name}_cohort", value=f"_{name}_value"
        )
        for name in names
    )
    value_counts = (
        keyed.selectExpr(unpivot_expr)
        .groupBy("ranking", "cohort", "value")
        .agg(*named_columns(ties="count(*)"))
    )
    ranked = broadcast_if_small(
        with_running_totals(
            value_counts, ["value"], ["ranking", "cohort"], rows="ties", values="1"
        )
    )
    rank_stats = named_struct(
        below="rows_so_far - ties",
        through="rows_so_far",
        size="rows_in_all",
        dense="values_so_far",
    )
    for name in names:
        join_keys = {f"_{name}_cohort": "cohort", f"_{name}_value": "value"}
        lookup = ranked.filter(f"ranking = {quoted(name)}").select(
            *named_columns(**join_keys, **{name: rank_stats})
        )
        keyed = join_null_safe(keyed, lookup, list(join_keys))
    return keyed


def compute_exact_quantiles(
    df: DataFrame,
    value: str,
    group_keys: Sequence[str] = (),
    *,
    interpolate: bool = False,
    **fractions: float,
) -> DataFrame:
    """Compute exact quantiles of the non-null values, with one row per group and one column per fraction.

    A quantile is the smallest value whose cumulative share reaches the fraction or, with ``interpolate``,
    the linear interpolation between the two adjacent values. Spark's ``percentile`` gives the same
    results, but holds every distinct value of a group in the memory of one task.
    """
    values = df.select(*group_keys, *named_columns(_value=value)).filter(
        "_value IS NOT NULL"
    )
    value_counts = values.groupBy(*group_keys, "_value").agg(
        *named_columns(ties="count(*)")
    )
    quantile_fn = (
        _interpolated_quantile_expr if interpolate else _discrete_quantile_expr
    )
    quantiles = {
        name: quantile_fn(Fraction(str(fraction)))
        for name, fraction in fractions.items()
    }
    return (
        with_running_totals(value_counts, ["_value"], group_keys, rows="ties")
        .groupBy(*group_keys)
        .agg(*named_columns(**quantiles))
    )


def _discrete_quantile_expr(share: Fraction) -> str:
    return f"min(_value) FILTER (WHERE rows_so_far * {share.denominator} >= rows_in_all * {share.numerator})"


def _interpolated_quantile_expr(share: Fraction) -> str:
    """Build an interpolated quantile expression. Positions are scaled to integers so rounding cannot miss an exact row."""
    position = f"(rows_in_all - 1) * {share.numerator}"
    scale = share.denominator
    lower = f"min(_value) FILTER (WHERE rows_so_far * {scale} > {position})"
    upper = f"min(_value) FILTER (WHERE (rows_so_far - 1) * {scale} >= {position})"
    return f"{lower} + ({upper} - {lower}) * (max({position} % {scale}) / {scale})"
