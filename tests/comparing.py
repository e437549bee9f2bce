"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder distinct rows."""
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted


def assert_same_rows(found: Iterable[Sequence], wanted: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    found, wanted = sorted(found, key=_sort_key), sorted(wanted, key=_sort_key)
    mismatches = [
        pair for pair in zip(found, wanted) if not all(map(_values_equal, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]}\n{mismatches[0][1]}"
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"


def assert_same_frames(found: DataFrame, wanted: DataFrame) -> None:
    """Assert that two DataFrames have the same rows, comparing only the columns of ``wanted``."""
    assert_same_rows(
        _to_rows(found.select(*wanted.columns).toArrow()), _to_rows(wanted.toArrow())
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    found: pa.Table, query: str, data_dir: str, ignore_columns: Sequence[str] = ()
) -> None:
    """Assert that a table has the same columns and rows as the result of a DuckDB query."""
    actual = found.drop_columns(list(ignore_columns))
    expected = run_sql(query, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def values(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping a unique key to one column's value, or to a tuple for multiple columns."""
    rows = df.selectExpr(key, *columns).collect()
    by_key = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(by_key) == len(rows), f"{key} repeats"
    return by_key


def get_output_row_counts(df: DataFrame, operator_prefix: str) -> list[int]:
    """Execute a DataFrame and return the output row count of each matching physical plan operator."""
    return get_operator_metrics(df, operator_prefix, "numOutputRows")


def get_operator_metrics(df: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    """Execute a DataFrame and return the given metric for each matching physical plan operator."""
    df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if (name := node.nodeName()).startswith(operator_prefix):
            metric_values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return metric_values
