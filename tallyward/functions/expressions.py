"""SQL expression helpers for aliasing, quoting, labelling and threshold comparisons."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

# Ratios that differ by less than this are treated as equal, to allow for floating-point error.
FLOAT_TOLERANCE = 1e-12


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def double_literal(value: float) -> str:
    """Return a SQL double literal. Without the ``D`` suffix, Spark would parse 0.35 as a decimal."""
    return f"{float(value)!r}D"


def named_struct(**fields: str) -> str:
    """Build a struct expression with the given fields."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    )


def rows(structs: Iterable[str]) -> str:
    """Build a generator expression that emits one row per struct, with the struct fields as columns."""
    return "inline(array({}))".format(", ".join(structs))


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests ``value`` against the given strings."""
    return "{} IN ({})".format(value, ", ".join(map(quoted, allowed_values)))


def multiselect_filter(column: str, selected_values: Collection[str]) -> Column:
    """Build a multi-select filter. An empty selection matches all rows."""
    return col(column).isin(list(selected_values)) if selected_values else lit(True)


def exceeds(value: str, threshold: float) -> str:
    """Test ``value > threshold``, treating values within ``FLOAT_TOLERANCE`` as equal."""
    return f"({value} > {double_literal(threshold + FLOAT_TOLERANCE)})"


def at_least(value: str, threshold: float) -> str:
    """Test ``value >= threshold``, treating values within ``FLOAT_TOLERANCE`` as equal."""
    return f"({value} >= {double_literal(threshold - FLOAT_TOLERANCE)})"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the first label whose condition is true."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quoted(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"


def bucketize(value: str, lower_bounds: Mapping[str, float], otherwise: str) -> str:
    """Return the first label whose inclusive lower bound ``value`` meets. Nulls map to ``otherwise``."""
    return case_when(
        {label: at_least(value, bound) for label, bound in lower_bounds.items()},
        otherwise,
    )


def standard_deviation(value: str, over: str = "") -> str:
    """Compute the population standard deviation across rows, returning exactly 0 if all values are equal.

    Merging partial aggregates can leave floating-point error in ``stddev_pop``, which a z-score would then divide by.
    """
    return (
        f"if(min({value}) {over} = max({value}) {over}, 0D, stddev_pop({value}) {over})"
    )


def z_score(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score, returning 0 for a constant series and null for a null value."""
    return f"if({stddev} = 0, {value} * 0D, ({value} - {mean}) / {stddev})"
