"""Shared measure definitions for the flat-claims reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns
from tallyward.functions.money import (
    difference,
    high_precision_sum,
    ratio,
    to_units,
    sum_or_zero,
)

_AGGREGATES = {
    "total_claims": "count(*)",
    "denied_claims": "sum(denial_flag)",
    # FILTER makes Spark pre-aggregate the other measures by group, not by group and member, before the shuffle.
    "unique_members": "count(DISTINCT member_id) FILTER (WHERE member_id IS NOT NULL)",
    "total_billed": sum_or_zero("billed_amount"),
    "total_allowed": sum_or_zero("allowed_amount"),
    "total_paid": sum_or_zero("paid_amount"),
    "member_responsibility": sum_or_zero("member_responsibility"),
    "medicare_benchmark_total": high_precision_sum("medicare_benchmark_amount"),
    "denied_billed_amount": sum_or_zero("billed_amount", where="denial_flag = 1"),
    "denied_allowed_amount": sum_or_zero("allowed_amount", where="denial_flag = 1"),
    # Monthly enrollment is repeated on every claim in the month, so summing it would overcount.
    "member_months": "max(member_months)",
}


class _DerivedMeasure(NamedTuple):
    sql: str
    aggregates: tuple[str, ...]


def variance_pct(allowed: str, benchmark: str) -> str:
    """How far the allowed amount lies from its benchmark, as a fraction of the benchmark."""
    return f"try_divide({to_units(allowed)} - {to_units(benchmark)}, {to_units(benchmark)})"


def _ratio_measure(numerator: str, denominator: str) -> _DerivedMeasure:
    return _DerivedMeasure(ratio(numerator, denominator), (numerator, denominator))


_BENCHMARK_AGGREGATES = ("total_allowed", "medicare_benchmark_total")
_DERIVED_MEASURES = {
    "denial_rate": _ratio_measure("denied_claims", "total_claims"),
    "paid_to_billed_rate": _ratio_measure("total_paid", "total_billed"),
    "allowed_to_billed_rate": _ratio_measure("total_allowed", "total_billed"),
    "paid_per_claim": _ratio_measure("total_paid", "total_claims"),
    "cost_per_member": _ratio_measure("total_paid", "unique_members"),
    "claims_per_member": _ratio_measure("total_claims", "unique_members"),
    "pmpm": _ratio_measure("total_paid", "member_months"),
    "claims_per_1000_members": _DerivedMeasure(
        ratio("1000 * total_claims", "member_months"), ("total_claims", "member_months")
    ),
    "benchmark_variance_amount": _DerivedMeasure(
        difference(*_BENCHMARK_AGGREGATES), _BENCHMARK_AGGREGATES
    ),
    "benchmark_variance_pct": _DerivedMeasure(
        variance_pct(*_BENCHMARK_AGGREGATES), _BENCHMARK_AGGREGATES
    ),
}
_MEASURES = {
    name: _DerivedMeasure(name, (name,)) for name in _AGGREGATES
} | _DERIVED_MEASURES

AMOUNT_MEASURES = ("total_billed", "total_allowed", "total_paid")
VOLUME_AND_AMOUNT_MEASURES = (
    "total_claims",
    "denied_claims",
    "unique_members",
    *AMOUNT_MEASURES,
    "member_responsibility",
)

Measure = str | tuple[str, str]


def summarise(
    claims: DataFrame, by: Sequence[str], measures: Sequence[Measure], **extra_aggs: str
) -> DataFrame:
    """Aggregate cleaned claims in one pass. Null grouping keys are kept, and division by zero returns null.

    Specify each measure by name, or as ``(name, alias)`` to rename its output column. ``extra_aggs`` adds
    report-specific aggregates.
    """
    name_alias_pairs = [
        (measure, measure) if isinstance(measure, str) else measure
        for measure in measures
    ]
    measures_by_alias = {alias: _MEASURES[name] for name, alias in name_alias_pairs}
    aggregates = {
        name: _AGGREGATES[name]
        for measure in measures_by_alias.values()
        for name in measure.aggregates
    }
    aggregated_df = claims.groupBy(*by).agg(*named_columns(**aggregates, **extra_aggs))
    return aggregated_df.selectExpr(
        *by,
        *(f"{measure.sql} AS {alias}" for alias, measure in measures_by_alias.items()),
        *extra_aggs,
    )
