"""Tests for ranks, running totals, quantiles and histograms, with brute-force checks on one or many partitions."""

import math
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from tallyward.operators.histogram import build_histograms
from tallyward.operators.ranking import (
    RankSpec,
    compute_exact_quantiles,
    with_running_totals,
    with_rank_stats,
)
from tests.comparing import values

_RANDOM = Random(3)
# A third of the rows tie at 0, and both the group and the value may be null.
_AMOUNTS = [*[0.0] * 25, *[None] * 10, *map(float, range(-9, 30))]
ROWS = [
    (row_id, _RANDOM.choice(["a", "a", "b", None]), _RANDOM.choice(_AMOUNTS))
    for row_id in range(120)
]


@pytest.fixture(params=["one slice", "many slices"])
def frame(request, spark):
    if request.param == "many slices":
        request.getfixturevalue("as_if_large")
    return spark.createDataFrame(ROWS, "id INT, kind STRING, amount DOUBLE")


def expected_rank_stats(amount, group_amounts) -> tuple:
    current, *group_values = (
        -math.inf if value is None else value for value in (amount, *group_amounts)
    )
    smaller = [value for value in group_values if value < current]
    return (
        len(smaller),
        len(smaller) + group_values.count(current),
        len(group_values),
        len(set(smaller)) + 1,
    )


def test_rank_stats(frame):
    ranked_df = with_rank_stats(
        frame, everywhere=RankSpec("amount"), in_kind=RankSpec("amount", within="kind")
    )
    assert values(ranked_df, "id", "everywhere", "in_kind") == {
        row_id: (
            expected_rank_stats(amount, [r[2] for r in ROWS]),
            expected_rank_stats(amount, [r[2] for r in ROWS if r[1] == kind]),
        )
        for row_id, kind, amount in ROWS
    }


def test_running_totals(frame):
    expected = {}
    for kind in ("a", "b", None):
        row_ids = sorted((row[0] for row in ROWS if row[1] == kind), reverse=True)
        expected |= {
            row_id: (cumsum, sum(row_ids))
            for row_id, cumsum in zip(row_ids, accumulate(row_ids))
        }
    assert (
        values(
            with_running_totals(frame, ["-id"], ["kind"], ids="id"),
            "id",
            "ids_so_far",
            "ids_in_all",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("interpolate", "method"), [(False, "inverted_cdf"), (True, "linear")]
)
def test_quantiles(frame, interpolate, method):
    fractions = {"low": 0.0, "quarter": 0.25, "half": 0.5, "tail": 0.9, "top": 1.0}
    actual = values(
        compute_exact_quantiles(
            frame, "amount", ["kind"], interpolate=interpolate, **fractions
        ),
        "kind",
        *fractions
    )
    assert set(actual) == {"a", "b", None}
    for kind, quantiles in actual.items():
        amounts = [row[2] for row in ROWS if row[1] == kind and row[2] is not None]
        assert quantiles == pytest.approx(
            tuple(np.quantile(amounts, list(fractions.values()), method=method))
        )


def test_histogram_bin_edges_and_constant_series(spark):
    rows = [("edges", tenths / 10) for tenths in (1, 3, 3, 7, 11)] + [
        ("flat", 2.0),
        ("flat", 2.0),
        ("flat", None),
    ]
    series_df = spark.createDataFrame(rows, "series STRING, value DOUBLE")
    bins = build_histograms(series_df, "5").sort("series", "bin_number").collect()
    assert [row.value_count for row in bins] == [1, 2, 0, 1, 1] + [0, 0, 2, 0, 0]
    assert (bins[5].bin_start, bins[9].bin_end) == (1.5, 2.5)
