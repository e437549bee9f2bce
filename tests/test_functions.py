"""Tests for number parsing, date parsing and monetary arithmetic."""

import math
from datetime import date

import pytest

from tallyward.functions import money, parsing
from tallyward.functions.expressions import bucketize, exceeds, quoted
from tests.comparing import values


def read(spark, parser, texts) -> dict:
    return values(
        spark.createDataFrame([(text,) for text in texts], "text STRING"),
        "text",
        parser("text"),
    )


def test_number_parses_only_finite_decimals(spark):
    valid = {"12": 12.0, " -1.50 ": -1.5, "+3e2": 300.0, "1.25E-1": 0.125, ".5": 0.5}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "1,250.00",
        "$5",
        "1 2",
        "5\n",
        "٣",
        None,
    ]
    assert read(spark, parsing.number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_full_date_parses_only_valid_complete_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-1-5",
        "2025-01",
        " 2025-01-05",
        "2025-01-05T10:00",
        "0000-01-01",
        "14/03/2025",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29)}
    assert read(spark, parsing.full_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_partial_date_parses_fhir_dates_without_time_zone_conversion(spark):
    valid = {
        "2025": date(2025, 1, 1),
        "2025-03": date(2025, 3, 1),
        "2025-03-31T23:30:00-05:00": date(2025, 3, 31),
    }
    invalid = [
        "2025-13",
        "2025-03T10",
        "2025-3-1",
        "20250301",
        "2025-03-01 10:00",
        "",
        None,
    ]
    assert read(
        spark, parsing.partial_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_utc_date_ignores_the_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamp_expr = "TIMESTAMP '2025-01-01 00:30:00Z'"
    assert spark.sql(f"SELECT {parsing.utc_date(timestamp_expr)}").first()[0] == date(
        2025, 1, 1
    )


def test_sum_or_zero_is_exact_for_cent_amounts(spark):
    sums = (
        spark.range(0, 1000, 1, 7)
        .selectExpr("sum(0.1D)", money.sum_or_zero("0.1D"))
        .first()
    )
    assert sums[0] != 100.0
    assert sums[1] == 100.0


def test_high_precision_sum_is_independent_of_partitioning(spark):
    def compute_sums(num_partitions: int) -> tuple:
        prices = spark.range(0, 5000, 1, num_partitions).selectExpr("sqrt(id) AS price")
        return prices.selectExpr(
            "sum(price)", money.high_precision_sum("price")
        ).first()

    native_sums, precise_sums = zip(*map(compute_sums, (1, 3, 7)))
    assert len(set(native_sums)) > 1
    assert len(set(precise_sums)) == 1
    assert precise_sums[0] == pytest.approx(
        math.fsum(map(math.sqrt, range(5000))), rel=1e-15, abs=0
    )


def test_sum_or_zero_preserves_sub_cent_and_very_large_amounts(spark):
    sums = (
        spark.range(2)
        .selectExpr(
            money.sum_or_zero("1e-9D"),
            money.sum_or_zero("1e200D"),
            money.sum_or_zero("1D", "false"),
        )
        .first()
    )
    assert [f"{amount:.6g}" for amount in sums] == ["2e-09", "2e+200", "0"]


def test_equal_fractions_give_the_same_ratio(spark):
    ratios = [
        money.ratio("0.3D", "3"),
        money.ratio("0.1D", "1"),
        money.ratio("1D", "0D"),
    ]
    assert tuple(spark.range(1).selectExpr(*ratios).first()) == (0.1, 0.1, None)


def test_threshold_comparisons_tolerate_floating_point_error(spark):
    exprs = [
        exceeds("0.1D + 0.2D", 0.3),
        bucketize("0.7D + 0.1D", {"high": 0.8}, "low"),
        bucketize("NULL", {"high": 0}, "low"),
    ]
    assert tuple(spark.range(1).selectExpr(*exprs).first()) == (False, "high", "low")


def test_quoted_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ back\\slash"
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text
