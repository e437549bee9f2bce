"""Tests for claim cleaning, benchmarking and reporting rules using small hand-built datasets."""

from datetime import date

import pytest

from tallyward.operators.claims import (
    anomalies,
    benchmarks,
    cleaning,
    forecast,
    providers,
    reimbursement,
    summaries,
)
from tallyward.operators.validation import MissingColumnsError
from tallyward.sources.benchmark_files import with_standard_names
from tests import samples
from tests.comparing import values


def test_cleaning_enforces_consistent_amounts(spark):
    claims = samples.claims(
        spark,
        {
            "claim_id": "capped",
            "billed_amount": "50",
            "allowed_amount": "70",
            "paid_amount": "90",
        },
        {"claim_id": "denied", "denial_flag": 2},
        {"claim_id": "junk", "allowed_amount": "N/A", "denial_flag": -1},
        {"claim_id": "negative", "paid_amount": "-5", "denial_flag": None},
    )
    assert values(
        claims, "claim_id", "allowed_amount", "paid_amount", "denial_flag"
    ) == {
        "capped": (50, 50, 0),
        "denied": (100, 0, 1),
        "junk": (0, 0, 0),
        "negative": (100, 0, 0),
    }


def test_cleaning_keeps_first_valid_row_per_claim_and_assigns_every_row_an_outcome(
    spark,
):
    rows = samples.feed_rows(
        {"claim_id": "A", "service_date": "2025-02-30"},
        {"claim_id": "A"},
        {"claim_id": "A"},
        {"claim_id": "a"},
        {"claim_id": None, "member_id": None},
        {"claim_id": "A", "provider_id": None},
    )
    feed = samples.table(spark, "claim_extract", reversed(rows))
    assert values(cleaning.clean_claims(feed), "claim_id", "row_id") == {"A": 1, "a": 3}
    assert values(cleaning.with_outcome(feed), "row_id", "outcome") == dict(
        enumerate(
            [
                "bad_service_date",
                "kept",
                "duplicate",
                "kept",
                "missing_claim_id",
                "missing_provider_id",
            ]
        )
    )


def test_missing_columns_error_lists_columns_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="billed_amount, region$"):
        cleaning.clean_claims(
            samples.table(spark, "claim_extract", []).drop("region", "billed_amount")
        )
    with pytest.raises(MissingColumnsError, match="year$"):
        benchmarks.get_current_rates(
            samples.table(spark, "fee_schedule", []).drop("year")
        )
    with pytest.raises(
        MissingColumnsError, match="number_of_services, procedure_code$"
    ):
        with_standard_names(
            samples.table(spark, "provider_services", []).drop("hcpcs_cd", "tot_srvcs")
        )


def test_benchmark_precedence_is_public_statistics_then_fee_schedule_then_claim(spark):
    fees = [
        ("A", "50", "2025"),
        ("B", "60", "2025"),
        ("B", "65", "2025.0"),
        ("C", "70", "2024"),
        ("C", "-1", "2026"),
    ]
    statistics = [
        {"hcpcs_cd": "A", "tot_srvcs": "10", "avg_mdcr_alowd_amt": "90"},
        {"hcpcs_cd": "A", "tot_srvcs": "20", "avg_mdcr_alowd_amt": "105"},
    ]
    benchmarked = benchmarks.with_benchmarks(
        samples.claims(
            spark, *({"procedure_code": code} for code in ("A", "B", "C", None))
        ),
        benchmarks.get_current_rates(
            spark.createDataFrame(fees, list(benchmarks.FEE_SCHEDULE_COLUMNS))
        ),
        benchmarks.clean_services(
            with_standard_names(samples.table(spark, "provider_services", statistics))
        ),
    )
    assert values(
        benchmarked, "procedure_code", "medicare_benchmark_amount", "benchmark_source"
    ) == {
        "A": (100, benchmarks.PUBLIC_STATISTICS_SOURCE),
        "B": (65, benchmarks.FEE_SCHEDULE_SOURCE),
        "C": (100, benchmarks.SIMULATED_SOURCE),
        None: (100, benchmarks.SIMULATED_SOURCE),
    }


def test_benchmark_variance_of_exactly_20_percent_is_in_range(spark):
    allowed_amounts = {"edge": "120.12", "above": "120.13", "below": "80.07"}
    rows = [
        {
            "provider_id": provider_id,
            "allowed_amount": amount,
            "medicare_benchmark_amount": "100.10",
        }
        for provider_id, amount in allowed_amounts.items()
    ]
    assert values(
        reimbursement.benchmarking(samples.claims(spark, *rows)),
        "provider_id",
        "benchmark_flag",
    ) == {
        "edge": "In range",
        "above": "Above benchmark",
        "below": "Below benchmark",
    }


def test_report_ordering_and_filtering(spark):
    claims = samples.claims(
        spark,
        {},
        {"service_category": "Scans"},
        {"service_category": "Scans"},
        {"service_category": None},
    )
    assert [
        (row.service_category, row.paid_share)
        for row in reimbursement.cost_drivers(claims).collect()
    ] == [
        ("Scans", 0.5),
        ("Office", 0.25),
    ]
    assert [
        row.claim_count
        for row in summaries.rank_segments_by_utilization(claims).collect()
    ] == [2, 1]
    assert (
        summaries.roll_up_utilization(summaries.utilization_summary(claims), ["Scans"])
        .first()
        .pmpm
        == 0.16
    )


def test_providers_with_mathematically_equal_metrics_share_efficiency_rank(spark):
    payments = {"P": ["0.10", "0.20"], "Q": ["0.15", "0.15"], "R": ["5", "5"]}
    rows = [
        {"provider_id": name, "paid_amount": amount}
        for name, amounts in payments.items()
        for amount in amounts
    ]
    claims = samples.claims(spark, *rows)
    scored = providers.with_efficiency(providers.provider_kpis(claims))
    assert values(scored, "provider_id", "efficiency_rank") == {"P": 1, "Q": 1, "R": 2}


def test_leaderboard_filters_apply_only_to_watchlist(spark):
    claims = samples.claims(
        spark,
        {"provider_id": "P"},
        {"provider_id": "Q", "region": "South", "paid_amount": "10"},
    )
    scored = providers.with_risk_scores(providers.provider_kpis(claims))
    top_ranked = providers.build_leaderboards(
        scored, regions=["North", "South"], tiers=["Low"]
    ).filter("position = 1")
    leaders = values(top_ranked, "board", "provider_id")
    assert leaders == {
        "paid": "P",
        "benchmark_variance": "P",
        "risk": "P",
        "watchlist": "Q",
    }


def test_review_queue_sorts_and_filters_by_severity(spark):
    claims = samples.claims(
        spark,
        *[{}] * 40,
        {"claim_id": "big", "billed_amount": "9000"},
        {"billed_amount": "300"}
    )
    findings = [
        anomalies.detect_claim_anomalies(claims),
        anomalies.detect_monthly_anomalies(summaries.monthly_trends(claims)),
    ]
    queue = anomalies.build_review_queue(findings).collect()
    assert [(row.entity_id, row.severity) for row in queue] == [
        ("big", "High"),
        ("C41", "Medium"),
    ]
    assert "$9,000.00" in queue[0].rationale
    assert anomalies.build_review_queue(findings, ["Low"]).isEmpty()


def test_forecast_combines_smoothed_level_mean_and_slope(spark):
    rows = [(date(2025, 1, 1), 100.0, 1, 9.0), (date(2025, 4, 1), 40.0, 1, None)]
    monthly = spark.createDataFrame(rows, ["service_month", *forecast.METRICS])
    expected_first_month = 0.55 * (0.35 * 40 + 0.65 * 100) + 0.45 * 70 - 60
    assert values(
        forecast.pivot_forecast(forecast.forecast(monthly, horizon=2)),
        "forecast_month",
        *forecast.METRICS
    ) == {
        date(2025, 5, 1): pytest.approx((expected_first_month, 1, 9)),
        date(2025, 6, 1): pytest.approx((0, 1, 9)),
    }
    with pytest.raises(ValueError, match="horizon"):
        forecast.forecast(monthly, horizon=0)
