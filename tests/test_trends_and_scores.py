"""Tests for trends, provider scores and benchmark prices against hand-calculated values."""

from datetime import date

from tallyward.operators.claims import benchmarks, forecast, growth, providers
from tallyward.sources.benchmark_files import with_standard_names
from tests import samples
from tests.comparing import assert_same_rows, values


def test_pmpm_growth_decomposes_into_utilization_and_unit_cost(spark):
    def make_claim(
        provider_id: str, month: int, paid_amount: int, member_months: int
    ) -> dict:
        period_fields = {
            "service_date": f"2025-{month:02d}-05",
            "member_months": str(member_months),
        }
        return period_fields | {
            "provider_id": provider_id,
            "paid_amount": str(paid_amount),
        }

    january = [make_claim("stays", 1, 40, 100), make_claim("leaves", 1, 10, 90)]
    march = [*[make_claim("stays", 3, 60, 200)] * 3, make_claim("joins", 3, 20, 200)]
    enrollment_gap = [make_claim("stays", 4, 99, 0), make_claim("stays", 5, 99, 100)]
    drivers_df = growth.pmpm_growth_drivers(
        samples.claims(spark, *january, *march, *enrollment_gap)
    )
    assert_same_rows(
        drivers_df.collect(),
        [
            (
                date(2025, 3, 1),
                "stays",
                date(2025, 1, 1),
                3,
                1,
                0.9,
                0.4,
                0.5,
                0.2,
                0.3,
            ),
            (
                date(2025, 3, 1),
                "leaves",
                date(2025, 1, 1),
                0,
                1,
                0.0,
                0.1,
                -0.1,
                -0.1,
                0.0,
            ),
            (
                date(2025, 3, 1),
                "joins",
                date(2025, 1, 1),
                1,
                0,
                0.1,
                0.0,
                0.1,
                0.1,
                0.0,
            ),
        ],
    )


def test_backtest_scores_only_months_with_non_null_values(spark):
    history = [
        (date(2025, 1, 1), 100.0, 5, None),
        (date(2025, 2, 1), 200.0, 5, 2.0),
        (date(2025, 3, 1), 0.0, 5, None),
    ]
    monthly_df = spark.createDataFrame(
        history, "service_month date, total_paid double, total_claims long, pmpm double"
    )
    # From January the forecast is 100. From February it is 0.55 * 135 + 0.45 * 150 + 100 = 241.75.
    assert_same_rows(
        forecast.backtest(monthly_df).collect(),
        [
            ("total_paid", 1, 2, 70.875, 170.875, 0.5),
            ("total_paid", 2, 1, 100.0, 100.0, None),
            ("total_claims", 1, 2, 0.0, 0.0, 0.0),
            ("total_claims", 2, 1, 0.0, 0.0, 0.0),
        ],
    )


def test_tied_providers_share_percent_rank_and_null_variance_ranks_lowest(spark):
    claims_df = samples.claims(
        spark,
        {"provider_id": "low", "paid_amount": "10", "medicare_benchmark_amount": "0"},
        {"provider_id": "twin", "paid_amount": "50", "medicare_benchmark_amount": "80"},
        {
            "provider_id": "other twin",
            "paid_amount": "50",
            "medicare_benchmark_amount": "80",
            "region": None,
        },
        {"provider_id": "denied", "denial_flag": 1, "medicare_benchmark_amount": "90"},
        {"provider_id": "high", "paid_amount": "90", "medicare_benchmark_amount": "50"},
    )
    columns = [
        "cost_rank",
        "denial_rank",
        "benchmark_rank",
        "provider_risk_score",
        "provider_risk_tier",
    ]
    assert values(
        providers.compute_percentile_risk_scores(claims_df), "provider_id", *columns
    ) == {
        "low": (0.25, 0, 0, 13.75, "Low"),
        "twin": (0.5, 0, 0.5, 37.5, "Moderate"),
        "other twin": (0.5, 0, 0.5, 37.5, "Moderate"),
        "denied": (0, 1, 0.25, 30, "Moderate"),
        "high": (1, 0, 1, 75, "Critical"),
    }


def test_benchmark_prices_are_weighted_by_service_count_and_description_ties_break_alphabetically(
    spark,
):
    columns = (
        "hcpcs_cd",
        "hcpcs_desc",
        "rndrng_prvdr_state_abrvtn",
        "tot_srvcs",
        "avg_mdcr_alowd_amt",
    )
    rows = [
        ("A", "Visit", "xa", "1", "100"),
        ("A", "Exam", None, "3", "20"),
        ("B", None, "XA", "4", "N/A"),
    ]
    services_df = samples.table(
        spark, "provider_services", [dict(zip(columns, row)) for row in rows]
    )
    benchmarks_df = benchmarks.compute_service_benchmarks(
        benchmarks.clean_services(with_standard_names(services_df))
    )
    key_expr = "coalesce(procedure_code, provider_state, service_category)"
    assert values(
        benchmarks_df,
        key_expr,
        "benchmark_level",
        "service_description",
        "avg_medicare_allowed",
    ) == {
        "A": ("procedure_code", "Exam", 40),
        "B": ("procedure_code", None, 0),
        "XA": ("provider_state", None, 20),
        None: ("provider_state", None, 20),
        "CMS Provider Services": ("service_category", None, 20),
    }
