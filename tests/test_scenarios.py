"""Tests for scenarios with custom parameters and for reports on the standard scenarios."""

import pytest

from tallyward.operators.claims import scenarios
from tests import samples
from tests.comparing import values


@pytest.fixture(scope="module")
def claims(spark):
    return samples.claims(
        spark,
        {"provider_id": "P", "medicare_benchmark_amount": "50"},
        {"provider_id": "P", "denial_flag": 1},
        {"provider_id": "Q", "provider_name": "Fir Clinic", "paid_amount": "10"},
    )


def collect_impacts(scenario_df) -> dict:
    return values(
        scenario_df, "provider_id", "simulated_paid_amount", "benchmark_variance_impact"
    )


def test_rate_cut_skips_denied_claims_and_floors_at_zero(claims):
    rate_cut_df = scenarios.rate_change(scenarios.aggregate_exposure(claims), -1.5)
    assert collect_impacts(rate_cut_df) == {"P": (0, -100), "Q": (0, -100)}
    assert rate_cut_df.first().scenario_name == "Reimbursement rate change -150%"


def test_utilization_change_includes_denied_claims(claims):
    assert collect_impacts(
        scenarios.utilization_change(scenarios.aggregate_exposure(claims), 0.5)
    ) == {"P": (120, 100), "Q": (15, 50)}


def test_contract_change_affects_only_selected_providers(claims):
    exposures_df = scenarios.aggregate_exposure(claims)
    assert collect_impacts(scenarios.contract_change(exposures_df, 0.5, ["Q"])) == {
        "P": (80, 0),
        "Q": (15, 50),
    }
    assert collect_impacts(
        scenarios.contract_change(exposures_df, 0.5, best_paid=1)
    ) == {"P": (120, 50), "Q": (10, 0)}
    assert collect_impacts(scenarios.contract_change(exposures_df, 0.5, [])) == {
        "P": (80, 0),
        "Q": (10, 0),
    }


def test_benchmark_alignment_preserves_paid_to_allowed_ratio(claims):
    assert collect_impacts(
        scenarios.benchmark_alignment(scenarios.aggregate_exposure(claims), 0.5)
    ) == {"P": (20, -75), "Q": (5, -50)}


def test_sensitivity_sums_rate_and_utilization_impacts(claims):
    actual = values(
        scenarios.compute_sensitivity(claims, -0.5, 0.25),
        "provider_name",
        "rate_impact",
        "combined_pmpm_impact",
    )
    assert actual == {
        "Elm Clinic": (-40, -0.02),
        "Fir Clinic": (-5, -0.0025),
        None: (-45, -0.0225),
    }


@pytest.fixture(scope="module")
def standard(spark):
    """Standard scenarios where providers A and B tie, and C has a null category and is allowed twice its benchmark."""
    overpriced = {
        "provider_id": "C",
        "service_category": None,
        "paid_amount": "40",
        "medicare_benchmark_amount": "50",
    }
    claims_df = samples.claims(
        spark, {"provider_id": "B"}, {"provider_id": "A"}, overpriced
    )
    return scenarios.build_standard_scenarios(scenarios.aggregate_exposure(claims_df))


def test_summary_reports_most_affected_provider_and_breaks_ties_by_id(standard):
    columns = [
        "dollar_impact",
        "percent_impact",
        "top_affected_provider_id",
        "top_provider_dollar_impact",
    ]
    assert values(scenarios.summary(standard), "scenario_name", *columns) == {
        "Rate Change +5%": (10, 0.05, "A", 4),
        "Utilization +10%": (20, 0.1, "A", 8),
        "Top Provider Contract -5%": (-10, -0.05, "A", -4),
        "Medicare Benchmark Alignment": (-20, -0.1, "C", -20),
    }


def test_null_service_category_is_grouped_separately(standard):
    impact_df = scenarios.summarize_service_impact(standard.values()).filter(
        "scenario_type = 'utilization_change'"
    )
    columns = [
        "total_claims",
        "simulated_paid_amount",
        "pmpm_impact",
        "benchmark_variance_impact",
    ]
    assert values(impact_df, "service_category", *columns) == {
        "Office": (2, 176, 0.016, 20),
        None: (1, 44, 0.004, 10),
    }


def test_top_exposures_rank_by_absolute_impact_and_break_ties_by_scenario_and_provider(
    standard,
):
    rankings_df = scenarios.get_top_exposures(standard.values())
    assert values(
        rankings_df.filter("position <= 5"),
        "struct(board, position)",
        "provider_id",
        "impact",
    ) == {
        ("all_scenarios", 1): ("C", -20),
        ("all_scenarios", 2): ("A", 8),
        ("all_scenarios", 3): ("B", 8),
        ("all_scenarios", 4): ("A", -4),
        ("all_scenarios", 5): ("B", -4),
        ("rate_plus_utilization", 1): ("A", 12),
        ("rate_plus_utilization", 2): ("B", 12),
        ("rate_plus_utilization", 3): ("C", 6),
        ("benchmark_variance", 1): ("C", -50),
        ("benchmark_variance", 2): ("A", 0),
        ("benchmark_variance", 3): ("B", 0),
    }
