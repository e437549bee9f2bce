"""Tests for Silver and Gold transformations using small hand-built FHIR datasets."""

from datetime import date

import pytest

from tallyward.operators.fhir import (
    membership,
    population,
    quality,
    reimbursement,
    silver,
)
from tallyward.operators.fhir.demographics import demographic_costs
from tallyward.operators.fhir.gold import GoldTableBuilder
from tests import samples
from tests.comparing import get_output_row_counts, values
from tests.samples import coverage, eob, item, patient


@pytest.fixture(scope="module")
def resources(spark):
    visit_items = [
        item(ASKED=175, ALLOWED=95, PAID=76),
        item("S2", 2, ASKED=80, PAID=36),
    ]
    reversal_items = [item(ALLOWED=40, PAID=0.3), item(PAID=-0.1), item(PAID=-0.2)]
    june_period = {"billablePeriod": {"start": "2025-06-01", "end": "2025-06-02"}}
    return samples.resources(
        spark,
        patient(
            "B1",
            address=[{"use": "work", "state": "XW"}, {"use": "home", "state": "XH"}],
        ),
        coverage(
            "V1", "2024", "2025-02-10", payor=[{"reference": "Organization/plan"}]
        ),
        coverage("V2", "2025-02", "2025-03"),
        coverage("V3", "2025-05-31", None, status="cancelled"),
        coverage("V4", None, None, "B2"),
        eob("shared", "CARRIER", *visit_items, team=["N1", "N2"]),
        eob(
            "sole",
            "OUTPATIENT",
            item(ASKED=220, COVERED=100, MEMBER=20),
            item("S2", 1, COVERED=18, NEW=-5),
            insurance=[{"coverage": {"reference": "Coverage/V1"}}],
        ),
        eob("unpaid", "CARRIER", *reversal_items, team=[], status="cancelled"),
        eob(
            "drug",
            "PDE",
            item("D1", day="2025-06-01", PLAN=7, DRUG=None),
            None,
            team=["N3"],
            **june_period,
        ),
        eob("other", "DME", item(), team=[], billablePeriod={"start": "2025-04-01"}),
    )


def test_items_with_duplicate_line_numbers_keep_separate_amounts(resources):
    lines = silver.extract_claim_lines(resources).filter("eob_id = 'sole'")
    assert values(
        lines, "item_index", "line_number", "submitted_amount", "covered_paid_amount"
    ) == {
        0: (1, 220, 100),
        1: (1, None, 18),
    }


def test_cost_basis_depends_on_claim_type(resources):
    assert values(
        population.compute_claim_costs(resources),
        "eob_id",
        "cost_basis_name",
        "cost_basis_amount",
    ) == {
        "shared": ("provider_paid_amount", 112),
        "sole": ("covered_paid_amount", 118),
        "unpaid": ("allowed_amount", 40),
        "drug": ("part_d_total_drug_cost", 0),
        "other": ("unsupported", None),
    }


def test_high_cost_threshold_is_configurable(resources):
    carrier_df = population.compute_claim_costs(resources).filter(
        "claim_type_code = 'CARRIER'"
    )
    assert values(
        population.flag_high_cost_claims(carrier_df), "eob_id", "high_cost_flag"
    ) == {"shared": True, "unpaid": False}
    assert (
        population.flag_high_cost_claims(carrier_df, threshold=0.5)
        .filter("high_cost_flag")
        .count()
        == 2
    )


def test_amounts_are_attributed_only_to_sole_providers_once_per_claim(resources):
    payments = reimbursement.provider_reimbursement(resources).filter(
        "provider_identifier = 'N1'"
    )
    assert values(
        payments, "claim_type_code", "claim_line_count", "total_submitted_amount"
    ) == {
        "CARRIER": (2, 0),
        "OUTPATIENT": (1, 220),
    }
    costs = values(
        population.aggregate_provider_activity(resources),
        "provider_identifier",
        "attributable_cost_basis_total",
    )
    assert costs == {"N1": 118, "N2": None, "N3": 0}
    line_grain_df = population.aggregate_provider_activity(resources, line_grain=True)
    assert (
        values(line_grain_df, "provider_identifier", "attributable_cost_basis_total")[
            "N1"
        ]
        == 2 * 118
    )


def test_member_months_deduplicate_overlapping_coverage_within_claim_date_range(
    resources,
):
    def get_covered_months(*statuses: str) -> list[int]:
        return sorted(
            row.coverage_month.month
            for row in membership.member_months(resources, statuses).collect()
        )

    assert get_covered_months() == [1, 2, 3, 5, 6]
    assert get_covered_months("active") == [1, 2, 3]


def test_quality_checks_report_failure_counts(resources):
    failures = values(
        quality.run_silver_checks(resources).filter("failure_count > 0"),
        "check_name",
        "failure_count",
    )
    assert failures == {
        "missing_provider_attribution": 2,
        "unsupported_claim_types": 1,
        "claim_lines_without_any_financial_data": 1,
        "negative_financial_values": 3,
        "unknown_adjudication_codes": 1,
    }
    uncovered_counts = values(
        quality.linkage(resources), "claim_type_code", "uncovered_claim_count"
    )
    assert uncovered_counts == {"CARRIER": 0, "OUTPATIENT": 0, "PDE": 0, "DME": 1}


def test_claim_type_summary_separates_payment_categories(resources):
    count_cols = [
        "claim_count",
        "claim_line_count",
        "unique_provider_count",
        "financial_record_count",
    ]
    amount_cols = [
        "total_provider_paid_amount",
        "total_covered_paid_amount",
        "avg_submitted_per_line",
    ]
    assert values(
        reimbursement.claim_type_summary(resources),
        "claim_type_code",
        *count_cols,
        *amount_cols,
    ) == {
        "CARRIER": (2, 5, 2, 9, 112, 0, 127.5),
        "OUTPATIENT": (1, 2, 1, 5, 0, 118, 220),
        "PDE": (1, 1, 1, 2, 0, 0, None),
        "DME": (1, 1, 0, 0, 0, 0, None),
    }


def test_service_cost_is_not_double_counted_across_providers(resources):
    carrier_df = reimbursement.service_cost(resources).filter(
        "claim_type_code = 'CARRIER'"
    )
    count_cols = [
        "service_count",
        "claim_count",
        "provider_claim_links",
        "provider_count",
    ]
    assert values(
        carrier_df,
        "service_code",
        *count_cols,
        "total_provider_paid_amount",
        "avg_allowed_amount",
    ) == {
        "S1": (4, 2, 2, 2, 76, 67.5),
        "S2": (1, 1, 2, 2, 36, None),
    }


def test_financial_components_use_lower_median_and_keep_null_amounts(resources):
    components = reimbursement.summarize_financial_components(
        silver.extract_claim_line_financials(resources)
    )
    filtered_df = components.filter(
        "adjudication_code IN ('PAID', 'COVERED', 'DRUG', 'NEW')"
    )
    metric_cols = [
        "record_count",
        "claim_line_count",
        "total_amount",
        "median_amount",
        "min_amount",
    ]
    assert values(filtered_df, "analytical_category", *metric_cols) == {
        "provider_paid_amount": (5, 3, 112, 0.3, -0.2),
        "covered_paid_amount": (2, 1, 118, 18, 18),
        "part_d_total_drug_cost": (1, 1, 0, None, None),
        "unknown": (1, 1, -5, -5, -5),
    }


def test_patient_utilization_aggregates_across_claim_types(resources):
    (actual,) = reimbursement.patient_utilization(resources).collect()
    assert actual == (
        "B1",
        5,
        9,
        4,
        3,
        2,
        3,
        date(2025, 1, 10),
        date(2025, 6, 1),
        475,
        135,
        112,
        118,
        20,
    )


def test_completeness_uses_per_claim_type_denominators(resources):
    completeness_df = quality.completeness(resources).filter(
        "claim_type_code IN ('CARRIER', 'ALL')"
    )
    ratios = values(completeness_df, "metric_name", "numerator", "denominator")
    assert ratios["EOBs with provider attribution"] == (1, 2)
    assert ratios["claim lines with allowed amount"] == (2, 5)
    assert ratios["unsupported financial code rate"] == (0, 9)
    assert ratios["duplicate resource rate"] == (0, 10)


def test_tied_patients_share_percentile_but_have_distinct_ranks(spark):
    spending = {"A": 20, "B": 50, "C": 20, None: 10}
    claims = [
        eob(f"of-{name}", "CARRIER", item(PAID=paid), patient={"reference": name})
        for name, paid in spending.items()
    ]
    resources_df = samples.resources(spark, coverage("V1", "2025", None, "B"), *claims)
    metric_cols = [
        "population_percentile",
        "cumulative_spend_share",
        "top_20_pct_flag",
        "cost_per_active_month",
    ]
    assert values(
        GoldTableBuilder(resources_df).table("gold_spending_concentration"),
        "patient_id",
        *metric_cols,
    ) == {
        "B": (1, 0.5, True, 50),
        "A": (0.75, 0.7, False, None),
        "C": (0.75, 0.9, False, None),
        None: (0.25, 1, False, None),
    }


def test_far_future_date_does_not_explode_rows_per_member_and_null_dates_sort_last(
    spark,
):
    far_future = {"billablePeriod": {"start": "2025-01-10", "end": "9999-12-31"}}
    coverages = [
        coverage(f"V{n}", "2025", "2025-02" if n == 0 else None, f"B{n}")
        for n in range(3)
    ]
    resources_df = samples.resources(
        spark,
        *coverages,
        eob("E1", "CARRIER", item(ASKED=30), item(day=None), **far_future),
    )
    enrolment = membership.compute_monthly_enrolment(resources_df)
    assert dict(enrolment.groupBy("members").count().collect()) == {3: 2, 2: 95_698}
    assert max(get_output_row_counts(enrolment, "Generate")) == 95_700
    assert (
        values(membership.active_months(resources_df), "patient_id", "active_months")[
            "B1"
        ]
        == 95_700
    )
    earliest_pmpm = membership.get_earliest_pmpm_rows(
        GoldTableBuilder(resources_df).table("gold_pmpm"), limit=1
    )
    assert values(earliest_pmpm, "service_month", "pmpm_submitted") == {
        date(2025, 1, 1): 10
    }


def test_age_band_is_based_on_age_at_start_of_month(spark):
    def build_claim(
        claim_id: str, claim_type: str, service_date: str, **amounts: float
    ) -> dict:
        return eob(
            claim_id,
            claim_type,
            item(**amounts),
            billablePeriod={"start": service_date, "end": service_date},
        )

    resources_df = samples.resources(
        spark,
        patient("B1", gender="female", birthDate="1985-02-02"),
        patient("B1", gender="male"),
        patient("B2", birthDate="2025-03-01"),
        coverage("V1", "2025-01", "2025-03"),
        coverage("V2", "2025-02", "2025-03", type=samples.concept("B")),
        coverage("V3", "2025", None, "B2"),
        coverage("V4", "2025-04", None, "stranger"),
        build_claim("at-39", "CARRIER", "2025-02-20", PAID=30),
        build_claim("drug", "PDE", "2025-01-05", DRUG=8),
        build_claim("at-40", "CARRIER", "2025-03-01", PAID=50),
        build_claim("uncovered", "CARRIER", "2025-04-01", PAID=999),
    )
    columns = ["gender", "member_months", "patient_count", "pmpm_carrier", "pmpm_drug"]
    assert values(demographic_costs(resources_df), "age_band", *columns) == {
        30: ("female", 2, 1, 15, 4),
        40: ("female", 1, 1, 50, 0),
        0: (None, 2, 1, 0, 0),
        None: (None, 3, 2, 0, 0),
    }
