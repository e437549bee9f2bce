"""Tests for flattening FHIR claims and running the flat-claims analytics on them."""

from datetime import date

import pytest

from tallyward.operators.claims import cleaning
from tallyward.plans import fhir_analytics
from tallyward.queries import jobs, silver
from tallyward.queries.locations import fhir_locations
from tests import samples
from tests.comparing import values
from tests.samples import concept, coverage, eob, item, patient


def claim(
    claim_id: str | None, claim_type: str, *items: dict, **overrides: object
) -> dict:
    return (
        eob(
            claim_id,
            claim_type,
            *items,
            team=[],
            provider={"reference": "Organization/elm"},
        )
        | overrides
    )


def decision_row(
    decision_id: int,
    hour: int,
    claim_id: str | None,
    outcome: str,
    paid_date: str | None = None,
) -> dict:
    base_fields = {
        "decision_id": decision_id,
        "decided_at": samples.timestamp_at(hour),
        "payment_date": paid_date,
    }
    return base_fields | {"eob_id": claim_id, "outcome": outcome}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def build_dataset_meta(name: str) -> dict:
        return {"tag": [{"system": "https://a.example/source-dataset", "code": name}]}

    roles = {"N0": "referring", "N2": "performing", "N1": "prescribing"}
    team = [
        {"provider": {"identifier": {"value": npi}}, "role": concept(role)}
        for npi, role in roles.items()
    ]
    visit_items = [
        item(ASKED=200, ALLOWED=100, PAID=80),
        item("S2", 2, ASKED=100, ALLOWED=50, PAID=40),
    ]
    files = samples.file_rows(
        patient("B1", address=[{"state": "XH"}]),
        coverage("V1", "2025", None, payor=[{"reference": "Organization/plan"}]),
        claim("visit", "DME", meta=build_dataset_meta("first")),
        claim(
            "visit",
            "CARRIER",
            *visit_items,
            careTeam=team,
            insurance=[{"coverage": {"reference": "Coverage/V1"}}],
        ),
        claim("visit", "CARRIER", item(PAID=999), meta=build_dataset_meta("last")),
        claim("scan", "OUTPATIENT", item(ASKED=220, COVERED=100, MEMBER=20)),
        claim(
            "drug",
            "PDE",
            item(day="2025-01-20", PLAN=5),
            item("D1", 2, PLAN=5),
            billablePeriod=None,
        ),
        claim("void", "CARRIER", item(PAID=999), status="cancelled"),
        claim(None, "CARRIER"),
        claim("nobody", "CARRIER", patient={"reference": ""}),
        claim("nowhere", "CARRIER", provider=None),
        claim("never", "CARRIER", billablePeriod={"start": "2025-02-30"}),
    )
    decisions = [
        decision_row(1, 0, "visit", "denied"),
        decision_row(2, 0, "visit", "approved", "2025-02-03"),
        decision_row(3, 9, "visit", "pending"),
        decision_row(5, 0, "scan", "approved", "2025-02-04"),
        decision_row(4, 30, "scan", "denied", "02/05/2025"),
        decision_row(6, 0, "drug", "DENIED"),
        decision_row(7, 0, None, "denied"),
    ]
    rates = {"S1": "90", "S2": "1"}
    fees = [
        {"procedure_code": code, "benchmark_amount": fee, "year": "2025"}
        for code, fee in rates.items()
    ]
    public_stats = [{"hcpcs_cd": "S2", "tot_srvcs": "3", "avg_mdcr_alowd_amt": "30"}]
    tables = {
        "fhir_files": files,
        "eob_decisions": decisions,
        "fee_schedule": fees,
        "provider_services": public_stats,
    }
    return samples.write_tables(tmp_path_factory.mktemp("fhir-claims"), **tables)


def test_every_claim_has_exactly_one_outcome(spark, folder):
    outcomes = silver.fhir_claim_outcomes(spark, folder).orderBy("source_file")
    assert outcomes.select("outcome", "provider_id", "paid_date").collect() == [
        ("unsupported_type", "Organization/elm", date(2025, 2, 3)),
        ("approved", "N1", date(2025, 2, 3)),
        ("duplicate", "Organization/elm", date(2025, 2, 3)),
        ("denied", "Organization/elm", date(2025, 1, 2)),
        ("undecided", "Organization/elm", None),
        ("cancelled", "Organization/elm", None),
        ("missing_claim_id", "Organization/elm", None),
        ("missing_member_id", "Organization/elm", None),
        ("missing_provider_id", None, None),
        ("bad_service_date", "Organization/elm", None),
    ]


def test_fhir_claims_match_flat_schema_and_are_denied_only_by_a_decision(spark, folder):
    flat_claims = silver.fhir_claims_fact(spark, folder)
    assert (
        flat_claims.dtypes
        == cleaning.clean_claims(samples.table(spark, "claim_extract", [])).dtypes
    )
    amount_cols = [
        "billed_amount",
        "allowed_amount",
        "paid_amount",
        "member_responsibility",
        "medicare_benchmark_amount",
    ]
    assert values(
        flat_claims, "claim_id", "region", "payer", "denial_flag", *amount_cols
    ) == {
        "visit": ("XH", "Organization/plan", 0, 300, 150, 120, 0, 150),
        "scan": ("XH", None, 1, 220, 120, 0, 20, 120),
        "drug": ("XH", None, 0, 10, 10, 10, 0, 10),
    }
    trends = values(
        silver.fhir_monthly_trends(spark, folder),
        "service_month",
        "total_claims",
        "denied_claims",
        "pmpm",
    )
    assert trends == {date(2025, 1, 1): (3, 1, 130)}


def test_benchmarks_and_all_scenarios_run_on_fhir_claims(spark, folder, tmp_path):
    totals = values(
        jobs.fhir_analytics_run(spark, folder, str(tmp_path)),
        "table_name",
        "control_total",
    )
    assert len(totals) == 15
    # Alignment reprices the visit's allowed amount from 150 to 90 + 30 and pays 80%. One drug has no benchmark rate.
    assert {
        name: total
        for name, total in totals.items()
        if name.startswith(("scenario_", "claims_"))
    } == {
        "claims_fact": 130,
        "scenario_rate_change": 136.5,
        "scenario_utilization_change": 143,
        "scenario_contract_change": 123.5,
        "scenario_benchmark_alignment": 106,
        "scenario_summary": 509,
    }
    variances = spark.read.csv(
        f"{tmp_path}/tables/reimbursement_benchmarking", header=True
    )
    assert values(variances, "provider_id", "benchmark_variance_pct") == {"N1": "0.25"}
    outcomes = spark.read.csv(f"{tmp_path}/summary/outcomes", header=True).filter(
        "repriced_count > 0"
    )
    assert values(outcomes, "outcome", "repriced_count") == {
        "approved": "1",
        "denied": "1",
    }


def test_alignment_leaves_payments_unchanged_without_decisions_or_benchmarks(
    spark, folder, tmp_path
):
    result = fhir_analytics.run(spark, output=str(tmp_path), **fhir_locations(folder))
    totals = values(result, "table_name", "control_total")
    assert totals["scenario_benchmark_alignment"] == totals["claims_fact"] == 230
