"""Tests for raw claim profiling, using a few handcrafted FHIR resources."""

import pytest

from tallyward.operators.fhir import bronze, codings, profiling
from tallyward.sources.scratch import materialize
from tests import samples
from tests.comparing import assert_same_rows, values
from tests.samples import concept, eob, item


@pytest.fixture(scope="module")
def rows(spark):
    benefit = concept("benefit", system="https://a.example/C4BBAdjudication")["coding"]
    multi_coded = {
        "category": {"coding": [*benefit, None, *concept("PAID")["coding"]]},
        "amount": {"value": 3},
    }
    drug = concept("D1", "D2") | {"text": "Pills"}
    pde_eob = eob(
        "fill",
        "PDE",
        None,
        {"sequence": 4, "productOrService": drug, "adjudication": [multi_coded, {}]},
    )
    diagnoses = [
        None,
        {
            "sequence": 2,
            "diagnosisCodeableConcept": concept("I10"),
            "type": [concept("principal", "admitting")],
        },
        {"diagnosisCodeableConcept": concept(None)},
    ]
    carrier_eob = eob(
        "visit",
        "CARRIER",
        item(PAID=5, DRUG=1),
        item(PAID=None, NEW=2),
        diagnosis=diagnoses,
    )
    return materialize(
        bronze.explode_bundles(
            samples.fhir_files_df(spark, carrier_eob, pde_eob, samples.patient("B1"))
        )
    )


def test_financial_code_summary_reports_counts_and_mapping_status(spark, rows):
    summary_df = profiling.summarize_financial_codes(
        rows, samples.table(spark, "adjudication_codes", samples.ADJUDICATION_CODES)
    )
    columns = [
        "claim_types_observed",
        "occurrence_count",
        "amount_coverage",
        "carin_codes_observed",
        "mapping_status",
    ]
    assert values(summary_df, "adjudication_code", *columns) == {
        "PAID": ("CARRIER|PDE", 3, 2 / 3, "benefit", "confirmed"),
        "DRUG": ("CARRIER", 1, 1, "", "candidate"),
        "NEW": ("CARRIER", 1, 1, "", "unsupported"),
        profiling.MISSING_CODE: ("PDE", 1, 0, "", "unsupported"),
    }


def test_code_inventory_counts_occurrences_and_claims_separately(rows):
    inventory_df = profiling.build_code_inventory(rows).filter(
        "path NOT LIKE '%adjudication%' AND path NOT LIKE '%type[]'"
    )
    assert_same_rows(
        inventory_df.select(
            "eob_type",
            "path",
            "code_system",
            "code",
            "occurrence_count",
            "resource_count",
        ).collect(),
        [
            ("CARRIER", "type", None, "CARRIER", 1, 1),
            ("CARRIER", "item[].service", None, "S1", 2, 1),
            ("CARRIER", "diagnosis[].diagnosisCodeableConcept", None, "I10", 1, 1),
            ("CARRIER", "diagnosis[].diagnosisCodeableConcept", None, None, 1, 1),
            ("PDE", "type", None, "PDE", 1, 1),
            ("PDE", "item[].productOrService", None, "D1", 1, 1),
            ("PDE", "item[].productOrService", None, "D2", 1, 1),
            ("PDE", "item[].productOrService", "<text>", "Pills", 1, 1),
        ],
    )


def test_service_codings_preserve_item_index(rows):
    assert_same_rows(
        codings.extract_service_codings(rows)
        .select("eob_id", "item_index", "line_number", "field", "code")
        .collect(),
        [
            ("visit", 0, 1, "service", "S1"),
            ("visit", 1, 1, "service", "S1"),
            ("fill", 1, 4, "productOrService", "D1"),
            ("fill", 1, 4, "productOrService", "D2"),
        ],
    )


def test_diagnosis_codings_include_sorted_types(rows):
    actual = values(
        codings.extract_diagnosis_codings(rows),
        "diagnosis_index",
        "diagnosis_sequence",
        "diagnosis_type",
        "code",
    )
    assert actual == {1: (2, "admitting|principal", "I10"), 2: (None, None, None)}


def test_adjudication_codings_repeat_amount_and_retain_uncoded_adjudications(rows):
    codings_df = (
        codings.extract_adjudication_codings(rows)
        .filter("eob_id = 'fill'")
        .select("adjudication_index", "code", "amount")
    )
    assert_same_rows(
        codings_df.collect(), [(0, "benefit", 3.0), (0, "PAID", 3.0), (1, None, None)]
    )
