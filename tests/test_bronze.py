"""Tests for FHIR bundle parsing, validation and pagination. The malformed files are synthetic."""

import json

import pytest

from tallyward.operators.fhir import bronze, json_paths, paging, silver
from tests import samples
from tests.comparing import values
from tests.samples import bundle, patient


def nested_patient_json(patient_id: str, levels: int) -> str:
    """Return Patient JSON with extensions nested ``levels`` deep, followed by a gender field."""
    nested = '"extension": [{' * levels + r'"value": "] } \" é \\"' + "}]" * levels
    return f'{{"resourceType": "Patient", "id": "{patient_id}", {nested},\n"gender": "other"}}'


def test_input_is_malformed_unless_single_strict_json_object(spark):
    valid_json = json.dumps(patient("B1"))
    texts = [None, "", "<html>", valid_json[:-1], f"[{valid_json}]", "null", "7"]
    texts += [
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"{valid_json}]}}",
    ]
    texts += [
        valid_json.replace('"', "'"),
        valid_json.replace('"B1"', "NaN"),
        valid_json.replace('"B1"', "tru"),
    ]
    texts += [
        valid_json + suffix
        for suffix in (
            '],"x":[1',
            '],"complete":true} junk',
            '],"values":[{}',
            ",{}]}",
            ',{"',
            ",",
        )
    ]
    texts += [nested_patient_json("B1", 600)[:-1], nested_patient_json("B1", 600) + "}"]
    rows = (
        bronze.explode_bundles(samples.fhir_files_df(spark, *texts))
        .sort("source_file")
        .collect()
    )
    assert [
        (row.validation_error, row.valid_resource, row.raw_json) for row in rows
    ] == [("malformed_json", False, text) for text in texts]


def test_tolerates_type_mismatch_in_unrelated_fields(spark):
    bronze_df = bronze.explode_bundles(
        samples.fhir_files_df(
            spark,
            patient("B1", entry=3, patient=[1]),
            f' \n{json.dumps(patient("B2"))}\n',
        )
    )
    assert values(bronze_df, "resource_id", "valid_resource") == {
        "B1": True,
        "B2": True,
    }


def test_long_narrative_is_not_truncated(spark):
    bronze_df = bronze.explode_bundles(
        samples.fhir_files_df(
            spark, bundle(patient("B1", text={"div": "x" * 21_000_000}))
        )
    )
    assert values(bronze_df, "resource_id", "length(raw_json) > 21000000") == {
        "B1": True
    }


def test_each_bundle_entry_produces_row_with_equivalent_json(spark):
    claim = samples.eob("E1", "PDE", samples.item(DRUG=12.5), note='Ünal said "hi"\n')
    entries = [
        {"resource": claim},
        None,
        {},
        {"resource": {}},
        {"resource": bundle(patient("inner"))},
    ]
    rows = (
        bronze.explode_bundles(
            samples.fhir_files_df(spark, bundle() | {"entry": entries}, bundle())
        )
        .sort(*bronze.ROW_KEY)
        .collect()
    )
    assert [
        (row.entry_position, row.bundle_id, row.validation_error) for row in rows
    ] == [
        (0, "bundle", None),
        (1, "bundle", "empty_bundle_entry"),
        (2, "bundle", "missing_bundle_entry_resource"),
        (3, "bundle", "missing_resourceType"),
        (4, "bundle", "unsupported_resourceType"),
        (0, "bundle", "empty_bundle_entry"),
    ]
    assert json.loads(rows[0].raw_json) == claim


def test_deduplicate_keeps_earliest_record_within_each_dataset(spark):
    tagged = patient(
        "B1",
        meta={"tag": [{"system": "https://a.example/source-dataset", "code": "oak"}]},
    )
    updated = patient("B1", gender="other")
    missing_id = patient(None)
    files_df = samples.fhir_files_df(
        spark, patient("B1"), updated, tagged, missing_id, missing_id, "", ""
    )
    deduplicated_df = bronze.deduplicate(
        bronze.deduplicate(bronze.explode_bundles(files_df))
    )
    assert sorted(int(row.source_file[1:4]) for row in deduplicated_df.collect()) == [
        0,
        2,
        3,
        5,
        6,
    ]


def test_profiles_json_paths_at_any_depth(spark):
    nested = {"value": None}
    for _ in range(40):
        nested = {"extension": [nested]}
    bronze_df = bronze.explode_bundles(
        samples.fhir_files_df(
            spark, patient("B1", **nested), patient("B2", extension=[])
        )
    )
    paths = values(
        json_paths.profile_paths(bronze_df),
        "path",
        "is_array",
        "is_object",
        "missing_count",
    )
    assert paths["extension"] == (True, False, 0)
    assert paths["extension[]"] == (True, True, 1)
    assert paths["extension[]." * 40 + "value"] == (False, False, 2)


@pytest.mark.parametrize("levels", [510, 6000])
def test_deeply_nested_resource_and_siblings_are_normalised_and_profiled(spark, levels):
    page = bundle(
        patient("before", gender="female"),
        "DEEP",
        patient("after", gender="male"),
        self="only",
    )
    texts = [
        json.dumps(page).replace('"DEEP"', nested_patient_json("inside", levels)),
        nested_patient_json("alone", levels),
    ]
    bronze_df = bronze.explode_bundles(samples.fhir_files_df(spark, *texts))
    assert values(bronze_df, "resource_id", "entry_position") == {
        "before": 0,
        "inside": 1,
        "after": 2,
        "alone": 0,
    }
    assert values(bronze_df, "resource_id", "raw_json")[
        "inside"
    ] == nested_patient_json("inside", levels)
    genders = values(
        silver.extract_patients(silver.normalise(bronze_df)), "patient_id", "gender"
    )
    assert genders == {
        "before": "female",
        "inside": "other",
        "after": "male",
        "alone": "other",
    }
    deepest_path_df = json_paths.profile_paths(bronze_df).filter(
        "endswith(path, 'value')"
    )
    assert values(deepest_path_df, "path", "missing_count") == {
        "extension[]." * levels + "value": 2
    }
    assert values(
        paging.extract_search_pages(samples.fhir_files_df(spark, *texts)),
        "url",
        "entry_count",
    ) == {"only": 3}


def follow_page_links(links: dict, start_url: str) -> tuple:
    visited = [start_url]
    while (next_url := links[visited[-1]]) in links and next_url not in visited:
        visited.append(next_url)
    end_state = "loop" if next_url in visited else "broken" if next_url else "complete"
    return len(visited), 2 * len(visited), visited[-1], end_state


@pytest.mark.parametrize("end", [None, "missing", "p8", "p20"])
def test_long_and_merging_page_chains_match_sequential_traversal(spark, end):
    links = {f"p{i}": f"p{i + 1}" for i in range(20)} | {
        "p20": end,
        "side": "p15",
        "alone": None,
    }
    start_urls = ["p0", "p12", "side", "alone"]
    pages = [
        bundle(
            patient("B1"),
            patient("B2"),
            self=url,
            next=next_url,
            previous=None if url in start_urls else "before",
        )
        for url, next_url in links.items()
    ]
    chains_df = paging.build_page_chains(samples.fhir_files_df(spark, *pages))
    assert values(chains_df, *chains_df.columns) == {
        start_url: follow_page_links(links, start_url) for start_url in start_urls
    }
