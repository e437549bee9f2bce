"""Tests that incremental and streaming loads give the same result regardless of batching or restarts."""

from datetime import date

import pytest

from tallyward.operators.claims import cleaning, summaries
from tallyward.operators.fhir import bronze
from tallyward.plans import extraction_manifest
from tallyward.plans.bronze_store import BronzeStore
from tallyward.plans.extraction_manifest import ExtractionManifest
from tallyward.sources.key_index import KeyIndex
from tallyward.sources.snapshots import SnapshotStore
from tallyward.streaming import bronze_ingest, monthly_trends
from tests import samples
from tests.comparing import assert_same_frames, get_output_row_counts, values
from tests.samples import bundle, patient

FILES = samples.file_rows(
    patient("A"),
    "{",
    bundle(patient("A"), patient("B"), {}),
    patient("B"),
    patient("C"),
    None,
)


def assert_resources_deduplicated(spark, store: BronzeStore) -> None:
    expected = bronze.deduplicate(
        bronze.explode_bundles(samples.table(spark, "fhir_files", FILES))
    )
    assert_same_frames(
        store.resources(), expected.drop("ingestion_run_id", "acquisition_batch")
    )


def inject_failure_after(monkeypatch, target_class: type, method_name: str) -> None:
    """Patch a method to raise after it completes, simulating a crash before the job commits its progress."""
    original_method = getattr(target_class, method_name)

    def call_then_raise(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(target_class, method_name, call_then_raise)


def test_merge_is_idempotent_after_complete_or_partial_run(spark, tmp_path):
    store = BronzeStore(spark, str(tmp_path))
    for run_id, rows in [
        ("first", FILES[:2]),
        ("second", FILES[2:3]),
        ("second", FILES[2:]),
        ("again", FILES),
    ]:
        store.merge(samples.table(spark, "fhir_files", rows), run_id)
    assert_resources_deduplicated(spark, store)
    assert values(
        store.audit(),
        "ingestion_run_id",
        "resources_inserted",
        "resources_skipped_as_duplicates",
    ) == {
        "first": (2, 0),
        "second": (4, 2),
        "again": (0, 8),
    }
    assert store.daily_intake().collect() == [
        (date(2025, 1, 1), "portal", 6, 8, 6, 2, 3)
    ]


def test_bronze_stream_recovers_from_failure_between_write_and_commit(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"
    samples.write_table(landing / "1.parquet", "fhir_files", FILES[:3])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_failure_after(patch, BronzeStore, "merge")
        bronze_ingest.start(spark, str(landing), output).awaitTermination()
    samples.write_table(landing / "2.parquet", "fhir_files", FILES[3:])
    bronze_ingest.start(spark, str(landing), output).awaitTermination()
    assert_resources_deduplicated(spark, BronzeStore(spark, output))


def test_late_arriving_row_with_lower_row_id_replaces_existing_claim(
    spark, tmp_path, monkeypatch
):
    rows = samples.feed_rows(
        {"claim_id": "A", "paid_amount": "10.10"},
        {
            "claim_id": "A",
            "service_date": "2025-02-01",
            "member_months": "9999",
            "denial_flag": 1,
        },
        {"claim_id": "A", "service_date": "2025-03-01"},
        {"claim_id": "B", "service_date": "2025-02-01"},
        {"claim_id": "B", "paid_amount": "1"},
    )
    landing = tmp_path / "landing"
    output = f"{tmp_path}/out"

    def ingest_batch(*row_ids: int) -> None:
        samples.write_table(
            landing / f"{row_ids[0]}.parquet",
            "claim_extract",
            [rows[row_id] for row_id in row_ids],
        )
        monthly_trends.start(spark, str(landing), output).awaitTermination()

    ingest_batch(2, 3)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_failure_after(patch, monthly_trends.MonthlyTrendStore, "apply")
        ingest_batch(1)
    ingest_batch(0, 3, 4)
    actual = monthly_trends.MonthlyTrendStore(spark, output).current()
    assert values(actual, "month(service_month)", "member_months") == {1: 1000, 2: 1000}
    full_load_claims = cleaning.clean_claims(
        samples.table(spark, "claim_extract", rows)
    )
    assert_same_frames(summaries.monthly_trends(full_load_claims), actual)


@pytest.mark.parametrize("huge", ["1e20", "999999999999.99", "1.7e308"])
def test_retracting_large_amount_does_not_lose_precision(spark, tmp_path, huge):
    amounts = [("A", "10.10"), ("A", huge), ("B", "250.25")]
    rows = samples.feed_rows(
        *(
            {"claim_id": claim_id, "billed_amount": billed}
            for claim_id, billed in amounts
        )
    )
    store = monthly_trends.MonthlyTrendStore(spark, str(tmp_path))
    store.apply(samples.table(spark, "claim_extract", rows[1:]), 0)
    assert store.current().first().total_billed == pytest.approx(
        float(huge) + 250.25, rel=1e-14
    )
    store.apply(samples.table(spark, "claim_extract", rows[:1]), 1)
    assert store.current().first().total_billed == 260.35


def test_small_key_lookup_avoids_full_index_scan(spark, tmp_path):
    index = KeyIndex(SnapshotStore(spark, str(tmp_path)), "key")
    batch_size = 150_000
    for batch_id in range(7):
        index.add(
            batch_id,
            spark.range(batch_id, 7 * batch_size, 7).selectExpr(
                "md5(string(id)) AS key", "id"
            ),
        )
    keys = spark.range(-1, 14).selectExpr("md5(string(id)) AS key")
    matches = index.lookup(keys, before=6)
    assert sorted(row.id for row in matches.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        11,
        12,
    ]
    assert {file.split("/")[-2] for file in matches.inputFiles()} == {
        "version-000000003",
        "version-000000005",
    }
    assert (
        sum(
            get_output_row_counts(index.lookup(keys.limit(2), before=7), "Scan parquet")
        )
        < batch_size
    )
    assert index.lookup(keys, before=0) is None


def test_merge_does_not_reinsert_stored_but_unindexed_resources(
    spark, tmp_path, monkeypatch
):
    store = BronzeStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        inject_failure_after(patch, SnapshotStore, "write")
        store.merge(samples.table(spark, "fhir_files", FILES[:3]), "load")
    store.merge(samples.table(spark, "fhir_files", FILES), "load")
    assert_resources_deduplicated(spark, store)
    assert values(store.audit(), "ingestion_run_id", "resources_inserted") == {
        "load": 6
    }


def extraction_status_row(
    entry_id: int, hour: int, beneficiary: str, status: str, **fields: object
) -> dict:
    key_fields = {
        "entry_id": entry_id,
        "beneficiary_alias": f"cms-sandbox-{beneficiary}",
    }
    return (
        key_fields
        | {"updated_at": samples.timestamp_at(hour), "extraction_status": status}
        | fields
    )


def test_upsert_replaces_entire_entry_with_latest_record_regardless_of_arrival_order(
    spark, tmp_path
):
    newer = [
        extraction_status_row(1, 5, "A", "failed"),
        extraction_status_row(3, 1, "B", "completed"),
    ]
    older = [
        extraction_status_row(4, 2, "A", "completed", eob_count=7),
        extraction_status_row(2, 1, "B", "failed"),
    ]
    assert ExtractionManifest(spark, str(tmp_path)).entries().isEmpty()
    for batch in (newer, older, newer):
        ExtractionManifest(spark, str(tmp_path)).upsert(
            samples.table(spark, "extraction_log", batch)
        )
    entries = ExtractionManifest(spark, str(tmp_path)).entries()
    states = values(entries, "entry_id", "extraction_status", "eob_count")
    assert states == {1: ("failed", None), 3: ("completed", None)}


def test_extraction_resumes_with_incomplete_targets(spark, tmp_path):
    log_rows = [
        extraction_status_row(1, 0, "A", "completed"),
        extraction_status_row(2, 0, "B", "COMPLETED"),
    ]
    targets = [{"beneficiary_id": beneficiary} for beneficiary in "ABCC"]
    data_dir = samples.write_tables(
        tmp_path, extraction_log=log_rows, extraction_targets=targets
    )
    pending = extraction_manifest.run(
        spark,
        f"{data_dir}/extraction_log.parquet",
        f"{data_dir}/extraction_targets.parquet",
        f"{data_dir}/out",
    )
    assert values(pending, "beneficiary_id", "last_status") == {
        "B": "COMPLETED",
        "C": None,
    }
