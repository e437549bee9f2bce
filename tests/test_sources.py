"""Tests for file readers and writers."""

import gzip
import json

import pytest

from tallyward.operators.claims.benchmarks import clean_services, get_current_rates
from tallyward.operators.claims.cleaning import CLAIM_COLUMNS
from tallyward.operators.fhir import bronze
from tallyward.operators.validation import MissingColumnsError
from tallyward.sources import benchmark_files
from tallyward.sources.claim_feed import read_claim_feed
from tallyward.sources.fhir_files import read_fhir_files
from tallyward.sources.sinks import TableWriter
from tallyward.sources.snapshots import SnapshotStore
from tallyward.sources.tables import read_csv
from tests import samples
from tests.comparing import assert_same_frames, values

SERVICE_HEADER = "NPI,Provider Name,State,HCPCS,Description,Services,Avg-Sbmtd-Chrg ($),Avg.Mdcr.Alowd.Amt,avg_mdcr_pymt_amt"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        'Oak, "Old" Clinic',
        " padded ",
        "two\nlines",
        "back\\slash\\",
        "Ünal 医院",
        "#7",
        None,
    ]
    feed_df = samples.table(
        spark,
        "claim_extract",
        samples.feed_rows(*({"provider_name": name} for name in names)),
    )
    TableWriter(str(tmp_path)).csv("feed", feed_df.repartition(3))
    assert_same_frames(read_claim_feed(spark, f"{tmp_path}/feed"), feed_df)


def test_missing_row_ids_are_assigned_in_file_order_across_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    for name, claim_ids in [("a.csv", range(1, 5)), ("b.csv", range(5, 100))]:
        (tmp_path / name).write_text(
            "\n".join([",".join(CLAIM_COLUMNS), *(f"{n}{',' * 17}" for n in claim_ids)])
        )
    feed_df = read_claim_feed(spark, str(tmp_path), multiline=False)
    assert values(feed_df, "row_id", "claim_id") == {
        row_id: str(row_id) for row_id in range(1, 100)
    }


def test_rejects_feed_with_missing_columns(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(",".join(CLAIM_COLUMNS[2:]) + "\n")
    with pytest.raises(MissingColumnsError, match="claim_id, member_id$"):
        read_claim_feed(spark, f"{tmp_path}/feed.csv")


def test_ignores_unnamed_and_duplicate_csv_columns(spark, tmp_path):
    (tmp_path / "services.csv").write_text(
        f",{SERVICE_HEADER},npi\n0,left,Oak,xa,00100,Visit,3,10,5,4,right"
    )
    assert (
        benchmark_files.read_provider_services(spark, str(tmp_path))
        .first()
        .provider_npi
        == "left"
    )


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("paid,billed\n1,2")
    (tmp_path / "b.csv").write_text("billed,paid\n2,1")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_missing_benchmark_inputs_return_empty_dataframes(spark, tmp_path):
    for path in (None, str(tmp_path), f"{tmp_path}/absent.csv"):
        assert get_current_rates(
            benchmark_files.read_fee_schedule(spark, path)
        ).isEmpty()
        assert clean_services(
            benchmark_files.read_provider_services(spark, path)
        ).isEmpty()


def test_headers_are_resolved_per_file(spark, tmp_path):
    records = ['1,"Oak, Inc.",xa,00100,Visit,3,10,5,4', "2,Fir,xb,00100,,0,1,1,1"]
    (tmp_path / "good.csv").write_text("\n".join([SERVICE_HEADER, *records]))
    (tmp_path / "short.csv").write_text(
        SERVICE_HEADER.removeprefix("NPI,") + "\nElm,xa,00100,Visit,3,10,5,4"
    )
    valid_df = clean_services(
        benchmark_files.read_provider_services(spark, f"{tmp_path}/good.csv")
    )
    assert values(
        valid_df, "provider_name", "provider_state", "allowed_to_charge_ratio"
    ) == {"Oak, Inc.": ("XA", 0.5)}
    lines_df = benchmark_files.read_csv_lines(spark, str(tmp_path))
    mixed_df = benchmark_files.services_from_csv_lines(
        lines_df, samples.table(spark, "header_aliases", samples.ALIASES)
    )
    actual = values(mixed_df, "line_no", "missing_columns", "provider_name")
    assert actual == {1: ("provider_npi", None), 2: (None, "Oak, Inc.")}


def test_reads_fhir_from_file_directory_or_ndjson(spark, tmp_path):
    file_contents = {
        "json/a.json": json.dumps(samples.patient("A"), indent=2),
        "json/deeper/b.json": "\ufeff" + json.dumps(samples.patient("B")),
        "json/notes.txt": "not FHIR",
        "bulk/export.ndjson": "\n".join(
            [json.dumps(samples.patient("C")), "", json.dumps(samples.patient("D"))]
        ),
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")

    def read_resource_sources(path: str) -> dict:
        resources_df = bronze.explode_bundles(
            read_fhir_files(spark, f"{tmp_path}/{path}")
        )
        return values(
            resources_df, "resource_id", "substring_index(source_file, '/', -1)"
        )

    assert read_resource_sources("json/a.json") == {"A": "a.json"}
    assert read_resource_sources("json") == {"A": "a.json", "B": "b.json"}
    assert read_resource_sources("bulk") == {
        "C": "export.ndjson#000000000001",
        "D": "export.ndjson#000000000003",
    }
    assert set(read_resource_sources("")) == {"A", "B", "C", "D"}


def test_fhir_files_are_not_silently_dropped(spark, tmp_path):
    landing_dir = tmp_path / "landed here"
    landing_dir.mkdir()
    for name in (
        "a 1.json",
        "B.JSON",
        "c.ndjson.gz",
        "d.txt",
        "e.Json.gz",
        "empty.json",
        "empty.ndjson",
        "empty.txt",
    ):
        content = (
            b""
            if name.startswith("empty")
            else json.dumps(samples.patient(name[0])).encode()
        )
        (landing_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    def parse_files(name: str) -> dict:
        resources_df = bronze.explode_bundles(
            read_fhir_files(spark, f"{landing_dir}/{name}")
        )
        return values(
            resources_df,
            "substring_index(source_file, '/', -1)",
            "coalesce(resource_id, validation_error)",
        )

    assert parse_files("") == {
        "a%201.json": "a",
        "B.JSON": "B",
        "c.ndjson.gz#000000000001": "c",
        "e.Json.gz": "e",
        "empty.json": "malformed_json",
        "empty.ndjson": "malformed_json",
    }
    assert parse_files("d.txt") == {"d.txt": "d"}
    assert parse_files("c.ndjson.gz") == {"c.ndjson.gz#000000000001": "c"}
    assert parse_files("empty.txt") == {"empty.txt": "malformed_json"}


def test_rejects_unknown_table_format():
    with pytest.raises(ValueError, match="table format"):
        TableWriter("anywhere", "xlsx")


def test_ignores_incomplete_snapshot(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshots.write(1, spark.range(1))
    with pytest.raises(Exception, match="stopped halfway"):
        snapshots.write(
            2,
            spark.range(0, 1, 1, 1).selectExpr(
                "bigint(raise_error('stopped halfway')) AS id"
            ),
        )
    assert snapshots.versions() == [1]
