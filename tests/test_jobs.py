"""End-to-end tests of job outputs, run through the CLI where a command is available."""

import csv
import gzip
import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallyward import cli
from tallyward.operators.fhir import quality, silver, stored_silver
from tallyward.operators.fhir.gold import GoldTableBuilder
from tallyward.plans import catalog, claims_reporting, gold_rebuild
from tallyward.plans.fhir_run import FhirRun
from tallyward.queries import claims
from tallyward.queries.silver import resources
from tallyward.sources import tables
from tallyward.sources.scratch import materialize
from tallyward.sources.sinks import TableWriter
from tests import samples
from tests.comparing import assert_same_frames, values
from tests.samples import bundle, coverage, eob, item, patient


def write_csv(path: Path, rows: list[dict]) -> str:
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, rows[0])
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_csv(directory: Path) -> list[dict]:
    return [
        row
        for part in sorted(directory.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def read_json_output(directory: Path) -> dict:
    return json.loads("".join(part.read_text() for part in directory.glob("part-*")))


@pytest.fixture
def feed(tmp_path) -> str:
    rows = samples.feed_rows(
        {"diagnosis_code": "I10"},
        {"claim_id": "C0"},
        {"member_id": None},
        {"provider_id": "P2"},
    )
    return write_csv(tmp_path / "feed.csv", rows)


@pytest.fixture
def fhir_arguments(spark, tmp_path) -> list[str]:
    fhir_bundle = bundle(
        patient("B1"),
        coverage("V1", "2025", None),
        eob("E1", "CARRIER", item(ASKED=30, PAID=20)),
    )
    (tmp_path / "landed").mkdir()
    for name, text in [
        ("first", json.dumps(fhir_bundle)),
        ("again", json.dumps(fhir_bundle)),
        ("cut", "{"),
    ]:
        (tmp_path / "landed" / f"{name}.json").write_text(text)
    dictionary_path = write_csv(tmp_path / "codes.csv", samples.ADJUDICATION_CODES)
    return [
        "--files",
        f"{tmp_path}/landed",
        "--dictionary",
        dictionary_path,
        "--output",
        f"{tmp_path}/out",
    ]


def test_claims_ingest_accounts_for_every_row_and_overwrites_previous_output(
    spark, feed, tmp_path
):
    for _ in range(2):
        cli.main(["claims-ingest", "--claims", feed, "--output", f"{tmp_path}/out"])
    assert values(
        spark.read.parquet(f"{tmp_path}/out/claims_clean"), "claim_id", "paid_amount"
    ) == {"C0": 80, "C3": 80}
    dropped = spark.read.parquet(f"{tmp_path}/out/dropped_rows")
    assert values(dropped, "row_id", "outcome") == {
        1: "duplicate",
        2: "missing_member_id",
    }
    assert [row["row_id"] for row in read_csv(tmp_path / "out/sample")] == [
        "0",
        "1",
        "2",
        "3",
    ]


def test_claims_reporting_runs_without_benchmark_inputs(spark, feed, tmp_path):
    totals = values(
        claims_reporting.run(spark, feed, f"{tmp_path}/out"),
        "table_name",
        "control_total",
    )
    assert len(totals) == 22
    assert {
        total
        for name, total in totals.items()
        if name.startswith(("claims_", "monthly_"))
    } == {160}
    assert "provider_segment" in read_csv(tmp_path / "out/tables/provider_kpis")[0]
    sources = read_csv(tmp_path / "out/summary/benchmark_sources")
    assert sources == [{"benchmark_source": "simulated", "claims_processed": "2"}]
    assert (
        read_json_output(tmp_path / "out/summary/executive_kpis")["total_paid"] == 160
    )


def test_benchmarked_claims_are_published_as_gzipped_csv(spark, tmp_path):
    clean_df = samples.claims(spark, {}, {"provider_name": 'The "Elm",\nClinic'})
    published_df = claims_reporting.publish_report(
        TableWriter(str(tmp_path)), "claims_benchmarked", lambda: clean_df.coalesce(1)
    )
    assert_same_frames(published_df, clean_df)
    (part,) = (tmp_path / "tables/claims_benchmarked").glob("part-*.csv.gz")
    with gzip.open(part, "rt", newline="") as file:
        assert sorted(row["claim_id"] for row in csv.DictReader(file)) == ["C0", "C1"]


def test_profiling_reports_invalid_files(fhir_arguments, tmp_path):
    cli.main(["fhir-profile", *fhir_arguments])
    (invalid,) = read_csv(tmp_path / "out/invalid_entries")
    assert (invalid["source_file"][-8:], invalid["validation_error"]) == (
        "cut.json",
        "malformed_json",
    )
    assert read_json_output(tmp_path / "out/summary")["eob_types"] == [
        {"eob_type": "CARRIER", "resource_count": 2}
    ]
    assert len(read_csv(tmp_path / "out/field_availability")) == 14


def test_fhir_ingest_keeps_duplicates_and_writes_requested_format(
    spark, fhir_arguments, tmp_path
):
    cli.main(["fhir-ingest", *fhir_arguments, "--table-format", "orc"])
    assert spark.read.orc(f"{tmp_path}/out/silver/claim_header").count() == 2
    summary = read_json_output(tmp_path / "out/metrics/ingest_summary")
    assert (summary["lines_reconcile"], summary["service_date_max"]) == (
        True,
        "2025-01-10",
    )
    assert {"name": "fhir_resources", "value": 7} in summary["bronze"]


def test_population_job_deduplicates_redelivered_resources(fhir_arguments, tmp_path):
    cli.main(["fhir-population", *fhir_arguments])
    metrics_dir = tmp_path / "out/metrics"
    assert read_json_output(metrics_dir / "reconciliation")["status"] == "passed"
    assert (
        read_json_output(metrics_dir / "population_metrics")["mean_patient_cost_basis"]
        == 20
    )
    assert read_json_output(metrics_dir / "dataset_manifest")["claim_types"] == [
        {"name": "CARRIER", "value": 1}
    ]
    assert set(read_json_output(metrics_dir / "run")["seconds"]) == {
        "bronze",
        "silver",
        "gold",
        "documents",
    }
    assert read_csv(tmp_path / "out/exports/gold_pmpm")[0]["pmpm_submitted"] == "30.0"


@pytest.mark.parametrize("deduplicate", [True, False])
def test_job_reads_each_file_once(spark, fhir_arguments, tmp_path, deduplicate):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files = samples.fhir_files_df(spark, patient("B1"), patient("B1"), "{")
    job = FhirRun(spark, TableWriter(f"{tmp_path}/out"), deduplicate=deduplicate)
    with job.through_silver(
        files.mapInArrow(count_reads, files.schema), f"{tmp_path}/codes.csv"
    ):
        assert (
            job.tables["bronze_ingestion_audit"].first().resources_skipped_as_duplicates
            == 1
        )
    assert read_count.value == 3


def test_gold_rebuild_uses_only_silver_and_detects_orphan_lines(spark, tmp_path):
    eobs = [eob(f"E{paid}", "CARRIER", item(PAID=paid)) for paid in (10, 20, 30, 40)]
    silver_tables = silver.tables(
        samples.resources(spark, *eobs, eob("lost", "CARRIER", item(), item()))
    )
    silver_tables["silver_claim_header"] = silver_tables["silver_claim_header"].filter(
        "eob_id != 'lost'"
    )
    for name, table in silver_tables.items():
        table.write.orc(f"{tmp_path}/silver/{name.removeprefix('silver_')}")

    checks = gold_rebuild.check(spark, f"{tmp_path}/silver", "orc").filter(
        "check_name LIKE '%matching_eob'"
    )
    failures = values(checks, "table_name", "record_count", "failure_count")
    assert failures == {"claim_line": (6, 2), "claim_diagnosis": (0, 0)}
    cli_args = [
        "--silver",
        f"{tmp_path}/silver",
        "--output",
        f"{tmp_path}/out",
        "--table-format",
        "orc",
    ]
    for threshold, expected_ids in [("0.95", {"E40"}), ("0.75", {"E30", "E40"})]:
        cli.main(["gold-rebuild", *cli_args, "--high-cost-threshold", threshold])
        high_cost = spark.read.orc(f"{tmp_path}/out/gold/high_cost_claims").filter(
            "high_cost_flag"
        )
        assert {row.eob_id for row in high_cost.collect()} == expected_ids


def test_gold_rebuild_nests_silver_once_for_gold_and_both_check_suites(
    spark, tmp_path, monkeypatch
):
    statuses = [
        ("gone", "cancelled"),
        ("twin", "cancelled"),
        ("twin", "active"),
        ("open", None),
        (None, "cancelled"),
    ]
    eobs = [
        eob(claim_id, "CARRIER", item(PAID=-1), item(), status=status)
        for claim_id, status in statuses
    ]
    silver_tables = silver.tables(
        samples.resources(
            spark, patient("B1"), *eobs, eob("lost", "CARRIER", item(PAID=9))
        )
    )
    silver_tables["silver_claim_header"] = silver_tables["silver_claim_header"].filter(
        "eob_id IS DISTINCT FROM 'lost'"
    )
    for name, table in silver_tables.items():
        table.write.parquet(f"{tmp_path}/silver/{name.removeprefix('silver_')}")
    uncancelled_headers = silver_tables["silver_claim_header"].filter(
        "claim_status IS DISTINCT FROM 'cancelled'"
    )
    uncancelled_checks = gold_rebuild.run_quality_checks(
        silver_tables | {"silver_claim_header": uncancelled_headers}
    )
    expected_failures = values(uncancelled_checks, "check_name", "failure_count")

    monkeypatch.setattr(stored_silver, "nest", Mock(wraps=stored_silver.nest))
    counts = gold_rebuild.run(spark, f"{tmp_path}/silver", f"{tmp_path}/out")
    assert stored_silver.nest.call_count == 1
    assert (
        values(counts.filter("section = 'quality_without_cancelled'"), "name", "value")
        == expected_failures
    )
    orphan_counts = values(
        counts.filter("name = 'claim_line_without_matching_eob'"), "section", "value"
    )
    assert orphan_counts == {"quality": 3, "quality_without_cancelled": 5}
    components = spark.read.parquet(f"{tmp_path}/out/gold/financial_component_summary")
    assert values(
        components, "adjudication_display", "record_count", "total_amount"
    ) == {"About PAID": (5, -5)}


def test_silver_round_trip_preserves_gold_tables_and_quality_checks(spark, awkward_dir):
    original = materialize(resources(spark, awkward_dir, *silver.CLAIM_PARTS))
    renested = materialize(stored_silver.nest(silver.tables(original)))
    expected, actual = (
        GoldTableBuilder(df, store=lambda _, table: materialize(table)).tables()
        for df in (original, renested)
    )
    for name, table in expected.items():
        assert_same_frames(actual[name], table)
    assert_same_frames(
        quality.run_silver_checks(renested), quality.run_silver_checks(original)
    )


def test_catalog_tables_are_queryable_from_another_session(
    spark, feed, fhir_arguments, tmp_path
):
    spark.sql("CREATE SCHEMA test_gold")
    spark.range(3).write.saveAsTable("test_gold.someone_elses")
    for _ in range(2):
        cli.main(
            [
                "catalog-publish",
                "--claims",
                feed,
                *fhir_arguments,
                "--schema-prefix",
                "test_",
            ]
        )

    new_session = spark.newSession()
    table_counts = {
        layer: len(new_session.sql(f"SHOW TABLES IN test_{layer}").collect())
        for layer in ("bronze", "silver", "gold")
    }
    assert table_counts == {"bronze": 2, "silver": 8, "gold": 13}
    assert new_session.table("test_gold.someone_elses").count() == 3
    patients = new_session.sql(
        "SELECT * FROM test_bronze.fhir_resources WHERE resource_kind = 'Patient'"
    )
    provenance = values(
        patients,
        "original_resource_id",
        "source_type",
        "acquisition_batch = ingestion_run_id",
    )
    assert provenance == {"B1": (None, True)}
    january_lines = new_session.sql(
        "SELECT * FROM test_silver.claim_line WHERE service_month = DATE '2025-01-01'"
    )
    assert values(january_lines, "eob_id", "submitted_amount") == {"E1": 30}
    for pruned_df in (patients, january_lines):
        assert (
            "PartitionFilters: [isnotnull("
            in pruned_df._jdf.queryExecution().executedPlan().toString()
        )
    reports = {
        name: new_session.sql(query)
        for name, query in catalog.get_report_queries("test_").items()
    }
    assert len(reports) == 22
    assert values(reports["gold_high_cost_claims"], "eob_id", "cost_basis_amount") == {
        "E1": 20
    }
    assert reports["monthly_trends"].first().total_paid == 160


@pytest.mark.parametrize("job", ["claims-report", "claims-review", "sql-reports"])
def test_jobs_read_single_csv_feed_in_multiple_partitions(
    spark, fhir_arguments, tmp_path, monkeypatch, configure, job
):
    overrides = [
        {
            "service_date": f"2025-{1 + n % 12:02d}-01",
            "provider_id": f"P{n % 7 * n % 5}",
        }
        for n in range(60)
    ]
    reviews = [
        {
            "review_id": n,
            "claim_id": f"C{n}",
            "outcome": ("cleared", "confirmed")[n % 2],
        }
        for n in range(60)
    ]
    samples.write_table(tmp_path / "reviews.parquet", "claim_reviews", reviews)
    args_by_job = {
        "claims-review": ["--reviews", f"{tmp_path}/reviews.parquet"],
        "sql-reports": fhir_arguments[:4],
    }
    original_read_csv = tables.read_csv
    partition_counts = []

    def read_and_count_partitions(*args, **kwargs):
        df = original_read_csv(*args, **kwargs)
        partition_counts.append(df.rdd.getNumPartitions())
        return df

    monkeypatch.setattr(tables, "read_csv", read_and_count_partitions)
    configure({"spark.sql.files.openCostInBytes": "2000"})
    feed = write_csv(
        tmp_path / "feed.csv",
        samples.feed_rows(*({"diagnosis_code": "I10"} | row for row in overrides)),
    )
    cli.main(
        [
            job,
            "--claims",
            feed,
            "--output",
            f"{tmp_path}/out",
            "--no-multiline",
            *args_by_job.get(job, []),
        ]
    )
    assert partition_counts[0] > 2
    if job == "claims-review":
        assert spark.read.parquet(f"{tmp_path}/out/scores").count() == 60
        return

    def read_report(name: str) -> list[dict]:
        if job == "claims-report":
            return read_csv(tmp_path / "out/tables" / name)
        return pq.read_table(
            sorted((tmp_path / "out/reports" / name).glob("part-*"))
        ).to_pylist()

    trends = [
        (str(row["service_month"]), float(row["total_paid"]))
        for row in read_report("monthly_trends")
    ]
    assert trends == [(f"2025-{month:02d}-01", 400) for month in range(1, 13)]
    paid_totals = [float(row["total_paid"]) for row in read_report("provider_kpis")]
    assert paid_totals == sorted(paid_totals, reverse=True)


@pytest.fixture(scope="module")
def benchmarked(spark, awkward_dir):
    return materialize(claims.claims_benchmarked(spark, awkward_dir))
