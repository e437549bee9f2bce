"""Tests for the query plan properties needed to scale to large, skewed data."""

from types import SimpleNamespace

import pytest

from tallyward.operators import relational
from tallyward.operators.claims import summaries
from tallyward.operators.relational import BROADCAST_BYTES_SETTING, broadcast_if_small
from tallyward.plans import sql_reports
from tallyward.plans.inputs import load_benchmarked_claims, load_curated_resources
from tallyward.queries import (
    bronze,
    claims,
    definitions,
    gold,
    providers,
    scenarios,
    silver,
)
from tallyward.queries.locations import fhir_locations
from tallyward.sources import scratch
from tallyward.sources.filesystem import glob_paths
from tallyward.streaming import landing
from tests import awkward, samples
from tests.comparing import (
    assert_matches_sql,
    assert_same_frames,
    get_operator_metrics,
    values,
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return plan(df).count("Exchange hashpartitioning")


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir):
    for query in (claims.claims_clean, silver.silver_claim_header):
        df = query(spark, sample_dir)
        assert "row_number(), 1, Partial" in plan(df)
        assert count_shuffles(df) == 1


def test_report_prunes_unused_columns(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    read_schema = plan(claims.reimbursement_monthly(spark, sample_dir)).split(
        "ReadSchema"
    )[1]
    assert "paid_amount" in read_schema
    assert "diagnosis_code" not in read_schema


def test_benchmarking_does_not_reshuffle_claims(spark, sample_dir):
    assert count_shuffles(claims.claims_benchmarked(spark, sample_dir)) == 1


def test_multi_file_feed_shuffles_only_duplicate_claims(spark, tmp_path):
    duplicates = [
        {"claim_id": "C0", "paid_amount": "1"},
        {"claim_id": "C1", "paid_amount": "2"},
    ]
    rows = samples.feed_rows({"member_id": None}, *[{}] * 499, *duplicates)
    num_files = spark.sparkContext.defaultParallelism
    for i in range(num_files):
        samples.write_table(
            tmp_path / f"{i}.parquet", "claim_extract", rows[i::num_files]
        )
    clean_df = load_benchmarked_claims(spark, str(tmp_path))
    assert sum(get_operator_metrics(clean_df, "Exchange", "shuffleRecordsWritten")) <= 2
    assert values(clean_df, "claim_id", "paid_amount") == {
        f"C{i}": 80 for i in range(500)
    } | {"C0": 1}


@pytest.mark.parametrize("words", [1, 1000])
def test_in_place_deduplication_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(relational, "_BITMAP_WORDS", words)
    df = spark.range(1000).selectExpr(
        "if(id % 50 = 0, NULL, string(id % 900)) AS key", "id"
    )
    with_duplicates_df = df.union(df.filter("id % 97 = 0"))
    deduplicated_df = relational.first_per_key_in_place(
        with_duplicates_df, ["key"], ["id"]
    )
    assert_same_frames(deduplicated_df, df.groupBy("key").min("id").toDF("key", "id"))


@pytest.fixture(scope="module")
def claims_of_many_members(spark):
    amounts = (
        "billed_amount",
        "allowed_amount",
        "paid_amount",
        "member_responsibility",
        "medicare_benchmark_amount",
    )
    overrides = {
        name: f"pmod(xxhash64(id, '{name}'), 1000000) / 100"
        for name in (*amounts, "member_months")
    }
    overrides["member_id"] = "concat(member_id, id)"
    replicated_df = spark.range(0, 40_000, 1, 2).crossJoin(
        samples.claims(spark, {}).hint("broadcast")
    )
    select_exprs = (
        f"{overrides.get(name, name)} AS {name}" for name in replicated_df.columns
    )
    return scratch.write_and_reload(
        replicated_df.selectExpr(*select_exprs),
        scratch.new_scratch_path(spark, "claims"),
    )


def shuffled_bytes(df) -> int:
    return sum(get_operator_metrics(df, "Exchange", "shuffleBytesWritten"))


def test_summary_does_not_shuffle_partial_aggregates_per_member(claims_of_many_members):
    members_df = claims_of_many_members.select("service_month", "member_id").distinct()
    assert shuffled_bytes(
        summaries.monthly_trends(claims_of_many_members)
    ) < 2 * shuffled_bytes(members_df)


@pytest.mark.parametrize(
    "report",
    [
        "claims_summary_by_segment",
        "monthly_trends",
        "pmpm_by_segment",
        "provider_kpis",
        "utilization_summary",
    ],
)
def test_sql_report_does_not_shuffle_partial_aggregates_per_member(
    spark, claims_of_many_members, report
):
    def measure_shuffle(df) -> int:
        df.createOrReplaceTempView("claims_clean")
        return shuffled_bytes(spark.sql(sql_reports.report_texts()[report]))

    zeroed = (
        f"0 * {name} AS {name}" if dtype == "double" else name
        for name, dtype in claims_of_many_members.dtypes
    )
    assert measure_shuffle(claims_of_many_members) < 1.1 * measure_shuffle(
        claims_of_many_members.selectExpr(*zeroed)
    )


def test_staged_resources_are_shuffled_only_if_duplicated(spark, tmp_path):
    bundle = samples.bundle(
        *(samples.patient(f"B{i}", gender="female") for i in range(50))
    )
    data_dir = samples.write_tables(
        tmp_path,
        fhir_files=samples.file_rows(bundle, samples.patient("B0", gender="male")),
    )
    with scratch.staging(spark) as stage:
        curated_df = load_curated_resources(
            spark, stage=stage, **fhir_locations(data_dir)
        )
        assert (
            sum(get_operator_metrics(curated_df, "Exchange", "shuffleRecordsWritten"))
            <= 2
        )
        assert values(curated_df, "patient_id", "gender") == {
            f"B{i}": "female" for i in range(50)
        }


def test_gold_queries_do_not_join_claims_to_child_records(spark, sample_dir):
    for query in (
        gold.gold_claim_type_summary,
        gold.gold_service_cost,
        gold.gold_provider_reimbursement,
    ):
        assert "Join" not in plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [("1000000", "BroadcastHashJoin"), ("100000", "SortMergeJoin(skew=true)")],
)
def test_lookup_uses_broadcast_join_below_size_limit_and_skew_join_above(
    spark, configure, limit, strategy
):
    configure(
        {
            BROADCAST_BYTES_SETTING: limit,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "repeat('x', 200) AS text")
    joined_df = facts_df.join(broadcast_if_small(lookup_df), "key")
    assert joined_df.toArrow().num_rows == 60_000
    assert strategy in plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        providers.provider_efficiency,
        scenarios.scenario_contract_change,
        gold.gold_high_cost_claims,
        gold.gold_spending_concentration,
    ],
)
def test_results_match_sql_when_data_exceeds_single_task_and_broadcast_limits(
    spark, awkward_dir, as_if_large, query
):
    assert_matches_sql(
        query(spark, awkward_dir).toArrow(),
        definitions.build_standalone_sql(query.__name__),
        awkward_dir,
    )


@pytest.mark.parametrize("unused_codes", [22, 3000])
@pytest.mark.parametrize(
    "query",
    [
        silver.silver_claim_line_financial,
        bronze.profile_field_availability,
        bronze.profile_financial_codes,
    ],
)
def test_code_dictionary_size_and_duplicates_do_not_change_plan(
    spark, awkward_dir, tmp_path, query, unused_codes
):
    unused_rows = [
        samples.ADJUDICATION_CODES[0] | {"adjudication_code": f"UNUSED{n}"}
        for n in range(unused_codes)
    ]
    codes = [*unused_rows, *samples.ADJUDICATION_CODES * 2, {"description": "No code"}]
    data_dir = samples.write_tables(
        tmp_path, **awkward.tables(seed=1), adjudication_codes=codes
    )
    df = query(spark, data_dir)
    baseline = plan(query(spark, awkward_dir))
    assert [plan(df).count(node) for node in ("Join", "Scan")] == [
        baseline.count(node) for node in ("Join", "Scan")
    ]
    assert_matches_sql(
        df.toArrow(), definitions.build_standalone_sql(query.__name__), awkward_dir
    )


def test_rejects_conflicting_code_mappings(spark, tmp_path):
    codes = [
        *samples.ADJUDICATION_CODES,
        samples.ADJUDICATION_CODES[0] | {"adjudication_code": "PAID"},
    ]
    with pytest.raises(ValueError, match="several meanings to: PAID"):
        silver.silver_claim_line(
            spark, samples.write_tables(tmp_path, adjudication_codes=codes)
        )


def test_micro_batches_keep_adaptive_execution_enabled_for_skew_handling(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/landing")
    stream_df = landing.read_landing(spark, f"{tmp_path}/landing", "id BIGINT")
    plans = []
    query = landing.for_each_batch(
        stream_df, lambda batch, _: plans.append(plan(batch.distinct())), str(tmp_path)
    )
    query.awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            scratch.CHECKPOINT_SETTING: str(tmp_path),
        }
    )
    with scratch.staging(spark) as stage:
        staged_file = stage(spark.range(3)).inputFiles()[0]
        assert str(tmp_path) in staged_file
        assert glob_paths(spark, staged_file)
    assert not glob_paths(spark, staged_file)
