"""Tests for sharding, compared against a global greedy assignment of all groups."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyward.llm import queries
from tallyward.llm.sharding import assign_shards, plan_lanes, write_shards
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    make_documents,
    edge_case_rows,
    make_documents_with_ids,
)


def make_skewed_corpus() -> list[str]:
    """Return texts with skewed sizes, a third of which are duplicates of a single text."""
    rng = random.Random(0)
    texts = [f"{i} " + "é" * int(rng.lognormvariate(4, 1.2)) for i in range(1500)]
    return [*texts, *rng.choices(texts, k=500), *["a copy " * 30] * 1000]


def greedy_shard_loads(texts: list[str], num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(
        ((len(text.encode()) + 8) * count for text, count in Counter(texts).items()),
        reverse=True,
    ):
        loads[loads.index(min(loads))] += size
    return sorted(loads)


def validate_and_get_loads(rows: list) -> list[int]:
    """Assert that each group is in one shard and slots are contiguous, then return the sorted shard loads."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        shards_by_group[row.size, row.text_crc32].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def test_single_lane_matches_greedy_baseline(spark):
    assert validate_and_get_loads(
        assign_shards(make_documents(spark, make_skewed_corpus()), 7).collect()
    ) == greedy_shard_loads(make_skewed_corpus(), 7)


def test_multiple_lanes_balance_load_and_isolate_oversized_group(spark, as_if_large):
    *other_loads, max_load = validate_and_get_loads(
        assign_shards(
            make_documents(spark, make_skewed_corpus()), 7, groups_per_lane=300
        ).collect()
    )
    *baseline_loads, baseline_max_load = greedy_shard_loads(make_skewed_corpus(), 7)
    assert max_load == baseline_max_load
    assert max(other_loads) <= 1.005 * max(baseline_loads)


def test_lane_banks_balance_many_shards_close_to_greedy_baseline(spark):
    rng = random.Random(1)
    texts = [f"{i} " + "x" * int(rng.lognormvariate(4, 1)) for i in range(20_000)] + [
        "a copy"
    ] * 10_000
    assert plan_lanes(20_001, 150, groups_per_lane=2500) == (5, 2)
    *other_loads, max_load = validate_and_get_loads(
        assign_shards(make_documents(spark, texts), 150, groups_per_lane=2500).collect()
    )
    *baseline_loads, baseline_max_load = greedy_shard_loads(texts, 150)
    assert (len(other_loads), max_load) == (149, baseline_max_load)
    assert 0.995 * min(baseline_loads) <= min(other_loads) and max(
        other_loads
    ) <= 1.005 * max(baseline_loads)


@pytest.mark.parametrize("shards", [1, 24, 1000, 62_499, 100_000, 1_000_000])
def test_large_corpus_uses_many_lanes_for_any_shard_count(shards):
    num_banks, lanes_per_bank = plan_lanes(25_000_000_000, shards)
    assert num_banks * lanes_per_bank >= 1000


def test_write_shards_preserves_columns_and_slot_order(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_documents_with_ids(
        spark, [*edge_case_rows(), *enumerate(make_skewed_corpus()[::10], 10)]
    )
    output_dir = tmp_path / "shards"
    write_shards(df, str(output_dir), 4)
    written = {}
    for shard in range(4):
        files = sorted(output_dir.glob(f"shard={shard}/*.parquet"))
        for slot, row in enumerate(
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ):
            assert set(row) == {"doc_id", "text", *CONFLICTING_COLUMNS} - {"shard"}
            written[shard, slot] = row["doc_id"], zlib.crc32(
                (row["text"] or "").encode()
            )
    assert written == {
        (row.shard, row.slot): (row.doc_id, row.text_crc32)
        for row in assign_shards(df, 4).collect()
    }


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    write_shards(make_documents(spark, []), str(tmp_path / "shards"), 3)
    assert not list(tmp_path.glob("shards/shard=*"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_documents(spark, ["text"]), str(tmp_path / "shards"), 3)


def test_custom_group_by_expression_colocates_rows(spark):
    rows = assign_shards(
        make_documents(spark, make_skewed_corpus()[:200]), 3, group_by="doc_id % 10"
    ).collect()
    assert len({(row.doc_id % 10, row.shard) for row in rows}) == 10


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = assign_shards(make_documents_with_ids(spark, edge_case_rows()), 24).collect()
    validate_and_get_loads(rows)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    expected = Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == expected


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 3).collect() == []


def test_query_produces_24_balanced_shards(spark, sample_dir):
    loads = validate_and_get_loads(queries.balanced_shards(spark, sample_dir).collect())
    assert len(loads) == 24
    assert loads[-1] <= 1.01 * loads[0]
