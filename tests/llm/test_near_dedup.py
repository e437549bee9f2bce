"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tallyward.llm import queries, statements
from tallyward.llm.components import connected_components
from tallyward.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_matches_sql, values
from tests.llm.texts import (
    make_documents,
    replace_random_words,
    edge_case_rows,
    prose,
    make_documents_with_ids,
)


def shingles(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(
    texts: list[str], width: int = 5
) -> dict[int, tuple[int, int]]:
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for doc_id, doc_shingles in enumerate(shingle_sets):
        for other_id, other_shingles in enumerate(shingle_sets[:doc_id]):
            if doc_shingles and 100 * len(doc_shingles & other_shingles) >= 80 * len(
                doc_shingles | other_shingles
            ):
                min_label, max_label = sorted((labels[other_id], labels[doc_id]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return {
        doc_id: (len(doc_shingles), labels[doc_id])
        for doc_id, doc_shingles in enumerate(shingle_sets)
    }


def collect_components(df) -> dict:
    return values(df, "doc_id", "n_shingles", "component_id")


def make_near_duplicate_corpus() -> list[str]:
    """Generate variants near the similarity threshold, a chain of edited copies, and texts sharing only a passage."""
    variants = [
        replace_random_words(prose(1, 200), seed, 1 + seed % 6) for seed in range(90)
    ]
    edit_chain = [prose(2, 200)]
    for seed in range(100, 130):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    overlapping = [
        f"{prose(3, 80)} {prose(seed, 5 + seed % 30)}" for seed in range(200, 260)
    ]
    texts = [
        *variants,
        *edit_chain,
        *overlapping,
        *[prose(4)] * 90,
        prose(4).upper(),
        "Two words",
        "two\n words",
        "words two",
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert collect_components(
        find_near_duplicates(make_documents(spark, texts))
    ) == brute_force_components(texts)


def test_components_match_brute_force_with_multiple_tiles_and_no_broadcast(
    spark, as_if_large
):
    texts = make_near_duplicate_corpus()
    config = MinHashConfig(shingle_words=4, tile_shingles=700)
    assert collect_components(
        find_near_duplicates(make_documents(spark, texts), config)
    ) == brute_force_components(texts, 4)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "f g h", "f g h i"]
    actual_df = find_near_duplicates(
        make_documents(spark, texts), MinHashConfig(shingle_words=1)
    )
    assert values(actual_df, "doc_id", "component_id", "kept") == {
        0: (0, True),
        1: (0, False),
        2: (2, True),
        3: (3, True),
    }


def test_false_negative_rate_at_threshold_is_negligible():
    assert MinHashConfig().miss_probability(0.8) < 2e-6
    assert MinHashConfig().miss_probability(0.3) == pytest.approx(0.972, abs=0.001)


def test_returns_one_result_per_edge_case_row(spark):
    rows = [*edge_case_rows(), (9, prose(5))]
    actual = find_near_duplicates(make_documents_with_ids(spark, rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (None, 9)
    ]
    assert {row.doc_id for row in actual if row.n_shingles == 0} == {0, 1, 2}


def test_keeps_one_complete_row_per_component(spark):
    documents_df = make_documents_with_ids(spark, [*edge_case_rows(), (9, prose(4))])
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        set(edge_case_rows())
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("shuffled", [False, True])
def test_chain_and_hub_components_are_rooted_at_min_node(spark, shuffled):
    chain = random.Random(1).sample(range(200), 200) if shuffled else list(range(200))
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7, 7),
        (1000, 1000),
    ]
    roots = values(
        connected_components(spark.createDataFrame(edges, "node long, other long")),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert_matches_sql(actual, statements.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
