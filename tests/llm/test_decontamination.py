"""Tests for detecting benchmark contamination in documents. The benchmark items are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from tallyward.llm import queries
from tallyward.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    join_within_radius,
)
from tests.comparing import run_sql, values
from tests.llm.texts import (
    make_documents,
    replace_random_words,
    edge_case_rows,
    prose,
    make_documents_with_ids,
)

INSTRUCTION = "Read the passage below with care and then choose the one best answer to the question."
ITEMS = [
    prose(900, 14),
    prose(901, 59),
    prose(902, 120),
    *(f"{INSTRUCTION} {prose(n, 12)}" for n in range(903, 909)),
]


def make_benchmark(spark, rows=tuple(enumerate(ITEMS))):
    return spark.createDataFrame(list(rows), "item_id long, text string").selectExpr(
        "*", "0 AS words", "0 AS size"
    )


def best_windows(text: str, item_texts=tuple(ITEMS)) -> dict[int, tuple[float, int]]:
    """Return each item's highest weighted word coverage in any text window, and the first offset that reaches it."""

    def get_shingles(words: list[str]) -> list[tuple]:
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    words, *items = (
        re.findall(r"[^\W_]+", content.lower()) for content in (text, *item_texts)
    )
    item_counts = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    best_matches = {}
    for item_id, item in enumerate(items):
        shingles_by_word = [
            set(get_shingles(item[max(pos - 4, 0) : pos + 5]))
            for pos in range(len(item))
        ]
        weights = [
            int(1000 * math.log(1 + len(items) / max(map(item_counts.get, shingles))))
            for shingles in shingles_by_word
        ]
        starts = range(max(len(words) - len(item), 0) + 1)
        windows = (
            set(get_shingles(words[start : start + len(item)])) for start in starts
        )
        scores = [
            sum(
                weight
                for weight, shingles in zip(weights, shingles_by_word)
                if shingles & window
            )
            for window in windows
        ]
        best_matches[item_id] = (max(scores) / sum(weights), scores.index(max(scores)))
    return best_matches


def best_similarities(text: str) -> dict[int, float]:
    """Return each item's highest weighted similarity to any window of the text."""
    return {
        item_id: similarity for item_id, (similarity, _) in best_windows(text).items()
    }


def test_leaks_match_brute_force_search(spark):
    passages = [
        *ITEMS,
        ITEMS[1].upper().replace(" ", " ,\n"),
        f"{ITEMS[0]} {prose(1, 3)} {ITEMS[2]}",
        *(
            replace_random_words(ITEMS[2], seed, edits)
            for seed, edits in enumerate((1, 1, 2, 4, 9))
        ),
        ITEMS[1][: len(ITEMS[1]) // 2],
        f"{INSTRUCTION} {prose(2, 12)}",
        "",
    ]
    texts = [
        f"{prose(n, 7 * n)} {passage} {prose(-n - 50, 30)}"
        for n, passage in enumerate(passages)
    ]
    texts += [ITEMS[0], ITEMS[1].rsplit(" ", 2)[0]]
    actual = values(
        find_leaks(make_documents(spark, texts), make_benchmark(spark)),
        "doc_id",
        "leaks",
    )
    for doc_id, text in enumerate(texts):
        expected = {
            item_id: similarity
            for item_id, similarity in best_similarities(text).items()
            if similarity >= 0.8
        }
        assert {
            leak.item_id: leak.similarity for leak in actual[doc_id]
        } == pytest.approx(expected)
    assert [tuple(leak) for leak in actual[1]] == [(1, 7, 59, 1.0)]


def test_edit_reduces_similarity_only_by_affected_words(spark):
    # Deliberately corrupted copies of a synthetic item.
    item = prose(910, 40).split()
    copies = [
        [*item[:20], "other", *item[21:]],
        [*item[:20], *item[21:]],
        [*item[:20], "other", *item[20:]],
        ["other" if pos in range(5, 35, 6) else word for pos, word in enumerate(item)],
        [*item[:16], *item[24:]],
        [*item[:16], *item[25:]],
        [*item[:20], prose(3, 40), *item[20:]],
        item,
    ]
    documents_df = make_documents(
        spark, [" ".join([prose(1), *copy, prose(2)]) for copy in copies]
    )
    benchmark_df = make_benchmark(spark, [(0, " ".join(item))])

    def get_similarities(config: LeakSearchConfig) -> dict[int, float]:
        return {
            row.doc_id: leak.similarity
            for row in find_leaks(documents_df, benchmark_df, config).collect()
            for leak in row.leaks
        }

    assert get_similarities(LeakSearchConfig()) == {
        0: 39 / 40,
        1: 39 / 40,
        2: 39 / 40,
        3: 35 / 40,
        4: 32 / 40,
        7: 1.0,
    }
    assert get_similarities(LeakSearchConfig(radius=0)) == {7: 1.0}


def test_shared_and_repeated_phrases_cause_no_missed_windows(spark, as_if_large):
    # Synthetic items with shared and repeated phrases, plus deliberately corrupted copies.
    rng = random.Random(0)
    phrases = [INSTRUCTION, *(prose(n, 3 + n) for n in range(9))]
    items = [
        " ".join([*rng.choices(phrases, k=3), prose(920 + n, 1 + n)]) for n in range(12)
    ]

    def corrupt_item(item: str) -> str:
        words = item.split()
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = ["other"] * rng.randint(0, 2)
        return " ".join([*words, *["filler"] * rng.choice([0, 3, 90])])

    texts = [
        " ".join(map(corrupt_item, rng.choices(items, k=rng.randint(1, 3))))
        for _ in range(120)
    ]
    actual = values(
        find_leaks(
            make_documents(spark, texts), make_benchmark(spark, enumerate(items))
        ),
        "doc_id",
        "leaks",
    )
    for doc_id, text in enumerate(texts):
        expected = {
            item_id: best
            for item_id, best in best_windows(text, items).items()
            if best[0] >= 0.8
        }
        assert {
            leak.item_id: (leak.similarity, leak.first_word) for leak in actual[doc_id]
        } == expected


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (15, 8), (11, 4)])
def test_join_returns_exactly_the_pairs_within_hamming_radius(spark, radius, blocks):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(12)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n))
        for n in [0, 1, *[radius] * 9, radius + 1] * 12
    )
    probes = {item ^ next(flip_masks) for item in items for _ in range(12)}

    def make_df(fingerprints, column: str):
        return spark.createDataFrame(
            [(1, bits - 2**63) for bits in fingerprints], f"size int, {column} long"
        )

    config = LeakSearchConfig(radius=radius, blocks=blocks)
    actual = join_within_radius(
        make_df(probes, "fingerprint"), make_df(items, "item_fingerprint"), config
    ).collect()
    pairs = sorted(
        (row.fingerprint + 2**63, row.item_fingerprint + 2**63) for row in actual
    )
    assert pairs == sorted(
        (probe, item)
        for probe in probes
        for item in items
        if (probe ^ item).bit_count() <= radius
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, as_if_large):
    items = [
        (0, None),
        (1, " ?! "),
        (2, ITEMS[0]),
        (2, ITEMS[0]),
        (None, ITEMS[1]),
        (3, "Zebras yawn widely"),
    ]
    rows = [
        *edge_case_rows(),
        (None, ITEMS[0]),
        (10, ITEMS[1]),
        (11, "So zebras yawn, widely."),
        (12, "Zebras yawn"),
    ]
    rows += [(13, f"{ITEMS[0]} " * 2000)] * 2
    actual = find_leaks(
        make_documents_with_ids(spark, rows), make_benchmark(spark, items)
    ).collect()
    assert len(actual) == len(rows)
    flagged = Counter((row.doc_id, *row.item_ids) for row in actual if row.contaminated)
    assert flagged == {(None, 2): 1, (10, None): 1, (11, 3): 1, (13, 2): 2}


def test_drops_only_contaminated_rows(spark):
    documents_df = make_documents_with_ids(
        spark, [*edge_case_rows(), (4, f"{prose(1)} {ITEMS[0]}")]
    )
    clean_df = drop_contaminated(documents_df, make_benchmark(spark))
    assert clean_df.dtypes == documents_df.dtypes
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        edge_case_rows()
    )


def test_empty_inputs_return_no_leaks(spark):
    assert find_leaks(make_documents(spark, []), make_benchmark(spark)).collect() == []
    assert values(
        find_leaks(make_documents(spark, ITEMS[:1]), make_benchmark(spark, [])),
        "doc_id",
        "contaminated",
    ) == {0: False}


def test_query_finds_all_verbatim_matches(spark, sample_dir):
    exact_matches = run_sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        sample_dir,
    )
    actual = values(queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_ids")
    assert exact_matches.num_rows > 0
    assert all(
        pair["item_id"] in actual[pair["doc_id"]] for pair in exact_matches.to_pylist()
    )
    assert sum(map(len, actual.values())) <= 1.2 * exact_matches.num_rows
