"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyward.llm.line_dedup import (
    LineDedupConfig,
    dedup_lines,
    drop_duplicate_lines,
    within_edit_distance,
)
from tests.comparing import values
from tests.llm.texts import (
    make_documents,
    edge_case_rows,
    prose,
    make_documents_with_ids,
)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(texts: list[str], config: LineDedupConfig) -> dict[int, str]:
    def is_match(left: list, right: list) -> bool:
        max_edits = (
            config.max_edits if min(len(left), len(right)) >= config.min_words else 0
        )
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    seen_lines, result = [], {}
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            words = line.encode().split()
            if not words or not any(
                is_match(words, seen_words) for seen_words in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.append(words)
        result[doc_id] = "\n".join(retained_lines)
    return result


def make_mutated_documents(seed: int) -> list[str]:
    """Generate documents whose lines are within three edits of a few base lines drawn from a tiny vocabulary."""
    rng = random.Random(seed)
    base_lines = [rng.choices("abcd", k=rng.randint(2, 14)) for _ in range(70)]

    def make_line() -> str:
        words = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcde", k=rng.randint(0, 1)
            )
        return rng.choice([" ", "\t "]).join(words)

    return ["\n".join(make_line() for _ in range(rng.randint(1, 8))) for _ in range(80)]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, max_edits):
    texts = make_mutated_documents(max_edits)
    config = LineDedupConfig(max_edits, min_words=4)
    assert values(
        dedup_lines(make_documents(spark, texts), config), "doc_id", "text"
    ) == brute_force_dedup(texts, config)


def test_keeps_only_first_occurrence_of_templated_line(spark, as_if_large):
    texts = [
        f"{prose(number, 12)}\nThis page was viewed {number} times since it went online"
        for number in range(400)
    ]
    removed_lines = values(
        dedup_lines(make_documents(spark, texts)), "doc_id", "removed_lines"
    )
    assert removed_lines == {0: []} | dict.fromkeys(range(1, 400), [1])


def test_shared_deletion_variant_does_not_imply_match(spark):
    texts = ["a b c d e f g h i j", "a b c d e f g i h j"]
    assert values(dedup_lines(make_documents(spark, texts)), "doc_id", "text") == dict(
        enumerate(texts)
    )


def test_deduplicates_long_lines_of_one_repeated_word(spark):
    texts = ["la " * 30_000, "la " * 30_001, "la " * 29_990]
    assert values(
        dedup_lines(make_documents(spark, texts)), "doc_id", "removed_lines"
    ) == {0: [], 1: [0], 2: []}


@given(
    st.lists(st.sampled_from("ab"), max_size=7),
    st.lists(st.sampled_from("ab"), max_size=7),
    st.integers(0, 3),
)
def test_within_edit_distance_matches_reference(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_edge_case_rows_are_unchanged(spark):
    actual = dedup_lines(make_documents_with_ids(spark, edge_case_rows())).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        edge_case_rows()
    )
    assert not any(row.removed_lines for row in actual)


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [
        (None, "one"),
        (1, "one\n\ntwo"),
        (2, "two\n \none"),
        (3, "two\nthree"),
        (4, None),
        (5, ""),
    ]
    documents_df = make_documents_with_ids(spark, rows)
    deduped_df = drop_duplicate_lines(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert values(deduped_df, "doc_id", "text") == {
        1: "one\n\ntwo",
        3: "three",
        4: None,
        5: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
