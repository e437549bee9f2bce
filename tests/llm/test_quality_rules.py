"""Tests for text statistics and the label model. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest

from tallyward.llm import queries, statements
from tallyward.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)
from tallyward.sources.tables import read_table
from tests.comparing import assert_matches_sql, values
from tests.llm.texts import (
    make_documents,
    edge_case_rows,
    prose,
    make_documents_with_ids,
)


def expected_quality_metrics(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "b ", "b\n", "\n", "🙂<\t", "\u00a0\r\n"]
    rows = [
        *edge_case_rows(),
        *((n, "".join(rng.choices(parts, k=n % 60))) for n in range(10, 200)),
    ]
    result_rows = evaluate_quality(make_documents_with_ids(spark, rows)).collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = Counter(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        Counter(tuple(row[column] for column in columns) for row in result_rows)
        == expected
    )
    assert not any(row.kept for row in result_rows if row.base_failed)


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.8, 0.6, 0.55)

    def sample_votes() -> tuple[int, ...]:
        true_label = GOOD if rng.random() < 0.7 else BAD
        return tuple(
            rng.choices(
                (ABSTAIN, true_label, -true_label), (0.4, accuracy, 1 - accuracy)
            )[0]
            for accuracy in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes() for _ in range(40_000)), len(accuracies)
    )
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )
    assert model.posterior((GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.9
    assert model.posterior((BAD, ABSTAIN, ABSTAIN, GOOD, GOOD)) < 0.3


def test_single_negative_vote_does_not_reject_document(spark):
    low_quality_texts = [prose(seed).replace(" ", " | ") for seed in range(200, 230)]
    unpunctuated = prose(300, 150).replace(".", "")
    result_df = evaluate_quality(
        make_documents(
            spark, [unpunctuated, *map(prose, range(100)), *low_quality_texts]
        )
    )
    assert values(result_df, "doc_id", "kept") == {
        doc_id: doc_id <= 100 for doc_id in range(131)
    }
    assert result_df.filter("doc_id = 0").first().votes.sentences == BAD


def test_drops_only_rejected_rows_when_ids_are_duplicated(spark):
    clean_rows = [
        (3, prose(3)),
        (3, prose(3)),
        (None, prose(5)),
        *((seed, prose(seed)) for seed in range(10, 110)),
    ]
    low_quality_rows = [
        (0, None),
        (None, ""),
        *((seed, prose(seed).replace(" ", " | ")) for seed in range(10, 40)),
    ]
    df = make_documents_with_ids(spark, clean_rows + low_quality_rows)
    filtered_df = drop_low_quality(df)
    assert filtered_df.dtypes == df.dtypes
    assert Counter((row.doc_id, row.text) for row in filtered_df.collect()) == Counter(
        clean_rows
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    assert all(
        row.kept
        for row in evaluate_quality(
            make_documents(spark, map(prose, range(50)))
        ).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []
    assert drop_low_quality(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_unseen_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df.toArrow(),
        statements.TEXT_STATISTICS_SQL,
        sample_dir,
        ["kept", "probability"],
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.98
    assert retention_by_label[0] < 0.15
