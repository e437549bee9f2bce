"""Tests for the quality classifier, using held-out labels and synthetic low-quality text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm import queries
from tallyward.llm.network import fit_temperature, fit_network
from tallyward.llm.quality_classifier import (
    RandomIndexingConfig,
    drop_rejected,
    fit_quality_classifier,
    score_quality,
    fit_word_vectors,
)
from tallyward.sources.tables import read_table
from tests.comparing import values
from tests.llm.texts import (
    make_documents,
    edge_case_rows,
    prose,
    make_documents_with_ids,
)

SMALL_INDEXING = RandomIndexingConfig(buckets=512, dimensions=16)


def make_low_quality_text(seed: int) -> str:
    return prose(seed).replace(" ", " ### ")


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "'extra' AS text", "0 AS target"
    )


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        prose(seed) if seed % 2 else make_low_quality_text(seed) for seed in range(200)
    ]
    label_rows = [
        *((seed, seed % 2) for seed in range(200)),
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    return fit_quality_classifier(
        make_documents(spark, texts), make_labels(spark, label_rows), SMALL_INDEXING
    )


def test_word_vectors_sum_index_vectors_in_context_window(spark):
    texts = [prose(1), "", "alone", "Two, words!", prose(2)]
    index_vectors = np.zeros((SMALL_INDEXING.buckets, SMALL_INDEXING.dimensions))
    for dimensions, sign in SMALL_INDEXING.index_vectors():
        index_vectors[np.arange(SMALL_INDEXING.buckets), dimensions] += sign
    context_sums = np.zeros_like(index_vectors)
    for words in SMALL_INDEXING.words(pa.array(texts)).by_text():
        for position, word in enumerate(words):
            context_sums[word] += (
                index_vectors[words[max(position - 2, 0) : position + 3]].sum(axis=0)
                - index_vectors[word]
            )
    expected = context_sums / np.maximum(
        np.linalg.norm(context_sums, axis=1, keepdims=True), 1
    )
    np.testing.assert_allclose(
        fit_word_vectors(make_documents(spark, texts), SMALL_INDEXING),
        expected,
        atol=1e-6,
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(float)
    calibration_mask = np.arange(2000) % 5 == 0
    network = fit_network(features[:1500], targets[:1500], calibration_mask[:1500])
    assert (
        np.mean((network.probabilities(features[1500:]) > 0.5) == targets[1500:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=20_000)
    targets = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_drops_unseen_low_quality_text_and_preserves_columns(spark, classifier):
    df = make_documents(spark, [prose(500), make_low_quality_text(501), prose(502)])
    filtered_df = drop_rejected(df, classifier)
    assert filtered_df.dtypes == df.dtypes
    assert values(filtered_df, "doc_id", "score") == {0: "extra", 2: "extra"}


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    scored_rows = score_quality(
        make_documents_with_ids(spark, [*edge_case_rows(), (9, prose(5))]), classifier
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        [9, *(doc_id for doc_id, _ in edge_case_rows())]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[0] == scores[1]
    assert scores[None] == scores[9]


def test_scores_default_to_half_without_training_data(spark):
    untrained = fit_quality_classifier(
        make_documents(spark, []), make_labels(spark, []), SMALL_INDEXING
    )
    assert score_quality(make_documents(spark, []), untrained).collect() == []
    assert values(
        score_quality(make_documents(spark, [None, prose(1)]), untrained),
        "doc_id",
        "score",
    ) == {0: 0.5, 1: 0.5}


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out_df = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
    )
    retention_by_label = dict(held_out_df.collect())
    assert retention_by_label[1] > 0.97
    assert retention_by_label[0] < 0.25

    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HOLDOUT_CONDITION}, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    retrained_scores = values(
        queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert retrained_scores == pytest.approx(
        values(scores_df, "doc_id", "score"), abs=1e-6
    )
