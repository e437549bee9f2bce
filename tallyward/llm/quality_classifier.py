"""A quality classifier that feeds pooled random-indexing word vectors into a two-layer neural network.

Every word has a fixed, sparse *index vector* with a few random +1 and -1 entries. A word's vector is the sum of
the index vectors of its neighbours across the corpus (Sahlgren, "An Introduction to Random Indexing", 2005).
Words are hashed into a fixed number of buckets, so model size is independent of the corpus. Case is preserved
and punctuation is tokenized separately, because both help distinguish prose from low-quality text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from tallyward.functions.expressions import double_literal, named_columns
from tallyward.llm.frames import limit_arrow_batches, select_texts
from tallyward.llm.hashing import (
    PUNCTUATION_BYTE_CLASSES,
    WordHashes,
    hash_words,
    mix64,
    split_batches,
)
from tallyward.llm.network import Network, fit_network
from tallyward.operators.relational import broadcast_if_small, first_per_key

DEFAULT_THRESHOLD = 0.3
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Random indexing settings: hash buckets, vector size, non-zeros per index vector and context words per side."""

    buckets: int = 2**15
    dimensions: int = 64
    nonzeros: int = 4
    window: int = 2

    def words(self, texts: pa.Array) -> WordHashes:
        """Tokenize the texts and return the hash bucket of each word."""
        words = hash_words(texts, PUNCTUATION_BYTE_CLASSES)
        return WordHashes(
            (words.hashes % np.uint64(self.buckets)).astype(np.int64), words.bounds
        )

    def index_vectors(self) -> Iterator[tuple[np.ndarray, np.int64]]:
        """Yield the per-bucket dimension indices and the sign of each non-zero index vector entry."""
        random_dims = mix64(
            np.arange(1, self.nonzeros * self.buckets + 1, dtype=np.uint64)
        ) % np.uint64(self.dimensions)
        for entry, dimensions in enumerate(
            random_dims.astype(np.int64).reshape(self.nonzeros, self.buckets)
        ):
            yield dimensions, np.int64(-1 if entry % 2 else 1)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. Scores depend only on the text; null text is scored as an empty string."""

    indexing: RandomIndexingConfig
    vectors: Broadcast
    network: Network

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the calibrated probability that each text is high quality."""
        features = _extract_pooled_features(self.indexing, self.vectors.value, texts)
        # Floating-point error in matrix products varies by row, so round to give identical texts identical scores.
        return pa.array(self.network.probabilities(features).round(9))


def score_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for each input row."""
    scored = select_texts(documents).select(
        "doc_id", _score_column(classifier).alias("score")
    )
    return scored.select(
        "*", *named_columns(predicted=f"int(score >= {double_literal(threshold)})")
    )


def drop_rejected(
    documents: DataFrame,
    classifier: QualityClassifier,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Keep the rows that score at or above the threshold, preserving all columns."""
    return documents.filter(_score_column(classifier) >= threshold)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    indexing: RandomIndexingConfig = RandomIndexingConfig(),
    max_examples: int = 20_000,
) -> QualityClassifier:
    """Fit word vectors on all documents, then train the network on at most ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values, nulls and unknown documents are ignored,
    and conflicting labels for a document are averaged. Examples are sampled by a hash of their id, and a fifth
    are held out for calibration. With no examples, every score is 0.5.
    """
    texts = select_texts(documents)
    vectors = documents.sparkSession.sparkContext.broadcast(
        fit_word_vectors(texts, indexing)
    )
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(target="avg(quality)"))
    )
    sampled_targets = (
        targets.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = first_per_key(
        texts.join(broadcast_if_small(sampled_targets), "doc_id"),
        ["doc_id"],
        ["xxhash64(text)"],
    )
    # Split by text hash so that duplicates cannot leak between the training and calibration sets.
    examples = examples.select(
        "*",
        *named_columns(calibrates=f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0"),
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(
                list(_extract_pooled_features(indexing, vectors.value, batch["text"])),
                pa.list_(pa.float32()),
            )
            yield batch.select(["doc_id", "target", "calibrates"]).append_column(
                "features", features
            )

    schema = "doc_id long, target double, calibrates boolean, features array<float>"
    table = examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _feature_count(indexing))
    )
    network = fit_network(
        features, table["target"].to_numpy(), table["calibrates"].to_numpy()
    )
    return QualityClassifier(indexing, vectors, network)


def fit_word_vectors(
    documents: DataFrame, indexing: RandomIndexingConfig = RandomIndexingConfig()
) -> np.ndarray:
    """Fit an L2-normalized vector per bucket on the full corpus. Buckets with no context words get zero vectors.

    Each task pre-aggregates its texts, so it shuffles at most ``buckets`` rows. The driver collects at most that many.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = select_texts(documents).select("text")
    partial_sums = texts.mapInArrow(
        partial(_sum_context_vectors, indexing), "bucket long, context array<long>"
    )
    sum_expr = "array({})".format(
        ", ".join(f"float(sum(context[{d}]))" for d in range(indexing.dimensions))
    )
    table = (
        partial_sums.groupBy("bucket").agg(*named_columns(context=sum_expr)).toArrow()
    )
    vectors = np.zeros((indexing.buckets, indexing.dimensions), np.float32)
    contexts = table["context"].combine_chunks().flatten().to_numpy()
    vectors[table["bucket"].to_numpy()] = contexts.reshape(-1, indexing.dimensions)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _score_column(classifier: QualityClassifier) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return classifier.scores(texts)

    return score(expr("coalesce(string(text), '')"))


def _sum_context_vectors(
    indexing: RandomIndexingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(indexing.buckets * indexing.dimensions, np.int64)
    index_vectors = list(indexing.index_vectors())
    for batch in split_batches(batches):
        words = indexing.words(batch["text"])
        doc_indices = np.repeat(np.arange(len(batch)), words.counts)
        for distance in range(1, indexing.window + 1):
            same_doc = doc_indices[distance:] == doc_indices[:-distance]
            left = words.hashes[:-distance][same_doc]
            right = words.hashes[distance:][same_doc]
            for word, neighbour in ((left, right), (right, left)):
                row_offsets = word * indexing.dimensions
                for dimensions, sign in index_vectors:
                    np.add.at(sums, row_offsets + dimensions[neighbour], sign)
    contexts = sums.reshape(indexing.buckets, indexing.dimensions)
    nonzero_buckets = np.flatnonzero(contexts.any(axis=1))
    offsets = np.arange(len(nonzero_buckets) + 1, dtype=np.int32) * indexing.dimensions
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "context": pa.ListArray.from_arrays(
                offsets, contexts[nonzero_buckets].ravel()
            ),
        }
    )


def _feature_count(indexing: RandomIndexingConfig) -> int:
    return 2 * indexing.dimensions + 3 + indexing.window


def _extract_pooled_features(
    indexing: RandomIndexingConfig, vectors: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return one feature row per text: word vector mean and standard deviation, log-scaled total, distinct and
    effective word counts, and the word repeat rate at each window distance. Texts with no words get all zeros.
    """
    features = np.zeros((len(texts), _feature_count(indexing)), np.float32)
    batches = split_batches([pa.record_batch({"text": texts})])
    for row, words in zip(
        features,
        (w for batch in batches for w in indexing.words(batch["text"]).by_text()),
    ):
        if len(words):
            buckets, counts = np.unique(words, return_counts=True)
            frequencies = counts / len(words)
            word_vectors = vectors[buckets].astype(np.float64)
            mean = frequencies @ word_vectors
            std = np.sqrt(frequencies @ np.square(word_vectors - mean))
            log_counts = np.log1p(
                [len(words), len(buckets), 1 / (frequencies @ frequencies)]
            )
            repeat_rates = [
                np.count_nonzero(words[d:] == words[:-d]) / len(words)
                for d in range(1, indexing.window + 1)
            ]
            row[:] = np.concatenate([mean, std, log_counts, repeat_rates])
    return features
