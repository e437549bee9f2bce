"""Predefined queries that each apply one corpus operator to a full table in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.expressions import named_columns
from tallyward.llm import warc
from tallyward.llm.decontamination import find_leaks
from tallyward.llm.line_dedup import dedup_lines
from tallyward.llm.near_dedup import MinHashConfig, find_near_duplicates
from tallyward.llm.packing import pack_documents
from tallyward.llm.quality_classifier import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from tallyward.llm.quality_rules import evaluate_quality
from tallyward.llm.sharding import assign_shards
from tallyward.sources.scratch import scratch_folder
from tallyward.sources.tables import read_table

# Selects the 20% of documents whose labels are held out to evaluate the classifier.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
NUM_SHARDS = 24


def trained_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the ``documents`` table, excluding the held-out ``labels``."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    return fit_quality_classifier(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), trained_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id", *named_columns(held_out=HOLDOUT_CONDITION), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted vote of the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line or differ from it by one word."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        "item_ids",
        *named_columns(similarity="array_max(leaks.similarity)"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return build_piece_manifest(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return packed pieces with an ``ids_crc32`` checksum so that readers can verify the token ids."""
    placement_columns = ["doc_tokens", "sequence_id", "offset", "tier", "step_id"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        *named_columns(ids_crc32="crc32(ids)"),
        *placement_columns,
        "ids",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts.

    Shards are balanced by bytes rather than by key, so ``grown_shard`` (the assignment with 25 shards) is null.
    """
    assignments = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        *named_columns(law="'bytes'"),
        "shard",
        "slot",
        *named_columns(grown_shard="int(NULL)"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and build a page index."""
    with scratch_folder(spark, "archives") as archive_dir:
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        return warc.build_page_index(warc.read_archives(spark, archive_dir))
