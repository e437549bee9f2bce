"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage
except the last preserves its input columns. See the ``tallyward.llm`` operators for how nulls, empty texts
and duplicate rows are handled. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyward.llm.decontamination import drop_contaminated
from tallyward.llm.line_dedup import drop_duplicate_lines
from tallyward.llm.near_dedup import drop_near_duplicates
from tallyward.llm.packing import assemble_sequences, pack_documents
from tallyward.llm.quality_classifier import drop_rejected
from tallyward.llm.queries import build_piece_manifest, trained_classifier
from tallyward.session import build_session
from tallyward.sources.filesystem import glob_paths
from tallyward.sources.scratch import new_scratch_path, staging, write_and_reload
from tallyward.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``documents`` and ``labels`` in ``sf_dir``."""
    return drop_rejected(docs, trained_classifier(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, drop documents that had only duplicates, and recompute ``n_chars`` if present."""
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning a manifest of pieces with their token IDs and sequence positions."""
    return build_piece_manifest(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with staging(spark) as materialize:
        for _, apply_stage in filter_stages:
            docs = materialize(apply_stage(spark, docs, sf_dir))
        return write_and_reload(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, "packed")
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per padded training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session()
    if glob_paths(spark, args.output):
        parser.error(f"{args.output} exists already.")
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
