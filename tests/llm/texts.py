"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ré ü".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "document",
    "lines",
    "kept",
    "score",
    "words",
    "node",
    "size",
    "text_key",
    "shard",
    "ids",
)


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of synthetic words; texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() for start in range(0, words, 9)
    )
    return ". ".join(sentences) + "."


def replace_random_words(text: str, seed: int, num_replacements: int = 1) -> str:
    """Return the text with randomly selected words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows, with extra columns that collide with internal names."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "doc_id long, text string"
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, a duplicate row, and two texts with the same ID."""
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\n"),
        (3, prose(3)),
        (3, prose(3)),
        (4, prose(4)),
        (4, prose(40)),
        (None, prose(5)),
        (6, prose(6, 40_000)),
        (7, "x" * 300_000),
        (-8, "🙂 医院\u00a0é\x00 <|endoftext|>"),
    ]
