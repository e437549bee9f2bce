"""Hierarchical packing of documents into training sequences of several lengths.

Documents are hash-partitioned, and each task packs its partition in pools of a few megabytes:

1. Each document is split into pieces no longer than the longest tier, and each piece is assigned to the shortest
   tier it fits in.
2. The longest remaining piece starts a new sequence of its tier. The free space is filled with the longest pieces
   that fit, which come from shorter tiers, and any remainder by splitting the shortest piece.
3. Each tier's sequences are sorted by attention cost and grouped into steps of equal token count, which balances
   the load across devices within a step (Yao et al., "Hierarchical Balance Packing", 2025).

As a result, only the last sequence of a pool needs padding.
"""

import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.functions.expressions import named_columns
from tallyward.llm.frames import limit_arrow_batches, task_count, select_texts
from tallyward.llm.hashing import split_batches
from tallyward.llm.tokenizing import TOKEN_ID_DTYPE, Encoder

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_IDS_PER_TASK = 2**32
_ENCODE_BATCH_BYTES = 3 * 1024 * 1024
_LENGTH_KEY = attrgetter("length")


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``tiers`` lists the sequence lengths in ascending order; each step has ``step_tokens`` tokens.

    ``end_id`` is the EOS token appended to every document. Each task processes about ``task_bytes`` of text (more
    for a corpus of many terabytes) and packs ``pool_tokens`` tokens at a time.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    step_tokens: int = 32_768
    end_id: int = 1
    pool_tokens: int = 4_000_000
    task_bytes: int = 48 * 1024 * 1024

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("The tiers must be positive and ascending.")
        if self.step_tokens < self.tiers[-1]:
            raise ValueError("A step must hold a sequence of the longest tier.")


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` of the document at pool index ``document``."""

    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    """A training sequence with its tier and ordered pieces."""

    tier: int
    pieces: list[Piece]


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its tokens and position in a sequence.

    ``doc_id``, ``start`` and ``length`` locate the piece within its document of ``doc_tokens`` tokens, and ``ids``
    holds its token ids as little-endian 32-bit integers. The piece starts at ``offset`` in sequence ``sequence_id``,
    which is ``tier`` tokens long and belongs to step ``step_id``; both ids are unique but not consecutive. Every
    input row is packed, even if its id is null or duplicated, and a null or empty text yields only the EOS token.
    The result does not depend on input order or partitioning.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    limit_arrow_batches(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file or default_tokenizer()).read_text("utf-8")
    )
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + lit(1).cast("long"))).first()[0] or 1
    )
    partitioned_texts = texts.repartition(
        task_count(total_bytes, packing.task_bytes), xxhash64("doc_id", "text")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for doc_ids, tokens in _iter_token_pools(
            batches, Encoder(tokenizer_broadcast.value), packing
        ):
            yield from _pack_pool(doc_ids, tokens, packing, sequence_ids, step_ids)

    sorted_texts = partitioned_texts.sortWithinPartitions(
        xxhash64("doc_id", "text"), "doc_id"
    )
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per :func:`pack_documents` sequence, with its ``piece_lengths`` and ``ids`` padded to its tier."""
    sequences = pieces.groupBy("step_id", "sequence_id", "tier").agg(
        *named_columns(parts="sort_array(collect_list(struct(offset, length, ids)))")
    )
    concat_expr = "aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids))"
    padded_expr = f"rpad({concat_expr}, int(tier * {TOKEN_ID_DTYPE.itemsize}), X'{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}')"
    return sequences.select(
        "step_id",
        "sequence_id",
        "tier",
        *named_columns(ids=padded_expr, piece_lengths="parts.length"),
    )


def fill_sequences(
    doc_lengths: Sequence[int], tiers: Sequence[int]
) -> list[PackedSequence]:
    """Pack documents with the given token counts into sequences. Every sequence except the last is full."""
    max_length = tiers[-1]
    pending = sorted(
        Piece(min(max_length, length - start), doc_idx, start)
        for doc_idx, length in enumerate(doc_lengths)
        for start in range(0, length, max_length)
    )
    sequences = []
    while pending:
        tier = next(tier for tier in tiers if tier >= pending[-1].length)
        free_space, pieces = tier, []
        while free_space and pending:
            if n_fitting := bisect_right(pending, free_space, key=_LENGTH_KEY):
                pieces.append(pending.pop(n_fitting - 1))
            else:
                length, doc_idx, start = pending[0]
                pieces.append(Piece(free_space, doc_idx, start))
                pending[0] = Piece(length - free_space, doc_idx, start + free_space)
            free_space -= pieces[-1].length
        sequences.append(PackedSequence(tier, pieces))
    return sequences


def attention_cost(sequence: PackedSequence) -> int:
    """Sum the quadratic attention cost of each piece, which is the cost that varies among a tier's full sequences."""
    return sum(piece.length**2 for piece in sequence.pieces)


def group_into_steps(
    sequences: Sequence[PackedSequence], packing: PackingConfig
) -> Iterator[list[PackedSequence]]:
    """Group sequences of the same tier and similar attention cost into steps. A tier's last step may be partial."""
    for tier in packing.tiers:
        by_cost = sorted(
            (sequence for sequence in sequences if sequence.tier == tier),
            key=attention_cost,
            reverse=True,
        )
        batch_size = packing.step_tokens // tier
        yield from (
            by_cost[start : start + batch_size]
            for start in range(0, len(by_cost), batch_size)
        )


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, packing: PackingConfig
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Tokenize a partition's documents and yield their ids and tokens one pool at a time."""
    eos_bytes = np.array(packing.end_id, TOKEN_ID_DTYPE).tobytes()
    doc_ids, tokens, pool_size = [], [], 0
    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            doc_ids.append(doc_id)
            tokens.append(token_ids + eos_bytes)
            # Count at least 32 tokens per document to account for its memory overhead.
            pool_size += max(len(token_ids) // TOKEN_ID_DTYPE.itemsize, 32)
            if pool_size >= packing.pool_tokens:
                yield doc_ids, tokens
                doc_ids, tokens, pool_size = [], [], 0
    if doc_ids:
        yield doc_ids, tokens


def _pack_pool(
    doc_ids: list[int | None],
    tokens: list[bytes],
    packing: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[pa.RecordBatch]:
    """Pack a pool, yielding one batch of pieces per step to avoid holding a second copy of all its tokens."""
    doc_lengths = [len(token_ids) // TOKEN_ID_DTYPE.itemsize for token_ids in tokens]
    for step, step_id in zip(
        group_into_steps(fill_sequences(doc_lengths, packing.tiers), packing), step_ids
    ):
        rows = []
        for (tier, pieces), sequence_id in zip(step, sequence_ids):
            offset = 0
            for length, doc_idx, start in pieces:
                token_ids = tokens[doc_idx][
                    start
                    * TOKEN_ID_DTYPE.itemsize : (start + length)
                    * TOKEN_ID_DTYPE.itemsize
                ]
                placement = (sequence_id, offset, tier, step_id)
                rows.append(
                    (
                        doc_ids[doc_idx],
                        start,
                        length,
                        doc_lengths[doc_idx],
                        *placement,
                        token_ids,
                    )
                )
                offset += length
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
    pa.default_memory_pool().release_unused()
