"""Tests that sequence packing fills sequences and includes every token exactly once."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyward.llm import queries
from tallyward.llm.packing import (
    PackingConfig,
    assemble_sequences,
    attention_cost,
    default_tokenizer,
    fill_sequences,
    pack_documents,
    group_into_steps,
)
from tallyward.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tallyward.sources.tables import read_table
from tests.comparing import values
from tests.llm.texts import (
    make_documents,
    edge_case_rows,
    prose,
    make_documents_with_ids,
)

FRAGMENTS = [
    *"aZ9 .,'\n\t\x1f\x85\u00a0\u2003\u3000é医🙂—\u0301",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert list(map(unpacked, actual)) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_encoder_supports_other_tokenizer_types():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    (actual,) = Encoder(tokenizer_json).encode(pa.array([prose(1)]))
    assert unpacked(actual) == encode_text(Tokenizer.from_str(tokenizer_json), prose(1))


@given(st.lists(st.integers(1, 70), max_size=40))
def test_tokens_are_packed_once_and_only_last_sequence_needs_padding(lengths):
    sequences = fill_sequences(lengths, (8, 16, 32))
    tokens = [
        (p.document, p.start + n)
        for sequence in sequences
        for p in sequence.pieces
        for n in range(p.length)
    ]
    assert sorted(tokens) == [
        (document, n) for document, length in enumerate(lengths) for n in range(length)
    ]
    pad_lengths = [
        sequence.tier - sum(piece.length for piece in sequence.pieces)
        for sequence in sequences
    ]
    assert not any(pad_lengths[:-1])
    assert min(pad_lengths, default=0) >= 0


def test_long_sequences_are_filled_from_shorter_tiers():
    sequences = fill_sequences([20, 7, 5, 16, 6, 4], (8, 16, 32))
    assert [
        (tier, [piece.length for piece in pieces]) for tier, pieces in sequences
    ] == [
        (32, [20, 7, 5]),
        (16, [16]),
        (8, [6, 2]),
        (8, [2]),
    ]


def test_steps_group_sequences_by_tier_and_attention_cost():
    rng = random.Random(0)
    config = PackingConfig(step_tokens=8192)
    sequences = fill_sequences(
        [int(rng.lognormvariate(6.5, 1)) + 1 for _ in range(5000)], config.tiers
    )
    steps = list(group_into_steps(sequences, config))
    assert all(len({sequence.tier for sequence in step}) == 1 for step in steps)
    assert sum(len(step) * step[0].tier != config.step_tokens for step in steps) <= len(
        config.tiers
    )
    total_cost = sum(map(attention_cost, sequences))
    assert total_cost > 0.98 * sum(
        len(step) * max(map(attention_cost, step)) for step in steps
    )


def test_query_preserves_all_document_tokens(spark, sample_dir, tokenizer):
    texts = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = {
        doc_id: np.array([*encode_text(tokenizer, text), 1], TOKEN_ID_DTYPE)
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) == 2048
    assert (
        sum(length not in (512, 1024, 2048) for length in sequence_lengths.values())
        <= 1
    )


def test_packs_all_edge_case_rows_regardless_of_partitioning(spark, tokenizer):
    config = PackingConfig(pool_tokens=20_000, task_bytes=200_000)
    pieces = pack_documents(
        make_documents_with_ids(spark, edge_case_rows()), packing=config
    ).collect()
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        actual[piece.doc_id].update(enumerate(unpacked(piece.ids), piece.start))
    for doc_id, text in edge_case_rows():
        expected[doc_id].update(enumerate([*encode_text(tokenizer, text), 1]))
    assert actual == expected
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert (
        pack_documents(
            make_documents_with_ids(spark, edge_case_rows()[::-1]).coalesce(1),
            packing=config,
        ).collect()
        == pieces
    )


def test_sequences_are_assembled_and_padded(spark, tokenizer):
    pieces_df = pack_documents(
        make_documents(spark, ["one two three", None]),
        packing=PackingConfig(tiers=(8,)),
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=50_256).collect()
    assert unpacked(sequence.ids) == [
        *encode_text(tokenizer, "one two three"),
        1,
        1,
        50_256,
        50_256,
        50_256,
    ]
    assert sequence.piece_lengths == [4, 1]


def test_invalid_utf8_is_packed_as_replacement_character(spark, tokenizer):
    (piece,) = pack_documents(
        spark.sql("SELECT 1 AS doc_id, string(X'6F6B20FF') AS text")
    ).collect()
    assert unpacked(piece.ids) == [*encode_text(tokenizer, "ok \ufffd"), 1]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []
