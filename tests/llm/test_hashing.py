"""Tests for vectorised word hashing, using Python's built-in split as the reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.hashing import PUNCTUATION_BYTE_CLASSES, hash_words, split_batches


@settings(deadline=None)
@given(
    st.lists(st.text("aAb\x00é \t\n\x0b\x1c\u00a0", max_size=40), max_size=6),
    st.booleans(),
)
def test_hashes_are_equal_iff_words_are_equal(texts, lower):
    words_by_text = [
        (text.encode().lower() if lower else text.encode()).split() for text in texts
    ]
    actual = hash_words(pa.array(["skipped", *texts]).slice(1), lower=lower)
    assert actual.counts.tolist() == list(map(len, words_by_text))
    words = [word for words in words_by_text for word in words]
    hashes = actual.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_punctuation_can_be_tokenized_separately():
    unspaced, spaced = hash_words(
        pa.array(["né, 2!!x", "né , 2 !! x"]), PUNCTUATION_BYTE_CLASSES
    ).by_text()
    assert unspaced.tolist() == spaced.tolist()


def test_split_batches_preserves_texts_and_order():
    texts = ["", "a" * 25, "", "b", "c" * 4, "d" * 9, "e"]
    batches = list(
        split_batches(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]], 10
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert len(batches) > 2
