"""Vectorized word splitting and hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables from byte to class. A word is a run of bytes of the same nonzero class.
WHITESPACE_BYTE_CLASSES = bytes(
    0 if bytes([byte]).isspace() else 1 for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    2 if byte_class and byte < 128 and not bytes([byte]).isalnum() else byte_class
    for byte, byte_class in enumerate(WHITESPACE_BYTE_CLASSES)
)

_BATCH_BYTES = 512 * 1024


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Rehash each hash with a small integer salt, such as its position."""
    return mix64(hashes + salts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums followed by the total. Unsigned sums wrap on overflow."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class WordHashes:
    """64-bit word hashes for a batch of texts. The hashes of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def by_text(self) -> Iterator[np.ndarray]:
        """Yield the word hashes of each text."""
        return (
            self.hashes[start:end]
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        )


def hash_words(
    texts: pa.Array,
    class_table: bytes = WHITESPACE_BYTE_CLASSES,
    *,
    lower: bool = False
) -> WordHashes:
    """Hash every word of the texts, which must be non-null. ``lower`` lowercases A-Z only."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([*encoded, b" " * 8])
    data = data.lower() if lower else data
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    run_bounds = np.concatenate(
        [[0], np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1]
    )
    is_word = byte_classes[run_bounds[:-1]] > 0
    starts = run_bounds[:-1][is_word]
    ends = run_bounds[1:][is_word]
    text_starts = prefix_sums(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )
    return WordHashes(
        _hash_spans(data, starts, ends), np.searchsorted(starts, text_starts)
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks, salting each block with the number of bytes remaining in its span."""
    block_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    block_counts = (ends - starts + 7) // 8
    block_offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_offsets
    blocks = block_view[block_offsets] << (
        8 * np.maximum(8 - remaining_bytes, 0)
    ).astype(np.uint64)
    return np.diff(
        prefix_sums(salt_hashes(mix64(blocks), remaining_bytes))[
            prefix_sums(block_counts)
        ]
    )
