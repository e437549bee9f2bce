"""Batch tokenization that caches token ids so each distinct word is encoded once."""

import codecs
import json
import re
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tallyward.llm.hashing import prefix_sums

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 690_000
# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(256 + _REMAPPED_BYTES.index(b)) if b in _REMAPPED_BYTES else chr(b)
    for b in range(256)
)
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_ASCII_NON_LETTER = bytes(
    byte < 128 and not letter for byte, letter in enumerate(_IS_LETTER)
)
_IS_NON_SPACE = bytes(
    byte > 32 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)
)


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordTokenCache(dict[bytes, bytes]):
    """A bounded cache of token ids per word for a byte-level tokenizer. Words are encoded on a cache miss."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        if isinstance(tokenizer.model, BPE):
            # Disable the model's own cache: it would never be hit, and it outlives the model in worker memory.
            tokenizer.model._resize_cache(0)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if _LATIN_WORD_PATTERN.fullmatch(text := word.decode(errors="replace")):
            # The pre-tokenizer would not split this word further, so pass it directly to the model.
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)[0]
                )
            ]
        else:
            ids = self._encode(text, add_special_tokens=False).ids
        return self.setdefault(word, _ids_to_bytes(ids))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, as ``TOKEN_ID_DTYPE`` bytes.

    A plain byte-level tokenizer never merges across the start of a word or the end of its letters. Texts are
    split at those boundaries and each segment's ids are cached, which is several times faster than encoding
    every occurrence. Other tokenizers, and texts containing a special token, fall back to full-text encoding.
    Invalid UTF-8 bytes are decoded as the replacement character.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._splits_at_words = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
        )
        self._special = [
            token["content"].encode() for token in config.get("added_tokens") or ()
        ]
        self._word_ids = _WordTokenCache(self._tokenizer)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Texts must be non-null."""
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        splittable = [
            self._splits_at_words and not any(token in text for token in self._special)
            for text in text_bytes
        ]
        encoded_by_words = iter(
            self._encode_by_words(
                [text for text, can_split in zip(text_bytes, splittable) if can_split]
            )
        )
        return [
            next(encoded_by_words) if can_split else self._encode_whole(text)
            for text, can_split in zip(text_bytes, splittable)
        ]

    def _encode_whole(self, text: bytes) -> bytes:
        return _ids_to_bytes(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _encode_by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        data = b"".join(texts)
        text_bounds = prefix_sums(np.fromiter(map(len, texts), np.int64, len(texts)))
        split_points = _find_split_points(data, text_bounds)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(split_points) - 1,
            [None, pa.py_buffer(split_points), pa.py_buffer(data)],
        )
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            list(map(self._word_ids.__getitem__, distinct_words)), pa.large_binary()
        ).take(dict_encoded.indices)
        _, offsets, id_buffer = ids.buffers()
        id_bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(split_points, text_bounds)
        ].tolist()
        return [
            id_buffer[start:end].to_pybytes()
            for start, end in zip(id_bounds, id_bounds[1:])
        ]


def _find_split_points(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, spaces before a word, and ASCII letter to non-letter transitions."""
    is_letter, is_non_letter, is_non_space = (
        np.frombuffer(data.translate(table), bool)
        for table in (_IS_LETTER, _IS_ASCII_NON_LETTER, _IS_NON_SPACE)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & is_non_letter[1:]
    is_split[:-2] |= (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & is_non_space[1:]
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)
