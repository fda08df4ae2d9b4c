"""Vectorized tokenization of texts into 64-bit word hashes."""

import re
import string
from typing import NamedTuple

import numpy as np

from ledgerlens.functions.draws import mix64
from ledgerlens.llm.arrays import sliding_byte_view, sizes_to_offsets, concat_ranges

_SPACE = ord(" ")
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Split on ASCII whitespace and on any non-alphanumeric ASCII character, respectively.
WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. Text i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: list[bytes], split_table: bytes) -> HashedWords:
    """Tokenize UTF-8 texts into hashed words, ignoring ASCII case.

    ``split_table`` is ``WHITESPACE_SPLIT_TABLE`` or ``PUNCTUATION_SPLIT_TABLE``.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).translate(split_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return HashedWords(
        _hash_spans(joined, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def split_alphanumeric_words(texts: list[bytes]) -> HashedWords:
    """Tokenize texts into hashed, lowercased sequences of Unicode letters and digits."""
    normalized = [
        (
            text
            if text.isascii()
            else _NON_ASCII_PUNCTUATION.sub(
                " ", text.decode(errors="replace").lower()
            ).encode()
        )
        for text in texts
    ]
    return split_words(normalized, PUNCTUATION_SPLIT_TABLE)


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunk hashes, salted with the distance to its end."""
    chunks = sliding_byte_view(data, "<u8")

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(chunks[positions] << (64 - 8 * np.minimum(remaining, 8))) + remaining
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    extra_hashes = hash_chunks(
        starts[long_spans].repeat(n_extra) + offsets,
        sizes[long_spans].repeat(n_extra) - offsets,
    )
    hashes[long_spans] += np.add.reduceat(extra_hashes, sizes_to_offsets(n_extra)[:-1])
    return hashes
