"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    concat_text_bytes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_WHITESPACE_BYTES = string.whitespace.encode()
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)

# Lookup tables that map each byte to a class. A word is a run of bytes of the same class; class 0 marks delimiters.
NON_WHITESPACE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC = bytes(byte in _WORD_BYTES for byte in range(256))
WITH_PUNCTUATION = bytes(
    0 if byte in _WHITESPACE_BYTES else 1 if byte in _WORD_BYTES else 2
    for byte in range(256)
)


class Ngrams(NamedTuple):
    """The n-grams of text ``i``, in order, are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, class_table: bytes, lower: bool = True) -> Words:
    """Split ``texts`` into words using the byte classes in ``class_table``. ``lower`` lowercases ASCII letters only."""
    data, text_offsets = concat_text_bytes(texts)
    data = data.lower() if lower else data
    classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    return Words(
        data,
        starts,
        ends,
        _hash_words(data, starts, ends - starts),
        np.searchsorted(starts, text_offsets),
    )


def ngrams(words: Words, n: int, whole_if_short: bool = False) -> Ngrams:
    """Hash each text's word n-grams. With ``whole_if_short``, a text of 1 to ``n - 1`` words yields one n-gram."""
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], n - 1), 0)
    rolling_hashes = padded[: len(padded) - n + 1].copy()
    for step in range(1, n):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, (word_counts > 0) & whole_if_short)
    text_starts = words.offsets[:-1] + (n - 1) * np.arange(len(word_counts))
    return Ngrams(
        mix64(rolling_hashes[concat_ranges(text_starts, ngram_counts)]),
        counts_to_offsets(ngram_counts),
    )


def hash_word_prefixes(words: Words, length: int) -> Ngrams:
    """Hash the first ``length`` bytes of each word so that inflections and compounds match. Skip shorter words."""
    word_indices = np.flatnonzero(words.ends - words.starts >= length)
    hashes = _hash_words(
        words.data, words.starts[word_indices], np.full(len(word_indices), length)
    )
    return Ngrams(~hashes, np.searchsorted(word_indices, words.offsets))


def hashes_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket index in ``[0, num_buckets)``."""
    return (
        (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(num_buckets) >> np.uint64(32)
    ).view(np.int64)


def get_word_bytes(words: Words, start: int, end: int) -> list[bytes]:
    """Return the bytes of each word with an index in ``[start, end)``."""
    return [
        words.data[a:b]
        for a, b in zip(
            words.starts[start:end].tolist(), words.ends[start:end].tolist()
        )
    ]


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks, each mixed with the remaining byte count."""
    blocks = sliding_uint64(data)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
    )
    return hashes
