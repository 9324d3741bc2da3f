"""Vectorised tokenisation, shingling and MinHash for batches of texts.

A word is a run of bytes without ASCII whitespace. Words and shingles are represented as 64-bit
hashes that depend only on their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gridsentry.llm.batches import Ragged, sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with each word's start and end byte offsets and its hash."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split each text into words. A null text has no words."""
        text = Ragged.of_texts(texts)
        is_word_byte = (text.values != ord(" ")) & (
            text.values - np.uint8(ord("\t")) > 4
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        hashes = hash_spans(text.values, starts, ends)
        return cls(
            text, starts, ends, Ragged(hashes, np.searchsorted(starts, text.offsets))
        )


def lowercase_word_hashes(texts: pa.Array) -> Ragged:
    """Return each text's word hashes after ASCII lowercasing."""
    return Words.of(pc.ascii_lower(texts)).hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values ^= values >> 27
    values *= _MIXERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * STRIDE)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    tail_hashes = hash_chunks(
        tail_offsets, np.repeat(ends[long_spans], tail_counts) - tail_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


def shingles(words: Ragged, width: int) -> Ragged:
    """Return each text's ``width``-word shingle hashes, in order.

    A text shorter than ``width`` words has one shingle, and a text with no words has none.
    """
    sizes = words.sizes
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    length = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(length + width, np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    hashes = padded[:length].copy()
    for offset in range(1, width):
        hashes *= STRIDE
        hashes += padded[offset : offset + length]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return Ragged.of_sizes(mix64(hashes[concat_ranges(starts, counts)]), counts)


def distinct(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values within each row."""
    rows = Ragged(rows.values.copy(), rows.offsets)
    for row in rows:
        row.sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets] = True
    return rows.where(is_first[:-1])


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingles of each lowercased text."""
    return distinct(shingles(lowercase_word_hashes(texts), width))


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the sizes of the row-wise set intersections of ``left`` and ``right``."""
    intersections = (
        np.intersect1d(a, b, assume_unique=True) for a, b in zip(left, right)
    )
    return np.fromiter(map(len, intersections), np.int64, len(left))


def minhashes(values: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """Compute MinHash signatures: ``count`` rows, with one column per segment in ``starts``."""
    odd_hashes = (values >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * STRIDE).astype(np.uint32) | 1
    )
    signatures = np.empty((count, len(starts)), np.uint32)
    permuted = np.empty_like(odd_hashes)
    for multiplier, row in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), starts, out=row
        )
    return signatures


def in_repeated_runs(words: Ragged, width: int) -> np.ndarray:
    """Flag each word covered by a ``width``-word n-gram that occurs more than once in its text."""
    ngrams = shingles(words, width)
    ngram_keys = ngrams.values + ngrams.owners.view(np.uint64) * STRIDE
    duplicate_starts = concat_ranges(words.offsets[:-1], ngrams.sizes)[
        pd.Series(ngram_keys).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(width):
        is_covered[duplicate_starts + offset] = True
    return is_covered
