"""Represent documents as bags of passages, each with surface features and hashed words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridsentry.llm.batches import Ragged, concat_ranges, make_struct_array
from gridsentry.llm.words import Words, in_repeated_runs

_BYTE_GROUPS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(128, 256)),
    *(char.encode() for char in string.punctuation),
)
_BYTE_KINDS = len(_BYTE_GROUPS) + 1
_KIND_OF_BYTE = np.array(
    [
        next((kind for kind, group in enumerate(_BYTE_GROUPS, 1) if byte in group), 0)
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS = 16

SURFACE_FEATURES = _BYTE_KINDS + _WORD_LENGTHS + 5
WORD_BUCKETS = 1 << 15
PACKED_SCHEMA = "surface array<float>, n_words array<long>, words array<short>"


@dataclass(frozen=True)
class PassageBags:
    """Passage-level features for a batch of documents.

    ``surface`` has one row of feature vectors per document. ``words`` has one row of word hash
    buckets per passage.
    """

    surface: Ragged
    words: Ragged

    @classmethod
    def of(cls, texts: pa.Array, passage_words: int) -> PassageBags:
        """Split each text evenly into passages of at most ``passage_words`` words.

        An empty text produces one passage. Surface features are the square roots of these
        proportions: character classes, word lengths, words in phrases repeated within the
        document, consecutive duplicate words, and passage length relative to ``passage_words``.
        """
        words = Words.of(texts)
        hashes = words.hashes
        n_passages = np.maximum(-(-hashes.sizes // passage_words), 1)
        doc_idx = np.repeat(np.arange(len(texts)), n_passages)
        passage_idx = concat_ranges(0, n_passages)
        word_offsets = (
            hashes.offsets[doc_idx]
            + passage_idx * hashes.sizes[doc_idx] // n_passages[doc_idx]
        )
        byte_offsets = words.text.offsets[doc_idx]
        byte_offsets[passage_idx > 0] = words.starts[word_offsets[passage_idx > 0]]
        n_words = np.diff(word_offsets, append=len(words.starts))
        n_bytes = np.diff(byte_offsets, append=len(words.text.values))
        repeats_previous = np.append(hashes.values == np.roll(hashes.values, 1), False)
        repeats_previous[word_offsets] = False
        length_bins = np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1
        proportions = [
            _kind_proportions(
                _KIND_OF_BYTE.take(words.text.values), _BYTE_KINDS, n_bytes
            ),
            _kind_proportions(length_bins, _WORD_LENGTHS, n_words),
            _kind_proportions(in_repeated_runs(hashes, 3), 2, n_words),
            _kind_proportions(repeats_previous[:-1], 2, n_words),
            n_words[:, None] / passage_words,
        ]
        return cls(
            Ragged.of_sizes(
                np.sqrt(np.hstack(proportions), dtype=np.float32), n_passages
            ),
            Ragged.of_sizes(
                (hashes.values & WORD_BUCKETS - 1).astype(np.int16), n_words
            ),
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> PassageBags:
        """Deserialize an Arrow array produced by :meth:`pack`."""
        surface, n_words, words = map(Ragged.of_lists, packed.flatten())
        vectors = Ragged(surface.values.reshape(-1, SURFACE_FEATURES), n_words.offsets)
        return cls(vectors, Ragged.of_sizes(words.values, n_words.values))

    def pack(self) -> pa.Array:
        """Serialize to an Arrow array with one ``PACKED_SCHEMA`` struct per document."""
        passage_offsets = self.surface.offsets
        return make_struct_array(
            surface=Ragged(
                self.surface.values.ravel(), passage_offsets * SURFACE_FEATURES
            ).to_lists(),
            n_words=Ragged(self.words.sizes, passage_offsets).to_lists(),
            words=Ragged(
                self.words.values, self.words.offsets[passage_offsets]
            ).to_lists(),
        )

    def take(self, doc_indices: np.ndarray) -> PassageBags:
        """Select the bags of the documents at the given indices."""
        surface = self.surface.take(doc_indices)
        passage_indices = concat_ranges(
            self.surface.offsets[doc_indices], surface.sizes
        )
        return PassageBags(surface, self.words.take(passage_indices))


def _kind_proportions(kinds: np.ndarray, n_kinds: int, sizes: np.ndarray) -> np.ndarray:
    """Return a normalized histogram of ``kinds`` for each consecutive passage in ``sizes``."""
    flat_indices = np.repeat(np.arange(len(sizes)) * n_kinds, sizes)
    flat_indices += kinds
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_kinds).reshape(
        -1, n_kinds
    )
    return counts / np.maximum(sizes, 1)[:, None]
