"""Reproducible, lossless sampling of SentencePiece segmentations (subword regularisation).

All segmentations of a text into vocabulary pieces form a lattice. Forward filtering sums the path
weights up to each position, and backward sampling then draws a full path exactly in proportion to
its weight (Kudo, 2018). Each random value is a hash of the seed, the row key and the position, so
results are independent of partitioning, batching and retries.

Texts are not normalised. The usual dummy prefix space is added, and bytes that no piece covers
fall back to byte pieces. That includes a literal U+2581, which would otherwise decode as a space.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsentry.llm.batches import (
    Ragged,
    batched_udf,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
)
from gridsentry.llm.words import STRIDE, mix64

_SPACE_MARK = "▁"
# Penalise byte pieces so that they are sampled only where no other piece matches.
_FALLBACK_LOG_WEIGHT = -100.0
# No unigram model has a log probability this low, so lower scores indicate BPE merge ranks.
_LOWEST_LOG_PROBABILITY = -100.0
_ENCODED_SCHEMA = "piece_ids array<int>, lossless boolean"


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattices for a batch of distinct text chunks, after forward filtering.

    The incoming edges of node ``n`` are ``first_edge[n]:first_edge[n + 1]``, and ``up_to`` holds
    their cumulative probabilities. ``ends`` holds each chunk's end node. The first ``len(ends)``
    nodes are the chunks' start nodes.
    """

    ends: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    up_to: np.ndarray


class PieceModel:
    """A tokenizer defined by each piece's bytes and log probability, and 256 byte fallback ids.

    Ids without bytes, such as ``<s>``, are never sampled and decode to an empty string. A
    segmentation is sampled in proportion to its probability raised to ``alpha``; lower values give
    more diverse samples.
    """

    def __init__(
        self,
        pieces: Sequence[bytes],
        log_probabilities: Sequence[float],
        byte_ids: Sequence[int],
        alpha: float = 0.5,
    ) -> None:
        self._lengths = np.array([len(piece) for piece in pieces])
        self._bytes = Ragged.of_sizes(
            np.frombuffer(b"".join(pieces), np.uint8), self._lengths
        )
        self._log_weights = alpha * np.array(log_probabilities, float)
        self._log_weights[list(byte_ids)] = (
            self._log_weights.min() + _FALLBACK_LOG_WEIGHT
        )

        fallback_ids = set(byte_ids)
        piece_to_id = {pieces[i]: i for i in byte_ids}
        piece_to_id |= {
            piece: i
            for i, piece in enumerate(pieces)
            if piece and i not in fallback_ids
        }
        prefixes = {
            piece[:end] for piece in piece_to_id for end in range(1, len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # The first 256 trie states are the single bytes; transition ``m`` leads to state 256 + m.
        multibyte_prefixes = prefixes[256:]
        self._moves = pd.Index(
            [256 * states[p[:-1]] + p[-1] for p in multibyte_prefixes], "int64"
        )
        self._piece_of_state = np.array(
            [piece_to_id.get(p, -1) for p in prefixes], np.int32
        )
        self._can_span = np.zeros(1 << 16, bool)
        self._can_span[[256 * p[-2] + p[-1] for p in multibyte_prefixes]] = True

    @classmethod
    def load(cls, model_file: str, alpha: float = 0.5) -> PieceModel:
        """Load a SentencePiece model with byte fallback. Executors do not need the file.

        Unigram scores are used unchanged. A BPE model only ranks its merges, so its pieces are
        assigned Zipf probabilities in id order.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(model.get_piece_size()))
        byte_ids = [piece_id for piece_id in ids if model.is_byte(piece_id)]
        if len(byte_ids) != 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot be lossless"
            )

        def piece_to_bytes(piece_id: int, piece: str) -> bytes:
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                return b""
            if model.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            return piece.replace(_SPACE_MARK, " ").encode()

        scores = np.array(model.get_score(ids))
        if scores.min() < _LOWEST_LOG_PROBABILITY:
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        return cls(
            list(map(piece_to_bytes, ids, model.id_to_piece(ids))),
            scores,
            byte_ids,
            alpha,
        )

    def sample(self, text: Column | str, key: Column | str, seed: int = 0) -> Column:
        """Return a struct of sampled ``piece_ids`` and a ``lossless`` round-trip flag.

        Texts are never truncated. An empty text has no pieces and a null text has null ids; both
        are lossless. Rows with the same text and key, including a null key, get the same sample.
        """
        row_seed = F.xxhash64(key, F.lit(seed))
        return batched_udf(self._sampled_pieces, _ENCODED_SCHEMA)(text, row_seed)

    def decode(self, piece_ids: Column | str) -> Column:
        """Decode an id array to text. A null array gives null; invalid UTF-8 becomes U+FFFD."""
        ids = F.array_compact(piece_ids)
        return F.make_valid_utf8(
            batched_udf(self._decoded_bytes, "binary")(ids).cast("string")
        )

    def sample_ids(self, text: Ragged, seeds: np.ndarray) -> Ragged:
        """Sample one segmentation for each row of bytes, using that row's 64-bit seed."""
        is_nonempty = text.sizes > 0
        data = np.insert(text.values, text.offsets[:-1][is_nonempty], ord(" "))
        text = Ragged.of_sizes(data, text.sizes + is_nonempty)
        # Split at boundaries that no piece can span. The resulting chunks are independent, so
        # duplicate chunks share one forward pass.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._can_span.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Ragged(data, boundaries).to_binary().dictionary_encode()
        lattice = self._filter_forward(Ragged.of_texts(chunks.dictionary))

        base_seeds = seeds - text.offsets[:-1].view(np.uint64) * STRIDE
        base_seeds = np.repeat(
            base_seeds, np.diff(np.searchsorted(boundaries, text.offsets))
        )
        nodes = lattice.ends[chunks.indices.to_numpy()]
        positions = boundaries[1:]
        id_by_position = np.full(len(data), -1, np.int32)
        while len(nodes):
            draws = mix64(base_seeds + positions.view(np.uint64) * STRIDE) >> 40
            edges = _sample_edges(lattice, nodes, draws.astype(np.float32) / (1 << 24))
            piece_ids = lattice.piece[edges]
            nodes = lattice.source[edges]
            positions = positions - self._lengths[piece_ids]
            id_by_position[positions] = piece_ids
            active = np.flatnonzero(nodes >= len(lattice.ends))
            nodes = nodes[active]
            positions = positions[active]
            base_seeds = base_seeds[active]
        return Ragged(id_by_position, text.offsets).where(id_by_position >= 0)

    def spell(self, ids: Ragged) -> Ragged:
        """Decode each row of ids to bytes and strip the dummy prefix space."""
        pieces = self._bytes.take(ids.values)
        text = Ragged(pieces.values, pieces.offsets[ids.offsets])
        has_space = text.sizes > 0
        has_space[has_space] = text.values[text.offsets[:-1][has_space]] == ord(" ")
        data = np.delete(text.values, text.offsets[:-1][has_space])
        return Ragged.of_sizes(data, text.sizes - has_space)

    def _sampled_pieces(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        text = Ragged.of_texts(texts)
        ids = self.sample_ids(text, seeds.to_numpy().view(np.uint64))
        lossless = pc.equal(self.spell(ids).to_binary(), text.to_binary())
        offsets = pa.array(ids.offsets, pa.int32())
        piece_ids = pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())
        return make_struct_array(piece_ids=piece_ids, lossless=lossless)

    def _decoded_bytes(self, ids: pa.Array) -> pa.Array:
        decoded = self.spell(Ragged.of_lists(ids)).to_binary().cast(pa.binary())
        return pc.if_else(ids.is_valid(), decoded, None)

    def _occurrences(self, chunks: Ragged) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and ids of matching pieces, grouped by length from 1 upwards."""
        ends = np.repeat(chunks.offsets[1:], chunks.sizes)
        starts = np.arange(len(chunks.values))
        states = chunks.values.astype(np.int64)
        matches = []
        while len(starts):
            piece_ids = self._piece_of_state[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[terminal], piece_ids[terminal]))
            in_bounds = np.flatnonzero(starts + len(matches) < ends[starts])
            starts = starts[in_bounds]
            transitions = self._moves.get_indexer(
                256 * states[in_bounds] + chunks.values[starts + len(matches)]
            )
            active = np.flatnonzero(transitions >= 0)
            starts = starts[active]
            states = transitions[active] + 256
        return matches

    def _filter_forward(self, chunks: Ragged) -> _Lattice:
        # Nodes are ordered by their offset within a chunk, so that each step of the recurrence
        # processes one contiguous slice of edges across all chunks.
        sizes = chunks.sizes
        level_starts = sizes_to_offsets(
            np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1]
        )
        ranks = np.empty_like(sizes)
        ranks[np.argsort(-sizes)] = np.arange(len(sizes))
        levels = concat_ranges(0, sizes)
        byte_ranks = np.repeat(ranks, sizes)
        node_before = level_starts[levels] + byte_ranks
        node_after = level_starts[levels + 1] + byte_ranks

        matches = self._occurrences(chunks)
        targets = [
            node_after[starts + offset] for offset, (starts, _) in enumerate(matches)
        ]
        in_degrees = np.bincount(
            np.concatenate([node_after[:0], *targets]), minlength=level_starts[-1]
        )
        first_edge = sizes_to_offsets(in_degrees)
        source, piece = np.empty((2, first_edge[-1]), np.int32)
        next_edge = first_edge[:-1].copy()
        for (starts, piece_ids), nodes in zip(reversed(matches), reversed(targets)):
            edges = next_edge[nodes]
            source[edges], piece[edges], next_edge[nodes] = (
                node_before[starts],
                piece_ids,
                edges + 1,
            )

        log_totals = np.zeros(len(in_degrees))
        log_weights = self._log_weights[piece]
        for start, end in pairwise(level_starts[1:].tolist()):
            edges = slice(first_edge[start], first_edge[end])
            log_weights[edges] += log_totals[source[edges]]
            local_offsets = first_edge[start:end] - edges.start
            log_totals[start:end] = np.logaddexp.reduceat(
                log_weights[edges], local_offsets
            )

        cdf = np.exp(log_weights - np.repeat(log_totals, in_degrees)).astype(np.float32)
        nodes, edge_offset = np.arange(len(in_degrees)), 1
        while len(nodes := nodes[in_degrees[nodes] > edge_offset + 1]):
            edges = first_edge[nodes] + edge_offset
            cdf[edges] += cdf[edges - 1]
            edge_offset += 1
        cdf[first_edge[len(sizes) + 1 :] - 1] = 1
        return _Lattice(level_starts[sizes] + ranks, first_edge, source, piece, cdf)


def _sample_edges(
    lattice: _Lattice, nodes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Return each node's first incoming edge whose cumulative probability exceeds its draw."""
    edges = lattice.first_edge[nodes]
    pending = np.flatnonzero(lattice.up_to[edges] <= draws)
    while len(pending):
        edges[pending] += 1
        pending = pending[lattice.up_to[edges[pending]] <= draws[pending]]
    return edges
