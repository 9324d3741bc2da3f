"""Benchmark decontamination: find short items in long documents with size-partitioned MinHash LSH.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Once both sizes are bounded, however, a containment threshold implies a similarity
threshold (Zhu et al., 2016), so items are partitioned by size. Each partition splits documents into
windows of its maximum item size and uses as many bands as its own threshold requires. Every
candidate pair is then verified against the document's full shingle set.

The index is sent to the executors, so the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.batches import (
    Ragged,
    batched_udf,
    concat_ranges,
    slices,
    make_struct_array,
)
from gridsentry.llm.words import (
    distinct,
    lowercase_word_hashes,
    minhashes,
    shingle_sets,
    shingles,
)
from gridsentry.sources.files import materialize_to_scratch

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, item_shingles: long, shared_shingles: long>>"
)
_MIN_WINDOW = 8


@dataclass(frozen=True)
class ContainmentSearch:
    """Settings for the containment search.

    A document matches an item if it contains at least ``percent`` percent of the item's distinct
    shingles. The false negative probability is at most ``miss_probability``, wherever those
    shingles occur. Each index covers about ``index_bytes`` of item text; a larger benchmark is
    searched in blocks of that size, with one pass over the documents per block.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_probability: float = 1e-6
    index_bytes: int = 16 << 20

    def bands(self, min_item_size: int, window: int) -> int:
        """Return the number of LSH bands (one MinHash value each) needed for the given sizes."""
        collision_prob = (
            self.percent / 100 * min_item_size / (min_item_size + window - 1)
        )
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))


class _SizePartition:
    """LSH tables for items whose shingle count is in ``(window / 2, window]``."""

    def __init__(
        self, item_indices: np.ndarray, item_sets: Ragged, window: int, bands: int
    ) -> None:
        self.window, self.bands = window, bands
        keys = self._band_keys(item_sets.values, item_sets.offsets[:-1])
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys = pd.Index(unique_keys)
        self._items = Ragged.of_sizes(
            item_indices[np.argsort(keys) % len(item_indices)], counts
        )

    def collisions(self, doc_shingles: Ragged) -> np.ndarray:
        """Return a (document, item) index pair for each band where a window and an item collide."""
        window_counts = -(-doc_shingles.sizes // self.window)
        doc_indices = np.repeat(np.arange(len(doc_shingles)), window_counts)
        starts = doc_shingles.offsets[doc_indices] + self.window * concat_ranges(
            0, window_counts
        )
        buckets = self._keys.get_indexer(self._band_keys(doc_shingles.values, starts))
        hits = np.flatnonzero(buckets >= 0)
        items = self._items.take(buckets[hits])
        return np.column_stack(
            [doc_indices[hits % len(starts)][items.owners], items.values]
        )

    def _band_keys(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        signatures = minhashes(values, starts, self.bands)
        return (signatures + (np.arange(self.bands)[:, None] << 32)).ravel()


class _Index:
    """LSH index over one block of benchmark items, partitioned by size in powers of two."""

    def __init__(self, items: pa.Table, config: ContainmentSearch) -> None:
        self._search = config
        self._ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        chunks = [
            shingle_sets(chunk, config.shingle_words) for (chunk,) in slices(texts)
        ]
        sizes = np.concatenate([chunk.sizes for chunk in chunks])
        self._sets = Ragged.of_sizes(
            np.concatenate([chunk.values for chunk in chunks]), sizes
        )
        window_sizes = 2 ** np.ceil(np.log2(np.maximum(sizes, _MIN_WINDOW))).astype(
            np.int64
        )
        self._partitions = []
        for window in np.unique(window_sizes[sizes > 0]):
            indices = np.flatnonzero((window_sizes == window) & (sizes > 0))
            item_sets = self._sets.take(indices)
            bands = config.bands(sizes[indices].min(), window)
            self._partitions.append(_SizePartition(indices, item_sets, window, bands))

    def matches(self, text_col: str) -> Column:
        """Return an array column of the benchmark items contained in ``text_col``."""
        return batched_udf(self._held_items, _MATCHES_SCHEMA)(text_col)

    def _held_items(self, texts: pa.Array) -> pa.Array:
        doc_shingles = shingles(
            lowercase_word_hashes(texts), self._search.shingle_words
        )
        candidates = [
            partition.collisions(doc_shingles) for partition in self._partitions
        ]
        rows, items = np.unique(
            np.vstack([np.empty((0, 2), np.int64), *candidates]), axis=0
        ).T
        candidate_rows, set_indices = np.unique(rows, return_inverse=True)
        doc_sets = list(distinct(doc_shingles.take(candidate_rows)))
        item_sets = self._sets.take(items)
        counts = (
            _intersection_size(doc_sets[i], item)
            for i, item in zip(set_indices, item_sets)
        )
        shared_counts = np.fromiter(counts, np.int64, len(rows))
        is_match = 100 * shared_counts >= self._search.percent * item_sets.sizes
        matches = make_struct_array(
            item_id=self._ids.take(items[is_match]),
            item_shingles=item_sets.sizes[is_match],
            shared_shingles=shared_counts[is_match],
        )
        offsets = np.searchsorted(rows[is_match], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)


def find_benchmark_matches(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The output columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``, the ratio of shared to item shingles. Matching ignores ASCII case and
    whitespace differences, and texts are never truncated. Null texts and texts without words match
    nothing. An item shorter than one shingle matches only a document of exactly those words. Null
    and duplicate IDs are passed through, but item rows are deduplicated. Other columns are ignored,
    and an empty input produces an empty result.
    """
    result_df = None
    for index in _build_indexes(items_df, config):
        matches_df = docs_df.select("doc_id", F.inline_outer(index.matches("text")))
        matches_df = matches_df.where("item_shingles IS NOT NULL")
        result_df = (
            matches_df
            if result_df is None
            else materialize_to_scratch(result_df).union(matches_df)
        )
    return result_df.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_matches`, preserving all columns."""
    for block, index in enumerate(_build_indexes(items_df, config)):
        docs_df = (materialize_to_scratch(docs_df) if block else docs_df).where(
            F.size(index.matches("text")) == 0
        )
    return docs_df


def _build_indexes(items_df: DataFrame, config: ContainmentSearch) -> Iterator[_Index]:
    """Lazily build one index per block of items, always yielding at least one."""
    items_df = (
        items_df.select(F.col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / config.index_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for block in range(n_blocks):
        yield _Index(items_df.where(block_id == block).toArrow(), config)


def _intersection_size(sorted_set: np.ndarray, values: np.ndarray) -> int:
    """Count the ``values`` that are present in ``sorted_set``."""
    return np.count_nonzero(
        sorted_set.take(np.searchsorted(sorted_set, values), mode="clip") == values
    )
