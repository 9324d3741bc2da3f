"""Exact set-similarity matching of components within a bucket, without materializing pair rows.

Most sets are pruned in linear time because they share too few values with other components. This
eliminates documents that only share boilerplate. The rest are hash-partitioned into blocks of
bounded size. Each block pair is compared in one task by matrix multiplication, which emits only a
spanning forest of the edges. Members of a bucket's largest component are never compared with each
other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.batches import Ragged
from gridsentry.operators.joins import look_up
from gridsentry.sources.files import materialize_to_scratch

# Approximate maximum number of values per block, and the minimum weight of a set, in values.
BLOCK_VALUES = 1 << 20
_MIN_VALUES = 256
# A bucket that would fill exactly one block is split into this many blocks for parallelism.
_SPREAD_FACTOR = 8
_STRIPE_SIZE = 512

_BLOCK_PAIRS_SQL = """inline(concat(
    transform(sequence(0, asking_blocks - 1), block -> named_struct(
        'asks', false, 'row', block, 'column', pmod(hash(doc_id), blocks))),
    transform(if(component_id = largest, array(), sequence(0, blocks - 1)), block -> named_struct(
        'asks', true, 'row', pmod(hash(doc_id), asking_blocks), 'column', block))
))"""


def find_cross_component_edges(
    sets: DataFrame, buckets: DataFrame, meets_threshold: Callable
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting components with similar sets in the same bucket.

    ``sets`` has the columns ``doc_id``, ``component_id`` and ``set`` (an array). ``buckets`` maps
    each ``doc_id`` to its candidate buckets (``crowd``). ``meets_threshold(overlap, size_sum)``
    decides whether two sets are similar.
    """

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return _find_block_pair_edges(block_pair, meets_threshold)

    members = buckets.join(
        materialize_to_scratch(_prune_candidate_sets(sets, meets_threshold)), "doc_id"
    )
    total_blocks = F.sum("weight") / BLOCK_VALUES
    max_component_blocks = F.max("weight") / BLOCK_VALUES
    block_layouts = (
        members.groupBy("crowd", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "component_id"))["component_id"].alias("largest"),
            F.ceil(total_blocks - max_component_blocks).alias("asking_blocks"),
            F.ceil(
                F.greatest(total_blocks, _SPREAD_FACTOR * F.sqrt(total_blocks))
            ).alias("blocks"),
        )
    )
    return (
        look_up(members, block_layouts.where("asking_blocks > 0"), ["crowd"])
        .selectExpr("crowd", "component_id", "size", "shared", _BLOCK_PAIRS_SQL)
        .groupBy("crowd", "row", "column")
        .applyInArrow(compare_blocks, "node long, root long")
    )


def _prune_candidate_sets(sets: DataFrame, meets_threshold: Callable) -> DataFrame:
    """Return the sets that could match, reduced to the values ``shared`` with other components.

    A matching set is at least as large as the ``smallest`` set containing any value they share.
    """
    occurrences = sets.selectExpr(
        "doc_id",
        "component_id",
        "hash(set) AS version",
        "bigint(size(set)) AS size",
        "set",
    ).selectExpr("* EXCEPT (set)", "explode(set) AS value")
    value_stats = occurrences.groupBy("value").agg(
        F.min("size").alias("smallest"),
        (F.min("component_id") != F.max("component_id")).alias("is_shared"),
    )
    upper_bound_checks = F.transform(
        F.sort_array("smallest"),
        lambda size, i: meets_threshold(i + 1, F.col("size") + F.greatest(size, i + 1)),
    )
    weight = F.greatest(F.size("shared"), F.lit(_MIN_VALUES)).alias("weight")
    return (
        look_up(occurrences, value_stats.where("is_shared"), ["value"])
        .groupBy("doc_id", "component_id", "version", "size")
        .agg(
            F.collect_list("value").alias("shared"),
            F.collect_list("smallest").alias("smallest"),
        )
        .where(F.array_contains(upper_bound_checks, True))
        .select("doc_id", F.col("component_id").cast("long"), "size", "shared", weight)
    )


def _find_block_pair_edges(block_pair: pa.Table, meets_threshold: Callable) -> pa.Table:
    """Compare each query set (``asks`` is true) with each candidate and return a spanning forest."""
    sets = Ragged.of_lists(block_pair["shared"].combine_chunks())
    sizes = block_pair["size"].to_numpy()
    is_query = block_pair["asks"].to_numpy()
    query_rows = np.flatnonzero(is_query)
    candidate_rows = np.flatnonzero(~is_query)
    overlaps = _overlap_matrix(sets.take(query_rows), sets.take(candidate_rows))
    component_ids, component_idx = np.unique(
        block_pair["component_id"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    for start in range(0, len(query_rows), _STRIPE_SIZE):
        rows = query_rows[start : start + _STRIPE_SIZE]
        counts = overlaps[start : start + _STRIPE_SIZE].astype(int)
        src, dst = np.nonzero(
            meets_threshold(counts, sizes[rows, None] + sizes[candidate_rows])
        )
        roots = _union_components(
            roots, component_idx[rows][src], component_idx[candidate_rows][dst]
        )
    is_merged = roots != np.arange(len(component_ids))
    return pa.table(
        {"node": component_ids[is_merged], "root": component_ids[roots[is_merged]]}
    )


def _overlap_matrix(left_sets: Ragged, right_sets: Ragged) -> np.ndarray:
    """Return the pairwise intersection sizes between ``left_sets`` and ``right_sets``."""
    shared_values = np.intersect1d(left_sets.values, right_sets.values)

    def iter_stripes(sets: Ragged) -> Iterator[np.ndarray]:
        sets = sets.where(np.isin(sets.values, shared_values))
        order = np.argsort(sets.values)
        columns = np.searchsorted(shared_values, sets.values[order])
        rows = sets.owners[order]
        for start in range(0, len(shared_values), _STRIPE_SIZE):
            cells = slice(*np.searchsorted(columns, [start, start + _STRIPE_SIZE]))
            stripe = np.zeros(
                (len(sets), min(_STRIPE_SIZE, len(shared_values) - start)), np.float32
            )
            stripe[rows[cells], columns[cells] - start] = 1
            yield stripe

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.float32)
    for left, right in zip(iter_stripes(left_sets), iter_stripes(right_sets)):
        overlaps += left @ right.T
    return overlaps


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return the lowest node in each node's component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
