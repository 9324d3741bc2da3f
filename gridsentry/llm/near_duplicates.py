"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification.

1. Deduplicate identical shingle sets, so large numbers of exact duplicates add no downstream cost.
2. Compute two small collections of half keys per set. Each (left, right) pair is the key for one
   hash table (Christiani, 2019). Only left halves shared by multiple sets are expanded.
3. Compare each bucket member only with the bucket's center (its most central member).
4. If a bucket's members still span multiple components, use :mod:`~gridsentry.llm.block_links`
   to run an exact search for all remaining edges between them.

No step enumerates all pairs in a bucket or component, or collects a large one into a single task.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.batches import Ragged, batched_udf, make_struct_array
from gridsentry.llm.block_links import find_cross_component_edges
from gridsentry.llm.sieve import split_by_bloom_filter
from gridsentry.llm.words import minhashes, mix64, intersection_sizes, shingle_sets
from gridsentry.operators.components import find_connected_components
from gridsentry.operators.joins import look_up
from gridsentry.sources.files import materialize_to_scratch

_SKETCH_SCHEMA = (
    "n_shingles long, content binary, left_halves array<long>, right_halves array<int>"
)


@dataclass(frozen=True)
class TensoredMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least
    ``percent`` percent. The left and right collections each have ``halves`` half keys, built from
    ``hashes_per_half`` MinHash values per key. The defaults produce 400 hash tables from 120
    values, whereas standard banding would need 2,400.
    """

    shingle_words: int = 5
    percent: int = 75
    halves: int = 20
    hashes_per_half: int = 3

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (a false negative).

        With the defaults, this is 4e-5 at a similarity of 0.75 and 1e-6 at 0.8.
        """
        no_half_match_prob = (1 - similarity**self.hashes_per_half) ** self.halves
        return 1 - (1 - no_half_match_prob) ** 2

    def is_enough(
        self, intersection_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold for two sets whose sizes sum to ``total_size``."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the size, 128-bit digest, and left and right half keys of each shingle set."""
        sets = shingle_sets(texts, self.shingle_words)
        non_empty = sets.sizes > 0
        n_keys = 2 * self.halves
        signatures = minhashes(
            sets.values, sets.offsets[:-1][non_empty], n_keys * self.hashes_per_half
        )
        keys = mix64(np.arange(1, n_keys + 1, dtype=np.uint64))[:, None]
        for values in np.split(signatures, self.hashes_per_half):
            keys = mix64(keys + values)
        left, right = (half.T.ravel() for half in np.split(keys, 2))
        return make_struct_array(
            n_shingles=sets.sizes,
            content=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                pa.binary(),
            ),
            left_halves=Ragged.of_sizes(
                left.view(np.int64), non_empty * self.halves
            ).to_lists(),
            right_halves=Ragged.of_sizes(
                right.astype(np.int32), non_empty * self.halves
            ).to_lists(),
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set as a list of hashes."""
        sets = shingle_sets(texts, self.shingle_words)
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    def are_linked(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Check whether each pair of texts meets the Jaccard threshold, using full shingle sets."""
        first, second = (
            shingle_sets(batch, self.shingle_words) for batch in (texts, other_texts)
        )
        overlap = intersection_sizes(first, second)
        return pa.array(
            (overlap > 0) & self.is_enough(overlap, first.sizes + second.sizes)
        )


def find_near_duplicates(
    docs: DataFrame, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Texts are never truncated. A text shorter than one shingle counts as a single shingle; a null
    text or one with no words has no shingles and matches nothing. Rows with the same id are treated
    as one document with the edges of all their texts. A row with a null id matches nothing, has a
    null component and is kept. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select("doc_id", "text")
    sketch = batched_udf(minhash.sketch, _SKETCH_SCHEMA)("text").alias("sketch")
    sketches = materialize_to_scratch(
        docs.select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    distinct_sets, duplicate_edges = _deduplicate_identical_sets(sketches)

    candidates = materialize_to_scratch(
        _candidate_pairs(_bucket_members(distinct_sets))
    )
    candidate_ids = candidates.select("doc_id").union(candidates.select("other_id"))
    candidate_ids = materialize_to_scratch(candidate_ids.distinct())
    bloom_matches, _ = split_by_bloom_filter(docs, docs["doc_id"], candidate_ids)
    texts = materialize_to_scratch(
        bloom_matches.join(candidate_ids, "doc_id", "left_semi").distinct()
    )
    components = materialize_to_scratch(
        find_connected_components(
            duplicate_edges.union(_verify_pairs(candidates, texts, minhash))
        )
    )

    clusters = materialize_to_scratch(_unresolved_clusters(candidates, components))
    remaining_edges = materialize_to_scratch(
        _find_remaining_edges(clusters, texts, minhash)
    )
    if not remaining_edges.isEmpty():
        components = _merge_components(components, remaining_edges)
    return _with_component(
        sketches.select("doc_id", "n_shingles"), components
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, minhash: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns.

    Kept rows with the same id are deduplicated to the one with the highest text hash.
    """
    dedup_results = find_near_duplicates(docs, minhash).where("doc_id IS NOT NULL")
    affected_ids = materialize_to_scratch(
        dedup_results.groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    bloom_matches, unaffected_docs = split_by_bloom_filter(
        docs, docs["doc_id"], affected_ids
    )
    deduplicated = (
        bloom_matches.join(affected_ids.where("kept"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.xxhash64("text")).alias("chosen"))
        .select("chosen.*")
    )
    false_positives = bloom_matches.join(affected_ids, "doc_id", "left_anti")
    return unaffected_docs.unionByName(false_positives).unionByName(deduplicated)


def _deduplicate_identical_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct set with its smallest id, and edges from its duplicates to that id."""
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize_to_scratch(
        valid_sketches.groupBy("content", "left_halves", "right_halves").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    duplicated_sets = distinct_sets.where("copies > 1").select(
        "content", F.col("doc_id").alias("root")
    )
    return distinct_sets, valid_sketches.join(duplicated_sets, "content").select(
        F.col("doc_id").alias("node"), "root"
    )


def _bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Expand each set into the LSH buckets it may share with other sets.

    ``reach`` is a centrality score, which is high for the original of many variants.
    """
    halves = distinct_sets.select("doc_id", F.explode("left_halves").alias("left"))
    shared_halves = halves.groupBy("left").count().where("count > 1")
    colliding_sets = (
        look_up(halves, shared_halves, ["left"])
        .groupBy("doc_id")
        .agg(F.collect_set("left").alias("left_halves"), F.sum("count").alias("reach"))
        .join(distinct_sets.select("doc_id", "right_halves"), "doc_id")
    )
    return (
        materialize_to_scratch(colliding_sets)
        .withColumn("left", F.explode("left_halves"))
        .withColumn("right", F.explode("right_halves"))
        .select(F.xxhash64("left", "right").alias("bucket"), "doc_id", "reach")
    )


def _candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each set with the center (``other_id``) of each of its buckets.

    ``is_crowded`` is true if any bucket that produced the pair has additional members, which the
    set has not been compared with yet.
    """
    centers = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "doc_id"))["doc_id"].alias("other_id"),
        F.count("*").alias("members"),
    )
    return (
        look_up(members.drop("reach"), centers.where("members > 1"), ["bucket"])
        .where("doc_id != other_id")
        .groupBy("doc_id", "other_id")
        .agg((F.max("members") > 2).alias("is_crowded"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: TensoredMinHash
) -> DataFrame:
    """Return pairs that meet the Jaccard threshold, as edges from the higher id to the lower."""
    return (
        pairs.join(texts.toDF("other_id", "other_text"), "other_id")
        .join(texts, "doc_id")
        .where(batched_udf(minhash.are_linked, "boolean")("text", "other_text"))
        .selectExpr(
            "greatest(doc_id, other_id) AS node", "least(doc_id, other_id) AS root"
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(
        *df.columns, F.coalesce("root", "doc_id").alias("component_id")
    )


def _unresolved_clusters(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Cluster documents by center (``crowd``) and keep clusters that span multiple components."""
    cluster_members = candidates.where("is_crowded").selectExpr(
        "other_id AS crowd", "doc_id"
    )
    cluster_members = _with_component(cluster_members, components)
    unresolved = (
        cluster_members.groupBy("crowd")
        .agg((F.min("component_id") != F.max("component_id")).alias("is_divided"))
        .where("is_divided")
    )
    return look_up(cluster_members, unresolved.select("crowd"), ["crowd"])


def _find_remaining_edges(
    clusters: DataFrame, texts: DataFrame, minhash: TensoredMinHash
) -> DataFrame:
    """Find cross-component edges missed by the comparisons with bucket centers."""
    shingles_col = batched_udf(minhash.shingle_lists, "array<long>")("text").alias(
        "set"
    )
    unresolved_docs = texts.join(clusters.drop("crowd").distinct(), "doc_id")
    sets = materialize_to_scratch(
        unresolved_docs.select("doc_id", "component_id", shingles_col).distinct()
    )
    return find_cross_component_edges(
        sets, clusters.drop("component_id"), minhash.is_enough
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components using additional edges between their roots."""
    merged_roots = find_connected_components(edges)
    root_mapping = merged_roots.selectExpr("node AS root", "root AS above")
    remapped = components.join(root_mapping, "root", "left").selectExpr(
        "node", "nvl(above, root) AS root"
    )
    return remapped.unionByName(merged_roots)
