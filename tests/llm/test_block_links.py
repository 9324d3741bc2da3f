"""Test the blockwise search for cross-component edges against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from gridsentry.llm.block_links import find_cross_component_edges
from gridsentry.llm.near_duplicates import TensoredMinHash


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {component for component in components.values() if len(component) > 1}


@pytest.mark.parametrize("block_values", [100_000, 1 << 20])
def test_blockwise_components_match_all_pairs_comparison(
    spark, monkeypatch, block_values
):
    monkeypatch.setattr("gridsentry.llm.block_links.BLOCK_VALUES", block_values)
    rng = random.Random(0)
    meets_threshold = TensoredMinHash().is_enough
    passages = [range(40 * i, 40 * i + 40) for i in range(22)]
    shingle_sets = [
        set().union(*rng.sample(passages, rng.randint(7, 9))) for _ in range(700)
    ]
    component_ids = [0 if i < 100 else i for i in range(len(shingle_sets))]
    rows = [
        (i, component_ids[i], sorted(shingles))
        for i, shingles in enumerate(shingle_sets)
    ]
    input_df = spark.createDataFrame(
        rows, "doc_id long, component_id long, set array<long>"
    )
    edges_df = find_cross_component_edges(
        input_df, input_df.selectExpr("0 AS crowd", "doc_id"), meets_threshold
    )
    expected = find_connected_components(
        (component_ids[i], component_ids[j])
        for i, j in combinations(range(len(shingle_sets)), 2)
        if meets_threshold(
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i]) + len(shingle_sets[j]),
        )
    )
    assert (
        find_connected_components(edges_df.collect()) == expected and len(expected) > 10
    )
