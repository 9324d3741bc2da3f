"""Test that the NumPy word operations match plain Python implementations on arbitrary text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gridsentry.llm.batches import slices
from gridsentry.llm.words import Words, minhashes, intersection_sizes, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, get_shingles, split_words

texts = st.lists(st.none() | st.text("aAbÄ\x00 \n\x0b😀", max_size=60), max_size=6)


@settings(deadline=None)
@given(texts)
@example(EDGE_CASE_TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(rows):
    hashes = Words.of(pa.array(["cut off", *rows], pa.string())[1:]).hashes
    expected = [split_words(text) for text in rows]
    assert hashes.sizes.tolist() == list(map(len, expected))
    pairs = set(
        zip(hashes.values.tolist(), (word for words in expected for word in words))
    )
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


@settings(deadline=None)
@given(texts)
@example(EDGE_CASE_TEXTS)
def test_shingle_set_and_intersection_sizes_match_python_sets(rows):
    left, right = (
        shingle_sets(pa.array(side, pa.string()), 5) for side in (rows, rows[::-1])
    )
    assert left.sizes.tolist() == [len(get_shingles(text)) for text in rows]
    expected = [
        len(get_shingles(a) & get_shingles(b)) for a, b in zip(rows, rows[::-1])
    ]
    assert intersection_sizes(left, right).tolist() == expected


def test_minhash_match_rate_approximates_jaccard_similarity():
    prefix = generate_text(0, 304)
    sets = shingle_sets(
        pa.array(
            [f"{prefix} {generate_text(1, 50)}", f"{prefix} {generate_text(2, 50)}"]
        ),
        5,
    )
    signatures = minhashes(sets.values, sets.offsets[:-1], 30_000)
    matches = signatures[:, 0] == signatures[:, 1]
    assert abs(matches.mean() - 0.75) < 0.01
    assert abs(np.all(np.split(matches, 3), axis=0).mean() - 0.75**3) < 0.02


def test_slices_do_not_split_rows():
    rows = pa.array(["a" * 30, None, "b" * 500, "", "c" * 90, "d" * 90])
    parts = [part for (part,) in slices(rows, size=100)]
    assert len(parts) > 1
    assert pa.concat_arrays(parts).equals(rows)
