"""Test that word-window and byte-string deduplication exactly match their reference definitions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftwood.llm.kernels.suffix_sort import HASH_BASE, Suffixes
from siftwood.llm.substring_dedup import CountMinSketch, remove_repeated_windows
from siftwood.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import build_edge_case_corpus


@pytest.mark.parametrize("window", [20, 3])
def test_word_windows_match_brute_force(table, limits, window):
    rows = build_edge_case_corpus()
    deduplicated = collect_tuples(remove_repeated_windows(table(rows), window))
    assert sorted(deduplicated) == sorted(
        brute_force.without_repeated_windows(rows, window)
    )


def test_saturated_sketch_does_not_affect_results(table):
    rows = build_edge_case_corpus()
    deduplicated = collect_tuples(
        remove_repeated_windows(table(rows), sketch_depth=1, cells_per_window=0.01)
    )
    assert sorted(deduplicated) == sorted(
        brute_force.without_repeated_windows(rows, 20)
    )


def test_sketch_never_underestimates_and_identifies_most_unique_keys():
    keys = np.random.default_rng(0).integers(0, 2**32, 50_000).astype(np.uint32)
    estimates = CountMinSketch(4, 4.0).estimate(
        np.append(keys, keys[:1000]), np.ones(51_000, np.uint16)
    )
    assert (estimates[:1000] >= 2).all() and (
        estimates[:1000] == estimates[-1000:]
    ).all()
    assert (estimates[1000:-1000] == 1).mean() > 0.99


def test_duplicate_windows_are_detected_in_original_text(table):
    rows = [(3, "b c d"), (1, "a b"), (2, "a b c"), (4, "z z z")]
    deduplicated_df = remove_repeated_windows(table(rows), window=2).select(
        "doc_id", "text"
    )
    assert sorted(collect_tuples(deduplicated_df)) == [
        (1, "a b"),
        (2, "c"),
        (3, "d"),
        (4, "z"),
    ]


@pytest.mark.parametrize("length", [100, 11])
def test_byte_strings_match_brute_force(table, limits, length):
    rows = build_edge_case_corpus()
    deduplicated = collect_tuples(remove_repeated_bytes(table(rows), length))
    assert sorted(deduplicated) == sorted(
        brute_force.without_repeated_bytes(rows, length)
    )


def test_matches_never_cross_document_boundaries(frame):
    rows = [(1, "abcdef"), (2, "ghijkl"), (3, "abcdefghijkl")]
    deduplicated_df = remove_repeated_bytes(
        frame(rows, "key int, body string").coalesce(1), 8, "key", "body"
    )
    assert [row.n_removed for row in deduplicated_df.collect()] == [0, 0, 0]


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
def test_handles_empty_table_and_empty_text(table, operator):
    assert operator(table([])).count() == 0
    assert sorted(
        row[:4] for row in collect_tuples(operator(table([(1, None), (2, "")])))
    ) == [(1, 0, 0, []), (2, 0, 0, [])]


@pytest.mark.parametrize(
    "base",
    [HASH_BASE, 1, 0],
    ids=["sound hash", "anagrams collide", "everything collides"],
)
@settings(max_examples=60, deadline=None, database=None)
@given(
    text=st.text("ab\x00", min_size=2, max_size=80),
    depth=st.integers(1, 90),
    cut=st.integers(1, 79),
)
def test_suffix_sort_is_correct_despite_hash_collisions(base, text, depth, cut):
    data, cut = text.encode(), min(cut, len(text) - 1)
    starts = np.arange(len(data))
    suffixes = Suffixes(
        np.frombuffer(data, np.uint8),
        starts,
        np.minimum(len(data) - starts, depth),
        base,
    )
    order, equals_previous = suffixes.sort(starts, np.array([cut, len(data) - cut]))
    expected = sorted(
        (start >= cut, data[start : start + depth], start) for start in starts
    )
    assert order.tolist() == [start for _, _, start in expected]
    assert equals_previous.tolist() == [False] + [
        a[:2] == b[:2] for a, b in zip(expected, expected[1:])
    ]


def test_default_hash_sorts_without_byte_comparison_fallback(monkeypatch):
    monkeypatch.delattr(Suffixes, "_bytes_and_number")
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    starts = np.arange(len(data))
    order, _ = Suffixes(data, starts, len(data) - starts).sort(
        starts, np.array([len(data)])
    )
    assert order.tolist() == sorted(starts, key=lambda start: data[start:].tobytes())
