"""Helpers for ragged arrays: variable-length sequences stored as a flat array of values plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Values must be integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, counts = find_runs(flag_run_starts(sorted_values))
    return sorted_values[starts], counts


def lookup_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    idx = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[idx] == values, idx, -1)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each sequence. Returns sequence IDs, starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    sequence_ids = np.searchsorted(offsets, starts, side="right") - 1
    is_run_start = flag_run_starts(sequence_ids)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    run_starts, run_lengths = find_runs(is_run_start)
    return (
        sequence_ids[run_starts],
        starts[run_starts],
        max_ends[run_starts + run_lengths - 1],
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside the spans, which must be sorted and non-overlapping."""
    edges = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Partition items into balanced slices, each with a total size of at most roughly ``budget``. No item is split."""
    offsets = lengths_to_offsets(sizes + 1)
    n_slices = -(-offsets[-1] // budget)
    split_points = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
    )
    return map(slice, split_points[:-1].tolist(), split_points[1:].tolist())


def to_list_array(
    sequence_ids: np.ndarray, n_sequences: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group values into an Arrow array of ``n_sequences`` lists. Values must be sorted by sequence ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(sequence_ids, np.arange(n_sequences + 1)).astype(np.int32),
        values,
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
