"""Conversions between Arrow list columns and NumPy matrices, and related array helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Null doubles become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), n_cols)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def buffer_batches(batches: Iterable[Sized], n_rows: int) -> Iterator[list]:
    """Yield lists of batches totalling about ``n_rows`` rows. The same list is cleared and reused between yields."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield buffer
            buffer.clear()
    if buffer:
        yield buffer


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def find_roots_and_depths(parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's root and depth by pointer jumping. A root is a node that is its own parent."""
    depths = (parents != np.arange(len(parents))).astype(np.int64)
    while (parent_depths := depths.take(parents)).any():
        depths = depths + parent_depths
        parents = parents.take(parents)
    return parents, depths
