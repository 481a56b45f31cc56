"""Exact top-k cosine search for long vectors, which share too many terms for block-max pruning to help."""

from __future__ import annotations

import numpy as np

from siftwood.llm.kernels.block_max import Neighbours, SparseVectors
from siftwood.llm.kernels.ragged import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    slice_by_budget,
    expand_ranges,
    sums,
)

# Weights are scaled by this factor and rounded to integers so that summation order cannot affect ties.
_SCORE_SCALE = 1 << 26
_MAX_UINT32 = (1 << 32) - 1
_WORK_BATCH_SIZE = 1 << 20

# Terms in more than this fraction of the examples are faster to score by matrix multiplication than by their postings.
_COMMON_SHARE, _MOST_CELLS = 0.06, 1 << 22


class CosineScan:
    """A brute-force index of unit vectors that scores every example against every query."""

    def __init__(self, examples: SparseVectors, n_terms: int):
        example_ids = offsets_to_sequence_ids(examples.bounds).astype(np.int32)
        weights = np.rint(examples.weights * _SCORE_SCALE)
        self.sizes = np.bincount(examples.terms, minlength=n_terms)
        most_common = np.argsort(-self.sizes, kind="stable")[
            : _MOST_CELLS // max(len(examples), 1)
        ]
        common = most_common[self.sizes[most_common] > _COMMON_SHARE * len(examples)]
        self.rows = np.full(n_terms, -1, np.int32)
        self.rows[common], self.sizes[common] = np.arange(len(common)), 0
        rows = self.rows[examples.terms]
        self.common = np.zeros((len(common), len(examples)))
        self.common[rows[rows >= 0], example_ids[rows >= 0]] = weights[rows >= 0]
        sparse_idx = np.flatnonzero(rows < 0)[
            np.argsort(examples.terms[rows < 0], kind="stable")
        ]
        self.starts = lengths_to_offsets(self.sizes)
        self.examples = example_ids[sparse_idx]
        self.weights = weights[sparse_idx]

    def search(self, queries: SparseVectors, k: int) -> Neighbours:
        """Return the ``k`` most similar examples that share a term with each query. Ties go to the lower index."""
        top_keys, (n_common, n_examples) = (
            np.zeros((len(queries), k), np.int64),
            self.common.shape,
        )
        for batch in slice_by_budget(
            sums(self.sizes[queries.terms], queries.bounds) + n_common + n_examples,
            _WORK_BATCH_SIZE,
        ):
            scores = np.rint(
                self._products(queries, np.arange(batch.start, batch.stop))
                / _SCORE_SCALE
            ).astype(np.int64)
            keys = np.hstack(
                [
                    np.where(
                        scores > 0,
                        scores << 32 | _MAX_UINT32 - np.arange(n_examples),
                        0,
                    ),
                    top_keys[batch],
                ]
            )
            top_keys[batch] = np.sort(
                np.partition(keys, n_examples, axis=1)[:, n_examples:], axis=1
            )[:, ::-1]
        return Neighbours(
            np.where(top_keys > 0, _MAX_UINT32 - (top_keys & _MAX_UINT32), -1),
            np.minimum((top_keys >> 32) / _SCORE_SCALE, 1),
            0,
        )

    def _products(self, queries: SparseVectors, query_ids: np.ndarray) -> np.ndarray:
        query_rows, entry_idx = queries.entries(query_ids)
        terms = queries.terms[entry_idx]
        weights = np.rint(queries.weights[entry_idx] * _SCORE_SCALE)
        rows = self.rows[terms]
        sizes = self.sizes[terms]
        dense_queries = np.zeros((len(query_ids), len(self.common)))
        dense_queries[query_rows[rows >= 0], rows[rows >= 0]] = weights[rows >= 0]
        products = dense_queries @ self.common
        postings = expand_ranges(self.starts[terms], sizes)
        flat_idx = np.repeat(
            query_rows * products.shape[1], sizes
        ) + self.examples.take(postings)
        np.add.at(
            products.reshape(-1),
            flat_idx,
            np.repeat(weights, sizes) * self.weights.take(postings),
        )
        return products
