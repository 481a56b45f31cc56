"""Exact top-k cosine search using a block-max inverted index (Ding and Suel, 2011).

Examples are numbered and partitioned into blocks. For each term and block, the index stores the postings
and their maximum weight, which gives an upper bound on the similarity of any example in the block. A query
scores blocks in descending order of upper bound and stops when no remaining block can change its top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from siftwood.llm.kernels.ragged import (
    flag_run_starts,
    lookup_sorted,
    offsets_to_sequence_ids,
    slice_by_budget,
    expand_ranges,
    find_runs,
)

# Similarities are quantised to this fixed-point scale so that floating-point error cannot break ties.
_SCORE_SCALE = 1 << 30
_MAX_UINT32 = (1 << 32) - 1
_WORK_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SparseVectors:
    """Sparse row vectors with positive weights, in CSR layout."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each entry in the given rows, its index into ``rows`` and its position in the flat arrays."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return np.repeat(np.arange(len(rows)), sizes), expand_ranges(
            self.bounds[rows], sizes
        )


@dataclass(frozen=True)
class Neighbours:
    """Nearest neighbours, one row per query, most similar first. Rows are padded with example -1 and similarity 0."""

    examples: np.ndarray
    similarities: np.ndarray
    blocks_scored: int


class BlockMaxIndex:
    """A block-max inverted index of unit vectors. A *cell* holds the postings of one term in one block."""

    def __init__(self, examples: SparseVectors, n_terms: int, block_size: int = 64):
        example_ids = offsets_to_sequence_ids(examples.bounds)
        # Examples with the same top term and similar weights share a block, which keeps the upper bounds tight.
        by_weight = np.lexsort((-examples.weights, example_ids))
        top_entries = by_weight[flag_run_starts(example_ids[by_weight])]
        sorted_ids = example_ids[
            top_entries[
                np.lexsort(
                    (-examples.weights[top_entries], examples.terms[top_entries])
                )
            ]
        ]
        self.block_size = block_size
        self.n_blocks = -(-len(sorted_ids) // block_size)
        self.examples = np.resize(sorted_ids, (self.n_blocks, block_size))
        positions = np.zeros(len(examples), np.int64)
        positions[sorted_ids] = np.arange(len(sorted_ids))

        blocks, slots = np.divmod(positions[example_ids], block_size)
        cells = examples.terms.astype(np.int64) * self.n_blocks + blocks
        order = np.argsort(cells, kind="stable")
        self.slots = slots[order].astype(np.int16)
        self.weights = examples.weights[order]
        self.cell_starts, self.cell_sizes = find_runs(flag_run_starts(cells[order]))
        self.cells = cells[order][self.cell_starts]
        self.cell_maxima = np.maximum.reduceat(self.weights, self.cell_starts)
        self.term_bounds = np.searchsorted(
            self.cells, np.arange(n_terms + 1) * self.n_blocks
        )

    def search(self, queries: SparseVectors, k: int) -> Neighbours:
        """Return the ``k`` most similar examples that share a term with each query, breaking ties by lowest index."""
        top_k = np.zeros((len(queries), k), np.int64)
        blocks_scored = 0
        sizes = np.diff(queries.bounds)
        non_empty_rows = np.flatnonzero(sizes)
        for chunk in slice_by_budget(
            sizes[non_empty_rows] * (self.n_blocks + self.block_size), _WORK_BATCH_SIZE
        ):
            blocks_scored += self._search(queries, non_empty_rows[chunk], top_k)
        return Neighbours(
            np.where(top_k > 0, _MAX_UINT32 - (top_k & _MAX_UINT32), -1),
            (top_k >> 32) / _SCORE_SCALE,
            blocks_scored,
        )

    def _search(
        self, queries: SparseVectors, rows: np.ndarray, top_k: np.ndarray
    ) -> int:
        """Fill the given rows of ``top_k``, packing each similarity and example index into one sortable integer."""
        upper_bounds = np.ceil(self._upper_bounds(queries, rows) * _SCORE_SCALE)
        block_order = np.argsort(-upper_bounds, axis=1)
        active, blocks_scored = np.arange(len(rows)), 0
        for rank in range(self.n_blocks):
            thresholds = np.maximum(top_k[rows[active], -1] >> 32, 1)
            if not len(
                active := active[
                    upper_bounds[active, block_order[active, rank]] >= thresholds
                ]
            ):
                break
            active_rows = rows[active]
            blocks = block_order[active, rank]
            scores = np.rint(
                self._score_blocks(queries, active_rows, blocks) * _SCORE_SCALE
            ).astype(np.int64)
            candidates = np.where(
                scores > 0, scores << 32 | _MAX_UINT32 - self.examples[blocks], 0
            )
            top_k[active_rows] = np.sort(
                np.hstack([top_k[active_rows], candidates]), axis=1
            )[:, : -top_k.shape[1] - 1 : -1]
            blocks_scored += len(active)
        return blocks_scored

    def _upper_bounds(self, queries: SparseVectors, rows: np.ndarray) -> np.ndarray:
        query_indices, positions = queries.entries(rows)
        sizes = np.diff(self.term_bounds)[queries.terms[positions]]
        cells = expand_ranges(self.term_bounds[queries.terms[positions]], sizes)
        bins = np.repeat(query_indices, sizes) * self.n_blocks + self.cells[
            cells
        ] % max(self.n_blocks, 1)
        products = (
            np.repeat(queries.weights[positions], sizes) * self.cell_maxima[cells]
        )
        return np.bincount(bins, products, len(rows) * self.n_blocks).reshape(
            len(rows), self.n_blocks
        )

    def _score_blocks(
        self, queries: SparseVectors, rows: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        query_indices, positions = queries.entries(rows)
        cells = lookup_sorted(
            self.cells,
            queries.terms[positions].astype(np.int64) * self.n_blocks
            + blocks[query_indices],
        )
        sizes = np.where(cells >= 0, self.cell_sizes[cells], 0)
        postings = expand_ranges(self.cell_starts[cells], sizes)
        bins = np.repeat(query_indices, sizes) * self.block_size + self.slots[postings]
        products = np.repeat(queries.weights[positions], sizes) * self.weights[postings]
        return np.bincount(bins, products, len(rows) * self.block_size).reshape(
            len(rows), self.block_size
        )
