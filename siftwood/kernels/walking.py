"""Batch traversal of large decision trees.

Rows are deduplicated first. Rows that differ in a single column are traversed as a sorted range until a split on
that column divides it. A chain of splits on coded indicators takes one lookup per column, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from siftwood.kernels.arrays import find_roots_and_depths, positions_by_value
from siftwood.kernels.trees import BitmaskScorer, Trees

_TRAVERSAL_BATCH_SIZE = 1 << 13
_LEAF_BATCH_SIZE = 1 << 19
_FILTER_MASK = (1 << 19) - 1
_HASH_MULTIPLIER = 324_031


def sum_leaf_values(forest: Iterable[Trees], rows: np.ndarray) -> np.ndarray:
    """Return each row's leaf values summed across all trees."""
    bitmask_sums = 0.0
    traversal_sums = 0.0
    traversal = None
    for trees in forest:
        if trees.are_small:
            bitmask_sums += BitmaskScorer(trees).sums(rows)
        else:
            traversal = traversal or TreeTraversal(rows, trees.coded)
            traversal_sums += traversal.sums(trees)
    return (
        bitmask_sums + traversal_sums.take(traversal.places, axis=0)
        if traversal
        else bitmask_sums
    )


class TreeTraversal:
    """Deduplicates and sorts rows once for reuse across trees. ``places`` maps each input row to its distinct row.

    ``is_coded`` flags the slots that hold category codes, and ``is_ignored`` flags those treated as 0.
    """

    def __init__(
        self,
        rows: np.ndarray,
        is_coded: np.ndarray,
        is_ignored: np.ndarray | None = None,
    ):
        self.width = rows.shape[1]
        is_ignored = np.zeros(self.width, bool) if is_ignored is None else is_ignored
        cardinality = np.array(
            [len(np.unique(values)) for values in rows[:: len(rows) // 4096 + 1].T]
        )
        self.ranged = int(np.argmax(cardinality * ~(is_coded | is_ignored)))
        if is_coded[self.ranged] or is_ignored[self.ranged]:
            self.ranged = -1
        group_keys = np.zeros(len(rows), np.int64)
        key_bound = 1
        for slot in np.flatnonzero(~is_ignored & (rows != rows[:1]).any(axis=0)):
            if slot != self.ranged:
                values, ranks = _dense_ranks(rows[:, slot])
                if key_bound * len(values) >= 2**63:
                    group_keys = np.unique(group_keys, return_inverse=True)[1]
                    key_bound = len(rows)
                group_keys = group_keys * len(values) + ranks
                key_bound = key_bound * len(values)
        self.values, ranks = _dense_ranks(
            rows[:, self.ranged] if self.ranged >= 0 else np.zeros(len(rows))
        )
        keys = np.unique(group_keys, return_inverse=True)[1] << 32 | ranks
        self.keys, first_indices, self.places = np.unique(
            keys, return_index=True, return_inverse=True
        )
        distinct_rows = rows.take(first_indices, axis=0).astype(float, copy=False)
        distinct_rows[:, is_ignored] = 0
        self.cells = np.fmax(distinct_rows, -np.inf, out=distinct_rows).ravel()
        starts = np.flatnonzero(np.diff(self.keys >> 32, prepend=-1))
        # For short ranges, the cost of splitting outweighs the savings.
        self.has_ranges = 4 * len(starts) < len(self.keys)
        self.edges = (
            np.append(starts, len(self.keys))
            if self.has_ranges
            else np.arange(len(self.keys) + 1)
        )

    def sums(self, trees: Trees) -> np.ndarray:
        """Return each distinct row's leaf values summed across all trees."""
        n_rows = len(self.keys)
        total = np.zeros((n_rows, trees.value.shape[1]))
        step = _LEAF_BATCH_SIZE // max(n_rows, 1) + 1
        offsets = np.repeat(
            np.arange(len(trees.roots)) % step * n_rows,
            np.diff(trees.roots, append=len(trees.slot)),
        )
        for roots in (
            trees.roots[start : start + step]
            for start in range(0, len(trees.roots), step)
        ):
            leaf_indices = np.full(len(roots) * n_rows, -1)
            for leaf, first_row, _ in self.leaves(trees, roots):
                leaf_indices[offsets.take(leaf) + first_row] = leaf
            if self.has_ranges:
                starts = np.flatnonzero(leaf_indices >= 0)
                leaf_indices = np.repeat(
                    leaf_indices[starts], np.diff(starts, append=len(leaf_indices))
                )
            for leaves in leaf_indices.reshape(len(roots), n_rows):
                total += trees.value.take(leaves, axis=0)
        return total

    def leaves(
        self, trees: Trees, roots: np.ndarray, fork_mask: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield batches of (leaf, first row, last row) for the ranges of distinct rows that reach each leaf.

        Rows that go left at a node flagged in ``fork_mask`` also go right.
        """
        chains = _IndicatorChains(trees) if trees.has_codes else None
        children = (chains or trees).children.ravel()
        root_batches, stack = self._starts(roots), []
        while True:
            batches = []
            while sum(len(item[0]) for item in batches) < _TRAVERSAL_BATCH_SIZE:
                if not (batch := stack.pop() if stack else next(root_batches, None)):
                    break
                batches.append(batch)
            if not batches:
                return
            # Range bounds are offsets into self.cells. Without ranges, a single array serves as both bounds.
            node, *bounds = map(np.concatenate, zip(*batches))
            for _ in range(3):
                if chains:
                    chains.skip(node, self.cells, bounds[0])
                if fork_mask is not None and len(
                    idx := fork_mask.take(node).nonzero()[0]
                ):
                    stack.append(
                        [
                            children.take(2 * node.take(idx) + 1),
                            *(bound.take(idx) for bound in bounds),
                        ]
                    )
                slot = trees.slot.take(node)
                threshold = trees.threshold.take(node)
                right = self.cells.take(slot + bounds[0]) > threshold
                node += node
                if self.has_ranges and len(
                    idx := (
                        (self.cells.take(slot + bounds[1]) > threshold) ^ right
                    ).nonzero()[0]
                ):
                    split_offset = self._cut(
                        bounds[0].take(idx),
                        bounds[1].take(idx),
                        slot.take(idx),
                        threshold.take(idx),
                    )
                    stack.append(
                        [
                            children.take(node.take(idx) + ~right.take(idx)),
                            split_offset,
                            bounds[1].take(idx),
                        ]
                    )
                    bounds[1][idx] = split_offset - self.width
                node += right
                node = children.take(node)
            is_leaf = trees.feature.take(node) < 0
            if len(active := (~is_leaf).nonzero()[0]):
                stack.append([array.take(active) for array in (node, *bounds)])
            finished = is_leaf.nonzero()[0]
            rows = [bound.take(finished) // self.width for bound in bounds]
            yield node.take(finished), rows[0], rows[-1]

    def _starts(self, roots: np.ndarray) -> Iterator[list[np.ndarray]]:
        n_ranges = len(self.edges) - 1
        for start in range(0, len(roots) * n_ranges, _TRAVERSAL_BATCH_SIZE // 2):
            tree, range_idx = np.divmod(
                np.arange(
                    start,
                    min(start + _TRAVERSAL_BATCH_SIZE // 2, len(roots) * n_ranges),
                ),
                n_ranges,
            )
            bounds = [self.edges[range_idx], self.edges[range_idx + 1] - 1][
                : 1 + self.has_ranges
            ]
            yield [roots[tree], *(bound * self.width for bound in bounds)]

    def _cut(
        self,
        first: np.ndarray,
        last: np.ndarray,
        slot: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        """For each range spanning a split, return the offset of the first row on the same side as its last row."""
        split_keys = self.keys.take(first // self.width) >> 32 << 32 | np.searchsorted(
            self.values, threshold, side="right"
        )
        return np.searchsorted(self.keys, split_keys) * self.width


class PathTraversal(TreeTraversal):
    """Traverses rows in input order. Consecutive rows of a path form one range while every slot stays monotonic.

    ``is_start`` flags the first row of each path.
    """

    def __init__(self, rows: np.ndarray, is_coded: np.ndarray, is_start: np.ndarray):
        rows = np.fmax(rows, -np.inf) if np.isnan(rows).any() else rows
        self.width = rows.shape[1]
        self.cells = rows.ravel()
        self.keys = self.places = np.arange(len(rows))
        path_ids = np.cumsum(is_start)
        is_boundary = np.concatenate([[True], is_start[1:], [True]])
        for values, is_coded_slot in zip(rows.T, is_coded):
            changes = np.flatnonzero((values[1:] != values[:-1]) & ~is_start[1:]) + 1
            is_reversal = np.diff(values[changes] > values[changes - 1]) & (
                np.diff(path_ids[changes]) == 0
            )
            is_boundary[changes if is_coded_slot else changes[1:][is_reversal]] = True
        self.has_ranges = 2 * np.count_nonzero(is_boundary) < len(rows)
        self.edges = (
            np.flatnonzero(is_boundary) if self.has_ranges else np.arange(len(rows) + 1)
        )

    def _cut(
        self,
        first: np.ndarray,
        last: np.ndarray,
        slot: np.ndarray,
        threshold: np.ndarray,
    ) -> np.ndarray:
        first_goes_right = self.cells.take(first + slot) > threshold
        for power in reversed(
            range(int((last - first).max() // self.width).bit_length())
        ):
            probe = np.minimum(first + (self.width << power), last)
            first = np.where(
                (self.cells.take(probe + slot) > threshold) == first_goes_right,
                probe,
                first,
            )
        return first + self.width


class _IndicatorChains:
    """Tests on coded indicators that follow each other on the left. A chain is known by the node after its end."""

    def __init__(self, trees: Trees):
        nodes = np.arange(len(trees.feature))
        self.is_link = trees.coded[trees.slot] & (trees.feature >= 0)
        self.right = trees.children[:, 1]
        self.children = np.where(self.is_link[:, None], nodes[:, None], trees.children)
        self.end, self.height = find_roots_and_depths(
            np.where(self.is_link, trees.children[:, 0], nodes)
        )
        splits = np.flatnonzero(self.is_link)
        self.tables = []
        for slot, positions in positions_by_value(trees.slot[splits]):
            end = self.end[splits[positions]]
            code = trees.ceiling[splits[positions]].astype(np.int64)
            keys = (end << 32) + code
            bloom_filter = np.zeros(_FILTER_MASK + 1, bool)
            bloom_filter[(end * _HASH_MULTIPLIER + code) & _FILTER_MASK] = True
            order = np.argsort(keys)
            self.tables.append(
                (slot, bloom_filter, keys[order], splits[positions[order]])
            )

    def skip(
        self, node: np.ndarray, flat_rows: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Advance each chain head in ``node`` past its row's first matching indicator, or past the end of the chain."""
        idx = self.is_link.take(node).nonzero()[0]
        end = self.end.take(node.take(idx))
        offsets = offsets.take(idx)
        height = np.zeros(len(idx), np.int64)
        node[idx], end_hash = end, end * _HASH_MULTIPLIER
        for slot, bloom_filter, keys, splits in self.tables:
            code = flat_rows[slot:].take(offsets).astype(np.int64)
            if len(
                candidates := bloom_filter.take(
                    (end_hash + code) & _FILTER_MASK
                ).nonzero()[0]
            ):
                lookup_keys = (end[candidates] << 32) + code[candidates]
                positions = np.minimum(
                    np.searchsorted(keys, lookup_keys), len(keys) - 1
                )
                is_first = (keys[positions] == lookup_keys) & (
                    self.height[splits[positions]] > height[candidates]
                )
                matched = candidates[is_first]
                split = splits[positions[is_first]]
                node[idx[matched]], height[matched] = (
                    self.right[split],
                    self.height[split],
                )


def _dense_ranks(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each row's dense rank. NaN ranks lowest because it always goes left."""
    column = np.fmax(column, -np.inf)
    values = np.unique(column)
    return values, np.searchsorted(values, column)
