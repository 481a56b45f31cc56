"""Level-wise training of one unpruned Gini decision tree on a bootstrap sample (Breiman 2001).

Thresholds are exact, and a split is kept even if both children have the same majority class. If all of a
node's sampled features are constant, it retries with twice as many. Apart from the depth limit, a node
therefore becomes a leaf only when it is pure or its feature vectors are identical.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from siftwood.kernels.arrays import to_list_array
from siftwood.kernels.trees import FeatureLayout


class TrainingSample(NamedTuple):
    """Labelled feature vectors. ``class_weights`` is the number of source rows a sampled row represents, by class."""

    vectors: np.ndarray
    labels: np.ndarray
    class_weights: np.ndarray
    layout: FeatureLayout


class _TreeLevel(NamedTuple):
    """The rows of the nodes still to be split, grouped by node.

    ``excess`` holds, for each class except the last, a row's count minus the count expected from the node's
    class proportions.
    """

    rows: np.ndarray
    node_of_row: np.ndarray
    sizes: np.ndarray
    node_weights: np.ndarray
    weights: np.ndarray
    excess: np.ndarray


class TreeBuilder:
    """Builds a task's trees from a sample sorted once. Duplicate vectors are merged into one row with class counts."""

    def __init__(self, sample: TrainingSample, candidates: int, max_depth: int | None):
        self.sample = sample
        self.candidates = min(candidates, sample.layout.n_features)
        self.max_depth = np.inf if max_depth is None else max_depth
        unique_vectors, inverse_idx = np.unique(
            np.nan_to_num(sample.vectors), axis=0, return_inverse=True
        )
        self.columns = np.ascontiguousarray(unique_vectors.T)
        self.row_of = inverse_idx.ravel()
        self.plain = np.flatnonzero(~sample.layout.coded)
        order = np.argsort(self.columns[self.plain], axis=1, kind="stable")
        self.sorted_rows = order.ravel()
        self.sorted_values = np.take_along_axis(
            self.columns[self.plain], order, axis=1
        ).ravel()
        self.places = (
            np.argsort(order, axis=1)
            + len(unique_vectors) * np.arange(len(self.plain))[:, None]
        ).ravel()
        self.signatures, self.fields = _pack_rank_signatures(self.columns[self.plain])

    def grow(self, rng: np.random.Generator) -> pa.RecordBatch:
        """Grow one tree and return its node table, where a node's ID is its row index."""
        layout = self.sample.layout
        counts = self._bootstrap(rng)
        weights = counts.sum(axis=0)
        excess = np.empty_like(counts[1:])
        rows = np.flatnonzero(weights)
        feature, left = np.full((2, 2 * len(rows)), -1, np.int32)
        threshold, depth = np.zeros((2, 2 * len(rows)))
        n_candidates = np.full(2 * len(rows), self.candidates)
        totals = np.zeros((len(counts), 2 * len(rows)))
        nodes, sizes, n_nodes, totals[:, 0] = (
            np.zeros(1, np.int64),
            np.array([len(rows)]),
            1,
            counts.sum(axis=1),
        )

        while True:
            can_split = (
                (sizes > 1)
                & ((totals[:, nodes] > 0).sum(axis=0) > 1)
                & (depth[nodes] < self.max_depth)
            )
            rows, nodes, sizes = (
                rows[np.repeat(can_split, sizes)],
                nodes[can_split],
                sizes[can_split],
            )
            if not len(nodes):
                break
            node_of_row = np.repeat(np.arange(len(nodes)), sizes)
            node_weights = totals[:, nodes].sum(axis=0)
            row_counts = counts.take(rows, axis=1)
            for class_excess, count, total in zip(excess, row_counts, totals):
                class_excess[rows] = count - weights[rows] * np.repeat(
                    total[nodes] / node_weights, sizes
                )
            level = _TreeLevel(rows, node_of_row, sizes, node_weights, weights, excess)
            feature[nodes], threshold[nodes] = self._best_splits(
                level, n_candidates[nodes], rng
            )

            has_split = feature[nodes] >= 0
            children = np.column_stack([nodes, nodes])
            children[has_split] = n_nodes + np.arange(2 * has_split.sum()).reshape(
                -1, 2
            )
            left[nodes[has_split]], depth[children[has_split]] = (
                children[has_split, 0],
                depth[nodes[has_split], None] + 1,
            )
            n_candidates[nodes], n_nodes = (
                np.minimum(2 * n_candidates[nodes], layout.n_features),
                n_nodes + 2 * has_split.sum(),
            )

            slot, low, high = (
                np.repeat(per_node, sizes)
                for per_node in layout.tests(feature[nodes], threshold[nodes])
            )
            values = self.columns.ravel()[slot * self.columns.shape[1] + rows]
            child_of_row = 2 * node_of_row + (
                (values > low) & (values <= high) & np.repeat(has_split, sizes)
            )
            sizes = np.bincount(child_of_row, minlength=children.size)
            nodes = children.ravel()[sizes > 0]
            totals[:, nodes] = [
                np.bincount(child_of_row, count, children.size)[sizes > 0]
                for count in row_counts
            ]
            rows, sizes = (
                np.sort(child_of_row << 32 | rows) & 0xFFFFFFFF,
                sizes[sizes > 0],
            )

        return pa.record_batch(
            {
                "feature_no": feature[:n_nodes],
                "threshold": threshold[:n_nodes],
                "left_no": left[:n_nodes],
                "right_no": left[:n_nodes] + (left[:n_nodes] >= 0),
                "class_counts": to_list_array(totals[:, :n_nodes].T.astype(np.int64)),
            }
        )

    def _bootstrap(self, rng: np.random.Generator) -> np.ndarray:
        """Draw a bootstrap sample and return integer-valued weights by class and distinct row."""
        labels = self.sample.labels
        class_weights = self.sample.class_weights
        n_distinct = self.columns.shape[1]
        sampled_idx = rng.integers(len(labels), size=len(labels))
        weights = np.floor(
            class_weights[labels[sampled_idx]] + rng.random(len(sampled_idx))
        )
        flat_idx = labels[sampled_idx] * n_distinct + self.row_of[sampled_idx]
        return np.bincount(flat_idx, weights, len(class_weights) * n_distinct).reshape(
            -1, n_distinct
        )

    def _best_splits(
        self, level: _TreeLevel, n_candidates: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best feature and threshold among about ``n_candidates`` sampled features.

        The feature is -1 if all sampled features are constant within the node.
        """
        layout = self.sample.layout
        sampling_rates = n_candidates / layout.n_features
        n_sampled = (
            rng.binomial(len(self.plain), sampling_rates)
            if layout.coded.any()
            else n_candidates
        )
        nodes, sampled_features = (
            self._draw_plain(level, n_sampled, rng) if n_sampled.any() else ((), ())
        )
        candidate_splits = (
            [self._best_thresholds(level, nodes, sampled_features)]
            if len(nodes)
            else []
        )
        candidate_splits += [
            self._best_indicators(level, slot, sampling_rates, rng)
            for slot in np.flatnonzero(layout.coded)
        ]
        best_gain = np.full(len(n_candidates), -1.0)
        feature = np.full(len(n_candidates), -1)
        threshold = np.zeros(len(n_candidates))
        for nodes, gains, features, thresholds in (
            candidate_splits[i] for i in rng.permutation(len(candidate_splits))
        ):
            is_better = gains > best_gain[nodes]
            improved = nodes[is_better]
            best_gain[improved], feature[improved], threshold[improved] = (
                gains[is_better],
                features[is_better],
                thresholds[is_better],
            )
        return feature, threshold

    def _draw_plain(
        self, level: _TreeLevel, n_sampled: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Sample (node, numeric feature) pairs, skipping features whose rank bit field is constant in the node."""
        n_numeric = len(self.plain)
        nodes = np.repeat(np.arange(len(n_sampled)), n_sampled)
        offsets = rng.integers(n_numeric, size=len(n_sampled))[nodes] + np.arange(
            len(nodes)
        )
        sampled_features = rng.permutation(n_numeric)[offsets % n_numeric]
        signatures = self.signatures[level.rows]
        starts = np.cumsum(level.sizes) - level.sizes
        varying_bits = np.bitwise_or.reduceat(
            signatures, starts
        ) ^ np.bitwise_and.reduceat(signatures, starts)
        may_vary = (self.fields[sampled_features] == 0) | (
            self.fields[sampled_features] & varying_bits[nodes] > 0
        )
        return nodes[may_vary], sampled_features[may_vary]

    def _best_thresholds(
        self, level: _TreeLevel, nodes: np.ndarray, sampled_features: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find each node's best numeric split. One sort orders the rows of every (node, feature) pair by value."""
        lengths = level.sizes[nodes]
        ends = np.cumsum(lengths)
        positions = np.repeat(
            np.cumsum(level.sizes)[nodes] - ends, lengths
        ) + np.arange(ends[-1])
        sorted_idx = self.places[
            np.repeat(sampled_features * self.columns.shape[1], lengths)
            + level.rows[positions]
        ]
        sorted_idx = (
            np.sort(np.repeat(np.arange(len(nodes)) << 32, lengths) | sorted_idx)
            & 0xFFFFFFFF
        )
        rows = self.sorted_rows[sorted_idx]
        values = self.sorted_values[sorted_idx]

        can_split = np.append(values[1:] > values[:-1], False)
        can_split[ends - 1] = False
        split_idx = np.flatnonzero(can_split)
        pairs = np.repeat(
            np.arange(len(nodes)), np.diff(np.searchsorted(split_idx, ends), prepend=0)
        )
        right_weights = (
            np.cumsum(level.node_weights[nodes])[pairs]
            - np.cumsum(level.weights[rows])[split_idx]
        )
        excess = [
            np.cumsum(class_excess[rows])[split_idx] for class_excess in level.excess
        ]
        gains = _gini_gain(excess, right_weights, level.node_weights[nodes[pairs]])
        best = _argmax_per_node(gains, nodes[pairs])
        lower = values[split_idx[best]]
        upper = values[split_idx[best] + 1]
        pairs = pairs[best]
        midpoint = lower / 2 + upper / 2
        features = self.sample.layout.firsts[self.plain[sampled_features[pairs]]]
        return (
            nodes[pairs],
            gains[best],
            features,
            np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower),
        )

    def _best_indicators(
        self,
        level: _TreeLevel,
        slot: int,
        sampling_rates: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, ...]:
        """Find each node's best one-hot indicator split for a categorical slot.

        Indicators are sampled with a per-node hash, so the cost scales with row count rather than vocabulary size.
        """
        codes = self.columns[slot][level.rows].astype(np.int64)
        multipliers = rng.integers(
            2**64, size=len(sampling_rates), dtype=np.uint64
        ) | np.uint64(1)
        hashes = (
            codes.view(np.uint64) + rng.integers(2**64, dtype=np.uint64)
        ) * np.repeat(multipliers, level.sizes)
        sampled_idx = np.flatnonzero(
            (hashes <= np.repeat(sampling_rates * 2.0**64, level.sizes)) & (codes >= 0)
        )
        pairs, pair_of_row = np.unique(
            level.node_of_row[sampled_idx] << 32 | codes[sampled_idx],
            return_inverse=True,
        )
        category_weights, *excess = (
            np.bincount(pair_of_row, per_row[level.rows[sampled_idx]])
            for per_row in (level.weights, *level.excess)
        )
        can_split = category_weights < level.node_weights[pairs >> 32]
        nodes, codes = np.divmod(pairs[can_split], 1 << 32)
        gains = _gini_gain(
            [class_excess[can_split] for class_excess in excess],
            category_weights[can_split],
            level.node_weights[nodes],
        )
        best = _argmax_per_node(gains, nodes)
        return (
            nodes[best],
            gains[best],
            self.sample.layout.firsts[slot] + codes[best],
            np.full(len(best), 0.5),
        )


def _pack_rank_signatures(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack each row's dense ranks in the lowest-cardinality columns into one int64 signature.

    Return the signatures and each column's bit mask, which is 0 if the column did not fit.
    """
    ranks = [np.unique(column, return_inverse=True)[1] for column in columns]
    signatures = np.zeros(columns.shape[1], np.int64)
    masks = np.zeros(len(columns), np.int64)
    used_bits = 0
    for n_bits, col_idx in sorted(
        (int(col_ranks.max()).bit_length() or 1, col_idx)
        for col_idx, col_ranks in enumerate(ranks)
    ):
        if used_bits + n_bits < 64:
            signatures |= ranks[col_idx] << used_bits
            masks[col_idx], used_bits = (2**n_bits - 1) << used_bits, used_bits + n_bits
    return signatures, masks


def _gini_gain(
    excess: list[np.ndarray], child_weight: np.ndarray, node_weight: np.ndarray
) -> np.ndarray:
    """Compute the Gini impurity decrease per unit weight from one child's weight and excess class counts."""
    return (
        sum(class_excess * class_excess for class_excess in excess) + sum(excess) ** 2
    ) / (child_weight * (node_weight - child_weight))


def _argmax_per_node(gains: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum gain in each run of equal node IDs."""
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    max_idx = np.flatnonzero(
        gains
        == np.repeat(
            np.maximum.reduceat(gains, starts), np.diff(starts, append=len(nodes))
        )
    )
    return max_idx[np.diff(nodes[max_idx], prepend=-1) > 0]
