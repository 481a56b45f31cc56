"""Gini decision tree training for high-cardinality indicator features.

Most splits "peel off" only the few rows that have one indicator set. Such a tree is thousands of levels deep,
so scanning all rows per level would be quadratic. Instead, a node's rows are grouped by indicator once, and
each split evaluates only the sampled groups. Feature sampling follows ``growing``: every feature has the same
sampling probability, which doubles until a non-constant feature is sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import chain, count

import numpy as np
import pyarrow as pa

from siftwood.kernels.arrays import to_list_array
from siftwood.kernels.growing import TreeBuilder, TrainingSample

# With fewer indicators than this, trees are shallow enough that level-wise growth is faster.
PEELING_INDICATOR_THRESHOLD = 1 << 15


def create_tree_builder(
    sample: TrainingSample, candidates: int, max_depth: int | None
) -> TreeBuilder:
    """Peeling suits a large vocabulary of which each split draws a small part."""
    is_sparse = sum(sample.layout.slots) >= max(
        PEELING_INDICATOR_THRESHOLD, 100 * candidates
    )
    return (PeelingTreeBuilder if is_sparse else TreeBuilder)(
        sample, candidates, max_depth
    )


class PeelingTreeBuilder(TreeBuilder):
    """Builds a tree depth-first, breaking ties between splits at random."""

    def __init__(self, sample: TrainingSample, candidates: int, max_depth: int | None):
        super().__init__(sample, candidates, max_depth)
        layout = sample.layout
        codes = self.columns[sample.layout.coded].astype(np.int64)
        self.indicators = np.where(
            codes >= 0, codes + layout.firsts[layout.coded, None], -1
        )
        sampling_probs = self.candidates / layout.n_features * 2.0 ** np.arange(64)
        self.mean_skips = [
            *(-1 / np.log1p(-sampling_probs[sampling_probs < 1])).tolist(),
            0.0,
        ]

    def grow(self, rng: np.random.Generator) -> pa.RecordBatch:
        counts = self._bootstrap(rng)
        labels, rows = np.nonzero(counts)
        next_exponential = chain.from_iterable(
            rng.standard_exponential(4096).tolist() for _ in count()
        ).__next__
        feature, left = np.full((2, 2 * len(rows)), -1, np.int32)
        threshold, class_counts = np.zeros(2 * len(rows)), [
            counts.sum(axis=1).astype(np.int64).tolist()
        ]
        stack = [
            (
                0,
                0,
                np.stack([rows, labels, counts[labels, rows].astype(np.int64)]),
                self.plain,
            )
        ]

        def can_split(node: int, depth: int) -> bool:
            return (
                depth < self.max_depth and class_counts[node].count(0) < len(counts) - 1
            )

        while stack:
            node, depth, cells, plain = stack.pop()
            branch = (
                _LeftBranchState(self, cells, plain, class_counts[node])
                if can_split(node, depth)
                else None
            )
            while (
                branch
                and can_split(node, depth)
                and (split := branch.best_split(next_exponential))
            ):
                feature[node], threshold[node], right_cells = split
                left[node] = len(class_counts)
                node, depth = len(class_counts), depth + 1
                class_counts += branch.remove(right_cells)
                if can_split(node + 1, depth):
                    stack.append(
                        (node + 1, depth, cells.take(right_cells, axis=1), branch.plain)
                    )
                if branch.n_left < cells.shape[1] // 4:
                    stack.append(
                        (
                            node,
                            depth,
                            cells.take(branch.remaining(), axis=1),
                            branch.plain,
                        )
                    )
                    break

        feature, threshold, left = (
            array[: len(class_counts)] for array in (feature, threshold, left)
        )
        columns = {
            "feature_no": feature,
            "threshold": threshold,
            "left_no": left,
            "right_no": left + (left >= 0),
        }
        return pa.record_batch(
            {**columns, "class_counts": to_list_array(np.array(class_counts, np.int64))}
        )


class _LeftBranchState:
    """Tracks the cells remaining on a node's leftmost branch. A *cell* is a (distinct row, label, weight) triple.

    Gains are impurity decreases, scaled by a factor that is constant across all splits of a node.
    """

    def __init__(
        self,
        builder: PeelingTreeBuilder,
        cells: np.ndarray,
        plain: np.ndarray,
        class_counts: list[int],
    ):
        self.grower = builder
        self.cells = cells
        self.totals = class_counts
        self.n_left = cells.shape[1]
        self.labels = memoryview(cells[1])
        self.weights = memoryview(cells[2].copy())
        values = builder.columns.take(
            plain[:, None] * builder.columns.shape[1] + cells[0]
        )
        is_varying = (values != values[:, :1]).any(axis=1)
        self.plain = plain[is_varying]
        self.values = values[is_varying]
        sort_keys = (
            builder.indicators.take(cells[0], axis=1) * self.n_left
            + np.arange(self.n_left)
        ).ravel()
        features, cell_indices = np.divmod(
            np.sort(sort_keys[sort_keys >= 0]), self.n_left
        )
        is_boundary = np.ones(len(features) + 1, bool)
        is_boundary[1:-1] = features[1:] != features[:-1]
        self.features, self.holders, self.bounds = map(
            memoryview, (features, cell_indices, is_boundary.nonzero()[0])
        )

    def remaining(self) -> np.ndarray:
        return self.weights.obj.nonzero()[0]

    def remove(self, right_cells: list[int]) -> list[list[int]]:
        """Remove the cells assigned to the right child and return the left and right class counts."""
        left_counts = self.totals.copy()
        right_counts = [0] * len(self.totals)
        for cell in right_cells:
            label, weight, self.weights[cell] = self.labels[cell], self.weights[cell], 0
            left_counts[label] -= weight
            right_counts[label] += weight
        self.totals, self.n_left = left_counts, self.n_left - len(right_cells)
        return [left_counts, right_counts]

    def best_split(
        self, next_exponential: Callable[[], float]
    ) -> tuple[int, float, list[int]] | None:
        """Return the feature, threshold and right-child cells of the best sampled split, or None if none exists.

        Features are sampled by skipping ahead an exponentially distributed distance.
        """
        n_plain = len(self.plain)
        n_indicators = len(self.bounds) - 1
        n_total = sum(self.totals)
        total_sq = sum([n * n for n in self.totals])
        splits = []
        for mean_skip in self.grower.mean_skips:
            idx = -n_plain - 1
            while (
                idx := idx + 1 + math.floor(next_exponential() * mean_skip)
            ) < n_indicators:
                if split := (
                    self._by_threshold(idx, n_total)
                    if idx < 0
                    else self._by_holding(idx, n_total, total_sq)
                ):
                    splits.append((split[0], next_exponential(), idx, split[1]))
            if splits:
                _, _, idx, threshold = max(splits)
                if idx < 0:
                    right_cells = (
                        (self.values[idx] > threshold) & (self.weights.obj > 0)
                    ).nonzero()[0]
                    return (
                        self.grower.sample.layout.firsts[self.plain[idx]],
                        threshold,
                        right_cells.tolist(),
                    )
                cell_indices = self.holders[self.bounds[idx] : self.bounds[idx + 1]]
                return (
                    self.features[self.bounds[idx]],
                    threshold,
                    [cell for cell in cell_indices if self.weights[cell]],
                )
        return None

    def _by_holding(
        self, idx: int, n_total: int, total_sq: int
    ) -> tuple[float, float] | None:
        right_counts = {}
        n_right = 0
        right_sq = 0
        dot_product = 0
        for cell in self.holders[self.bounds[idx] : self.bounds[idx + 1]]:
            if weight := self.weights[cell]:
                prev_count = right_counts.get(label := self.labels[cell], 0)
                right_counts[label], n_right = prev_count + weight, n_right + weight
                right_sq += weight * (2 * prev_count + weight)
                dot_product += weight * self.totals[label]
        if not 0 < n_right < n_total:
            return None
        numerator = (
            n_total * (n_total * right_sq - 2 * n_right * dot_product)
            + n_right * n_right * total_sq
        )
        return numerator / (n_right * (n_total - n_right)), 0.5

    def _by_threshold(self, idx: int, n_total: int) -> tuple[float, float] | None:
        active = self.remaining()
        active = active[self.values[idx][active].argsort(kind="stable")]
        values = self.values[idx][active]
        labels = self.cells[1][active]
        weights = self.cells[2][active].astype(float)
        if values[0] == values[-1]:
            return None
        splits = (values[1:] > values[:-1]).nonzero()[0]
        n_below = weights.cumsum()[splits]
        classes = [item for item in enumerate(self.totals) if item[1]]
        deltas = [
            (weights * (labels == label)).cumsum()[splits] * n_total - n_below * n
            for label, n in classes[1:]
        ]
        gains = (sum(delta * delta for delta in deltas) + sum(deltas) ** 2) / (
            n_below * (n_total - n_below)
        )
        best = gains.argmax()
        lower, upper = values[splits[best] : splits[best] + 2].tolist()
        midpoint = lower / 2 + upper / 2
        return float(gains[best]), midpoint if lower <= midpoint < upper else lower
