"""Decision tree storage and batch inference."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from siftwood.kernels.arrays import positions_by_value, to_matrix

# Approximate number of nodes to decompress at a time.
OPEN_NODES = 1 << 15
# Trees with up to this many nodes are scored with bitmasks; larger ones are traversed.
_BITMASK_MAX_NODES = 256
# Trees are scored in groups of about this many nodes so that their masks fit in the CPU cache.
_NODES_PER_GROUP = 2048
_SPLIT_MASK_BYTES = 32 << 20
# With at least this many thresholds, binary search is faster than comparing a value against each one.
_BINARY_SEARCH_CUTOFF = 128
_NODE_COLUMNS = ["feature_no", "threshold", "left_no", "right_no", "class_counts"]


class FeatureLayout:
    """Maps features to slots in a feature vector.

    A slot marked 0 is a single feature. A slot marked k represents k mutually exclusive indicators and stores
    the code of the active one, or -1 if none is set. A one-hot column of any width thus takes one value per row.
    """

    def __init__(self, slots: Sequence[int]):
        self.slots = list(slots)
        self.coded = np.array(slots, np.int64) > 0
        *offsets, self.n_features = np.cumsum(
            [0, *(max(count, 1) for count in slots)]
        ).tolist()
        self.firsts = np.array(offsets, np.int64)

    def slot_of(self, feature: np.ndarray) -> np.ndarray:
        feature = np.maximum(feature, 0).astype(np.int64)
        return (
            np.searchsorted(self.firsts, feature, side="right") - 1
            if self.coded.any()
            else feature
        )

    def tests(
        self, feature: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert splits to (slot, low, high) arrays. A row goes right if ``low < vector[slot] <= high``."""
        slot = self.slot_of(feature)
        is_coded = self.coded[slot]
        code = feature - self.firsts[slot]
        return (
            slot,
            np.where(is_coded, code - 0.5, threshold),
            np.where(is_coded, code + 0.5, np.inf),
        )


class Trees(NamedTuple):
    """The nodes of multiple trees, stored as parallel arrays in tree order.

    A row goes right if its ``slot`` value is above ``threshold`` and at most ``ceiling``, which is
    finite only for coded indicators. A leaf has feature -1, and both of its children point to itself.
    ``value`` holds a node's outputs and ``weight`` its training weight. ``coded`` comes from the ``FeatureLayout``.
    """

    roots: np.ndarray
    feature: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    ceiling: np.ndarray
    children: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    coded: np.ndarray

    @property
    def has_codes(self) -> bool:
        return bool(self.coded.any())

    @property
    def are_small(self) -> bool:
        """Whether bitmask scoring is the fastest option for these trees."""
        return (
            len(self.feature) <= _BITMASK_MAX_NODES * len(self.roots)
            and not self.has_codes
        )


class PackedTrees:
    """Compressed trees from a forest of ``n_trees``. Iteration decompresses them in batches to limit memory use.

    A node's value is its class proportions divided by ``n_trees``, so summing over trees gives the prediction.
    """

    def __init__(
        self, trees: list[bytes], layout: FeatureLayout, n_classes: int, n_trees: int
    ):
        self.trees = trees
        self.layout = layout
        self.n_classes = n_classes
        self.n_trees = n_trees
        self._all: Trees | None = None
        self._tested: np.ndarray | None = None

    def __iter__(self) -> Iterator[Trees]:
        if self._all:
            yield self._all
            return
        unpacked = []
        for packed in self.trees:
            if sum(map(len, unpacked)) >= OPEN_NODES:
                yield self._linked(unpacked)
                unpacked = []
            unpacked.append(unpack_tree(packed))
        if unpacked:
            last_batch = self._linked(unpacked)
            self._all = last_batch if len(unpacked) == len(self.trees) else None
            yield last_batch

    def without_untested(self, vectors: np.ndarray) -> np.ndarray:
        """Replace codes that no tree splits on with -1, so that more vectors can be deduplicated."""
        if not self.layout.coded.any():
            return vectors
        if self._tested is None:
            features = pa.array([], pa.int32())
            for tree in self.trees:
                features = pa.concat_arrays(
                    [features, unpack_tree(tree)["feature_no"].cast(features.type)]
                ).unique()
            self._tested = features.to_numpy()
        vectors = vectors.copy()
        is_coded = self.layout.coded
        is_used = np.isin(
            vectors[:, is_coded] + self.layout.firsts[is_coded], self._tested
        )
        vectors[:, is_coded] = np.where(is_used, vectors[:, is_coded], -1)
        return vectors

    def _linked(self, trees: list[pa.RecordBatch]) -> Trees:
        nodes = pa.concat_batches(trees)
        sizes = [len(tree) for tree in trees]
        roots = np.cumsum([0, *sizes[:-1]])
        children = (
            np.column_stack([nodes["left_no"], nodes["right_no"]])
            + np.repeat(roots, sizes)[:, None]
        )
        counts = to_matrix(nodes["class_counts"], self.n_classes)
        weight = counts @ np.ones(self.n_classes)
        return _trees(
            nodes,
            self.layout,
            roots,
            children,
            counts / (weight * self.n_trees)[:, None],
            weight,
        )


def pack_tree(nodes: pa.RecordBatch | pa.Table) -> bytes:
    """Serialize a tree to a compressed Arrow IPC stream.

    If ``node_no`` is present, it must be sorted, and child references are converted to row positions.
    """
    columns = {name: nodes[name] for name in _NODE_COLUMNS}
    if "node_no" in nodes.column_names:
        columns["left_no"], columns["right_no"] = _child_positions(nodes).T
    table = pa.table(columns).combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write(table)
    return sink.getvalue().to_pybytes()


def unpack_tree(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def build_trees_from_nodes(
    nodes: pa.Table, n_features: int, value: np.ndarray
) -> Trees:
    """Build trees over ``n_features`` numeric features from a node table sorted by ``tree_no`` and ``node_no``."""
    roots = np.flatnonzero(nodes["node_no"].to_numpy() == 0)
    return _trees(
        nodes,
        FeatureLayout([0] * n_features),
        roots,
        _child_positions(nodes),
        value,
        np.ones(len(value)),
    )


def compute_gini_importances(tree: pa.RecordBatch) -> pa.RecordBatch:
    """Return each ``feature_no``'s ``share`` of the tree's Gini impurity decrease. Empty if there is no decrease."""
    counts = (
        tree["class_counts"].flatten().to_numpy().reshape(len(tree), -1).astype(float)
    )
    feature = tree["feature_no"].to_numpy()
    weight = counts.sum(axis=1, keepdims=True)
    splits = np.flatnonzero(feature >= 0)
    left = tree["left_no"].to_numpy()[splits]
    deltas = counts[left] * weight[splits] - counts[splits] * weight[left]
    decrease = (
        deltas**2 / (weight[splits] * weight[left] * (weight[splits] - weight[left]))
    ).sum(axis=1)
    features, inverse = np.unique(feature[splits][decrease > 0], return_inverse=True)
    importances = np.bincount(inverse, decrease[decrease > 0]) / decrease.sum()
    return pa.record_batch(
        {"feature_no": features.astype(np.int64), "share": importances}
    )


def _child_positions(nodes: pa.Table) -> np.ndarray:
    tree_no, node_no, left, right, feature = (
        nodes[name].to_numpy().astype(np.int64)
        for name in ("tree_no", "node_no", "left_no", "right_no", "feature_no")
    )
    node_keys = (tree_no << 32) + node_no
    child_keys = (tree_no << 32)[:, None] + np.where(
        feature < 0, node_no, [left, right]
    ).T
    positions = np.minimum(np.searchsorted(node_keys, child_keys), len(node_keys) - 1)
    if (node_keys[positions] != child_keys).any():
        raise ValueError("The forest has a split whose child is missing")
    return positions


def _trees(
    nodes: pa.Table,
    layout: FeatureLayout,
    roots: np.ndarray,
    children: np.ndarray,
    value: np.ndarray,
    weight: np.ndarray,
) -> Trees:
    feature = nodes["feature_no"].to_numpy()
    children = np.ascontiguousarray(
        np.where(feature[:, None] < 0, np.arange(len(feature))[:, None], children)
    )
    conditions = layout.tests(feature, nodes["threshold"].to_numpy())
    return Trees(roots, feature, *conditions, children, value, weight, layout.coded)


class BitmaskScorer:
    """Scores a batch of rows against all trees using bitmasks, processing 64 rows per machine word."""

    def __init__(self, trees: Trees):
        self._trees = trees
        # A complex number serves as a sortable (feature, threshold) pair.
        conditions, self._test_of = np.unique(
            trees.slot + 1j * trees.threshold, return_inverse=True
        )
        self._n_tests = len(conditions)
        self._limits = [
            (slot, conditions.imag[idx])
            for slot, idx in positions_by_value(conditions.real.astype(int))
        ]
        stops = np.append(trees.roots[1:], len(trees.feature))
        grouped = positions_by_value(trees.roots // _NODES_PER_GROUP)
        self._groups = [
            _build_tree_group(trees, trees.roots[members], stops[members])
            for _, members in grouped
        ]

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed across all trees."""
        total = np.zeros((len(rows), self._trees.value.shape[1]))
        for chunk, group, masks in self._sift(rows):
            chunk_sums = total[chunk]
            for leaves, leaf_indices in zip(
                group.leaves.T, _decode_leaf_indices(masks, len(chunk_sums))
            ):
                chunk_sums += self._trees.value[group.first + leaves].take(
                    leaf_indices, axis=0
                )
        return total

    def _sift(self, rows: np.ndarray) -> Iterator[tuple[slice, _TreeGroup, np.ndarray]]:
        """Yield the leaf masks for each row chunk and tree group, indexed by (leaf, tree, word)."""
        chunk_size = 64 * max(_SPLIT_MASK_BYTES // (8 * self._n_tests), 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            n_rows = len(rows[chunk])
            columns = np.pad(
                np.ascontiguousarray(rows[chunk].T), ((0, 0), (0, -n_rows % 64))
            )
            root_mask = np.packbits(np.arange(columns.shape[1]) < n_rows).view(
                np.uint64
            )
            exceeds = np.concatenate(
                [
                    _threshold_masks(columns[slot], thresholds)
                    for slot, thresholds in self._limits
                ]
            )
            for group in self._groups:
                # The extra mask at the end stays empty so that padding leaves match no rows.
                masks = np.zeros((group.size + 1, len(root_mask)), np.uint64)
                masks[group.roots] = root_mask
                for splits in group.levels:
                    parent_masks = masks.take(splits - group.first, axis=0)
                    right_masks = (
                        exceeds.take(self._test_of[splits], axis=0) & parent_masks
                    )
                    children = self._trees.children[splits] - group.first
                    masks[children[:, 0]], masks[children[:, 1]] = (
                        parent_masks ^ right_masks,
                        right_masks,
                    )
                yield chunk, group, masks[group.leaves]


class _TreeGroup(NamedTuple):
    """Consecutive trees. ``roots`` and ``leaves`` are relative to node ``first``; ``leaves`` is padded with -1."""

    first: int
    size: int
    roots: np.ndarray
    levels: list[np.ndarray]
    leaves: np.ndarray


def _threshold_masks(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a bitmask of the values exceeding each of the ascending thresholds. NaN never exceeds a threshold."""
    if len(thresholds) < _BINARY_SEARCH_CUTOFF:
        return np.array(
            [np.packbits(values > threshold) for threshold in thresholds.tolist()]
        ).view(np.uint64)
    # Set each value's bit at the highest threshold it exceeds, then propagate to lower ones with a cumulative OR.
    masks = np.zeros((len(thresholds) + 1, len(values) // 8), np.uint8)
    positions = np.arange(len(values))
    byte_offsets = np.searchsorted(thresholds, np.fmax(values, -np.inf)) * masks.shape[
        1
    ] + (positions >> 3)
    np.add.at(masks.ravel(), byte_offsets, (128 >> (positions & 7)).astype(np.uint8))
    return np.bitwise_or.accumulate(masks.view(np.uint64)[:0:-1])[::-1]


def _build_tree_group(trees: Trees, roots: np.ndarray, stops: np.ndarray) -> _TreeGroup:
    levels, level = [], roots
    while len(level := level[trees.feature[level] >= 0]):
        levels.append(level)
        level = trees.children[level].ravel()
    tree_leaves = [
        root - roots[0] + np.flatnonzero(trees.feature[root:stop] < 0)
        for root, stop in zip(roots, stops)
    ]
    leaves = np.full((max(map(len, tree_leaves)), len(roots)), -1)
    for tree, leaf_offsets in enumerate(tree_leaves):
        leaves[: len(leaf_offsets), tree] = leaf_offsets
    return _TreeGroup(roots[0], stops[-1] - roots[0], roots - roots[0], levels, leaves)


def _decode_leaf_indices(masks: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the leaf index for each tree and row, decoding one bit at a time by repeatedly halving the masks."""
    indices = np.zeros((masks.shape[1], n_rows), np.min_scalar_type(len(masks)))
    while len(masks) > 1:
        masks, upper = np.split(masks, [2 ** ((len(masks) - 1).bit_length() - 1)])
        indices += indices + np.unpackbits(
            np.bitwise_or.reduce(upper).view(np.uint8), axis=1, count=n_rows
        )
        masks[: len(upper)] |= upper
    return indices
