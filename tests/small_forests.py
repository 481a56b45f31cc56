"""Helpers for training random forests on synthetic vectors without Spark."""

import numpy as np

from siftwood.kernels.growing import TreeBuilder, TrainingSample
from siftwood.kernels.trees import FeatureLayout, PackedTrees, pack_tree


def make_noisy_sample(vectors, slots=None, n_classes=2):
    labels = np.random.default_rng(0).integers(0, n_classes, len(vectors))
    return TrainingSample(
        vectors,
        labels,
        np.ones(n_classes),
        FeatureLayout(slots or [0] * vectors.shape[1]),
    )


def train_trees(sample, max_features, n_trees=2, max_depth=None):
    builder = TreeBuilder(sample, max_features, max_depth)
    trees = [
        pack_tree(builder.grow(np.random.default_rng(seed))) for seed in range(n_trees)
    ]
    return PackedTrees(trees, sample.layout, len(sample.class_weights), n_trees)


def predict_reference(trees, vectors):
    """Return the sum of leaf values for each vector, traversing the trees one level at a time."""
    node = np.repeat(trees.roots[:, None], len(vectors), axis=1)
    while (trees.feature[node] >= 0).any():
        values = vectors[np.arange(len(vectors)), trees.slot[node]]
        node = trees.children[
            node,
            ((values > trees.threshold[node]) & (values <= trees.ceiling[node])).astype(
                int
            ),
        ]
    return trees.value[node].sum(axis=0)
