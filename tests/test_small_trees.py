"""Tests that scoring small trees scans the rows once per column, regardless of the number of thresholds."""

import numpy as np
import pyarrow as pa

from siftwood.kernels.trees import BitmaskScorer, build_trees_from_nodes


def build_stumps(thresholds):
    """Build one decision stump per threshold, predicting 1 for values above it and 0 otherwise."""
    template = {
        "node_no": [0, 1, 2],
        "feature_no": [0, -1, -1],
        "left_no": [1, -1, -1],
        "right_no": [2, -1, -1],
    }
    nodes = {
        name: np.tile(values, len(thresholds)) for name, values in template.items()
    }
    nodes |= {
        "tree_no": np.arange(len(thresholds)).repeat(3),
        "threshold": thresholds.repeat(3),
    }
    return build_trees_from_nodes(
        pa.table(nodes), 1, np.tile([0.0, 0.0, 1.0], len(thresholds))[:, None]
    )


def test_bitmask_scorer_sums_many_stumps_correctly_in_few_passes(monkeypatch):
    rng = np.random.default_rng(0)
    original_packbits = np.packbits
    calls = []
    thresholds = rng.normal(size=500)
    values = np.concatenate(
        [rng.normal(size=300), thresholds, [np.nan, np.inf, -np.inf]]
    )[:, None]
    monkeypatch.setattr(
        np, "packbits", lambda mask: calls.append(len(mask)) or original_packbits(mask)
    )
    assert np.array_equal(
        BitmaskScorer(build_stumps(thresholds)).sums(values)[:, 0],
        (values > thresholds).sum(axis=1),
    )
    assert len(calls) < 5
