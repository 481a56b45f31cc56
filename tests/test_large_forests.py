"""Check that the optimisations for large, deep trees match the baseline implementations."""

from dataclasses import replace

import numpy as np
import pytest

from siftwood import ForestOptions, Settings, train_classifier
from siftwood.kernels.growing import TreeBuilder
from siftwood.kernels.peeling import PeelingTreeBuilder, create_tree_builder
from siftwood.operators import forest, lookup, ordering
from siftwood.operators.sampling import train_test_split
from tests.comparing import assert_same_rows, collect_tuples
from tests.small_forests import make_noisy_sample

SMALL_FOREST_SETTINGS = Settings(id_columns=("id",), forest=ForestOptions(trees=5))


def make_sample(kind, n_rows=1500):
    rng = np.random.default_rng(1)
    if kind == "unlike":
        return make_noisy_sample(rng.normal(size=(n_rows, 6)), n_classes=3)
    numeric_cols = [rng.integers(-1, 2, n_rows), rng.normal(size=n_rows).round(2)]
    if kind == "ranges":
        return make_noisy_sample(
            np.column_stack([*numeric_cols, rng.integers(0, 3, n_rows)])
        )
    category_codes = [rng.permutation(n_rows), rng.integers(-1, n_rows // 4, n_rows)]
    return make_noisy_sample(
        np.column_stack([*numeric_cols, *category_codes]),
        [0, 0, n_rows, n_rows // 4],
        n_classes=3,
    )


def test_peeling_builder_produces_optimal_splits_and_pure_leaves():
    sample = make_sample("coded", 120)
    builder = PeelingTreeBuilder(sample, candidates=999, max_depth=None)
    counts = builder._bootstrap(np.random.default_rng(5))
    nodes = builder.grow(np.random.default_rng(5)).to_pylist()
    column_slots = zip(builder.columns, sample.layout.slots)
    features = np.vstack(
        [
            np.equal.outer(range(k), column) if k else column
            for column, k in column_slots
        ]
    )

    def weighted_gini(mask):
        totals = counts[:, mask].sum(axis=1)
        return totals.sum() - (totals**2).sum() / totals.sum()

    queue = [(0, counts.sum(axis=0) > 0)]
    for node_id, mask in queue:
        node = nodes[node_id]
        assert node["class_counts"] == counts[:, mask].sum(axis=1).tolist()
        assert (node["feature_no"] < 0) == (weighted_gini(mask) == 0)
        if node["feature_no"] >= 0:
            left_mask = features[node["feature_no"]] <= node["threshold"]
            candidate_splits = [
                values <= value
                for values in features
                for value in np.unique(values[mask])[:-1]
            ]
            min_impurity = min(
                weighted_gini(mask & split) + weighted_gini(mask & ~split)
                for split in candidate_splits
            )
            assert weighted_gini(mask & left_mask) + weighted_gini(
                mask & ~left_mask
            ) == pytest.approx(min_impurity)
            queue += [
                (node["left_no"], mask & left_mask),
                (node["right_no"], mask & ~left_mask),
            ]
    assert len(queue) == len(nodes)


def test_peeling_and_level_wise_builders_select_features_at_similar_rates():
    def count_splits_by_feature_type(builder):
        features = np.concatenate(
            [
                builder.grow(np.random.default_rng(seed))["feature_no"]
                for seed in range(30)
            ]
        )
        return np.isin(features, [0, 1]).sum(), (features > 1).sum()

    expected, actual = (
        count_splits_by_feature_type(cls(make_sample("coded", 600), 27, None))
        for cls in (TreeBuilder, PeelingTreeBuilder)
    )
    np.testing.assert_allclose(actual, expected, rtol=0.15)


def test_high_cardinality_features_avoid_level_wise_split_search(monkeypatch):
    monkeypatch.delattr(TreeBuilder, "_best_splits")
    tree = create_tree_builder(make_sample("coded", 30_000), 193, None).grow(
        np.random.default_rng(0)
    )
    leaf_counts = np.array(tree["class_counts"].to_pylist())[
        tree["feature_no"].to_numpy() < 0
    ]
    assert leaf_counts.sum() == leaf_counts.max(axis=1).sum() == 30_000


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "hash(id) / 1e9 as fine",
        "id % 3 as coarse",
        "pmod(hash(id, 1), 3) as label",
    )
    return spark.range(900).selectExpr("id", *columns)


@pytest.fixture(scope="module")
def model(rows):
    return train_classifier(rows, "label", SMALL_FOREST_SETTINGS, ["id"])


@pytest.fixture
def as_if_large(monkeypatch):
    """Provide a function that forces the large-forest and large-table code paths for the rest of the test."""

    def lower_size_thresholds():
        monkeypatch.setattr(forest, "OPEN_NODES", 0)
        monkeypatch.setattr(ordering, "SORTED_FROM", 1)

    return lower_size_thresholds


def test_arranged_sorts_rows_without_changing_scores(
    rows, model, as_if_large, configure
):
    expected = collect_tuples(model.score(rows))
    as_if_large()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    scored_df = model.score(model.arranged(rows))
    sort_keys = [(row.coarse, row.fine) for row in scored_df.collect()]
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(collect_tuples(scored_df), expected)
