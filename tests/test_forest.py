"""Test that random forests grow unpruned, full-depth trees and support any number of one-hot features."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, expr

from siftwood import Classifier, ForestOptions, Settings, train_classifier
from siftwood.errors import InvalidTargetError
from siftwood.kernels.growing import TreeBuilder, TrainingSample
from siftwood.kernels.trees import FeatureLayout
from siftwood.operators import forest
from siftwood.operators.classes import ClassLabels
from siftwood.operators.features import FEATURES, Feature
from siftwood.operators.forest import TrainingSet
from siftwood.operators.sampling import with_random_draw
from tests.brute_force import ReferenceForest
from tests.comparing import collect_tuples

SMALL_FOREST_SETTINGS = Settings(
    id_columns=("id",), forest=ForestOptions(trees=8), rfe_trees=8
)


@pytest.fixture(scope="module")
def towns(spark):
    """Return rows sampled from 300 towns, with a noisy label based on x and the most frequent town, 7."""
    rng = np.random.default_rng(2)
    town = np.where(rng.random(1500) < 0.3, 7, rng.integers(0, 300, 1500))
    x = rng.normal(size=1500)
    label = (town == 7) ^ (x > 1) ^ (rng.random(1500) < 0.1)
    return spark.createDataFrame(
        pd.DataFrame(
            {"id": range(1500), "x": x, "town": town.astype(str), "label": label}
        )
    )


@pytest.fixture(scope="module")
def town_model(towns):
    return train_classifier(towns, "label", SMALL_FOREST_SETTINGS, ["id"])


def make_two_group_df(spark, class_probs):
    """Build two groups with the same majority class, so no tree's predicted class depends on the group."""
    rng = np.random.default_rng(0)
    label = np.concatenate(
        [rng.choice(len(probs), 10_000, p=probs) for probs in class_probs]
    )
    data = {
        "id": range(20_000),
        "x": np.repeat([0, 1], 10_000),
        "noise": rng.integers(0, 5, 20_000),
        "label": label,
    }
    return spark.createDataFrame(pd.DataFrame(data))


@pytest.mark.parametrize(
    "rates", [([0.98, 0.02], [0.6, 0.4]), ([0.9, 0.02, 0.08], [0.5, 0.4, 0.1])]
)
def test_splits_are_not_pruned_when_children_share_majority_class(spark, rates):
    df = make_two_group_df(spark, rates)
    model = train_classifier(
        df, "label", replace(SMALL_FOREST_SETTINGS, rfe_n_features=1), ["id"]
    )
    assert [row.feature for row in model.features.collect()] == ["x"]
    probs_by_group = dict(
        model.score(df).select("x", "probabilities").distinct().collect()
    )
    np.testing.assert_allclose([probs_by_group[0], probs_by_group[1]], rates, atol=0.03)


def test_high_recall_on_separable_one_percent_minority_class(spark):
    df = spark.range(40_000).selectExpr("id", "double(id) as x", "id >= 39600 as label")
    model = train_classifier(
        df.where("id % 2 = 0"), "label", SMALL_FOREST_SETTINGS, ["id"]
    )
    assert (
        model.score(df.where("id % 2 = 1 and label")).where("predicted").count()
        >= 0.95 * 200
    )


@pytest.mark.parametrize(
    "slots", [[0, 0, 0], [0, 6, 0]], ids=["numbers", "coded indicators"]
)
def test_splits_minimize_impurity_and_leaves_are_pure_or_unsplittable(slots):
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 6, (400, 3)).astype(float)
    labels = rng.integers(0, 3, 400)
    builder = TreeBuilder(
        TrainingSample(vectors, labels, np.ones(3), FeatureLayout(slots)),
        candidates=99,
        max_depth=None,
    )
    counts = builder._bootstrap(np.random.default_rng(5))
    nodes = builder.grow(np.random.default_rng(5)).to_pylist()
    features = np.vstack(
        [
            np.equal.outer(range(k), column) if k else column
            for column, k in zip(builder.columns, slots)
        ]
    )

    def impurity(mask):
        totals = counts[:, mask].sum(axis=1)
        return totals.sum() - (totals**2).sum() / max(totals.sum(), 1)

    queue = [(0, counts.sum(axis=0) > 0)]
    for node_id, mask in queue:
        node = nodes[node_id]
        assert node["class_counts"] == counts[:, mask].sum(axis=1).tolist()
        if node["feature_no"] < 0:
            assert impurity(mask) == 0 or mask.sum() == 1
            continue
        left = features[node["feature_no"]] <= node["threshold"]
        candidate_splits = [
            values <= value
            for values in features
            for value in np.unique(values[mask])[:-1]
        ]
        min_impurity = min(
            impurity(mask & split) + impurity(mask & ~split)
            for split in candidate_splits
        )
        assert impurity(mask & left) + impurity(mask & ~left) == pytest.approx(
            min_impurity
        )
        queue += [(node["left_no"], mask & left), (node["right_no"], mask & ~left)]
    assert len(queue) == len(nodes)


def test_training_sample_is_bounded_and_stratified(spark):
    df = with_random_draw(
        spark.range(50_000).selectExpr("id", "if(id = 0, 2, int(id % 5 = 0)) as label"),
        ["id"],
    )
    prepared_df = df.withColumn(FEATURES, array(col("id").cast("double")))
    sample = TrainingSet.of(
        prepared_df, "label", ClassLabels.of(df, "label"), [Feature("id", "id")], 1000
    ).sample
    assert np.bincount(sample.labels).tolist() == [799, 200, 1]
    np.testing.assert_allclose(
        np.bincount(sample.labels) * sample.class_weights, [40_000, 9999, 1]
    )


def test_index_encoded_scores_match_dense_one_hot_scores(towns, town_model, tmp_path):
    town_model.save(f"{tmp_path}/model")
    input_df = towns.where("id < 200").withColumn(
        "town", expr("if(id % 9 = 0, 'unseen', town)")
    )
    scored_df = Classifier.load(f"{tmp_path}/model").score(input_df)
    pdf = town_model.preparation.transform(scored_df).toPandas()
    categories = town_model.features.toPandas().sort_values("feature_no").category[1:]
    assert town_model.forest.slots == [0, len(categories)] and list(
        categories
    ) == sorted(set(towns.toPandas().town))
    dense = np.column_stack(
        [
            np.stack(pdf[FEATURES])[:, 0],
            *[pdf.town == category for category in categories],
        ]
    )
    expected = ReferenceForest(town_model.forest.nodes.collect()).probabilities(dense)
    np.testing.assert_allclose(np.stack(pdf.probabilities), expected, atol=1e-12)


def test_rejects_continuous_target(towns):
    with pytest.raises(InvalidTargetError):
        train_classifier(towns.where("id < 50"), "x", SMALL_FOREST_SETTINGS)
