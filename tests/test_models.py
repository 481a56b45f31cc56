"""Test training, saving and explaining classifiers on a small dataset with a known decision rule."""

from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from siftwood import (
    Classifier,
    ForestOptions,
    Settings,
    run_experiment,
    train_classifier,
)
from siftwood.errors import NoTrainingDataError
from siftwood.operators.classifier import PreparationPipeline
from siftwood.operators.features import Feature, FeatureAssembler
from siftwood.operators.forest import ForestModel
from siftwood.operators.sampling import train_test_split
from tests.brute_force import ReferenceForest
from tests.comparing import assert_same_rows, collect_tuples

SMALL_FOREST_SETTINGS = Settings(
    id_columns=("id",), forest=ForestOptions(trees=12, max_depth=6)
)
NODE_SCHEMA = "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, class_counts array<long>"


@pytest.fixture(scope="module")
def rows(spark):
    rng, n_rows = np.random.default_rng(9), 600
    signal = rng.normal(size=n_rows)
    colour = rng.choice(["red", "blue", None], n_rows)
    pdf = pd.DataFrame(
        {
            "id": range(n_rows),
            "noise": rng.integers(0, 3, n_rows),
            "signal.x": np.where(rng.random(n_rows) < 0.1, np.nan, signal),
            "echo": np.where(
                rng.random(n_rows) < 0.2, np.nan, signal + rng.normal(0, 0.5, n_rows)
            ),
            "colour": colour,
            "label": np.where(signal > 0.3, 10, np.where(colour == "red", 2, -1)),
        }
    )
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module", params=["Median", "KNN", "Iterative"])
def model(request, rows):
    overrides = {
        "Median": {"skew_strategy": "Yeo-Johnson"},
        "KNN": {"cat_encoding": "Ordinal"},
        "Iterative": {"skew_strategy": "Log1p", "rfe_n_features": 4},
    }
    settings = replace(
        SMALL_FOREST_SETTINGS,
        imputation_strategy=request.param,
        **overrides[request.param],
    )
    return train_classifier(rows.where("id < 450"), "label", settings, ["id"])


@pytest.fixture
def stump(frame):
    """Return a two-tree classifier: a decision stump that splits on x and a single-leaf tree."""
    nodes = [
        (0, 0, 1, 5.0, 7, 3, [12, 8]),
        (0, 7, -1, 0.0, -1, -1, [12, 3]),
        (0, 3, -1, 0.0, -1, -1, [0, 5]),
    ]
    forest = ForestModel(
        ["no", "yes"],
        "string",
        [0, 0],
        frame([*nodes, (4, 0, -1, 0.0, -1, -1, [1, 4])], NODE_SCHEMA),
    )
    assembler = FeatureAssembler(
        ["idle", "x"], [Feature("idle", "idle"), Feature("x", "x")]
    )
    return Classifier(PreparationPipeline([], assembler), forest)


def test_values_at_threshold_go_left_and_ties_predict_first_class(frame, stump):
    scored_df = stump.score(frame([(0, 5), (0, 6)], "idle int, x int")).select(
        "probabilities", "predicted"
    )
    assert collect_tuples(scored_df) == [([0.5, 0.5], "no"), ([0.1, 0.9], "yes")]


def test_score_raises_on_missing_required_column(frame, stump):
    with pytest.raises(ValueError, match="idle"):
        stump.score(frame([(6,)], "x int"))


def test_model_learns_decision_rule_and_sorts_labels_numerically(rows, model):
    scored_pdf = model.score(rows.where("id >= 450")).toPandas()
    assert model.forest.labels == ["-1", "2", "10"]
    assert (scored_pdf.predicted == scored_pdf.label).mean() > 0.75


def test_save_load_round_trip_preserves_scores(rows, model, tmp_path):
    model.save(f"{tmp_path}/model")
    reloaded = Classifier.load(f"{tmp_path}/model")
    actual, expected = (
        collect_tuples(clf.score(rows).select("id", "probabilities"))
        for clf in (reloaded, model)
    )
    assert_same_rows(actual, expected, tolerance=0)


def test_rfe_drops_noise_feature(rows):
    model = train_classifier(
        rows,
        "label",
        replace(SMALL_FOREST_SETTINGS, cat_encoding="Ordinal", rfe_n_features=3),
        ["id"],
    )
    assert [row.feature for row in model.features.collect()] == [
        "signal.x",
        "echo",
        "colour",
    ]


def test_model_stays_accurate_with_high_cardinality_column(rows):
    df = rows.withColumn("name", col("id").cast("string"))
    model = train_classifier(
        df.where("id < 450"),
        "label",
        replace(SMALL_FOREST_SETTINGS, forest=ForestOptions()),
        ["id"],
    )
    scored_df = model.score(df.where("id >= 450"))
    assert scored_df.where("predicted = label").count() > 0.85 * 150


def test_forest_is_independent_of_partitioning(rows):
    first, second = (
        train_classifier(df, "label", SMALL_FOREST_SETTINGS)
        for df in (rows, rows.repartition(3))
    )
    assert_same_rows(
        collect_tuples(first.forest.nodes), collect_tuples(second.forest.nodes)
    )


def test_training_accepts_single_row_and_class_but_requires_a_feature(frame):
    single_row_df = frame([(1, 1.5, True)], "id int, x double, label boolean")
    assert collect_tuples(
        train_classifier(single_row_df, "label", SMALL_FOREST_SETTINGS).score(
            single_row_df
        )
    ) == [(1, 1.5, True, [1.0], True)]
    with pytest.raises(NoTrainingDataError):
        train_classifier(single_row_df.drop("x"), "label", SMALL_FOREST_SETTINGS)


def test_experiment_fits_on_training_data_only_and_preserves_previous_runs(
    spark, rows, tmp_path
):
    runs = [
        run_experiment(
            spark, rows, replace(SMALL_FOREST_SETTINGS, test_size=size), str(tmp_path)
        )
        for size in (0.2, 0.4)
    ]
    for run in runs:
        fill_value = run.model.preparation.stages[0].fills["echo"]
        assert fill_value == pytest.approx(run.split.train.agg(avg("echo")).first()[0])
        assert (
            run.result("confusion_matrix").agg(F.sum("n_rows")).first()[0]
            == run.split.n_test
        )
        assert run.metrics().keys() == {
            "accuracy",
            "precision_weighted",
            "recall_weighted",
            "f1_weighted",
        }


@pytest.mark.parametrize(
    "mistake",
    [
        {"imputation_strategy": "mean"},
        {"outlier_method": None},
        {"skew_strategy": "Yeo–Johnson"},
        {"variance_threshold": float("nan")},
        {"rfe_n_features": 2.5},
        {"test_size": 0.41},
        {"target_col": ""},
    ],
)
def test_invalid_settings_are_rejected(mistake):
    with pytest.raises(ValueError, match=next(iter(mistake))):
        Settings(**mistake)
