"""Classifier training: preprocessing, feature elimination and random forest fitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siftwood.errors import NoTrainingDataError
from siftwood.functions.columns import column, quoted
from siftwood.operators.classes import ClassLabels
from siftwood.operators.classifier import Classifier
from siftwood.operators.cleaning import drop_unlabelled, split_columns_by_type
from siftwood.operators.elimination import eliminate_features
from siftwood.operators.features import DENSE_CATEGORIES
from siftwood.operators.forest import TrainingSet, train_forest
from siftwood.operators.sampling import DRAW, IS_TEST, with_random_draw
from siftwood.plans.preparation import PreparationFit
from siftwood.plans.settings import Settings


def train_classifier(
    df: DataFrame, target: str, settings: Settings, key: Sequence[str] | None = None
) -> Classifier:
    """Fit the preprocessing stages and the forest using only the labelled rows of ``df``.

    Every column except the target and the configured identifiers is a feature. See ``with_random_draw``
    for ``key``, which is not needed if ``df`` comes from a train/test split.
    """
    key = key or ([DRAW] if DRAW in df.columns else None)
    df = with_random_draw(drop_unlabelled(df, target), key, settings.forest.seed)
    classes = ClassLabels.of(df, target)
    if not classes.labels:
        raise NoTrainingDataError("There are no labelled rows to train on")
    numeric_cols, categorical_cols = split_columns_by_type(
        df, exclude=[target, DRAW, *settings.identifiers]
    )
    pipeline, prepared_df = PreparationFit(
        df, numeric_cols, categorical_cols, settings
    ).select(DENSE_CATEGORIES)
    if not pipeline.assembler.features:
        raise NoTrainingDataError(
            "No column besides the target and the ids holds a value"
        )

    features = pipeline.assembler.features
    options = settings.forest
    training_set = TrainingSet.of(
        prepared_df, target, classes, features, options.max_training_rows
    )
    if 0 < settings.rfe_n_features < training_set.width:
        rfe_options = replace(options, trees=settings.rfe_trees)
        selected = eliminate_features(
            training_set, settings.rfe_n_features, rfe_options, settings.rfe_step
        ).kept
        training_set = training_set.narrowed(selected)
        pipeline = pipeline.narrowed(df.sparkSession, selected)
    return Classifier(pipeline, train_forest(training_set, options))


def predict(
    model: Classifier, df: DataFrame, target: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Score a split's rows, returning the IDs, ``actual``, ``is_test``, ``probabilities`` and ``predicted``."""
    return predict_clustered(model, model.arranged(df), target, id_columns)


def predict_clustered(
    model: Classifier, df: DataFrame, target: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``predict``, but for rows that are already clustered for fast scoring."""
    scored_df = model.score(df.withColumn("__actual", column(target)))
    return scored_df.select(
        *map(quoted, id_columns),
        col("__actual").alias("actual"),
        col(IS_TEST).alias("is_test"),
        "probabilities",
        "predicted",
    )
