"""Per-group classification metrics for any table of ``actual`` and ``predicted`` labels.

Predictions are scanned once to compute confusion counts. All metrics are derived from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    collect_set,
    count,
    explode,
    expr,
    lit,
    try_divide,
)

from siftwood.sources.workspace import materialise

HEADLINE_METRICS = ("accuracy", "precision_weighted", "recall_weighted", "f1_weighted")
LABEL_SCORES = ("precision", "recall", "f1")


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` per group and label pair, excluding rows where either label is null. Supports streaming."""
    labelled = predictions.filter("actual is not null and predicted is not null")
    return labelled.groupBy(*by, "actual", "predicted").agg(count("*").alias("n_rows"))


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-fill the confusion counts so that a group with k labels has k squared rows.

    The zero cells are generated from each group's k labels, without cross joining the predictions.
    """
    counts = materialise(counts)
    observed_labels = counts.select(
        *by, explode(array("actual", "predicted")).alias("label")
    )
    label_sets = observed_labels.groupBy(*by).agg(collect_set("label").alias("labels"))
    matrix_rows = label_sets.select(*by, explode("labels").alias("actual"), "labels")
    zero_cells = matrix_rows.select(
        *by, "actual", explode("labels").alias("predicted"), lit(0).alias("n_rows")
    )
    return (
        counts.unionByName(zero_cells)
        .groupBy(*by, "actual", "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def label_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1, ``support`` and the ``correct`` count per group and ``label``. 0/0 yields 0."""
    label_counts = counts.selectExpr(
        *by,
        "stack(2, actual, n_rows, 0L, if(actual = predicted, n_rows, 0L), predicted, 0L, n_rows, 0L)"
        " as (label, support, claimed, correct)",
    )
    totals = label_counts.groupBy(*by, "label").agg(
        *[F.sum(name).alias(name) for name in ("support", "claimed", "correct")]
    )
    return totals.selectExpr(
        *by,
        "label",
        "coalesce(try_divide(correct, claimed), 0D) as precision",
        "coalesce(try_divide(correct, support), 0D) as recall",
        "coalesce(try_divide(2 * correct, claimed + support), 0D) as f1",
        "support",
        "correct",
    )


def accuracy(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and ``accuracy`` per group."""
    totals = counts.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        expr("sum(if(actual = predicted, n_rows, 0))").alias("n_correct"),
    )
    return totals.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def weighted_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, accuracy, and support-weighted precision, recall and F1 per group."""
    return _average_scores(label_scores(counts, by), by).select(
        *by, "n_rows", *HEADLINE_METRICS
    )


def classification_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of ``kind`` 'class' per label, plus 'macro', 'weighted' and 'accuracy' rows per group."""
    scores = label_scores(counts, by)
    class_rows = scores.selectExpr(
        *by, "'class' as kind", "string(label) as label", *LABEL_SCORES, "support"
    )
    summary_rows = _average_scores(scores, by).selectExpr(
        *by,
        """stack(3,
            'macro', '', precision_macro, recall_macro, f1_macro,
            'weighted', '', precision_weighted, recall_weighted, f1_weighted,
            'accuracy', '', null, null, accuracy)""",
        "n_rows",
    )
    return class_rows.union(summary_rows)


def _average_scores(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores.groupBy(*by).agg(
        expr("coalesce(sum(support), 0) as n_rows"),
        expr("try_divide(sum(correct), sum(support)) as accuracy"),
        expr(
            "try_divide(sum(precision * support), sum(support)) as precision_weighted"
        ),
        expr("try_divide(sum(correct), sum(support)) as recall_weighted"),
        expr("try_divide(sum(f1 * support), sum(support)) as f1_weighted"),
        *[avg(score).alias(f"{score}_macro") for score in LABEL_SCORES],
    )
