"""End-to-end experiment: clean, split, train, evaluate, explain, and log the results under a new run ID."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Flag, auto
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json

from siftwood.errors import InvalidSettingsError
from siftwood.functions.columns import display_name, numeric_columns
from siftwood.operators.attribution import Attributions
from siftwood.operators.classes import ClassLabels, find_label_index
from siftwood.operators.classifier import Classifier
from siftwood.operators.dependence import partial_dependence, value_grids
from siftwood.operators.forest import ForestOptions
from siftwood.operators.frames import run_concurrently
from siftwood.operators.importance import feature_importance
from siftwood.operators.metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from siftwood.operators.roc import roc_auc, roc_curve
from siftwood.operators.sampling import (
    DRAW,
    SAMPLE_NO,
    TrainTestSplit,
    sample_rows,
    train_test_split,
)
from siftwood.plans.cleaning import CleanedTable, clean_table
from siftwood.plans.reporting import (
    BY_RUN,
    build_settings_table,
    describe_run,
    log_entries,
    model_report,
)
from siftwood.plans.settings import Settings
from siftwood.plans.training import predict, train_classifier
from siftwood.sources.csv_files import read_csv, write_csv
from siftwood.sources.html_report import write_html_reports
from siftwood.sources.run_log import LogWrite, RunLog, new_run_id
from siftwood.sources.workspace import materialise, write_table

# Columns for partial dependence, matched case-insensitively. Falls back to the first two numeric columns.
DEPENDENCE_COLUMNS = ("Age", "Fare", "Pclass")
EXPLAINED_ROWS = 300


class Output(Flag):
    """Optional run outputs. Settings, metrics, predictions and evaluation tables are always written."""

    CLEANED_CSV = auto()
    HTML_REPORT = auto()
    IMPORTANCES = auto()
    DEPENDENCE = auto()
    ATTRIBUTIONS = auto()
    MODEL = auto()
    EVERYTHING = (
        CLEANED_CSV | HTML_REPORT | IMPORTANCES | DEPENDENCE | ATTRIBUTIONS | MODEL
    )


@dataclass(frozen=True)
class Experiment:
    """The result of a training run. ``predictions`` covers every cleaned row; metrics use only the test set."""

    run_id: int
    log: RunLog
    settings: Settings
    cleaned: CleanedTable
    split: TrainTestSplit
    model: Classifier
    predictions: DataFrame

    @property
    def folder(self) -> str:
        return self.log.folder(self.run_id)

    def metrics(self) -> dict[str, float]:
        """Return the metrics logged for this run."""
        metrics_df = self.log.entries().filter(
            (F.col("run_id") == self.run_id) & (F.col("kind") == "metric")
        )
        return dict(metrics_df.select("name", "number_value").collect())

    def result(self, name: str) -> DataFrame:
        """Return this run's rows from the named result table."""
        return (
            self.log.result(name).filter(F.col("run_id") == self.run_id).drop("run_id")
        )

    def dependence(self) -> DataFrame:
        """Compute partial dependence over the full training set."""
        train_df = self.split.train
        numeric_cols = [
            name for name in numeric_columns(train_df) if name in self.model.inputs
        ]
        preferred_cols = [
            name
            for col in DEPENDENCE_COLUMNS
            for name in numeric_cols
            if name.lower() == col.lower()
        ]
        return partial_dependence(
            self.model,
            train_df,
            value_grids(train_df, preferred_cols or numeric_cols[:2]),
        )

    def attributions(self) -> DataFrame:
        """Compute Shapley values for the top ten features on a sample of the training set."""
        sample_df = sample_rows(
            self.split.train,
            EXPLAINED_ROWS,
            [DRAW],
            self.settings.forest.seed,
            self.split.n_train,
        )
        explainer = Attributions(
            self.model, sample_df, [SAMPLE_NO], reused=True, few=True
        )
        return explainer.per_row_for(explainer.top_features()).withColumnRenamed(
            SAMPLE_NO, "row_no"
        )


def run_experiment(
    spark: SparkSession,
    source: str | DataFrame,
    settings: Settings,
    log_dir: str,
    outputs: Output = Output.EVERYTHING,
) -> Experiment:
    """Train and log a model from a DataFrame or a path to CSV files with headers. Earlier runs are preserved."""
    log, run_id = RunLog(spark, log_dir), new_run_id()
    run_dir = log.folder(run_id)
    if not isinstance(source, DataFrame):
        source = read_csv(spark, source, quarantine=f"{run_dir}/quarantine")
    cleaned = clean_table(source, settings)
    target = cleaned.target
    settings = replace(settings, target_col=display_name(target))
    classes = ClassLabels.of(cleaned.rows, target)
    settings = replace(
        settings,
        positive_label=resolve_positive_class(classes, settings.positive_label),
    )
    split = train_test_split(
        cleaned.rows,
        target,
        settings.test_size,
        cleaned.key,
        settings.forest.seed,
        classes,
    )
    split = split.materialised()
    model = train_classifier(split.train, target, settings).reading_dates(
        cleaned.date_forms
    )
    predictions_df = write_table(
        predict(model, split.rows, target, settings.identifiers),
        f"{run_dir}/predictions",
    )
    run = Experiment(run_id, log, settings, cleaned, split, model, predictions_df)
    _publish(run, outputs)
    return run


def logged_settings(log: RunLog, run_id: int) -> Settings:
    """Load the settings needed to reproduce a logged run."""
    rows = (
        log.result("settings")
        .filter((F.col("run_id") == run_id) & (F.col("kind") == "setting"))
        .collect()
    )
    values = {row.name: json.loads(row.value) for row in rows}
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }
    return Settings(**{**values, "forest": ForestOptions(**values["forest"])})


def resolve_positive_class(
    classes: ClassLabels, requested_label: str | None
) -> str | None:
    """Return the target label matching ``requested_label``, defaulting to the last in the target's sort order."""
    if requested_label is None or not classes.labels:
        return next(reversed(classes.labels), None)
    if (
        index := find_label_index(classes.labels, classes.label_type, requested_label)
    ) is None:
        raise InvalidSettingsError(f"The target has no label {requested_label!r}")
    return classes.labels[index]


def held_out(
    model: Classifier,
    split: TrainTestSplit,
    predictions_df: DataFrame,
    run_id: int,
    positive_label: str | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return test-set confusion counts and, for a binary target, scores from the output of ``predict``."""
    test_df = predictions_df.filter("is_test").withColumn(
        "run_id", lit(run_id).cast("bigint")
    )
    labels_df = test_df.selectExpr(
        "run_id", "string(actual) as actual", "string(predicted) as predicted"
    )
    counts_df = materialise(confusion_counts(labels_df, BY_RUN))
    if split.classes is None or len(split.classes.labels) != 2:
        return counts_df, None
    positive = resolve_positive_class(split.classes, positive_label)
    is_positive = split.classes.index(F.col("actual")) == split.classes.labels.index(
        positive
    )
    return counts_df, test_df.select(
        "run_id",
        is_positive.alias("actual"),
        model.probability_of(positive).alias("score"),
    )


def _publish(run: Experiment, outputs: Output) -> None:
    """Write the files and result tables concurrently, then the log entries that mark the run as complete."""
    spark = run.log.spark
    counts_df, scores_df = held_out(
        run.model, run.split, run.predictions, run.run_id, run.settings.positive_label
    )
    run_df = describe_run(spark, run.run_id, run.settings).withColumn(
        "rows_cleaned", lit(run.split.n_rows)
    )
    outcomes = {
        "date_forms": run.cleaned.date_forms,
        "dropped_as_too_varied": [
            display_name(name) for name in run.cleaned.too_varied
        ],
        "training_rows": run.split.n_train,
        "rows_seen_by_trees": min(
            run.split.n_train, run.settings.forest.max_training_rows
        ),
        "n_features": run.model.forest.width,
    }

    table_builders: dict[str, Callable[[], DataFrame]] = {
        "settings": lambda: build_settings_table(spark, run.settings, outcomes),
        "cleaning_summary": run.cleaned.summary,
        "removals": run.cleaned.removals,
        "cleaned_preview": lambda: run.cleaned.preview().select(
            to_json(struct("*")).alias("row")
        ),
        "confusion_matrix": lambda: confusion_matrix(counts_df, BY_RUN),
        "classification_report": lambda: classification_report(counts_df, BY_RUN),
    }
    file_writers: list[Callable[[], None]] = []
    if scores_df is not None:
        table_builders["roc_curve"] = lambda: roc_curve(scores_df, BY_RUN)
    if Output.IMPORTANCES in outputs:
        table_builders["feature_importance"] = lambda: feature_importance(
            run.model.forest, run.model.features
        )
    if Output.DEPENDENCE in outputs:
        table_builders["partial_dependence"] = run.dependence
    if Output.ATTRIBUTIONS in outputs:
        table_builders["shapley_values"] = run.attributions
    if Output.CLEANED_CSV in outputs:
        cleaned_df = run.cleaned.rows.drop(*filter(None, [run.settings.line_column]))
        file_writers.append(lambda: write_csv(cleaned_df, f"{run.folder}/cleaned"))
    if Output.HTML_REPORT in outputs:
        report_df = model_report(run_df, counts_df, ["rows_cleaned"])
        file_writers.append(
            lambda: write_html_reports(report_df, f"{run.folder}/report")
        )
    if Output.MODEL in outputs:
        file_writers.append(lambda: run.model.save(f"{run.folder}/model"))

    log_writer = LogWrite(run.log.path)

    def add_result(name: str) -> None:
        log_writer.add_result(
            name, table_builders[name]().withColumn("run_id", lit(run.run_id))
        )

    def build_log_entries() -> DataFrame:
        return materialise(
            log_entries(
                run_df,
                counts_df,
                None if scores_df is None else roc_auc(scores_df, BY_RUN),
            )
        )

    actions = [
        build_log_entries,
        *[partial(add_result, name) for name in table_builders],
        *file_writers,
    ]
    log_writer.finish(run_concurrently(spark, actions, at_once=len(actions))[0])
