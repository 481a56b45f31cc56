"""Jobs that evaluate, log, report on and compare past runs using their held-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwood.jobs.datasets import load_distinct_predictions
from siftwood.operators import metrics, roc
from siftwood.operators.frames import run_concurrently
from siftwood.plans.reporting import BY_RUN, leaderboard, log_entries, model_report
from siftwood.plans.settings import check_settings
from siftwood.sources.html_report import write_html_reports
from siftwood.sources.run_log import RunLog
from siftwood.sources.tables import read_table
from siftwood.sources.workspace import materialise, resolve_output_folder, write_table


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correct prediction count and accuracy for each run."""
    return metrics.accuracy(_confusion_counts(spark, data_dir), BY_RUN)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for each run."""
    return metrics.weighted_metrics(_confusion_counts(spark, data_dir), BY_RUN)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    return metrics.classification_report(_confusion_counts(spark, data_dir), BY_RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run, including zero-count cells."""
    return metrics.confusion_matrix(_confusion_counts(spark, data_dir), BY_RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each binary classification run."""
    return roc.roc_curve(_scores(spark, data_dir), BY_RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary classification run."""
    return roc.roc_auc(_scores(spark, data_dir), BY_RUN)


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each binary classification run's ROC curve with at most 1,000 points for plotting."""
    return roc.approximate_roc_curve(_scores(spark, data_dir), BY_RUN)


def run_settings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's settings and list any that are invalid."""
    return check_settings(read_table(spark, data_dir, "runs")).select(
        "run_id", "valid", "invalid_settings"
    )


def run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log every run's settings, metrics and confusion counts, and return the stored entries."""
    runs = read_table(spark, data_dir, "runs")
    log = RunLog(spark, resolve_output_folder(spark, "run-log", out_dir))
    counts, auc_scores = run_concurrently(
        spark,
        [
            lambda: materialise(_confusion_counts(spark, data_dir)),
            lambda: roc_auc(spark, data_dir),
        ],
    )
    log.write(
        log_entries(runs, counts, auc_scores),
        {"confusion_counts": counts.join(runs, BY_RUN, "left_semi")},
    )
    return log.entries()


def run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each run's settings, summary metrics and per-class metrics, and write one HTML report per run."""
    output_dir = resolve_output_folder(spark, "reports", out_dir)
    counts = materialise(_confusion_counts(spark, data_dir))
    report = write_table(
        model_report(read_table(spark, data_dir, "runs"), counts),
        f"{output_dir}/figures",
    )
    write_html_reports(report, f"{output_dir}/pages")
    return report


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by weighted F1 and include their preprocessing settings."""
    return leaderboard(
        read_table(spark, data_dir, "runs"), _confusion_counts(spark, data_dir)
    )


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        load_distinct_predictions(spark, data_dir, ["actual", "predicted"]), BY_RUN
    )


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_distinct_predictions(spark, data_dir, ["actual", "score"])
