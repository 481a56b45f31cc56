"""Log entries, reports and rankings for any number of runs.

``runs_df`` has ``run_id`` and one column per setting. ``counts_df`` is ``confusion_counts`` grouped by ``run_id``.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, row_number

from siftwood.functions.columns import number_sql, numeric_columns
from siftwood.operators.frames import create_local_df
from siftwood.operators.metrics import (
    HEADLINE_METRICS,
    LABEL_SCORES,
    label_scores,
    weighted_metrics,
)
from siftwood.plans.settings import OPTIONS, RANGES, TEXT_SETTINGS, Settings
from siftwood.sources.html_report import CLASS_SECTION

BY_RUN = ["run_id"]


def describe_run(spark: SparkSession, run_id: int, settings: Settings) -> DataFrame:
    """Return a single-row DataFrame with the run's ID and settings."""
    types = dict.fromkeys(TEXT_SETTINGS, "string") | dict.fromkeys(RANGES, "double")
    schema = ", ".join(["run_id bigint", *map(" ".join, types.items())])
    return create_local_df(
        spark, [(run_id, *[getattr(settings, name) for name in types])], schema
    )


def build_settings_table(
    spark: SparkSession, settings: Settings, outcomes: Mapping[str, object]
) -> DataFrame:
    """Return all settings needed to reproduce a run, plus its ``outcomes``, each as a row with a JSON ``value``."""
    by_kind = {"setting": asdict(settings), "outcome": outcomes}
    rows = [
        (kind, name, json.dumps(value))
        for kind, values in by_kind.items()
        for name, value in values.items()
    ]
    return create_local_df(
        spark, rows, "kind string, name string, value string"
    ).coalesce(1)


def to_log_entries(df: DataFrame, kind: str, columns: Collection[str]) -> DataFrame:
    """Unpivot ``columns`` into log entries, with numbers in ``number_value`` and other values in ``text_value``."""
    numeric_cols = numeric_columns(df)

    def entry_sql(name: str) -> str:
        values = (
            f"string(null), {number_sql(name)}"
            if name in numeric_cols
            else f"string({name}), double(null)"
        )
        return f"'{name}', '{kind}', {values}"

    stack_sql = f"stack({len(columns)}, {', '.join(map(entry_sql, columns))}) as (name, kind, text_value, number_value)"
    return df.selectExpr("run_id", stack_sql)


def log_entries(
    runs_df: DataFrame, counts_df: DataFrame, auc_df: DataFrame | None
) -> DataFrame:
    """Build log entries for each run's settings and headline metrics, plus ``roc_auc`` for runs in ``auc_df``."""
    metrics = to_log_entries(
        weighted_metrics(counts_df, BY_RUN), "metric", HEADLINE_METRICS
    )
    if auc_df is not None:
        metrics = metrics.union(
            to_log_entries(
                auc_df.withColumnRenamed("auc", "roc_auc"), "metric", ["roc_auc"]
            )
        )
    return to_log_entries(runs_df, "setting", [*TEXT_SETTINGS, *RANGES]).union(
        metrics.join(runs_df, BY_RUN, "left_semi")
    )


def model_report(
    runs_df: DataFrame, counts_df: DataFrame, extra_settings: Sequence[str] = ()
) -> DataFrame:
    """Build report rows for each run with predictions. ``section`` is 'settings', 'metrics' or 'class:<label>'."""
    overall_df = (
        weighted_metrics(counts_df, BY_RUN)
        .withColumnRenamed("n_rows", "rows_scored")
        .join(runs_df, BY_RUN)
    )
    settings_df = to_log_entries(
        overall_df, "settings", [*OPTIONS, *RANGES, *extra_settings]
    )
    metrics_df = to_log_entries(
        overall_df, "metrics", ["rows_scored", *HEADLINE_METRICS]
    )
    per_class_df = label_scores(counts_df, BY_RUN).join(runs_df, BY_RUN, "left_semi")
    classes_df = per_class_df.unpivot(
        [*BY_RUN, "label"], [*LABEL_SCORES, "support"], "name", "number_value"
    ).select(
        "run_id", "name", concat(lit(CLASS_SECTION), "label"), lit(None), "number_value"
    )
    report_df = settings_df.union(metrics_df).union(classes_df)
    return report_df.selectExpr(
        "run_id", "kind as section", "name", "text_value", "number_value"
    )


def leaderboard(runs_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Rank each experiment's runs by weighted F1 rounded to nine decimals, breaking ties by earliest run."""
    rank = row_number().over(
        Window.partitionBy("experiment").orderBy(
            F.round("f1_weighted", 9).desc(), "run_id"
        )
    )
    metrics_df = runs_df.join(weighted_metrics(counts_df, BY_RUN), BY_RUN)
    return metrics_df.select(
        "run_id",
        "experiment",
        rank.alias("rank"),
        *OPTIONS,
        "n_rows",
        "accuracy",
        "f1_weighted",
    )
