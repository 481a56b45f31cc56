"""Streaming summaries that update incrementally and correct earlier results when late data arrives.

Running aggregates are held in Spark's state store, and each micro-batch upserts only the changed rows.
A summary's ``n_rows`` never decreases, so it serves as the version column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siftwood.functions.columns import column
from siftwood.operators.cleaning import nan_to_null
from siftwood.operators.metrics import confusion_counts, weighted_metrics
from siftwood.operators.moments import column_moments
from siftwood.operators.profile import missing_summary
from siftwood.sources.keyed_table import KeyedTable
from siftwood.streaming.redelivery import deduplicate_by_id
from siftwood.streaming.schedule import Schedule


def summary_table(
    spark: SparkSession, path: str, key_cols: Sequence[str]
) -> KeyedTable:
    """Return a ``KeyedTable`` versioned by ``n_rows``, for use as a monitor's sink."""
    return KeyedTable(spark, path, key_cols, version=["n_rows"])


def monitor_missing(
    stream_df: DataFrame, id_col: str, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain a ``missing_summary`` of deduplicated messages, keyed by the grouping columns and ``column_name``."""
    group_cols = [name for name in table.key if name != "column_name"]
    # Only nullness matters, so replace values with flags to avoid shuffling them during deduplication.
    value_cols = [
        name for name in stream_df.columns if name not in (id_col, *group_cols)
    ]
    flags_df = nan_to_null(stream_df).withColumns(
        {name: when(column(name).isNotNull(), True) for name in value_cols}
    )
    summary_df = missing_summary(
        deduplicate_by_id(flags_df, id_col).drop(id_col), group_cols
    )
    return schedule.start_with_large_state(
        stream_df.sparkSession, _build_upsert_writer(summary_df, table)
    )


def monitor_statistics(
    stream_df: DataFrame, columns: Sequence[str], table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain the ``mean`` and standard deviation (``spread``) per ``column_name``, assuming mean imputation.

    Imputed values equal the mean, so they add to the row count but not to the squared deviations.
    Constant columns get a ``spread`` of 1, as in standardisation.
    """
    stddev_expr = (
        "if(least = greatest, 1D, sqrt(variance * n_present / n_rows)) as spread"
    )
    stats_df = column_moments(stream_df, columns).selectExpr(
        "column_name", "n_rows", "n_present", "mean", stddev_expr
    )
    return schedule.start(_build_upsert_writer(stats_df, table))


def monitor_metrics(
    predictions_df: DataFrame, id_col: str, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``weighted_metrics`` over deduplicated predictions, grouped by the table's key.

    The underlying confusion matrix counts are stored in a separate table at ``<table.path>_counts``.
    """
    group_cols = list(table.key)
    counts_table = summary_table(
        table.spark, f"{table.path}_counts", [*group_cols, "actual", "predicted"]
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            counts_table.upsert(batch_df)
            table.upsert(
                weighted_metrics(
                    counts_table.read().join(batch_df, group_cols, "left_semi"),
                    group_cols,
                )
            )
        finally:
            batch_df.unpersist()

    labels_df = predictions_df.select(id_col, *group_cols, "actual", "predicted")
    counts_df = confusion_counts(deduplicate_by_id(labels_df, id_col), group_cols)
    writer = counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return schedule.start_with_large_state(predictions_df.sparkSession, writer)


def _build_upsert_writer(summary_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    return summary_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df)
    )
