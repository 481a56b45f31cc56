"""Skew-tolerant running sums and row numbers over groups of any size.

A window processes each group in a single task, and one group may hold a third of a table. Instead, rows
are first range-partitioned into ordered slices of similar size. Windows then run within each slice, and
only one summary row per slice and group is needed to propagate results across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    lead,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from siftwood.functions.columns import column
from siftwood.operators.frames import get_parallelism, count_files, spread
from siftwood.sources.workspace import materialise

SLICE = "__slice"

# Minimum row count at which sorting for performance is worth its cost.
SORTED_FROM = 300_000
_SORTED_PER_TASK = 500_000


def with_range_slices(rows: DataFrame, by: Sequence[str], order: Column) -> DataFrame:
    """Add ``SLICE``, a range partition id that is non-decreasing in ``order`` within each group.

    Range boundaries are resampled on every evaluation, so the result is materialised.
    """
    return materialise(
        rows.repartitionByRange(*by, order).withColumn(SLICE, spark_partition_id())
    )


def running_sums(
    sliced_df: DataFrame, by: Sequence[str], order: Column, amounts: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<amount>_so_far`` and the group total ``<amount>_total``."""
    group_window = Window.partitionBy(*by)
    preceding_slices = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals = sliced_df.groupBy(*by, SLICE).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    slice_offsets = slice_totals.select(
        *by,
        SLICE,
        *[
            coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(f"{name}_so_far")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )
    running_window = (
        Window.partitionBy(*by, SLICE)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(running_window)
        for name in amounts
    }
    return join_slices(sliced_df, slice_offsets, by).withColumns(sums)


def with_row_number(
    sliced_df: DataFrame, by: Sequence[str], order: Column, name: str, start: int = 0
) -> DataFrame:
    """Add a row number within each group, ordered by ``order`` and beginning at ``start``."""
    counted = running_sums(sliced_df.withColumn(name, lit(1)), by, order, [name])
    return counted.withColumn(name, col(f"{name}_so_far") + (start - 1)).drop(
        f"{name}_so_far", f"{name}_total"
    )


def with_lead(
    sliced_df: DataFrame, by: Sequence[str], order: Column, value: Column, name: str
) -> DataFrame:
    """Add the next row's ``value``, which must not be null. The last row of each group gets null."""
    slice_window = Window.partitionBy(*by, SLICE).orderBy(order)
    first_rows = sliced_df.withColumn(
        "__place", F.row_number().over(slice_window)
    ).filter("__place = 1")
    slice_leads = first_rows.select(
        *by, SLICE, lead(value).over(Window.partitionBy(*by).orderBy(SLICE)).alias(name)
    )
    return join_slices(sliced_df, slice_leads, by).withColumn(
        name, coalesce(lead(value).over(slice_window), col(name))
    )


def join_slices(
    sliced_df: DataFrame, summaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join one summary row per group and slice, then repartition so that each slice has its own partition."""
    join_key = struct(*by, SLICE)
    keyed_summaries = summaries.withColumn("__key", join_key).drop(*by, SLICE)
    joined = sliced_df.join(keyed_summaries, join_key == col("__key")).drop("__key")
    return joined.repartitionById(
        max(count_files(sliced_df), get_parallelism(sliced_df.sparkSession)), SLICE
    )


def top_rows(
    rows: DataFrame, sort_keys: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the ``count`` rows with the lowest sort keys, with a 1-based rank as the first column."""
    entry = struct(struct(*sort_keys), struct("*").alias("row"))
    sorted_entries = (
        rows.orderBy(*sort_keys)
        .limit(count)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return sorted_entries.select(posexplode("entries")).select(
        (col("pos") + 1).alias(rank_col), "col.row.*"
    )


def first_per_group(
    rows: DataFrame, by: Sequence[str | Column], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group. Spark applies the limit both before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        rows.withColumn("__place", row_number)
        .filter(col("__place") <= count)
        .drop("__place")
    )


def cluster_by_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition evenly and sort large inputs by ``columns``, lowest cardinality first. Rescans the input."""
    if (n_rows := rows.count()) < SORTED_FROM:
        return spread(rows)
    cardinalities = rows.agg(
        *[approx_count_distinct(column(name)) for name in columns]
    ).first()
    order = [column(name) for _, name in sorted(zip(cardinalities, columns))]
    parallelism = get_parallelism(rows.sparkSession)
    n_partitions = parallelism * (n_rows // (parallelism * _SORTED_PER_TASK) + 1)
    # The source partition id is the only available tiebreaker for duplicate rows.
    partitioned = rows.withColumn(SLICE, spark_partition_id()).repartitionByRange(
        n_partitions, *order, SLICE
    )
    return partitioned.sortWithinPartitions(*order).drop(SLICE)
