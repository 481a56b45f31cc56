"""Data profiling: missing values, cardinalities and class distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from siftwood.functions.columns import column, array_literal, display_name, quoted
from siftwood.operators.categories import unpivot_categories
from siftwood.operators.cleaning import drop_unlabelled, nan_to_null
from siftwood.operators.ordering import top_rows
from siftwood.sources.workspace import materialise

MAX_DISTINCT = 50

# An HLL sketch with 2^14 buckets has a standard error of 0.8% and uses 16 KB.
_SKETCH_BITS = 14


def preview(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, each with its ``position`` and the table's row and column counts."""
    first_rows = top_rows(
        nan_to_null(df), [column(name) for name in order_by], count, "position"
    )
    return first_rows.withColumns(
        {"n_rows": lit(df.count()).cast("bigint"), "n_columns": lit(len(df.columns))}
    )


def missing_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and ``missing_share`` per group and non-grouping column. Supports streaming."""
    names = [name for name in df.columns if name not in by]
    null_counts = expr(
        f"array({', '.join(f'count_if({quoted(name)} is null)' for name in names)})"
    )
    counts = (
        nan_to_null(df)
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), null_counts.alias("gaps"))
    )
    return counts.select(
        *by, "n_rows", posexplode("gaps").alias("position", "n_missing")
    ).select(
        *by,
        array_literal(map(display_name, names), "string")[col("position")].alias(
            "column_name"
        ),
        "n_rows",
        "n_missing",
        coalesce(try_divide("n_missing", "n_rows"), lit(0.0)).alias("missing_share"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the exact number of distinct non-null values in each categorical column."""
    values = unpivot_categories(df, columns).filter("value is not null").distinct()
    counts = dict(values.groupBy("column_no").count().collect())
    return {name: counts.get(position, 0) for position, name in enumerate(columns)}


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``n_present`` and an HLL ``distinct_estimate`` per column. Only sketches are shuffled."""
    estimates = [
        struct(
            lit(display_name(name)).alias("column_name"),
            F.count(column(name)).alias("n_present"),
            # Hash the values first, because the sketch ignores empty strings.
            hll_sketch_estimate(
                hll_sketch_agg(
                    when(column(name).isNotNull(), xxhash64(column(name))), _SKETCH_BITS
                )
            ).alias("distinct_estimate"),
        )
        for name in columns
    ]
    return df.agg(array(*estimates).alias("estimates")).select(inline("estimates"))


def class_counts(df: DataFrame, target: str) -> DataFrame:
    """Count rows per label and report whether the target is binary and supports a stratified split."""
    by_label = drop_unlabelled(df, target).groupBy(column(target).alias("label"))
    counts = materialise(by_label.agg(F.count("*").alias("n_rows")))
    summary = counts.agg(F.sum("n_rows"), F.count("*"), F.min("n_rows")).first()
    n_labelled, n_classes, min_class_size = (value or 0 for value in summary)
    return counts.select(
        col("label").cast("string"),
        "n_rows",
        try_divide("n_rows", lit(n_labelled)).alias("share"),
        lit(n_classes).cast("bigint").alias("n_classes"),
        lit(n_classes == 2).alias("is_binary"),
        lit(min_class_size >= 2).alias("can_stratify"),
    )
