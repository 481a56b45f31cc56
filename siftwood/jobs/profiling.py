"""Data profiling jobs for the raw tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftwood.functions.columns import categorical_columns
from siftwood.jobs.datasets import (
    PASSENGER_FREE_TEXT_COLS,
    PASSENGER_KEY,
    PASSENGER_STRING_COLS,
)
from siftwood.operators import profile
from siftwood.operators.cleaning import drop_columns
from siftwood.operators.dates import match_date_formats
from siftwood.operators.frames import run_concurrently, create_local_df
from siftwood.sources.tables import read_table
from siftwood.sources.workspace import resolve_output_folder

TARGET_COL_BY_TABLE = {
    "passengers": "survived",
    "claims": "outcome",
    "engine_readings": "fault_code",
}


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five passengers with the table's row and column counts, excluding free-text columns."""
    return profile.preview(
        drop_columns(
            read_table(spark, data_dir, "passengers"), PASSENGER_FREE_TEXT_COLS
        ),
        PASSENGER_KEY,
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of missing values for each column of the claims table."""
    return profile.missing_summary(read_table(spark, data_dir, "claims"))


def high_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count distinct values per categorical column, and write passengers and claims without high-cardinality ones."""
    folder = resolve_output_folder(spark, "cardinality", out_dir)

    def profile_and_write(table_name: str) -> list[tuple]:
        df = read_table(spark, data_dir, table_name)
        cardinalities = profile.distinct_counts(
            df, categorical_columns(df, exclude=[TARGET_COL_BY_TABLE[table_name]])
        )
        dropped_cols = [
            name
            for name, n_distinct in cardinalities.items()
            if n_distinct > profile.MAX_DISTINCT
        ]
        drop_columns(df, dropped_cols).write.parquet(f"{folder}/{table_name}")
        return [
            (table_name, name, n_distinct, name in dropped_cols)
            for name, n_distinct in cardinalities.items()
        ]

    passenger_stats, claim_stats = run_concurrently(
        spark,
        [
            partial(profile_and_write, "passengers"),
            partial(profile_and_write, "claims"),
        ],
    )
    schema = "table_name string, column_name string, n_distinct bigint, dropped boolean"
    return create_local_df(spark, passenger_stats + claim_stats, schema)


def high_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-cardinality passenger string columns, using approximate counts to avoid shuffling the values."""
    estimates_df = profile.estimate_distinct(
        read_table(spark, data_dir, "passengers"), PASSENGER_STRING_COLS
    )
    return estimates_df.withColumn(
        "too_many", col("distinct_estimate") > profile.MAX_DISTINCT
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class for each table's target, and report whether it is binary and can be stratified."""

    def count_by_class(table_name: str) -> DataFrame:
        counts_df = profile.class_counts(
            read_table(spark, data_dir, table_name), TARGET_COL_BY_TABLE[table_name]
        )
        return counts_df.select(lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(count_by_class, table_name) for table_name in TARGET_COL_BY_TABLE],
        ),
    )


def datetime_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect date columns in the claims table, and count the values that do not match each column's best format."""
    schema = "column_name string, n_present bigint, best_form string, n_unfit bigint, is_date boolean"
    return create_local_df(
        spark, match_date_formats(read_table(spark, data_dir, "claims")), schema
    )
