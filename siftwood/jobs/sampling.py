"""Reproducible train/test split and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit

from siftwood.functions.columns import array_literal
from siftwood.jobs.datasets import (
    PASSENGER_DETAIL_COLS,
    PASSENGER_KEY,
    load_labelled_passengers,
)
from siftwood.operators import sampling
from siftwood.operators.cleaning import nan_to_null
from siftwood.plans.experiment import EXPLAINED_ROWS
from siftwood.sources.tables import read_table
from siftwood.sources.workspace import materialise

TEST_SIZE = 0.2


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the labelled passengers to the test set, stratified by class."""
    passengers_df = materialise(load_labelled_passengers(spark, data_dir, []))
    split = sampling.train_test_split(
        passengers_df, "survived", TEST_SIZE, PASSENGER_KEY
    )
    class_idx = split.classes.index(col("survived"))
    return split.rows.select(
        "passenger_id",
        "survived",
        get(array_literal(split.classes.sizes, "bigint"), class_idx).alias(
            "class_rows"
        ),
        get(array_literal(split.test_sizes or [], "bigint"), class_idx).alias(
            "class_test_rows"
        ),
        col(sampling.IS_TEST).alias("is_test"),
    )


def split_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the labelled claims to the test set. They have no key and may have a single-row class."""
    claims_df = read_table(spark, data_dir, "claims").select("claim_id", "outcome")
    split = sampling.train_test_split(claims_df, "outcome", TEST_SIZE)
    return split.rows.select(
        "claim_id",
        "outcome",
        lit(split.stratified).alias("stratified"),
        lit(split.n_test).cast("bigint").alias("n_test"),
        col(sampling.IS_TEST).alias("is_test"),
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 300 labelled passengers uniformly. Only IDs are sampled, then joined back to the full rows."""
    ids_df = materialise(load_labelled_passengers(spark, data_dir, []))
    population = ids_df.count()
    sampled_ids_df = sampling.sample_rows(
        ids_df, EXPLAINED_ROWS, PASSENGER_KEY, population=population
    )
    details_df = nan_to_null(read_table(spark, data_dir, "passengers")).drop("survived")
    sample_df = details_df.join(broadcast(sampled_ids_df), "passenger_id").distinct()
    return sample_df.select(
        col(sampling.SAMPLE_NO).alias("draw"),
        lit(population).cast("bigint").alias("population"),
        "passenger_id",
        "survived",
        *PASSENGER_DETAIL_COLS,
    )
