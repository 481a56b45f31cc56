"""Outlier detection jobs using interquartile range (IQR) fences and isolation forests."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, size

from siftwood.jobs.datasets import (
    PASSENGER_KEY,
    PASSENGER_NUMERIC_COLS,
    READING_KEY,
    SENSOR_COLS,
    load_labelled_passengers,
)
from siftwood.operators.fences import IqrFilter, compute_iqr_fences
from siftwood.operators.frames import run_concurrently, create_local_df, spread
from siftwood.operators.isolation import IsolationForest
from siftwood.operators.quantiles import approximate_quantiles
from siftwood.sources.files import Location
from siftwood.sources.tables import read_table
from siftwood.sources.workspace import materialise, resolve_output_folder, write_table

_log = logging.getLogger(__name__)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles, IQR fences and outlier count for each sensor."""
    readings_df = read_table(spark, data_dir, "engine_readings")
    return (
        IqrFilter(SENSOR_COLS)
        .fit(readings_df)
        .describe(readings_df)
        .withColumnRenamed("column_name", "sensor")
    )


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's quartiles, median and IQR fences in a single scan, with rank error below 0.1%."""
    estimates = approximate_quantiles(
        read_table(spark, data_dir, "engine_readings"), SENSOR_COLS, [0.25, 0.5, 0.75]
    )
    return create_local_df(
        spark,
        [
            (
                sensor,
                stats.n_present,
                *stats.values,
                *compute_iqr_fences(*stats.values[::2]),
            )
            for sensor, stats in estimates.items()
        ],
        "sensor string, n_present bigint, q1 double, median double, q3 double, lower_fence double, upper_fence double",
    )


def outliers_iqr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each reading's inlier flag and the sensors outside their IQR fences, and write out the inliers."""
    readings_df = read_table(spark, data_dir, "engine_readings")
    iqr_filter = IqrFilter(SENSOR_COLS).fit(readings_df)
    _write_inliers(readings_df, iqr_filter.transform(readings_df), out_dir)
    flagged_df = readings_df.select(
        "reading_id", iqr_filter.breached().alias("outside")
    )
    return flagged_df.select(
        "reading_id", (size("outside") == 0).alias("kept"), "outside"
    )


def outliers_isolation_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each reading's anomaly score, and write out the inliers that have no missing sensor values."""
    readings_df = read_table(spark, data_dir, "engine_readings")
    forest = IsolationForest(SENSOR_COLS, READING_KEY).fit(readings_df)
    scored_df = spread(readings_df).withColumns(
        {"complete": forest.complete(), "score": forest.score()}
    )
    flagged_df = materialise(scored_df.withColumn("kept", forest.inside(col("score"))))
    _write_inliers(
        readings_df, flagged_df.filter("kept").select(readings_df.columns), out_dir
    )
    return flagged_df.select("reading_id", "complete", "score", "kept")


def outlier_class_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passengers each outlier method retains per class, to help choose one that does not deplete a class."""
    passengers_df = materialise(
        load_labelled_passengers(spark, data_dir, PASSENGER_NUMERIC_COLS)
    )
    detectors = IqrFilter(PASSENGER_NUMERIC_COLS), IsolationForest(
        PASSENGER_NUMERIC_COLS, PASSENGER_KEY
    )
    iqr_filter, forest = run_concurrently(
        spark, [partial(detector.fit, passengers_df) for detector in detectors]
    )
    flags = {
        "kept_iqr": iqr_filter.inside(),
        "n_complete": forest.complete(),
        "kept_isolation": forest.inside(),
    }
    by_class = spread(passengers_df).withColumns(flags).groupBy("survived")
    return by_class.agg(
        count("*").alias("n_rows"), *[count_if(name).alias(name) for name in flags]
    )


def _write_inliers(
    readings_df: DataFrame, inliers_df: DataFrame, out_dir: str | None
) -> None:
    folder = resolve_output_folder(readings_df.sparkSession, "outliers", out_dir)
    n_removed = (
        readings_df.count() - write_table(inliers_df, f"{folder}/kept_readings").count()
    )
    _log.info("Removed %d readings; the rest are in %s", n_removed, folder)
    Location(readings_df.sparkSession, f"{folder}/rows_removed.txt").write_text(
        f"{n_removed}\n"
    )
