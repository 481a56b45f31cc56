"""Missing value imputation jobs. Imputers applied to new rows are fitted on the training data only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwood.functions.columns import count_missing_per_row
from siftwood.jobs.datasets import (
    PASSENGER_NUMERIC_COLS,
    PASSENGER_STRING_COLS,
    SENSOR_COLS,
    load_distinct_boardings,
    load_distinct_passengers,
)
from siftwood.operators.categories import ModeImputer
from siftwood.operators.imputers import MeanImputer, MedianImputer
from siftwood.operators.iterative_imputer import IterativeImputer
from siftwood.operators.knn_imputer import KnnImputer
from siftwood.sources.tables import read_table
from siftwood.sources.workspace import materialise

CORRELATED_SENSOR_COLS = SENSOR_COLS[6:14]
KNN_APPROX_FACTOR = 1.25
KNN_PROBES = 3


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in boarding messages with the manifest's column means."""
    imputer = MeanImputer(PASSENGER_NUMERIC_COLS).fit(
        load_distinct_passengers(spark, data_dir, PASSENGER_NUMERIC_COLS)
    )
    return imputer.transform(
        load_distinct_boardings(spark, data_dir, PASSENGER_NUMERIC_COLS)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in engine readings with each sensor's exact median."""
    readings = read_table(spark, data_dir, "engine_readings").select(
        "reading_id", *SENSOR_COLS
    )
    return MedianImputer(SENSOR_COLS).fit(readings).transform(readings)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing string values in boarding messages with the manifest's column modes."""
    imputer = ModeImputer(PASSENGER_STRING_COLS).fit(
        load_distinct_passengers(spark, data_dir, PASSENGER_STRING_COLS)
    )
    return imputer.transform(
        load_distinct_boardings(spark, data_dir, PASSENGER_STRING_COLS)
    )


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in boarding messages using exact KNN (k=5) over the passengers."""
    passengers = materialise(
        load_distinct_passengers(spark, data_dir, PASSENGER_NUMERIC_COLS)
    )
    imputer = KnnImputer(PASSENGER_NUMERIC_COLS, "passenger_id").fit(passengers)
    return imputer.transform(
        load_distinct_boardings(spark, data_dir, PASSENGER_NUMERIC_COLS)
    )


def impute_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours and their mean for each missing sensor value.

    The cost per value is bounded. For nearly all values, every neighbour is within 1.25 times the
    distance to the true fifth-nearest neighbour.
    """
    readings = read_table(spark, data_dir, "engine_readings")
    imputer = KnnImputer(
        SENSOR_COLS, "reading_id", slack=KNN_APPROX_FACTOR, probes=KNN_PROBES
    ).fit(readings)
    return imputer.explain_fills(readings, "reading_id").withColumnRenamed(
        "column_name", "sensor"
    )


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the eight correlated sensors by predicting each missing value from the other seven."""
    readings = read_table(spark, data_dir, "engine_readings")
    imputer = IterativeImputer(CORRELATED_SENSOR_COLS).fit(readings)
    n_filled = count_missing_per_row(list(imputer.means)).alias("n_filled")
    return imputer.transform(
        readings.select("reading_id", n_filled, *CORRELATED_SENSOR_COLS)
    )
