"""Loaders and column role definitions for the jobs' input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from siftwood.functions.dates import ISO_DATE, MONTH_FIRST, NATIVE_DATE
from siftwood.operators.cleaning import drop_unlabelled
from siftwood.sources.tables import read_table

PASSENGER_KEY = ["passenger_id"]
PASSENGER_NUMERIC_COLS = ["pclass", "age", "sibsp", "parch", "fare"]
PASSENGER_CATEGORICAL_COLS = ["sex", "embarked"]
PASSENGER_FEATURE_COLS = [*PASSENGER_NUMERIC_COLS, *PASSENGER_CATEGORICAL_COLS]
PASSENGER_STRING_COLS = ["name", "sex", "ticket", "cabin", "embarked"]
PASSENGER_FREE_TEXT_COLS = ("name", "ticket", "cabin")
PASSENGER_DETAIL_COLS = [
    "pclass",
    "name",
    "sex",
    "age",
    "sibsp",
    "parch",
    "ticket",
    "fare",
    "cabin",
    "embarked",
]
PASSENGER_ROLES = {
    "target_col": "survived",
    "id_columns": ("passenger_id",),
    "drop_columns": PASSENGER_FREE_TEXT_COLS,
    "date_forms": {},
}

CLAIM_DATE_FORMATS = {
    "sailed_on": ISO_DATE,
    "filed_on": MONTH_FIRST,
    "opened_at": NATIVE_DATE,
}
CLAIM_FREE_TEXT_COLS = ("claimant", "note")
CLAIM_ROLES = {
    "target_col": "outcome",
    "id_columns": ("claim_id",),
    "drop_columns": (
        *CLAIM_FREE_TEXT_COLS,
        "agency",
        "settled_on",
        "synced_at",
        "policy_code",
    ),
    "date_forms": CLAIM_DATE_FORMATS,
}

READING_KEY = ["reading_id"]
SENSOR_COLS = [f"s{number:02d}" for number in range(1, 41)]


def load_distinct_passengers(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Load deduplicated passengers. Rows with the same id are identical, so only the requested columns are shuffled."""
    return _select_distinct(
        read_table(spark, data_dir, "passengers"), ["passenger_id", *columns]
    )


def load_labelled_passengers(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Load deduplicated passengers with their ``survived`` label, dropping rows where it is missing."""
    return drop_unlabelled(
        load_distinct_passengers(spark, data_dir, ["survived", *columns]), "survived"
    )


def load_distinct_boardings(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Load boarding messages, dropping duplicate deliveries."""
    return _select_distinct(
        read_table(spark, data_dir, "boardings"), ["message_id", *columns]
    )


def load_distinct_predictions(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Load the deduplicated logged predictions, including ``run_id``."""
    return _select_distinct(
        read_table(spark, data_dir, "run_predictions"),
        ["prediction_id", "run_id", *columns],
    )


def _select_distinct(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*dict.fromkeys(columns)).distinct()
