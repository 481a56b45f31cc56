"""Incremental jobs, backfilled from historical feed data.

The history is replayed in several batches, and the job stops and resumes from its checkpoint between
them. Afterwards ``out_dir`` holds the result table and a checkpoint that a live run can resume from.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from siftwood.functions.dates import NATIVE_DATE
from siftwood.jobs.datasets import (
    PASSENGER_DETAIL_COLS,
    PASSENGER_FREE_TEXT_COLS,
    PASSENGER_KEY,
    PASSENGER_NUMERIC_COLS,
    SENSOR_COLS,
    load_labelled_passengers,
)
from siftwood.operators.cleaning import drop_columns, nan_to_null
from siftwood.operators.fences import IqrFilter
from siftwood.sources.keyed_table import KeyedTable
from siftwood.sources.stored_models import load_stored_model
from siftwood.sources.tables import read_table
from siftwood.sources.uploads import LINE_ID, Uploads, export_upload
from siftwood.sources.workspace import materialise, resolve_output_folder
from siftwood.streaming.backfill import backfill, run_backfill, split_into_ranges
from siftwood.streaming.ingest import clean_feed, ingest_csv
from siftwood.streaming.monitors import (
    summary_table,
    monitor_metrics,
    monitor_missing,
    monitor_statistics,
)
from siftwood.streaming.schedule import Schedule
from siftwood.streaming.scoring import score_feed

MESSAGE_ORDER = ["sent_at", "message_id"]
MANIFEST_SCHEMA = (
    "passenger_id bigint, survived bigint, pclass bigint, name string, sex string, age double,"
    " sibsp bigint, parch bigint, ticket string, fare double, cabin string, embarked string"
)


def manifest_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert boarding messages into the stored manifest in batches, keeping the latest message per passenger."""
    path = f"{resolve_output_folder(spark, 'manifest', out_dir)}/manifest"
    manifest = KeyedTable(spark, path, PASSENGER_KEY, MESSAGE_ORDER, kept=["survived"])
    columns = ["passenger_id", "survived", *PASSENGER_DETAIL_COLS, *MESSAGE_ORDER]
    if not manifest.exists():
        null_message_cols = {
            "sent_at": lit(None).cast("timestamp_ntz"),
            "message_id": lit(None).cast("bigint"),
        }
        manifest.upsert(
            nan_to_null(read_table(spark, data_dir, "passengers"))
            .withColumns(null_message_cols)
            .select(columns)
        )
    messages = nan_to_null(read_table(spark, data_dir, "boardings")).withColumn(
        "survived", lit(None).cast("bigint")
    )
    for batch in split_into_ranges(messages, "received_at"):
        manifest.upsert(batch.select(columns))
    return manifest.read().drop("sent_at")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest manifest CSV files into a typed table as they arrive, quarantining malformed records."""
    uploads = Uploads.read(spark, data_dir, "manifest.csv")
    output_dir = resolve_output_folder(spark, "ingest", out_dir)
    upload = uploads.files[0]
    schema = StructType.fromDDL(MANIFEST_SCHEMA)
    table_path = f"{output_dir}/manifest"
    quarantine_path = f"{output_dir}/quarantine"

    def start_query(landing_dir: str, schedule: Schedule) -> StreamingQuery:
        return ingest_csv(
            spark, landing_dir, schema, table_path, quarantine_path, schedule
        )

    writers = [
        partial(export_upload, upload, lines)
        for lines in split_into_ranges(uploads.lines, LINE_ID)
    ]
    run_backfill(spark, writers, output_dir, start_query)
    return spark.read.schema(schema).parquet(table_path).select(schema.names)


def stream_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the boarding stream and drop outliers using IQR bounds fitted on the manifest."""
    output_dir = resolve_output_folder(spark, "feed", out_dir)
    table_path = f"{output_dir}/cleaned_boardings"
    iqr_filter = IqrFilter(PASSENGER_NUMERIC_COLS).fit(
        materialise(load_labelled_passengers(spark, data_dir, PASSENGER_NUMERIC_COLS))
    )

    def start_query(stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        return clean_feed(
            stream_df.drop("received_at"),
            "message_id",
            iqr_filter,
            {"sent_at": NATIVE_DATE},
            table_path,
            schedule,
        )

    backfill(
        drop_columns(
            read_table(spark, data_dir, "boardings"), PASSENGER_FREE_TEXT_COLS
        ),
        "received_at",
        output_dir,
        start_query,
    )
    return spark.read.parquet(table_path)


def stream_score_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each passenger's prediction from the stored survival model. Older messages never overwrite newer ones."""
    model = load_stored_model(spark, data_dir, "survival")
    output_dir = resolve_output_folder(spark, "feed", out_dir)
    table = KeyedTable(spark, f"{output_dir}/predictions", PASSENGER_KEY, MESSAGE_ORDER)
    boardings = read_table(spark, data_dir, "boardings")
    backfill(
        boardings,
        "received_at",
        output_dir,
        lambda stream_df, schedule: score_feed(stream_df, model, table, schedule),
    )
    probability = model.probability_of("1").alias("probability")
    return table.read().select(
        "passenger_id", "message_id", "sent_at", probability, "predicted"
    )


def stream_missing_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing values in the boarding stream per column and send date, updating for late-arriving messages."""
    output_dir = resolve_output_folder(spark, "feed", out_dir)
    table = summary_table(
        spark, f"{output_dir}/missing_values", ["sent_on", "column_name"]
    )

    def start_query(stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        monitored_df = stream_df.select(
            "message_id", to_date("sent_at").alias("sent_on"), *PASSENGER_DETAIL_COLS
        )
        return monitor_missing(monitored_df, "message_id", table, schedule)

    backfill(
        read_table(spark, data_dir, "boardings"), "received_at", output_dir, start_query
    )
    return table.read()


def stream_fit_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each sensor's imputation value and scale, matching a batch fit on all readings so far."""
    output_dir = resolve_output_folder(spark, "feed", out_dir)
    table = summary_table(spark, f"{output_dir}/sensor_statistics", ["column_name"])
    readings = read_table(spark, data_dir, "engine_readings")
    backfill(
        readings,
        "reading_id",
        output_dir,
        lambda stream_df, schedule: monitor_statistics(
            stream_df, SENSOR_COLS, table, schedule
        ),
    )
    return table.read().withColumnRenamed("column_name", "sensor")


def stream_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each run's daily accuracy and weighted metrics as its predictions are logged."""
    output_dir = resolve_output_folder(spark, "feed", out_dir)
    table = summary_table(spark, f"{output_dir}/daily_metrics", ["run_id", "logged_on"])

    def start_query(stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        return monitor_metrics(
            stream_df.withColumn("logged_on", to_date("logged_at")),
            "prediction_id",
            table,
            schedule,
        )

    backfill(
        read_table(spark, data_dir, "run_predictions").drop("score"),
        "prediction_id",
        output_dir,
        start_query,
    )
    return table.read()
