"""Streaming ingestion and cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from siftwood.operators.cleaning import nan_to_null
from siftwood.operators.dates import expand_dates
from siftwood.operators.fences import IqrFilterModel
from siftwood.sources.csv_framing import frame_records, read_lines
from siftwood.sources.csv_records import (
    get_accepted_records,
    validate_records,
    cast_records,
    get_rejected_records,
)
from siftwood.sources.files import Location
from siftwood.sources.workspace import ScratchScope, materialise
from siftwood.streaming.redelivery import deduplicate_by_id
from siftwood.streaming.schedule import Schedule


def ingest_csv(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    table_path: str,
    quarantine_path: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Stream CSV files with headers into a typed table, routing invalid records to a quarantine table.

    Both tables are partitioned by ``batch_id``, and each partition is written atomically and exactly once.
    """

    def load_batch(lines_df: DataFrame, batch_id: int) -> None:
        with ScratchScope(spark):
            records_df = (
                frame_records(lines_df).filter("not opens_file").drop("opens_file")
            )
            validated_df = materialise(validate_records(records_df, len(schema)))
            for df, path in (
                cast_records(get_accepted_records(validated_df), schema),
                table_path,
            ), (get_rejected_records(validated_df), quarantine_path):
                Location(spark, f"{path}/batch_id={batch_id}").write_once(
                    df.write.parquet
                )

    return schedule.start(
        read_lines(spark.readStream, landing_dir).writeStream.foreachBatch(load_batch)
    )


def clean_feed(
    stream_df: DataFrame,
    id_col: str,
    iqr_model: IqrFilterModel,
    date_formats: Mapping[str, str],
    table_path: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Filter out IQR outliers, expand date columns and append each remaining message to a table exactly once."""
    cleaned_df = deduplicate_by_id(
        expand_dates(nan_to_null(iqr_model.transform(stream_df)), date_formats), id_col
    )
    writer = cleaned_df.writeStream.format("parquet").option("path", table_path)
    return schedule.start_with_large_state(stream_df.sparkSession, writer)
