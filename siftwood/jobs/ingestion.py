"""CSV ingestion, validation and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from siftwood.operators.cleaning import FREE_TEXT_COLUMNS
from siftwood.operators.frames import create_local_df, spread
from siftwood.sources.csv_files import read_csv, write_csv
from siftwood.sources.csv_records import get_rejected_records
from siftwood.sources.tables import read_table
from siftwood.sources.uploads import Uploads, export_upload
from siftwood.sources.workspace import (
    materialise,
    resolve_output_folder,
    new_scratch_path,
)

FEEDBACK_FILE = "survey.csv"
FEEDBACK_SCHEMA = (
    "name string, sailed_on string, nights bigint, spend_total double, wait_minutes double,"
    " score_1 bigint, score_2 bigint, score_3 bigint, first_trip boolean, room_size string, verdict string"
)


def write_upload_as_csv(spark: SparkSession, data_dir: str, file_name: str) -> str:
    """Write an upload as CSV files with headers and return the output directory."""
    uploads = Uploads.read(spark, data_dir, file_name)
    path = new_scratch_path(spark)
    export_upload(uploads.files[0], spread(uploads.lines), path)
    return path


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type and missing count of each uploaded column, without sampling."""
    return Uploads.read(spark, data_dir).describe_columns().drop("is_date")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the guest feedback CSV into typed rows, handling quoted fields, null tokens and an irregular header."""
    return read_csv(
        spark, write_upload_as_csv(spark, data_dir, FEEDBACK_FILE), FEEDBACK_SCHEMA
    )


def csv_validate_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the malformed records in the uploads and quarantine those that cannot be loaded."""
    malformed_df = materialise(
        Uploads.read(spark, data_dir).checked().filter("problem is not null")
    )
    get_rejected_records(malformed_df).write.parquet(
        f"{resolve_output_folder(spark, 'validation', out_dir)}/quarantine"
    )
    return malformed_df.select(
        "line_id",
        "upload_id",
        "problem",
        array_size("fields").alias("n_fields"),
        "expected_fields",
    )


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the claims as CSV and read them back. Only empty fields are treated as null."""
    claims_df = read_table(spark, data_dir, "claims")
    path = f"{resolve_output_folder(spark, 'export', out_dir)}/claims"
    write_csv(spread(claims_df), path)
    return read_csv(spark, path, claims_df.schema, missing=[""])


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each uploaded column a role: dropped, target, numeric, date or categorical."""
    uploads = Uploads.read(spark, data_dir)
    target_rows = [
        (upload.upload_id, upload.target(FREE_TEXT_COLUMNS)) for upload in uploads.files
    ]
    targets_df = create_local_df(spark, target_rows, "upload_id bigint, target string")
    role = (
        when(col("column_name").isin(*FREE_TEXT_COLUMNS), "dropped")
        .when(col("column_name") == col("target"), "target")
        .when(col("data_type").isin("bigint", "double"), "numeric")
        .when(col("is_date"), "date")
        .otherwise("categorical")
    )
    columns_df = uploads.describe_columns().join(targets_df, "upload_id")
    return columns_df.select("upload_id", "position", "column_name", role.alias("role"))
