"""Data cleaning jobs: individual steps and end-to-end pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftwood.functions.columns import display_name
from siftwood.functions.dates import ALL_DATE_FORMATS
from siftwood.jobs.datasets import (
    CLAIM_DATE_FORMATS,
    CLAIM_FREE_TEXT_COLS,
    CLAIM_ROLES,
    PASSENGER_FREE_TEXT_COLS,
    PASSENGER_ROLES,
    SENSOR_COLS,
)
from siftwood.operators import cleaning
from siftwood.operators.dates import expand_dates, detect_date_columns, stack_date_parts
from siftwood.operators.frames import run_concurrently, create_local_df, spread
from siftwood.plans.cleaning import clean_table
from siftwood.plans.settings import Settings
from siftwood.sources.csv_files import read_csv, write_csv
from siftwood.sources.files import Location
from siftwood.sources.tables import read_table
from siftwood.sources.uploads import Upload, Uploads
from siftwood.sources.workspace import ScratchScope, resolve_output_folder, write_table


def drop_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the passenger name, ticket and cabin columns, which identify people and have no predictive value."""
    return cleaning.nan_to_null(
        cleaning.drop_columns(
            read_table(spark, data_dir, "passengers"), PASSENGER_FREE_TEXT_COLS
        )
    )


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passenger rows with a missing ``survived`` label, which cannot be used for training."""
    return cleaning.nan_to_null(
        cleaning.drop_unlabelled(read_table(spark, data_dir, "passengers"), "survived")
    )


def arrange_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims with columns ordered for training: id, numeric features, categorical features, target."""
    claims_df = cleaning.drop_columns(
        read_table(spark, data_dir, "claims"), CLAIM_ROLES["drop_columns"]
    )
    target_col = cleaning.choose_target(claims_df.columns)
    expanded_df = expand_dates(cleaning.nan_to_null(claims_df), CLAIM_DATE_FORMATS)
    numeric_cols, categorical_cols = cleaning.split_columns_by_type(
        expanded_df, exclude=["claim_id", target_col]
    )
    return cleaning.select_columns(
        expanded_df, ["claim_id", *numeric_cols, *categorical_cols, target_col]
    )


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop free-text columns and deduplicate the claims, with each row's occurrence count in ``copies``."""
    claims_df = read_table(spark, data_dir, "claims")
    return cleaning.deduplicate_with_counts(
        cleaning.drop_columns(claims_df, [*CLAIM_FREE_TEXT_COLS, "cabin"])
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled engine readings that have values for all forty sensors."""
    labelled_df = cleaning.drop_unlabelled(
        read_table(spark, data_dir, "engine_readings"), "fault_code"
    )
    return cleaning.complete_cases(labelled_df, SENSOR_COLS)


def datetime_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three claim date columns with year, month and day columns."""
    return expand_dates(
        cleaning.nan_to_null(read_table(spark, data_dir, "claims")), CLAIM_DATE_FORMATS
    )


def dates_after_export(
    df: DataFrame, id_cols: Sequence[str], target_col: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip a table through CSV and detect date columns in the reloaded data, trying all supported formats.

    The table is written with those columns expanded. The result has one row per input row and date column.
    """
    spark = df.sparkSession
    folder = resolve_output_folder(spark, "dates", out_dir)
    write_csv(spread(df), f"{folder}/export")
    with ScratchScope(spark):
        reloaded_df = read_csv(spark, f"{folder}/export")
        date_formats = detect_date_columns(reloaded_df, [target_col], ALL_DATE_FORMATS)
        expanded_df = write_table(
            expand_dates(reloaded_df, date_formats), f"{folder}/expanded"
        )
    return stack_date_parts(expanded_df, date_formats, id_cols)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, column count and number of rows removed for each stage of cleaning the claims."""
    settings = Settings(
        "outcome",
        outlier_method="IQR",
        drop_columns=CLAIM_FREE_TEXT_COLS,
        id_columns=("claim_id",),
    )
    return clean_table(read_table(spark, data_dir, "claims"), settings).summary()


def clean_and_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop free text, duplicates, unlabelled rows and outliers from the passengers, and overwrite the CSV export."""
    passengers_df = read_table(spark, data_dir, "passengers")
    cleaned_df = clean_table(
        passengers_df, Settings(outlier_method="IQR", **PASSENGER_ROLES)
    ).rows
    export_path = Location(
        spark, f"{resolve_output_folder(spark, 'cleaning', out_dir)}/cleaned_passengers"
    )
    export_path.replace(partial(write_csv, cleaned_df))
    return cleaned_df


def clean_with_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the claims and write them as CSV. The expanded date parts are included in outlier detection."""
    cleaned_df = clean_table(
        read_table(spark, data_dir, "claims"),
        Settings(outlier_method="IQR", **CLAIM_ROLES),
    ).rows
    write_csv(
        cleaned_df,
        f"{resolve_output_folder(spark, 'cleaning', out_dir)}/cleaned_claims",
    )
    return cleaned_df


def clean_all_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean every upload regardless of schema, write each as CSV, and report the removed row counts."""
    uploads = Uploads.read(spark, data_dir)
    folder = resolve_output_folder(spark, "uploads", out_dir)

    def clean_upload(upload: Upload, df: DataFrame) -> tuple:
        target_col = upload.target(cleaning.FREE_TEXT_COLUMNS)
        if target_col is None:
            n_rows = df.count()
            return upload.upload_id, None, n_rows, 0, n_rows, 0, 0, []
        with ScratchScope(spark):
            cleaned = clean_table(df, Settings(target_col, outlier_method="IQR"))
            write_csv(cleaned.rows, f"{folder}/cleaned/{upload.upload_id}")
            stages = cleaned.stages()
        n_removed = [
            stages[stage].n_removed
            for stage in ("deduplicated", "labelled", "outliers_removed")
        ]
        names = [display_name(name) for name in cleaned.rows.columns]
        return (
            upload.upload_id,
            target_col,
            stages["raw"].n_rows,
            *n_removed,
            stages["outliers_removed"].n_rows,
            names,
        )

    upload_dfs = uploads.tables(quarantine=f"{folder}/quarantine")
    return create_local_df(
        spark,
        run_concurrently(
            spark,
            [
                partial(clean_upload, upload, df)
                for upload, df in zip(uploads.files, upload_dfs)
            ],
        ),
        "upload_id bigint, target string, rows_read bigint, duplicates bigint, unlabelled bigint,"
        " outliers bigint, rows_left bigint, column_names array<string>",
    )
