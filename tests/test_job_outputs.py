"""Read back and verify the side outputs that jobs write in addition to their results."""

import pytest
from pyspark.sql.functions import col

from siftwood import read_csv
from siftwood.functions.columns import display_name
from siftwood.jobs import (
    cleaning,
    evaluation,
    features,
    feeds,
    ingestion,
    outliers,
    profiling,
)
from siftwood.jobs.datasets import PASSENGER_NUMERIC_COLS
from siftwood.jobs.ingestion_sql import CSV_VALIDATE_RECORDS
from siftwood.sources import uploads
from siftwood.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def unusable_lines(duck):
    from_clause = f"({CSV_VALIDATE_RECORDS}) JOIN upload_lines USING (line_id, upload_id) JOIN uploads USING (upload_id)"
    query = f"SELECT line, problem, file_name FROM {from_clause} WHERE problem IN ('overlong', 'misquoted')"
    return duck.execute(query).fetchall()


def read_quarantined_records(spark, output_dir):
    return sorted(
        collect_tuples(
            spark.read.parquet(f"{output_dir}/quarantine").select("line", "problem")
        )
    )


def test_tables_are_written_without_high_cardinality_columns(spark, data_dir, tmp_path):
    report_rows = (
        profiling.high_cardinality(spark, data_dir, str(tmp_path))
        .where("dropped")
        .collect()
    )
    for name in "passengers", "claims":
        source_df, written_df = read_table(spark, data_dir, name), spark.read.parquet(
            f"{tmp_path}/{name}"
        )
        dropped_cols = {
            row.column_name for row in report_rows if row.table_name == name
        }
        assert dropped_cols and written_df.columns == [
            column for column in source_df.columns if column not in dropped_cols
        ]
        assert written_df.count() == source_df.count()


def test_written_features_match_reported_variances(spark, data_dir, tmp_path):
    selected_df = (
        features.select_variance(spark, data_dir, str(tmp_path))
        .where("kept")
        .select("feature", "variance")
    )
    written_pdf = (
        spark.read.parquet(f"{tmp_path}/claim_features").drop("claim_id").toPandas()
    )
    assert written_pdf.rename(columns=display_name).var(
        ddof=0
    ).to_dict() == pytest.approx(dict(selected_df.collect()))


def test_outliers_iqr_writes_inliers(spark, data_dir, tmp_path):
    inliers_df = outliers.outliers_iqr(spark, data_dir, str(tmp_path)).where("kept")
    written_df = spark.read.parquet(f"{tmp_path}/kept_readings")
    assert written_df.columns == read_table(spark, data_dir, "engine_readings").columns
    assert sorted(collect_tuples(written_df.select("reading_id"))) == sorted(
        collect_tuples(inliers_df.select("reading_id"))
    )


def test_cleaned_claims_are_exported(spark, data_dir, tmp_path):
    cleaned_df = cleaning.clean_with_dates(spark, data_dir, str(tmp_path))
    exported_df = read_csv(
        spark, f"{tmp_path}/cleaned_claims", cleaned_df.schema, missing=[""]
    )
    assert_same_rows(
        collect_tuples(exported_df),
        collect_tuples(cleaned_df.replace("", None)),
        tolerance=0,
    )


def test_cleaned_uploads_are_exported_and_malformed_records_quarantined(
    spark, data_dir, tmp_path, unusable_lines
):
    for upload in cleaning.clean_all_uploads(spark, data_dir, str(tmp_path)).collect():
        exported_df = read_csv(spark, f"{tmp_path}/cleaned/{upload.upload_id}")
        assert (list(map(display_name, exported_df.columns)), exported_df.count()) == (
            upload.column_names,
            upload.rows_left,
        )
    assert read_quarantined_records(spark, tmp_path) == sorted(
        line[:2] for line in unusable_lines
    )


def test_validation_quarantines_malformed_records(
    spark, data_dir, tmp_path, unusable_lines
):
    ingestion.csv_validate_records(spark, data_dir, str(tmp_path))
    assert read_quarantined_records(spark, tmp_path) == sorted(
        line[:2] for line in unusable_lines
    )


@pytest.mark.parametrize(
    "job", [ingestion.csv_validate_records, ingestion.csv_infer_schema]
)
def test_results_are_unchanged_when_max_uploads_is_exceeded(
    spark, data_dir, monkeypatch, job
):
    expected = collect_tuples(job(spark, data_dir))
    monkeypatch.setattr(uploads, "MAX_UPLOADS", 1)
    assert_same_rows(collect_tuples(job(spark, data_dir)), expected)


def test_streaming_ingest_quarantines_malformed_records(
    spark, data_dir, tmp_path, unusable_lines
):
    feeds.stream_csv_ingest(spark, data_dir, str(tmp_path))
    assert read_quarantined_records(spark, tmp_path) == sorted(
        line[:2] for line in unusable_lines if line[2] == "manifest.csv"
    )


@pytest.mark.parametrize(
    "job", [features.assemble_features, features.prepare_features_knn]
)
def test_every_vector_index_has_a_feature_name(spark, data_dir, tmp_path, job):
    n_features = len(job(spark, data_dir, str(tmp_path)).first().features)
    indices, names = zip(
        *sorted(collect_tuples(spark.read.parquet(f"{tmp_path}/feature_names")))
    )
    assert (
        indices == tuple(range(n_features))
        and list(names[:5]) == PASSENGER_NUMERIC_COLS
        and "sex_female" in names
    )


def test_run_report_writes_html_with_metrics_for_each_run(spark, data_dir, tmp_path):
    scores = (
        evaluation.run_report(spark, data_dir, str(tmp_path))
        .where(col("name") == "f1_weighted")
        .collect()
    )
    reports = {
        path.parent.name: path.read_text() for path in tmp_path.rglob("report.html")
    }
    assert len(reports) == len(scores) > 0
    assert all(
        f"{score.number_value:.4f}" in reports[f"run_id={score.run_id}"]
        for score in scores
    )
