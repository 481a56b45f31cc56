"""Jobs on tables small enough to work out by hand. All rows are made up for the tests."""

import pytest

from siftwood.jobs import cleaning, evaluation, ingestion, profiling
from siftwood.plans.settings import OPTIONS
from tests.comparing import assert_same_rows, collect_tuples

RUN_SCHEMA = f"run_id long, experiment string, target_col string, {' string, '.join(OPTIONS)} string"
RUN_SCHEMA += ", variance_threshold double, rfe_n_features long, test_size double"
DEFAULT_OPTIONS = ("Mean", "None", "None", "One-Hot")


@pytest.fixture
def tables(frame, tmp_path):
    """Provide a function that writes a Parquet table and returns the data directory."""

    def write_table(name, rows, schema):
        frame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_table


def test_class_counts(spark, tables):
    tables("passengers", [(0,), (0,), (1,), (1,), (None,)], "survived long")
    tables("claims", [("paid",), ("paid",), ("paid",), ("Paid",)], "outcome string")
    input_dir = tables("engine_readings", [(2,), (2,)], "fault_code long")
    assert sorted(collect_tuples(profiling.class_counts(spark, input_dir))) == [
        ("claims", "Paid", 1, 0.25, 2, True, False),
        ("claims", "paid", 3, 0.75, 2, True, False),
        ("engine_readings", "2", 2, 1.0, 1, False, True),
        ("passengers", "0", 2, 0.5, 2, True, True),
        ("passengers", "1", 2, 0.5, 2, True, True),
    ]


def test_preview_rows(spark, tables):
    rows = [
        (row_id, "name", float("nan") if row_id == 3 else 1.5)
        for row_id in (9, 3, 7, 1, 1, 20, 5)
    ]
    preview_df = profiling.preview_rows(
        spark, tables("passengers", rows, "passenger_id long, name string, age double")
    )
    expected = [(1, 1, 1.5), (2, 1, 1.5), (3, 3, None), (4, 5, 1.5), (5, 7, 1.5)]
    assert collect_tuples(preview_df) == [(*row, 7, 2) for row in expected]


def test_column_roles(spark, tables):
    uploads = [
        (1, "a.csv", "Name,day,size,Survived,code", None),
        (2, "b.csv", "x,y", "x"),
    ]
    tables(
        "uploads",
        uploads,
        "upload_id long, file_name string, header string, target_col string",
    )
    lines = [(1, 1, "Ada,1/2/2024,3,0,2024-01-02"), (2, 1, "Bo,NA,4.5,1,2024-02-30")]
    roles_df = ingestion.column_roles(
        spark,
        tables("upload_lines", lines, "line_id long, upload_id long, line string"),
    )
    expected = [
        "dropped",
        "date",
        "numeric",
        "target",
        "categorical",
        "target",
        "numeric",
    ]
    assert [role for *_, role in sorted(collect_tuples(roles_df))] == expected


def test_run_settings_validate(spark, tables):
    runs = [
        (1, "e", "y", *DEFAULT_OPTIONS, 0.2, 50, 0.1),
        (2, "e", "", "mean", None, *DEFAULT_OPTIONS[2:], float("nan"), 51, 0.4),
    ]
    invalid_fields = [
        "target_col",
        "imputation_strategy",
        "outlier_method",
        "variance_threshold",
        "rfe_n_features",
    ]
    validation_df = evaluation.run_settings_validate(
        spark, tables("runs", runs, RUN_SCHEMA)
    )
    assert sorted(collect_tuples(validation_df)) == [
        (1, True, []),
        (2, False, invalid_fields),
    ]


def test_run_leaderboard(spark, tables):
    tables(
        "runs",
        [
            (run_id, name, "y", *DEFAULT_OPTIONS, 0.0, 0, 0.2)
            for run_id, name in enumerate("eeeff")
        ],
        RUN_SCHEMA,
    )
    predictions = enumerate(["aa", "ab", "ab", "ba"])
    rows = [
        (2 * run_id + i, run_id, "ab"[i], predicted[i])
        for run_id, predicted in predictions
        for i in (0, 1, 1)
    ]
    input_dir = tables(
        "run_predictions",
        rows,
        "prediction_id long, run_id long, actual string, predicted string",
    )
    leaderboard_df = evaluation.run_leaderboard(spark, input_dir).select(
        "run_id", "rank", "n_rows", "accuracy", "f1_weighted"
    )
    expected = [
        (0, 3, 2, 0.5, 1 / 3),
        (1, 1, 2, 1.0, 1.0),
        (2, 2, 2, 1.0, 1.0),
        (3, 1, 2, 0.0, 0.0),
    ]
    assert_same_rows(collect_tuples(leaderboard_df), expected)


def test_additional_date_formats_are_detected_after_export(spark, frame, tmp_path):
    date_cols = {
        "stamp": ("2024-03-07 09:05:00", "2023-05-31 23:59:59.25"),
        "nanos": ("2024-03-07T09:05:00.123456789", "2023-05-31 00:00:00.1"),
        "slashed": ("2024/03/07", "2023/05/31"),
        "clocked": ("3/7/2024 9:05", "05/31/2023 23:59"),
        "short": ("7 MAR 2024", "31 may 2023"),
        "full": ("march 7, 2024", "May 31, 2023"),
    }
    text_cols = {
        "unreal": ("7 Mar 2024", "30 Feb 2024"),
        "mixed": ("2024/03/07", "May 1, 2023"),
        "padded": ("7 Mar 2024 ",) * 2,
    }
    columns = {
        "id": ("1", "2"),
        **date_cols,
        **text_cols,
        "target": ("2024-01-01",) * 2,
    }
    raw_df = frame(
        [*zip(*columns.values()), ("3",)], " string, ".join([*columns, ""]).rstrip(", ")
    )
    typed_df = raw_df.withColumn("stamp", raw_df.stamp.cast("timestamp_ntz"))
    date_parts = {1: (2024, 3, 7), 2: (2023, 5, 31), 3: (None,) * 3}
    result_df = cleaning.dates_after_export(typed_df, ["id"], "target", str(tmp_path))
    assert_same_rows(
        collect_tuples(result_df),
        [(key, name, *date) for key, date in date_parts.items() for name in date_cols],
    )
    assert spark.read.parquet(f"{tmp_path}/expanded").columns[:6] == [
        "id",
        *text_cols,
        "target",
        "stamp_year",
    ]
