"""Test profiling, date handling, outlier removal and table cleaning on data small enough to verify by hand."""

import datetime

import numpy as np
import pytest

from siftwood import read_csv
from siftwood.jobs.cleaning import clean_and_export
from siftwood.operators import profile
from siftwood.operators.cleaning import (
    choose_target,
    deduplicate_with_counts,
    drop_columns,
    split_columns_by_type,
)
from siftwood.operators.dates import (
    expand_dates,
    detect_date_columns,
    match_date_formats,
)
from siftwood.operators.fences import IqrFilter
from siftwood.operators.isolation import IsolationForest, expected_path_length
from tests.comparing import assert_same_rows, collect_tuples

NAN = float("nan")


def test_columns_are_dropped_by_exact_name(frame):
    df = frame([(1, 2, 3)], "name int, Cabin int, `a.b` int")
    assert drop_columns(df, ["Name", "Cabin", "Ticket"]).columns == ["name", "a.b"]


def test_deduplication_treats_null_and_nan_as_equal(frame):
    rows = [(5, None, "a"), (3, NAN, "a"), (4, 0.0, "a"), (9, -0.0, "a"), (1, 0.0, "A")]
    deduplicated_df = deduplicate_with_counts(
        frame(rows, "line int, x double, t string"), line_column="line"
    )
    assert_same_rows(
        collect_tuples(deduplicated_df),
        [(3, None, "a", 2), (4, 0.0, "a", 2), (1, 0.0, "A", 1)],
    )


def test_target_column_selection():
    assert choose_target(["a", "Survived", "z"], "a") == "a"
    assert choose_target(["a", "Survived", "z"], "absent") == "Survived"
    assert choose_target(["a", "survived", "z"]) == "z"


def test_rejects_nested_columns_as_features(frame):
    with pytest.raises(ValueError, match="tags"):
        split_columns_by_type(frame([], "x double, tags array<string>"))


def test_missing_summary_on_empty_table(frame):
    assert collect_tuples(profile.missing_summary(frame([], "x double"))) == [
        ("x", 0, 0, 0.0)
    ]


def test_empty_string_counts_as_distinct_value(frame):
    df = frame(
        [("", None), ("a", None), ("a", None), (None, None)], "t string, nothing string"
    )
    assert profile.distinct_counts(df, df.columns) == {"t": 2, "nothing": 0}
    assert collect_tuples(profile.estimate_distinct(df, df.columns)) == [
        ("t", 3, 2),
        ("nothing", 0, 0),
    ]


def test_single_unparseable_date_keeps_column_as_string(frame):
    columns = {
        "iso": (["2020-01-02", None], ("yyyy-MM-dd", 0, True)),
        "impossible": (["2020-01-02", "2021-02-29"], ("yyyy-MM-dd", 1, False)),
        "timed": (
            ["2020-01-02T23:59:59", "2020-01-02 00:00:00"],
            ("yyyy-MM-dd HH:mm:ss", 0, True),
        ),
        "month_first": (["1/2/2020", "02/29/2020"], ("M/d/yyyy", 0, True)),
        "two_forms": (["1/2/2020", "2020-01-02"], ("yyyy-MM-dd", 1, False)),
        "zoned": (
            ["2020-01-02T00:00:00+01:00", "2020-01-02 24:00:00"],
            (None, 2, False),
        ),
        "padded": (["2020-01-02\n", "113803"], (None, 2, False)),
        "empty": ([None, None], (None, 0, False)),
    }
    values, expected = zip(*columns.values())
    df = frame(zip(*values), ", ".join(f"{name} string" for name in columns))
    assert [result[2:] for result in match_date_formats(df)] == list(expected)


def test_date_parts_are_appended_and_ignore_session_time_zone(frame, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    year_end = datetime.datetime(2020, 12, 31, 23, 30)
    schema = "`d.x` string, t timestamp_ntz, t_day int, k string"
    df = frame([("1/2/2020", year_end, 7, "x"), (None, None, 8, "y")], schema)
    expanded_df = expand_dates(df, detect_date_columns(df))
    assert expanded_df.columns == [
        "k",
        "d.x_year",
        "d.x_month",
        "d.x_day",
        "t_year",
        "t_month",
        "t_day",
    ]
    assert collect_tuples(expanded_df) == [
        ("x", 2020, 1, 2, 2020, 12, 31),
        ("y", *[None] * 6),
    ]


@pytest.mark.parametrize(
    ("values", "n_kept"),
    [
        ([1, 2, 3, 4, 7, None, NAN], 7),
        ([1, 2, 3, 4, 7.00001], 4),
        ([0, 0, 0, 0, 1], 4),
        ([None, None], 2),
    ],
)
def test_iqr_filter_keeps_boundary_and_missing_values(frame, values, n_kept):
    df = frame([(value,) for value in values], "x double")
    assert IqrFilter(["x"]).fit(df).transform(df).count() == n_kept


def test_injected_outliers_score_highest_regardless_of_partitioning(frame):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(600, 2)), [[9, 9], [-9, 8]], [[0, NAN]]]
    )
    df = frame(
        [(i, *point) for i, point in enumerate(points.tolist())],
        "id int, x double, y double",
    )
    forest = IsolationForest(["x", "y"], ["id"]).fit(df)
    scores = dict(df.select("id", forest.score()).collect())
    assert scores.pop(602) is None
    assert set(sorted(scores, key=scores.get)[-2:]) == {600, 601}
    inliers = {row_id for row_id, score in scores.items() if score <= 0.5}
    assert {row.id for row in forest.transform(df).collect()} == inliers
    assert (
        IsolationForest(["x", "y"], ["id"]).fit(df.repartition(3)).nodes == forest.nodes
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    df = spark.range(90_000).selectExpr("double(id % 3 = 0) as x")
    forest = IsolationForest(["x"]).fit(df)
    for value, score in df.distinct().select("x", forest.score()).collect():
        path_length = 1 + expected_path_length(85 if value else 171)
        assert score == pytest.approx(
            2 ** (-path_length / expected_path_length(256)), abs=0.005
        )


@pytest.mark.parametrize(
    ("points", "n_kept"),
    [([(1, None), (None, 2)], 2), ([(1, 1), (None, 2)], 1), ([(0.7, 3)] * 30, 30)],
    ids=["no complete row", "one complete row", "all equal"],
)
def test_isolation_forest_on_degenerate_tables(frame, points, n_kept):
    df = frame(points, "x double, y double")
    assert IsolationForest(["x", "y"]).fit(df).transform(df).count() == n_kept


def test_export_overwrites_previous_output(spark, data_dir, tmp_path):
    for _ in range(2):
        cleaned_df = clean_and_export(spark, data_dir, str(tmp_path))
    exported_df = read_csv(spark, str(tmp_path), cleaned_df.schema, missing=[""])
    assert_same_rows(
        collect_tuples(exported_df), collect_tuples(cleaned_df), tolerance=0
    )
