"""Tests that train/test splits and samples are deterministic and have exact sizes."""

from collections import Counter

import pytest

from siftwood.errors import UnstratifiedSplitWarning
from siftwood.operators import classes, sampling
from siftwood.operators.sampling import apportion, sample_rows, train_test_split
from tests.comparing import assert_stratified, collect_tuples


def test_apportion_uses_largest_remainder_and_breaks_ties_by_position():
    assert apportion(7, [6, 4]) == [4, 3]
    assert apportion(4, [2, 2, 2]) == [2, 1, 1]


def test_split_is_stratified_and_excludes_null_labels(frame):
    df = frame(enumerate([*"aaaaaabbbb", None]), "id int, label string")
    split = train_test_split(df, "label", 0.25, ["id"])
    assert Counter(row.label for row in split.test.collect()) == {"a": 2, "b": 1}
    assert split.train.count() == split.n_train == 7


def test_split_size_is_unaffected_by_floating_point_error(spark):
    assert (
        train_test_split(
            spark.range(100).selectExpr("id", "id % 2 as label"), "label", 0.28
        ).test.count()
        == 28
    )


def test_singleton_class_disables_stratification(frame):
    with pytest.warns(UnstratifiedSplitWarning, match="'b'"):
        split = train_test_split(
            frame(enumerate("aaaaaaaaab"), "id int, label string"), "label", 0.2, ["id"]
        )
    assert not split.stratified and split.test.count() == 2


def test_split_size_is_exact_with_high_cardinality_labels(spark):
    df = spark.range(30_001).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 5000)) as label"
    )
    split_pdf = train_test_split(df, "label", 0.2, ["id"]).rows.toPandas()
    assert_stratified(split_pdf.label, split_pdf[sampling.IS_TEST], 0.2)
    with pytest.warns(UnstratifiedSplitWarning):
        assert (
            train_test_split(df.where("id < 9001"), "label", 0.2).test.count() == 1801
        )


def test_split_is_unchanged_when_max_classes_is_exceeded(spark, monkeypatch):
    df = spark.range(997).selectExpr("id", "id * id % 41 as label")
    expected = sorted(collect_tuples(train_test_split(df, "label", 0.3, ["id"]).rows))
    monkeypatch.setattr(classes, "MAX_CLASSES", 3)
    assert (
        sorted(collect_tuples(train_test_split(df, "label", 0.3, ["id"]).rows))
        == expected
    )


def test_empty_input_produces_empty_split(frame):
    assert (
        train_test_split(frame([], "id int, label string"), "label", 0.2).rows.count()
        == 0
    )


def test_heavily_duplicated_rows_are_split_proportionally(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_BATCH", 1000)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) as x", "int(id % 3 = 1) as label"
    )
    test_counts = Counter(
        collect_tuples(train_test_split(df, "label", 0.2).test.select("x", "label"))
    )
    assert test_counts.total() == 6000 and 1850 < test_counts[-1, 0] < 2150
    assert (
        Counter(
            collect_tuples(
                train_test_split(df.repartition(5), "label", 0.2).test.select(
                    "x", "label"
                )
            )
        )
        == test_counts
    )


def test_random_draw_depends_on_null_position(frame):
    df = frame([(1, None), (None, 1)], "a int, b int")
    assert (
        sampling.with_random_draw(df, ["a", "b"])
        .select(sampling.DRAW)
        .distinct()
        .count()
        == 2
    )


def test_sample_is_deterministic_and_depends_on_seed(spark):
    df = spark.range(1000)
    sample = collect_tuples(sample_rows(df, 10, ["id"]))
    assert sample == collect_tuples(sample_rows(df.repartition(3), 10, ["id"]))
    assert sample != collect_tuples(sample_rows(df, 10, ["id"], seed=1))
    assert sample_rows(df.limit(4), 10, ["id"]).count() == 4
