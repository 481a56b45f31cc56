"""Test skewness correction, scaling, categorical encoding and feature selection."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from siftwood import Settings
from siftwood.operators import categories, features, lookup
from siftwood.operators.categories import OrdinalEncoder, SparseOneHotEncoder
from siftwood.operators.features import FEATURES
from siftwood.operators.imputers import MeanImputer
from siftwood.operators.scaling import StandardScaler
from siftwood.operators.skew import ClippedLog, YeoJohnsonModel, YeoJohnson
from siftwood.plans.preparation import PreparationFit
from tests import brute_force
from tests.comparing import assert_same_rows, collect_tuples


def values(df, column="x"):
    return [row[column] for row in df.collect()]


def test_clipped_log_preserves_missing_values(frame):
    df = frame([(-5,), (0,), (math.e - 1,), (None,), (float("nan"),)], "x double")
    assert values(ClippedLog(["x"]).transform(df)) == [
        0,
        0,
        pytest.approx(1),
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("exponent", "expected"), [(0.0, [math.log(4), -7.5]), (2.0, [7.5, -math.log(4)])]
)
def test_yeo_johnson_logarithmic_cases(frame, exponent, expected):
    model = YeoJohnsonModel({"x": exponent}, anchors={})
    assert values(model.transform(frame([(3,), (-3,)], "x int"))) == pytest.approx(
        expected
    )


def test_yeo_johnson_exponents_for_edge_case_distributions(spark):
    rng, size = np.random.default_rng(7), 20_000
    input_pdf = pd.DataFrame(
        {
            "long_tail": rng.lognormal(3, 2, size),
            "negative": -rng.gamma(2, 30, size),
            "both_signs": rng.standard_t(2, size) + 1,
            "mostly_zero": rng.poisson(0.3, size).astype(float),
            "one_outlier": np.append(rng.normal(50, 1, size - 1), 5000),
        }
    )
    df = spark.createDataFrame(input_pdf.assign(flat=0.7, empty=np.nan))
    model = YeoJohnson(df.columns, anchored=True).fit(df)
    transformed_pdf = model.transform(df).toPandas()
    assert model.exponents["flat"] == model.exponents["empty"] == 1
    for name in ("long_tail", "negative", "both_signs", "mostly_zero"):
        exponent = brute_force.fit_mle_exponent(input_pdf[name].to_numpy())
        assert model.exponents[name] == pytest.approx(exponent, abs=1e-5)
        reference = brute_force.yeo_johnson(input_pdf[name].to_numpy(), exponent)
        assert np.corrcoef(reference, transformed_pdf[name])[0, 1] == pytest.approx(
            1, abs=1e-9
        )
    assert transformed_pdf.one_outlier.rank().equals(input_pdf.one_outlier.rank())


@pytest.mark.parametrize("weights", [(80, 15, 5), (5, 15, 80)])
def test_extreme_exponents_preserve_year_order(frame, weights):
    df = frame(
        [
            (year,)
            for year, weight in zip((2024, 2025, 2026), weights)
            for _ in range(weight)
        ],
        "x int",
    )
    pipeline = Pipeline(
        stages=[YeoJohnson(["x"], anchored=True), StandardScaler(["x"])]
    )
    result = values(pipeline.fit(df).transform(df))
    assert (
        len(set(result)) == 3
        and result == sorted(result)
        and np.std(result) == pytest.approx(1)
    )


def test_scaler_uses_population_stddev_at_large_offset(frame):
    df = frame([(1e9 + value,) for value in (1, 2, 3, 4)] + [(None,)], "x double")
    expected = [pytest.approx(value / 1.118034) for value in (-1.5, -0.5, 0.5, 1.5)]
    assert values(StandardScaler(["x"]).fit(df).transform(df)) == [*expected, None]


def test_constant_column_stays_constant_after_imputation(spark):
    df = spark.range(5000).selectExpr("if(id % 9 = 0, null, 0.7D) as x")
    assert set(
        values(
            Pipeline(stages=[MeanImputer(["x"]), StandardScaler(["x"])])
            .fit(df)
            .transform(df)
        )
    ) == {0}


def test_one_hot_names_order_and_unseen_values(frame):
    schema = "x double, empty double, c string, flag boolean, nothing string"
    train_df = frame(
        [
            (1, None, "b", True, None),
            (3, None, "", False, None),
            (None, None, "b", None, None),
        ],
        schema,
    )
    preparation, _ = PreparationFit(
        train_df, ["x", "empty"], ["c", "flag", "nothing"], Settings()
    ).select()
    assert [feature.name for feature in preparation.assembler.features] == [
        "x",
        "c_",
        "c_b",
        "flag_False",
        "flag_True",
    ]
    test_df = frame([(None, 1, None, None, "v"), (2, None, "B", True, None)], schema)
    assert values(preparation.transform(test_df), FEATURES) == [
        [0, 0, 1, 1, 0],
        [0, 0, 0, 0, 1],
    ]
    assert collect_tuples(
        preparation.transform(test_df).drop(FEATURES)
    ) == collect_tuples(test_df)


@pytest.mark.parametrize(
    "limit", [1 << 20, 0], ids=["small vocabulary", "large vocabulary"]
)
def test_ordinal_codes_and_sparse_one_hot_indices(
    spark, frame, monkeypatch, many_partitions, tmp_path, limit
):
    monkeypatch.setattr(categories, "SORTED_IN_MEMORY_BYTES", limit)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    train_df = spark.range(1001).selectExpr(
        "lpad(id % 1000 + 1, 4, '0') a", "string(null) b", "if(id = 0, 'é', 'z') c"
    )
    test_rows = [(1, "0500", "x", "é"), (2, None, None, None), (3, "unseen", None, "Z")]
    test_df = frame(test_rows, "id int, a string, b string, c string")
    ordinal_df = OrdinalEncoder(train_df.columns).fit(train_df).transform(test_df)
    assert_same_rows(
        collect_tuples(ordinal_df), [(1, 499, -1, 1), (2, 0, -1, 0), (3, -1, -1, -1)]
    )

    Pipeline(stages=[SparseOneHotEncoder(train_df.columns)]).fit(train_df).save(
        f"{tmp_path}/encoder"
    )
    sparse_df = PipelineModel.load(f"{tmp_path}/encoder").transform(test_df)
    assert_same_rows(
        collect_tuples(sparse_df),
        [(1, 1002, [499, 1001]), (2, 1002, [0, 1000]), (3, 1002, [])],
    )


@pytest.mark.parametrize(
    ("encoding", "threshold", "kept"),
    [
        ("One-Hot", 0.0, ["x", "flat", "rare_a", "rare_b", "even_a", "even_b"]),
        ("One-Hot", 0.16, ["x", "even_a", "even_b"]),
        ("Ordinal", 0.17, ["x", "even"]),
    ],
)
def test_variance_threshold_is_exclusive(frame, encoding, threshold, kept):
    df = frame(
        zip(range(10), [1] * 10, "aabbbbbbbb", "ab" * 5),
        "x int, flat int, rare string, even string",
    )
    settings = Settings(cat_encoding=encoding, variance_threshold=threshold)
    fit = PreparationFit(df, ["x", "flat"], ["rare", "even"], settings)
    assert [feature.name for feature in fit.select()[0].assembler.features] == kept


def test_raises_on_zero_or_too_many_features(spark, monkeypatch):
    df = spark.range(100).selectExpr("string(id) as name")
    with pytest.raises(ValueError, match="No feature"):
        PreparationFit(df, [], ["name"], Settings(variance_threshold=0.1)).select()
    monkeypatch.setattr(features, "MAX_FEATURES", 99)
    with pytest.raises(ValueError, match="Too many features"):
        PreparationFit(df, [], ["name"], Settings()).select()
