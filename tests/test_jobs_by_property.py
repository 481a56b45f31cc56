"""Check the invariants and error bounds of randomised and approximate jobs on the sample tables."""

import numpy as np
import pandas as pd
import pytest

from siftwood.errors import UnstratifiedSplitWarning
from siftwood.jobs import (
    datasets_sql,
    evaluation,
    evaluation_sql,
    features,
    imputation,
    outliers,
    profiling,
    profiling_sql,
    sampling,
)
from siftwood.jobs.cleaning_sql import CLEAN_AND_EXPORT
from siftwood.jobs.datasets import PASSENGER_NUMERIC_COLS, SENSOR_COLS
from siftwood.jobs.outliers_sql import OUTLIERS_IQR
from tests import brute_force
from tests.comparing import assert_same_rows, assert_stratified, collect_tuples


@pytest.fixture(scope="module")
def readings(duck):
    return (
        duck.execute("FROM engine_readings ORDER BY reading_id")
        .df()
        .set_index("reading_id")
    )


@pytest.fixture(scope="module")
def passengers(duck):
    return duck.execute(f"FROM {datasets_sql.PASSENGERS} ORDER BY passenger_id").df()


def to_float_array(values):
    return values.astype("Float64").to_numpy(float, na_value=np.nan)


class ReferenceModel:
    """Reference implementation that applies a saved model to a pandas DataFrame without using siftwood."""

    def __init__(self, duck, name):
        model_filter = f"SEMI JOIN (FROM saved_models WHERE model_name = '{name}') USING (model_id)"
        self.rules = list(
            duck.execute(f"FROM model_features {model_filter} ORDER BY feature_no")
            .df()
            .itertuples()
        )
        self.forest = brute_force.ReferenceForest(
            duck.execute(f"FROM forest_nodes {model_filter}").df().itertuples()
        )

    def vectors(self, pdf):
        def compute_feature(rule):
            if rule.kind == "indicator":
                return pdf[rule.source_column].fillna(rule.fill_text) == rule.category
            value = np.nan_to_num(
                to_float_array(pdf[rule.source_column]), nan=rule.fill_number
            )
            return (
                (np.log1p(np.maximum(value, 0)) if rule.kind == "log" else value)
                - rule.center
            ) / rule.spread

        return np.column_stack([compute_feature(rule) for rule in self.rules]).astype(
            float
        )

    def mean_probabilities(self, pdf, column, value):
        return self.forest.probabilities(
            self.vectors(pdf.assign(**{column: value}))
        ).mean(axis=0)


def test_approx_distinct_counts_are_within_tolerance(spark, duck, data_dir):
    exact_pdf = duck.execute(
        f"FROM ({profiling_sql.HIGH_CARDINALITY}) WHERE table_name = 'passengers'"
    ).df()
    joined_pdf = (
        profiling.high_cardinality_approx(spark, data_dir).toPandas().merge(exact_pdf)
    )
    assert len(joined_pdf) == 5
    assert (
        (joined_pdf.distinct_estimate - joined_pdf.n_distinct).abs()
        <= np.maximum(0.05 * joined_pdf.n_distinct, 2)
    ).all()
    assert joined_pdf.too_many.equals(joined_pdf.distinct_estimate > 50)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, readings):
    for row in outliers.iqr_fences_approx(spark, data_dir).collect():
        values = readings[row.sensor].dropna()
        assert row.n_present == len(values)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for probability, estimate in (0.25, row.q1), (0.5, row.median), (0.75, row.q3):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_isolation_forest_removes_extreme_outliers_and_keeps_most_rows(
    spark, duck, data_dir, readings, tmp_path
):
    result_pdf = outliers.outliers_isolation_forest(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    result_pdf = result_pdf.set_index("reading_id").sort_index()
    outlier_ids = (
        duck.execute(
            f"SELECT reading_id FROM ({OUTLIERS_IQR}) WHERE len(outside) >= 20"
        )
        .df()
        .reading_id
    )
    assert result_pdf.complete.equals(readings[SENSOR_COLS].notna().all(axis=1))
    assert result_pdf.score.notna().equals(result_pdf.complete)
    assert result_pdf.kept.equals(result_pdf.score <= 0.5)
    assert result_pdf.kept.sum() >= 0.9 * result_pdf.complete.sum()
    assert len(outlier_ids) and not result_pdf.kept[outlier_ids].any()
    assert (
        spark.read.parquet(f"{tmp_path}/kept_readings").count() == result_pdf.kept.sum()
    )
    assert int((tmp_path / "rows_removed.txt").read_text()) == (~result_pdf.kept).sum()


def test_class_impact_matches_cleaning_output(spark, duck, data_dir):
    impact_pdf = outliers.outlier_class_impact(spark, data_dir).toPandas()
    expected_counts = duck.execute(
        f"SELECT survived, count(*) FROM ({CLEAN_AND_EXPORT}) GROUP BY 1"
    ).fetchall()
    assert dict(zip(impact_pdf.survived, impact_pdf.kept_iqr)) == dict(expected_counts)
    assert 0.65 <= impact_pdf.kept_isolation.sum() / impact_pdf.n_complete.sum() <= 0.9


def test_stratified_split_is_exact_and_unbiased(spark, data_dir, passengers):
    split_pdf = sampling.split_stratified(spark, data_dir).toPandas()
    assert sorted(split_pdf.passenger_id) == list(
        passengers.passenger_id[passengers.survived.notna()]
    )
    assert_stratified(split_pdf.survived, split_pdf.is_test, 0.2)
    assert (
        split_pdf.groupby("survived").is_test.transform("sum")
        == split_pdf.class_test_rows
    ).all()
    assert (
        abs(split_pdf.passenger_id.rank(pct=True)[split_pdf.is_test].mean() - 0.5)
        < 0.06
    )


def test_split_falls_back_to_unstratified_for_singleton_class(spark, duck, data_dir):
    with pytest.warns(UnstratifiedSplitWarning):
        split_df = sampling.split_fallback(spark, data_dir)
    labelled_rows = duck.execute(
        "SELECT claim_id, outcome FROM claims WHERE outcome IS NOT NULL"
    ).fetchall()
    n_test = -(-len(labelled_rows) // 5)
    assert_same_rows(
        collect_tuples(split_df.drop("is_test")),
        [(*row, False, n_test) for row in labelled_rows],
    )
    assert split_df.where("is_test").count() == n_test


def test_sample_contains_300_distinct_source_rows(spark, duck, data_dir):
    population = set(
        duck.execute(f"FROM {datasets_sql.LABELLED_PASSENGERS}").fetchall()
    )
    sample = sorted(collect_tuples(sampling.sample_rows(spark, data_dir)))
    assert [row[:2] for row in sample] == [
        (draw, len(population)) for draw in range(1, 301)
    ]
    assert len({row[2:] for row in sample} & population) == 300


def test_approx_knn_distances_are_within_approximation_factor(
    spark, data_dir, readings
):
    sensors_pdf = readings[SENSOR_COLS]
    matrix = sensors_pdf.to_numpy()
    imputed_cells = imputation.impute_knn_approx(spark, data_dir).collect()
    assert (
        len({cell[:2] for cell in imputed_cells})
        == len(imputed_cells)
        == sensors_pdf.isna().sum().sum()
    )
    for cell in imputed_cells:
        query = sensors_pdf.loc[cell.reading_id].to_numpy()
        distances = pd.Series(
            brute_force.squared_distances(query, matrix), sensors_pdf.index
        )
        kth_distance = distances[sensors_pdf[cell.sensor].notna()].nsmallest(5).max()
        assert (
            cell.donor_ids == sorted(set(cell.donor_ids)) and len(cell.donor_ids) == 5
        )
        assert distances[cell.donor_ids].max() <= 1.25**2 * kth_distance
        assert cell.value == pytest.approx(
            sensors_pdf[cell.sensor][cell.donor_ids].mean(skipna=False)
        )


def test_iterative_imputation_matches_reference(spark, data_dir, readings):
    original_pdf = readings[imputation.CORRELATED_SENSOR_COLS]
    imputed_pdf = (
        imputation.impute_iterative(spark, data_dir)
        .toPandas()
        .sort_values("reading_id")
    )
    np.testing.assert_allclose(
        imputed_pdf[original_pdf.columns],
        brute_force.iterative_impute(original_pdf.to_numpy()),
        atol=1e-6,
    )
    assert list(imputed_pdf.n_filled) == list(original_pdf.isna().sum(axis=1))


def test_yeo_johnson_exponents_maximise_likelihood(spark, data_dir, readings):
    result_pdf = (
        features.skew_yeo_johnson(spark, data_dir).toPandas().sort_values("reading_id")
    )
    assert set(result_pdf.sensor) == set(features.SKEWED_SENSOR_COLS)
    for sensor, sensor_pdf in result_pdf.groupby("sensor"):
        (exponent,) = set(sensor_pdf.exponent)
        assert exponent == pytest.approx(
            brute_force.fit_mle_exponent(readings[sensor].dropna().to_numpy()), abs=1e-5
        )
        expected = brute_force.yeo_johnson(readings[sensor].to_numpy(), exponent)
        np.testing.assert_allclose(sensor_pdf.transformed, expected, atol=1e-9)
        z_scores = (expected - np.nanmean(expected)) / np.nanstd(expected)
        np.testing.assert_allclose(sensor_pdf.standardised, z_scores, atol=1e-8)


def test_power_transformed_features_match_reference(spark, data_dir, passengers):
    result_pdf = (
        features.prepare_features_power(spark, data_dir)
        .toPandas()
        .sort_values("passenger_id")
    )
    for name in PASSENGER_NUMERIC_COLS:
        values = to_float_array(passengers[name])
        imputed = np.nan_to_num(values, nan=np.nanmedian(values))
        expected = brute_force.yeo_johnson(
            imputed, brute_force.fit_mle_exponent(imputed)
        )
        np.testing.assert_allclose(
            result_pdf[name],
            (expected - expected.mean()) / expected.std(),
            rtol=1e-4,
            atol=1e-4,
        )
    categorical_pdf = passengers[["sex", "embarked"]]
    one_hot_pdf = pd.get_dummies(categorical_pdf.fillna(categorical_pdf.mode().iloc[0]))
    np.testing.assert_array_equal(np.stack(result_pdf.indicators), one_hot_pdf)


def test_approx_roc_curves_are_close_to_exact_curves(spark, duck, data_dir):
    scores = duck.execute(
        f"FROM {datasets_sql.binary_scores_sql(datasets_sql.PREDICTIONS, 'run_id')}"
    ).df()
    exact_auc = duck.execute(evaluation_sql.ROC_AUC).df().set_index("run_id").auc
    curves = (
        evaluation.roc_curve_approx(spark, data_dir).toPandas().sort_values("point")
    )
    assert set(curves.run_id) == set(exact_auc.index)
    for run_id, curve in curves.groupby("run_id"):
        assert list(curve.point) == list(range(len(curve))) and len(curve) <= 1000
        assert (np.diff(curve.threshold) < 0).all() and curve.fpr.iloc[
            -1
        ] == curve.tpr.iloc[-1] == 1
        for rate, is_positive in ("fpr", False), ("tpr", True):
            class_scores = scores.score[
                (scores.run_id == run_id) & (scores.is_positive == is_positive)
            ].to_numpy()
            np.testing.assert_allclose(
                curve[rate],
                [(class_scores >= threshold).mean() for threshold in curve.threshold],
                atol=1e-3,
            )
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
            exact_auc[run_id], abs=0.005
        )
