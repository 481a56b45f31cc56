"""Check that physical plans avoid operations that limit scalability."""

import re
from dataclasses import replace

import pytest
from siftwood.jobs import (
    cleaning,
    evaluation,
    features,
    imputation,
    outliers,
    profiling,
    sampling,
)
from siftwood.operators.sampling import train_test_split


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        cleaning.complete_cases,
        cleaning.datetime_expand,
        outliers.outliers_iqr,
        imputation.impute_median,
        features.standard_scale,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(
    spark, data_dir, plan_of, job
):
    assert not re.search("Exchange|Python|Arrow", plan_of(job(spark, data_dir)))


@pytest.mark.parametrize(
    "job", [evaluation.roc_auc, evaluation.confusion_matrix, sampling.split_stratified]
)
def test_no_single_partition_and_no_cross_join(spark, data_dir, plan_of, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", plan_of(job(spark, data_dir))
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(evaluation.weighted_metrics(spark, data_dir))
    assert "PushedFilters: [IsNotNull(actual), IsNotNull(predicted)]" in plan
    assert "score" not in plan and "logged_at" not in plan


@pytest.mark.parametrize("job", [evaluation.confusion_matrix, profiling.class_counts])
def test_result_reads_only_materialised_counts(spark, data_dir, job):
    assert all("siftwood-scratch" in file for file in job(spark, data_dir).inputFiles())


def test_split_by_key_avoids_shuffle(spark, plan_of):
    df = spark.range(1000).selectExpr("id", "id % 2 as label")
    assert "Exchange" not in plan_of(train_test_split(df, "label", 0.2, ["id"]).train)
