"""Test exact quantiles, running sums and lookup joins, forcing the large-table code paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from siftwood.operators import lookup, quantiles
from siftwood.operators.ordering import (
    SLICE,
    with_row_number,
    running_sums,
    with_range_slices,
    with_lead,
)
from tests import brute_force
from tests.comparing import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def awkward_columns():
    rng, n_rows = np.random.default_rng(1), 30_000
    return pd.DataFrame(
        {
            "tailed": rng.standard_cauchy(n_rows),
            "sorted": np.arange(n_rows) * 0.5,
            "mostly_one": np.where(
                rng.random(n_rows) < 0.49, 1.0, rng.normal(size=n_rows)
            ),
            "two_halves": np.arange(n_rows) % 2.0,
            "sparse": np.where(np.arange(n_rows) < 4, np.arange(n_rows) + 1.0, np.nan),
            "just_sketched": np.where(
                np.arange(n_rows) < 4000, rng.random(n_rows), np.nan
            ),
        }
    )


@pytest.mark.parametrize(
    "collected_values",
    [quantiles.COLLECTED_VALUES, 0],
    ids=["in memory", "on the cluster"],
)
def test_quantiles_are_exact(
    spark, monkeypatch, many_partitions, awkward_columns, collected_values
):
    monkeypatch.setattr(quantiles, "COLLECTED_VALUES", collected_values)
    probabilities = [0, 0.25, 0.5, 0.75, 0.999, 1]
    df = spark.createDataFrame(awkward_columns).withColumn("empty", lit(float("nan")))
    actual = quantiles.exact_quantiles(df, df.columns, probabilities)
    assert actual.pop("empty") == quantiles.Quantiles(0, [None] * len(probabilities))
    for name, result in actual.items():
        assert result.n_present == awkward_columns[name].count()
        np.testing.assert_allclose(
            result.values,
            np.nanquantile(awkward_columns[name], probabilities),
            rtol=1e-10,
        )


def test_quantiles_with_unbiased_positions_match_reference(spark, awkward_columns):
    df = spark.createDataFrame(awkward_columns)
    actual = quantiles.exact_quantiles(
        df, ["tailed"], [0.05, 0.95], quantiles.unbiased_position
    )
    expected = brute_force.dependence_grid(awkward_columns.tailed.to_numpy())[[0, -1]]
    np.testing.assert_allclose(actual["tailed"].values, expected)


def test_window_functions_span_range_slices_of_skewed_group(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, null, id % 7) as g", "id", "id % 5 as amount"
    )
    order = desc("id")
    sliced_df = with_range_slices(df, ["g"], order)
    assert sliced_df.groupBy("g", SLICE).count().agg(F.max("count")).first()[0] < 600

    windowed_df = with_lead(
        running_sums(sliced_df, ["g"], order, ["amount"]),
        ["g"],
        order,
        col("id"),
        "next_id",
    )
    actual_df = with_row_number(windowed_df, ["g"], order, "place", start=1)
    window = "over (partition by g order by id desc)"
    expected_df = df.selectExpr(
        "id",
        f"sum(amount) {window} as amount_so_far",
        "sum(amount) over (partition by g) as amount_total",
        f"lead(id) {window} as next_id",
        f"row_number() {window} as place",
    )
    assert_same_rows(
        collect_tuples(actual_df.select(expected_df.columns)),
        collect_tuples(expected_df),
    )


def test_large_lookup_join_spreads_hot_keys_across_partitions(
    spark, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 30_000, 1, parallelism).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then id end as k"
    )
    lookup_df = spark.range(20_000).selectExpr(f"id as {lookup.KEY}", "-id as found")
    joined_df = lookup.lookup_join(df, col("k"), lookup_df, lookup.BROADCAST_BYTES + 1)
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(df.selectExpr("*", "if(k < 20000, -k, null)")),
    )
    hot_partitions_df = (
        joined_df.withColumn("partition", spark_partition_id())
        .where("found = -7")
        .select("partition")
    )
    assert hot_partitions_df.distinct().count() > min(parallelism - 1, 2)
