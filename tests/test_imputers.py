"""Test each imputer against hand-computed values or a brute-force reference implementation."""

import numpy as np
import pytest

from siftwood import Settings
from siftwood.jobs.imputation import KNN_PROBES, KNN_APPROX_FACTOR
from siftwood.kernels import neighbours
from siftwood.operators import iterative_imputer, lookup, neighbour_join
from siftwood.operators.categories import ModeImputer
from siftwood.operators.features import FEATURES
from siftwood.operators.imputers import MeanImputer, MedianImputer
from siftwood.operators.iterative_imputer import IterativeImputer
from siftwood.operators.knn_imputer import KnnImputer, KnnImputerModel
from siftwood.plans.preparation import PreparationFit
from tests import brute_force
from tests.comparing import assert_same_rows, collect_tuples

NAN = float("nan")


def names(matrix):
    return [f"c{i}" for i in range(matrix.shape[1])]


def to_dataframe(frame, matrix):
    schema = ", ".join(["id long", *[f"{name} double" for name in names(matrix)]])
    return frame([(row_id, *row) for row_id, row in enumerate(matrix.tolist())], schema)


def to_matrix(df):
    return df.toPandas().sort_values("id").drop(columns="id").to_numpy(float)


def inject_missing_values(matrix, missing_rates, seed=0):
    return np.where(
        np.random.default_rng(seed).random(matrix.shape) < missing_rates, NAN, matrix
    )


@pytest.mark.parametrize(
    ("imputer", "fill"), [(MeanImputer, 4.0), (MedianImputer, 2.5)]
)
def test_fill_values_are_computed_from_training_data_only(frame, imputer, fill):
    train_df = frame(
        [(1, None), (2, None), (3, NAN), (10, None), (None, None)],
        "`x.y` int, empty double",
    )
    model = imputer(train_df.columns).fit(train_df)
    test_df = frame([(NAN, 5), (99, None)], "`x.y` double, empty double")
    assert collect_tuples(model.transform(test_df)) == [(fill, None), (99, None)]


def test_mode_imputer_breaks_ties_by_lowest_code_point(frame):
    texts = ["\U0001f600", "～", "\U0001f600", "～", None, None, None]
    df = frame(zip(texts, [True, False, *[None] * 5]), "text string, flag boolean")
    assert collect_tuples(ModeImputer(df.columns).fit(df).transform(df))[-1] == (
        "～",
        False,
    )


def test_knn_imputer_matches_hand_computed_values(frame):
    schema = "id int, x double, y double, empty double"
    model = KnnImputer(["x", "y", "empty"], "id").fit(
        frame([(i, i, 10 * i, None) for i in range(1, 7)], schema)
    )
    query_df = frame(
        [(1, 1, None, None), (2, None, NAN, 4), (3, 3.5, None, None), (4, 0, 0, None)],
        schema,
    )
    expected = [
        (1, 1.0, 30.0, None),
        (2, 3.5, 35.0, 4.0),
        (3, 3.5, 30.0, None),
        (4, 0.0, 0.0, None),
    ]
    assert_same_rows(collect_tuples(model.transform(query_df)), expected)


@pytest.mark.parametrize(
    "block_values", [10**6, 3200, 320], ids=["one block", "regions", "shards"]
)
def test_knn_imputer_is_exact_with_ties_and_data_skew(frame, monkeypatch, block_values):
    monkeypatch.setattr(neighbour_join, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", block_values)
    rng, n_rows = np.random.default_rng(3), 4000
    points = np.column_stack(
        [
            rng.integers(1, 4, n_rows),
            rng.integers(0, 60, n_rows),
            1e6 + rng.normal(size=n_rows).round(2),
            rng.lognormal(3, 1, n_rows),
        ]
    )
    points[rng.random(n_rows) < 1 / 3] = points[0]
    points = inject_missing_values(points, [0.02, 0.2, 0.05, 0.1])
    df = to_dataframe(frame, points)
    imputed = to_matrix(KnnImputer(names(points), "id").fit(df).transform(df))
    np.testing.assert_allclose(
        imputed, brute_force.knn_impute(points, points, np.arange(n_rows)), rtol=1e-12
    )


def test_knn_imputer_searches_distant_regions_for_sparse_column_donors(
    frame, monkeypatch
):
    monkeypatch.setattr(neighbour_join, "BLOCK_VALUES", 1600)
    rng = np.random.default_rng(4)
    donors = rng.normal(size=(800, 12))
    queries = inject_missing_values(rng.normal(size=(60, 12)), 0.3)
    donors[3:, 0] = NAN
    imputed_df = (
        KnnImputer(names(donors), "id")
        .fit(to_dataframe(frame, donors))
        .transform(to_dataframe(frame, queries))
    )
    np.testing.assert_allclose(
        to_matrix(imputed_df),
        brute_force.knn_impute(queries, donors, np.arange(800)),
        atol=1e-12,
    )


def test_approximation_factor_bounds_error_across_regions(frame, monkeypatch):
    monkeypatch.setattr(neighbour_join, "BLOCK_VALUES", 16_000)
    points = inject_missing_values(
        np.random.default_rng(5).normal(size=(5000, 12)) * np.geomspace(100, 1, 12),
        0.01,
    )
    df = to_dataframe(frame, points)
    imputed_cells = (
        KnnImputer(names(points), "id", slack=1.25)
        .fit(df)
        .explain_fills(df, "id")
        .collect()
    )
    assert len(imputed_cells) == np.isnan(points).sum()
    for cell in imputed_cells:
        distances = brute_force.squared_distances(points[cell.id], points)
        kth_distance = np.sort(
            distances[~np.isnan(points[:, int(cell.column_name[1:])])]
        )[4]
        assert (
            len(set(cell.donor_ids)) == 5
            and distances[cell.donor_ids].max() <= 1.25**2 * kth_distance
        )


@pytest.mark.parametrize("broadcast_regions", [10**6, 0], ids=["broadcast", "shuffled"])
def test_regions_are_split_recursively_and_saved_with_model(
    frame, monkeypatch, tmp_path, broadcast_regions
):
    for name, value in {
        "BLOCK_VALUES": 1600,
        "SAMPLED_VALUES": 600,
        "BROADCAST_REGIONS": broadcast_regions,
    }.items():
        monkeypatch.setattr(neighbour_join, name, value)
    points = inject_missing_values(
        np.random.default_rng(7).normal(size=(2500, 3)), 0.02
    )
    df = to_dataframe(frame, points)
    KnnImputer(names(points), "id").fit(df).save(f"{tmp_path}/fill")
    monkeypatch.delattr(neighbour_join.NeighbourJoin, "index")
    model = KnnImputerModel.load(f"{tmp_path}/fill")
    assert (
        model.depth >= 2 and max(row.n_donors for row in model.sizes.collect()) <= 100
    )
    expected = brute_force.knn_impute(points, points, np.arange(len(points)))
    np.testing.assert_allclose(to_matrix(model.transform(df)), expected, atol=1e-12)


def test_probe_limit_bounds_cost_per_query_as_donor_count_grows(monkeypatch):
    original_shortlist = neighbours._shortlist
    comparison_counts = {}

    def shortlist_spy(rows, target_cols, limit, donors, count):
        comparison_counts[n_donors] = comparison_counts.get(n_donors, 0) + len(
            rows
        ) * len(donors)
        return original_shortlist(rows, target_cols, limit, donors, count)

    monkeypatch.setattr(neighbours, "_shortlist", shortlist_spy)
    points = np.random.default_rng(8).normal(size=(40_300, 20)) * np.geomspace(
        1000, 1, 20
    )
    queries, points[:300, 7] = points[:300], NAN
    for n_donors in 5000, 40_000:
        donors, search_args = points[300 : 300 + n_donors], (
            5,
            KNN_APPROX_FACTOR,
            KNN_PROBES,
        )
        _, _, distances = neighbours.find_nearest_donors(
            queries, np.full(300, 7), np.full(300, np.inf), donors, *search_args
        )
        kth_distances = [
            np.sort(brute_force.squared_distances(row, donors))[4] for row in queries
        ]
        assert (
            distances.reshape(-1, 5).max(axis=1) <= 1.25**2 * np.array(kth_distances)
        ).mean() >= 0.9
    # Both donor sets bisect into regions of 313 donors. Each query scans its own region plus the probed ones.
    regions_per_query = [n_pairs / 300 / 313 for n_pairs in comparison_counts.values()]
    assert max(regions_per_query) <= 1 + KNN_PROBES and np.ptp(regions_per_query) < 1


def test_iterative_imputer_handles_linear_constant_and_all_null_columns(frame):
    schema = "x double, y double, flat double, empty double"
    df = frame(
        [
            (x, None if x == 10 else 2 * x + 1, None if x == 10 else 0.7, None)
            for x in range(1, 21)
        ],
        schema,
    )
    model = IterativeImputer(df.columns).fit(df)
    assert collect_tuples(model.transform(df))[9] == (
        10,
        pytest.approx(21, abs=1e-4),
        0.7,
        None,
    )
    assert collect_tuples(model.transform(frame([(None, 101, 0.7, None)], schema)))[0][
        0
    ] == pytest.approx(50, abs=1e-3)


@pytest.mark.parametrize(
    "collected_values",
    [10**6, 120, 0],
    ids=["one condensing", "two condensings", "distributed"],
)
def test_iterative_imputer_matches_reference(frame, monkeypatch, collected_values):
    monkeypatch.setattr(iterative_imputer, "COLLECTED_VALUES", collected_values)
    rng = np.random.default_rng(6)
    points = inject_missing_values(
        rng.normal(size=(900, 1)) * [3, -2, 1] + rng.normal(size=(900, 3)),
        [0.3, 0.1, 0.2],
    )
    df = to_dataframe(frame, points)
    imputed = to_matrix(IterativeImputer(names(points)).fit(df).transform(df))
    np.testing.assert_allclose(imputed, brute_force.iterative_impute(points), atol=1e-7)


@pytest.fixture
def partly_divided(monkeypatch):
    """Return data where the second column is imputed from one small donor region and the first needs a tree index."""
    monkeypatch.setattr(neighbour_join, "BLOCK_VALUES", 3200)
    rng = np.random.default_rng(9)
    return inject_missing_values(
        np.column_stack([rng.integers(1, 4, 900), rng.normal(size=900)]), [0.03, 0.3]
    )


def test_knn_imputer_handles_mix_of_split_and_unsplit_regions(frame, partly_divided):
    df = to_dataframe(frame, partly_divided)
    imputed = to_matrix(KnnImputer(["c0", "c1"], "id").fit(df).transform(df))
    expected = brute_force.knn_impute(partly_divided, partly_divided, np.arange(900))
    np.testing.assert_allclose(imputed, expected, atol=1e-12)


def test_feature_preparation_handles_mix_of_split_and_unsplit_regions(
    frame, partly_divided
):
    settings = Settings(imputation_strategy="KNN", id_columns=("id",))
    _, prepared_df = PreparationFit(
        to_dataframe(frame, partly_divided), ["c0", "c1"], [], settings
    ).select()
    imputed = brute_force.knn_impute(partly_divided, partly_divided, np.arange(900))
    vectors = [
        vector for _, vector in sorted(prepared_df.select("id", FEATURES).collect())
    ]
    np.testing.assert_allclose(
        vectors, (imputed - imputed.mean(axis=0)) / imputed.std(axis=0), atol=1e-9
    )


def test_exact_distance_computations_are_bounded_when_nearest_donors_have_missing_values(
    monkeypatch,
):
    original_distances = neighbours._distances
    pair_counts = []
    monkeypatch.setattr(
        neighbours,
        "_distances",
        lambda *args: pair_counts.append(len(args[0])) or original_distances(*args),
    )
    points = inject_missing_values(
        np.random.default_rng(3).normal(size=(20_100, 3)), [0.3, 0, 0.1]
    )
    queries = np.nan_to_num(points[:100]) * [1, 1, NAN]
    donors = points[100:]
    _, nearest_ids, _ = neighbours.find_nearest_donors(
        queries, np.full(100, 2), np.full(100, np.inf), donors, 5, 1.0, None
    )
    eligible_ids = np.flatnonzero(~np.isnan(donors[:, 2]))
    rounded_distances = np.round(
        [brute_force.squared_distances(row, donors[eligible_ids]) for row in queries], 6
    )
    assert np.array_equal(
        nearest_ids.reshape(-1, 5),
        eligible_ids[np.argsort(rounded_distances, kind="stable")[:, :5]],
    )
    assert sum(pair_counts) < 50 * len(queries)
