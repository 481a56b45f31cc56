"""Tests for experiment runs: type-aware label matching, settings logging and scratch table cleanup."""

from dataclasses import replace

import pytest

from siftwood import ForestOptions, Output, Settings, run_experiment
from siftwood.errors import InvalidSettingsError
from siftwood.operators.classes import find_label_index
from siftwood.operators.frames import run_concurrently
from siftwood.operators.sampling import train_test_split
from siftwood.plans.experiment import logged_settings
from siftwood.sources.workspace import ScratchScope, materialise
from tests.comparing import collect_tuples

SMALL_FOREST_SETTINGS = Settings(forest=ForestOptions(trees=8))


@pytest.fixture
def uploads(frame, tmp_path):
    """Write two synthetic uploads with labels formatted as 1.0 and 0.0, and return their directory."""
    header = "PassengerId,Survived,Sex,Fare"
    files = [(1, "manifest.csv", header, None), (2, "other.csv", header, "Fare")]
    lines = [(n, 1 + n // 60, f"{n},{n % 2}.0,{'mf'[n % 2]},{n}.25") for n in range(90)]
    frame(
        files, "upload_id long, file_name string, header string, target_col string"
    ).write.parquet(f"{tmp_path}/uploads.parquet")
    frame(lines, "line_id long, upload_id long, line string").write.parquet(
        f"{tmp_path}/upload_lines.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("labels", "label_type", "wanted", "place"),
    [
        (["0.0", "1.0"], "double", "1", 1),
        (["2", "10"], "bigint", "1e1", 1),
        (["false", "true"], "boolean", "TRUE", 1),
        (["1", "2"], "string", "1.0", None),
        (["1", "2"], "int", "one", None),
    ],
)
def test_labels_are_compared_using_target_type(labels, label_type, wanted, place):
    assert find_label_index(labels, label_type, wanted) == place


def test_run_logs_all_settings_and_dropped_columns(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id", "string(id) name", "'7 Mar 2024' seen", "id % 4 x", "id % 4 = 0 y"
    )
    settings = Settings(
        "y",
        line_column="id",
        max_distinct=9,
        positive_label="false",
        more_date_forms=True,
    )
    settings = replace(settings, forest=ForestOptions(trees=5, max_training_rows=100))
    run = run_experiment(spark, df, settings, str(tmp_path), Output(0))
    assert logged_settings(run.log, run.run_id) == settings
    assert dict(
        run.result("settings").filter("kind = 'outcome'").drop("kind").collect()
    ) == {
        "date_forms": '{"seen": "d MMM yyyy"}',
        "dropped_as_too_varied": '["name"]',
        "training_rows": "160",
        "rows_seen_by_trees": "100",
        "n_features": "4",
    }
    assert run.result("cleaning_summary").filter("stage = 'raw'").first().n_columns == 4
    assert run.result("cleaned_preview").count() == 5 and run.predictions.count() == 200
    assert run.metrics()["roc_auc"] == 1
    with pytest.raises(InvalidSettingsError, match="maybe"):
        run_experiment(
            spark, df, replace(settings, positive_label="maybe"), str(tmp_path)
        )


def test_scratch_scope_drops_tables_from_all_threads_unless_kept(spark, scratch_tables):
    initial_tables = scratch_tables()
    with ScratchScope(spark):
        with ScratchScope(spark) as inner_scope:
            retained_df, _ = run_concurrently(
                spark, [lambda: materialise(spark.range(3))] * 2
            )
            inner_scope.keep(retained_df)
        assert len(scratch_tables() - initial_tables) == 1 and retained_df.count() == 3
    assert scratch_tables() == initial_tables
