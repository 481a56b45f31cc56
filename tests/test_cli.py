"""Test the CLI end to end, from reading a raw file to scoring new rows."""

import json

import pytest

from siftwood import read_csv
from siftwood.cli import main


@pytest.fixture
def orders(tmp_path):
    """Write a synthetic CSV in which December orders are late and return its path."""
    months = [12 if i % 2 else 1 + i % 11 for i in range(120)]
    records = [
        f"{i},2024-{month:02d}-{1 + i % 28:02d},{i % 7 or 'NA'},c{i % 3},{month == 12}"
        for i, month in enumerate(months)
    ]
    path = tmp_path / "orders.csv"
    path.write_text("\n".join(["id,placed on,weight,depot,late", *records, records[0]]))
    return str(path)


def test_profile_and_clean(spark, orders, tmp_path, capsys):
    main(["profile", orders])
    assert "distinct_estimate" in capsys.readouterr().out
    main(["clean", orders, f"{tmp_path}/cleaned", "--drop-columns", "depot"])
    cleaned_df = read_csv(spark, f"{tmp_path}/cleaned")
    assert cleaned_df.columns == [
        "id",
        "weight",
        "late",
        "placed on_year",
        "placed on_month",
        "placed on_day",
    ]
    assert cleaned_df.count() == 120


def test_saved_model_scores_raw_rows(spark, orders, tmp_path, capsys):
    main(
        [
            "run",
            orders,
            f"{tmp_path}/log",
            "--preset",
            "batch",
            "--id-columns",
            "id",
            "--trees",
            "16",
        ]
    )
    summary = json.loads(capsys.readouterr().out)
    assert summary["metrics"]["roc_auc"] == 1

    (tmp_path / "new.csv").write_text(
        "id,placed on,weight,depot\n1,2025-12-24,2,\n2,2025-02-03,,\n"
    )
    main(
        [
            "score",
            f"{tmp_path}/new.csv",
            f"{tmp_path}/scored",
            "--model",
            f"{summary['folder']}/model",
        ]
    )
    assert dict(
        spark.read.parquet(f"{tmp_path}/scored").select("id", "predicted").collect()
    ) == {1: True, 2: False}


def test_invalid_settings_fail_fast(capsys):
    with pytest.raises(SystemExit):
        main(["run", "absent.csv", "absent", "--test-size", "0.9"])
    assert "test_size" in capsys.readouterr().err
