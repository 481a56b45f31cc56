"""Check that mid-task failures do not change results and that clusters use shared storage for scratch data."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from siftwood import read_csv
from siftwood.operators.sampling import train_test_split
from siftwood.sources.csv_files import write_records
from siftwood.sources.files import Location
from siftwood.sources.workspace import materialise, get_shared_folder
from tests.comparing import collect_tuples


@pytest.fixture
def rows(spark):
    return spark.range(0, 3000, 1, 3).selectExpr(
        "id % 1000 as id", "id % 7 < 3 as actual", "id % 499 / 499 as score"
    )


@pytest.fixture
def flaky(rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_retried_export_writes_records_and_header_exactly_once(spark, flaky, tmp_path):
    write_records(flaky.selectExpr("string(id) as line"), "id", f"{tmp_path}/out")
    assert sorted(collect_tuples(read_csv(spark, f"{tmp_path}/out"))) == [
        (i // 3,) for i in range(3000)
    ]


def test_failed_overwrite_preserves_existing_data(spark, rows, tmp_path):
    table_dir = Location(spark, f"{tmp_path}/table")
    table_dir.replace(rows.write.parquet)

    def fail_after_partial_write(path):
        rows.limit(1).write.parquet(path)
        raise ConnectionError("made up for the test")

    with pytest.raises(ConnectionError):
        table_dir.replace(fail_after_partial_write)
    assert spark.read.parquet(table_dir.path).count() == 3000


def test_materialise_writes_to_checkpoint_dir(spark, rows):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialise(rows).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
