"""Fixtures for the shared Spark session and the sample tables used by job tests."""

import os
from pathlib import Path

import duckdb
import pytest

from siftwood import build_session
from siftwood.operators.frames import create_local_df

TABLES = (
    "passengers boardings claims engine_readings uploads upload_lines runs run_predictions"
    " saved_models model_features forest_nodes"
).split()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow failed tasks to be retried, as on a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_df(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles keep all their partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def scratch_tables(spark):
    """Return a function that lists the paths of existing scratch tables."""
    return lambda: set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("siftwood-scratch-*/*")
    )


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory. Set TEST_TABLES to select another dataset under TEST_DATA_DIR."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
