"""Helpers for moving small datasets between Spark and Python and for managing parallelism."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siftwood.sources.files import Location

Result = TypeVar("Result")

# Below this size a Parquet file is usually one row group, which only one task can read.
_UNSPLIT_FILE_BYTES = 128 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, error_message: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{error_message} (the limit is {limit:,})")
    return rows


def get_parallelism(spark: SparkSession) -> int:
    """Return Spark's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def count_files(df: DataFrame) -> int:
    """Count the input files without transferring potentially millions of paths out of the JVM."""
    return len(df._jdf.inputFiles())


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle and unpickles as the unwrapped value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a few small files to parallelise expensive per-row work.

    Larger inputs already have a split per core and are returned unchanged.
    """
    spark = df.sparkSession
    if not 0 < count_files(df) < get_parallelism(spark):
        return df
    all_files_small = all(
        Location(spark, file).size() < _UNSPLIT_FILE_BYTES for file in df.inputFiles()
    )
    return df.repartition(get_parallelism(spark)) if all_files_small else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's scratch scope and return results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
