"""Intermediate tables and default output folders, under the folder named by ``spark.checkpoint.dir``.

Whatever is read more than once is written there as Parquet. Unlike a cache, such a table survives
the loss of any executor, keeps plans short, and lets each later pass read only the columns it needs.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Mapping
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from siftwood.sources.files import Location

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_open_scope: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


class ScratchScope:
    """Context manager that deletes its scratch tables on exit, so they do not accumulate in long-running jobs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> ScratchScope:
        self._outer = _open_scope.get()
        _open_scope.set(self)
        return self

    def __exit__(self, *_) -> None:
        _open_scope.set(self._outer)
        for path in self.paths:
            Location(self.spark, path).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a table materialised in this scope from its cleanup, moving it to the enclosing scope, if any."""
        path = _scratch_tables[df]
        self.paths.remove(path)
        if self._outer:
            self._outer.paths.append(path)
        return df


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="siftwood-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, deleted when the active scope exits or, without one, on application exit."""
    shared_dir = get_shared_folder(spark)
    with _scratch_lock:
        if shared_dir not in _scratch_roots:
            root = Location(spark, f"{shared_dir}/siftwood-scratch-{uuid.uuid4().hex}")
            root.create_until_exit()
            _scratch_roots[shared_dir] = root.path
    path = f"{_scratch_roots[shared_dir]}/{uuid.uuid4().hex}"
    if scope := _open_scope.get():
        scope.paths.append(path)
    return path


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique output path that persists after the application exits."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/siftwood-output/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialise ``df`` as a scratch table to truncate its lineage. ``options`` are passed to the Parquet writer."""
    path = new_scratch_path(df.sparkSession)
    materialised_df = write_table(df, path, options)
    _scratch_tables[materialised_df] = path
    return materialised_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialise``. They must not be read afterwards."""
    for df in dfs:
        Location(df.sparkSession, _scratch_tables.pop(df)).remove()
