"""Merge-on-read upserts for plain Parquet, with write cost proportional to batch size rather than table size.

A batch with random keys touches every file of a large table, so rewriting on each batch does not
scale. Instead, each batch is appended as a numbered change directory, and reads merge the changes
with the latest snapshot. Changes are periodically compacted into a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from siftwood.sources.files import Location

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table that holds the row with the highest ``version`` per ``key``, regardless of arrival order.

    Columns listed in ``kept`` are never overwritten with null. Upserts are idempotent, and a directory
    is only read once it has a ``_SUCCESS`` marker, so any write can be retried.
    Concurrent writers are not supported. Nothing is ever deleted: directories older than the latest
    snapshot are left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    version: Sequence[str]
    kept: Sequence[str] = ()
    batches_per_snapshot: int = 32

    def exists(self) -> bool:
        return bool(self._current_folders())

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and update existing rows, unless the stored version is newer."""
        active_dirs = self._current_folders()
        self._append(self.latest(df), _CHANGES if active_dirs else _SNAPSHOT)
        if len(active_dirs) >= self.batches_per_snapshot:
            self._append(self.read(), _SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the current rows, aggregating only the keys that changed since the latest snapshot."""
        if not (active_dirs := self._current_folders()):
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        snapshot_df = self.spark.read.parquet(active_dirs[0])
        if len(active_dirs) == 1:
            return snapshot_df
        changes_df = self.spark.read.schema(snapshot_df.schema).parquet(
            *active_dirs[1:]
        )
        matched_df = snapshot_df.join(changes_df, list(self.key), "left_semi")
        unmatched_df = snapshot_df.join(changes_df, list(self.key), "left_anti")
        return self.latest(changes_df.unionByName(matched_df)).unionByName(unmatched_df)

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Partial aggregation prevents hot keys from causing skew."""
        overwrite_cols = [
            name for name in df.columns if name not in {*self.key, *self.kept}
        ]
        version = struct(*self.version)
        latest_df = df.groupBy(*self.key).agg(
            max_by(struct(*overwrite_cols), version).alias("__winner"),
            *[
                max_by(name, when(col(name).isNotNull(), version)).alias(name)
                for name in self.kept
            ],
        )
        return latest_df.select(*self.key, *self.kept, "__winner.*").select(df.columns)

    def _append(self, df: DataFrame, kind: str) -> None:
        existing_dirs = Location(self.spark, self.path).glob("[0-9]*")
        next_seq = (
            int(existing_dirs[-1].path.rsplit("/", 1)[1].split("-")[0]) + 1
            if existing_dirs
            else 0
        )
        df.write.parquet(f"{self.path}/{next_seq:012d}-{kind}")

    def _current_folders(self) -> list[str]:
        """Return the paths of the latest committed snapshot and all committed changes after it."""
        committed_dirs = Location(self.spark, self.path).complete_folders()
        snapshot_indices = [
            index
            for index, path in enumerate(committed_dirs)
            if path.endswith(_SNAPSHOT)
        ]
        return committed_dirs[snapshot_indices[-1] :] if snapshot_indices else []
