"""Checkpoint and trigger configuration for streaming queries."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# There is no watermark, so that late messages always count. IDs stay in state forever and would outgrow the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger for a streaming query.

    With an ``interval`` such as "1 minute", the query keeps running on a processing-time trigger.
    Otherwise it processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def start_with_large_state(
        self, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start the query with RocksDB defaults for unset state store options, then restore the session config."""
        with _settings_lock:
            unset_keys = [
                key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
                return self.start(writer)
            finally:
                for key in unset_keys:
                    spark.conf.unset(key)
