"""Streaming inference that maintains the latest prediction per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siftwood.operators.classifier import Classifier
from siftwood.operators.cleaning import select_columns
from siftwood.sources.keyed_table import KeyedTable
from siftwood.streaming.schedule import Schedule


def score_feed(
    stream_df: DataFrame, model: Classifier, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Score the latest message per key in each micro-batch and upsert ``probabilities`` and ``predicted``."""
    passthrough_cols = [*table.key, *table.version]
    input_df = select_columns(
        stream_df, dict.fromkeys([*passthrough_cols, *model.inputs])
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            model.score(table.latest(batch_df)).select(
                *passthrough_cols, "probabilities", "predicted"
            )
        )

    return schedule.start(input_df.writeStream.foreachBatch(upsert_batch))
