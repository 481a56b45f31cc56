"""Deduplicate redelivered messages in a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_by_id(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Keep the first message per ID, regardless of how late or how often duplicates arrive.

    Streaming deduplication has no map-side combine, so a message redelivered millions of times
    would overload a single task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_col]
            yield batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )
