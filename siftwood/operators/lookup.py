"""Skew-tolerant left join against a lookup table of any size with unique keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from siftwood.operators.frames import get_parallelism

KEY = "__lookup_key"
BROADCAST_BYTES = 64 << 20

# Keys that may account for this fraction of the rows are treated as hot, giving at most 1,000 hot keys.
_HOT_SHARE = 0.001


def lookup_join(
    rows: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    lookup_bytes: int,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df`` on ``key == KEY`` and drop the ``KEY`` column.

    ``lookup_bytes`` is the measured size of the lookup table. Small tables are broadcast. Large ones use
    a shuffle join, with hot keys (including null) salted to spread their rows across all cores.
    Pass ``same_keys`` to detect hot keys from a DataFrame that is cheaper to scan than ``rows``.
    """
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key == col(KEY), "left").drop(KEY)

    hashes_df = (rows if same_keys is None else same_keys).select(
        xxhash64(key).alias("hash")
    )
    hot_hashes = hashes_df.freqItems(["hash"], _HOT_SHARE).first()[0]
    n_buckets = get_parallelism(rows.sparkSession)
    # Salt by partition ID, since nothing else distinguishes duplicate rows.
    salt = when(
        xxhash64(key).isin(hot_hashes), spark_partition_id() % n_buckets
    ).otherwise(0)
    max_salt = when(xxhash64(KEY).isin(hot_hashes), n_buckets - 1).otherwise(0)
    salted_lookup_df = lookup_df.withColumn(
        "__table_lane", explode(sequence(lit(0), max_salt))
    )
    join_condition = (key == col(KEY)) & (col("__lane") == col("__table_lane"))
    return (
        rows.withColumn("__lane", salt)
        .join(salted_lookup_df, join_condition, "left")
        .drop(KEY, "__lane", "__table_lane")
    )
