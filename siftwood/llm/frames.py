"""DataFrame helpers shared by the corpus operators.

All operators read their input through ``select_texts``, so they handle edge cases consistently: null text
is treated as empty, rows with a null id are dropped, and other columns are ignored regardless of name.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from siftwood.llm.kernels.words import slice_by_bytes
from siftwood.operators.frames import get_parallelism
from siftwood.sources.workspace import materialise

# Maximum row count for broadcasting a narrow table of a few numeric columns.
BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
_SLICE_BYTES = 1 << 20

_settings_lock = threading.Lock()


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string").cast("binary"),
        lit(b""),
    )


def select_texts(
    documents: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id`` as long, ``text`` as binary and any extra columns, dropping rows with a null id."""
    _limit_arrow_batch_size(documents.sparkSession)
    selected = documents.select(
        col(id_col).cast("long").alias("doc_id"),
        utf8(text_col).alias("text"),
        *extra_cols,
    )
    return selected.filter(col("doc_id").isNotNull())


def total(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def count_partitions(
    total_size: float, partition_size: int, min_partitions: int = 1
) -> int:
    """Return the number of partitions of ``partition_size`` needed to hold ``total_size``."""
    return max(min_partitions, int(-(-total_size // partition_size)))


def choose_task_count(spark: SparkSession, shards: int) -> int:
    """Choose a task count for equal-sized shards that uses every core, scaling from 4 to 128 shards per task."""
    return max(
        2 * get_parallelism(spark),
        min(shards // 4, 32 * get_parallelism(spark)),
        shards // 128,
    )


def settle(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialise a DataFrame and have Spark immediately delete its shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    with _settings_lock:
        was_disabled = conf.get(_SHUFFLE_CLEANUP) == "false"
        conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialise(rows, options)
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP, "false")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if its row count is small. Otherwise Spark shuffles it."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, using salting to handle skewed join keys.

    The salt is a hash of ``salt_by``. Each lookup row is replicated only for the salts that occur with its key.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
    replicated_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "salt"], "left").drop("salt")


def apply_text_udf(
    batch_fn: Callable[[pa.BinaryArray], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``batch_fn`` to batches of complete texts as an Arrow UDF. Other columns stay in the JVM."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [batch_fn(texts[chunk]) for chunk in slice_by_bytes(texts, _SLICE_BYTES)]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return apply_in_chunks(utf8(text))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default is several times larger, and batches are off-heap."""
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
