"""Batched shuffle for billions of small records, such as one per word, without per-record Spark row overhead.

A task packs all its records for one shard into a single row, a *parcel*, with one compressed cell per
column. Spark shuffles and groups those rows as usual. Operators choose the number of shards from the
size of their input, so a shard's parcels fit in memory regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siftwood.llm.frames import settle, choose_task_count
from siftwood.llm.kernels.ragged import lengths_to_offsets, flag_run_starts, find_runs
from siftwood.llm.kernels.words import flatten_bytes, split_words, append_space

PARCEL_SCHEMA = (
    "shard long, sender long, channel string, size long, cells array<binary>"
)

# Column type for words: non-empty strings without whitespace.
WORDS = "words"

# Parquet options for rows that are large and already compressed.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_RAW, _COMPRESSED = b"r", b"z"
_COMPRESSION_THRESHOLD_BYTES = 256


class Channel:
    """A named record type whose schema maps each column to a NumPy dtype or ``WORDS``."""

    def __init__(self, name: str, **columns):
        self.name = name
        self.columns = columns

    def send(self, shards: np.ndarray | int, sender: int, **columns) -> pa.RecordBatch:
        """Serialise records into one parcel per target shard, preserving their order within each shard."""
        if np.ndim(shards):
            if (shards[1:] < shards[:-1]).any():
                order = _stable_argsort(shards)
                shards, columns = shards[order], {
                    name: _take(values, order) for name, values in columns.items()
                }
            run_starts, sizes = find_runs(flag_run_starts(shards))
            target_shards = shards[run_starts]
        else:
            target_shards, sizes = np.array([shards]), np.array(
                [len(next(iter(columns.values())))]
            )
        cells = [
            _serialise_column(columns[name], dtype, lengths_to_offsets(sizes))
            for name, dtype in self.columns.items()
        ]
        return pa.record_batch(
            {
                "shard": target_shards.astype(np.int64),
                "sender": np.full(len(sizes), sender, np.int64),
                "channel": pa.repeat(self.name, len(sizes)),
                "size": sizes,
                "cells": pa.array(list(zip(*cells)), pa.list_(pa.binary())),
            }
        )

    def read(self, parcels: pa.Table) -> SimpleNamespace:
        """Deserialise this channel's records into one array per column plus ``sender``, sorted by sender."""
        selected = self.select(parcels).sort_by("sender")
        columns = {
            name: _deserialise_column(
                pc.list_element(selected["cells"], index).to_numpy(), dtype
            )
            for index, (name, dtype) in enumerate(self.columns.items())
        }
        return SimpleNamespace(
            sender=np.repeat(
                selected["sender"].to_numpy(), selected["size"].to_numpy()
            ),
            **columns,
        )

    def answers(self, parcels: pa.Table, request_shards: np.ndarray) -> SimpleNamespace:
        """Read one numeric response per record sent to ``request_shards``, in request order."""
        responses = self.read(parcels)
        indices = get_response_indices(request_shards)
        return SimpleNamespace(
            **{name: getattr(responses, name)[indices] for name in self.columns}
        )

    def select(self, parcels: pa.Table) -> pa.Table:
        return parcels.filter(pc.equal(parcels["channel"], self.name))


def get_response_indices(request_shards: np.ndarray) -> np.ndarray:
    """Return the index of the response to each record sent to ``request_shards``."""
    indices = np.empty(len(request_shards), np.int64)
    indices[_stable_argsort(request_shards)] = np.arange(len(request_shards))
    return indices


def filter_by_channels(parcels: DataFrame, *channels: Channel) -> DataFrame:
    return parcels.where(col("channel").isin([channel.name for channel in channels]))


def materialise_parcels(parcels: DataFrame) -> DataFrame:
    """Materialise rows that hold compressed cells."""
    return settle(parcels, LARGE_ROW_WRITE_OPTIONS)


def map_shards(
    df: DataFrame,
    n_shards: int,
    func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Call ``func`` with the id and rows of each shard."""
    output_schema = _arrow_schema(schema)

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in func(key[0].as_py(), pa.Table.from_batches(batches)):
            yield batch.cast(output_schema)
        pa.default_memory_pool().release_unused()

    return _group_by_shard(df, n_shards).applyInArrow(process_shard, schema)


def cogroup_shards(
    left_df: DataFrame,
    right_df: DataFrame,
    n_shards: int,
    func: Callable[[int, pa.Table, pa.Table], Iterable[pa.RecordBatch]],
    schema: str = PARCEL_SCHEMA,
) -> DataFrame:
    """Like ``map_shards``, but ``func`` also receives the shard's rows from ``right_df``, which may be empty."""
    output_schema = _arrow_schema(schema)

    def process_shard(key, left, right):
        batches = func(key[0].as_py(), left, right) if len(left) else []
        result = pa.Table.from_batches(
            [batch.cast(output_schema) for batch in batches], output_schema
        )
        pa.default_memory_pool().release_unused()
        return result

    return (
        _group_by_shard(left_df, n_shards)
        .cogroup(_group_by_shard(right_df.toDF(*right_df.columns), n_shards))
        .applyInArrow(process_shard, schema)
    )


def _group_by_shard(df: DataFrame, n_shards: int):
    # Compressed rows understate the work, so the partition count is fixed rather than left to adaptive execution.
    return df.repartition(
        choose_task_count(df.sparkSession, n_shards), "shard"
    ).groupBy(col("shard"))


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _stable_argsort(shards: np.ndarray) -> np.ndarray:
    """Argsort using the narrowest integer dtype, so NumPy can use radix sort, which is several times faster."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def _take(values: np.ndarray | pa.Array, indices: np.ndarray) -> np.ndarray | pa.Array:
    return values[indices] if isinstance(values, np.ndarray) else values.take(indices)


def _serialise_column(
    values: np.ndarray | pa.Array, dtype, offsets: np.ndarray
) -> list[bytes]:
    if isinstance(dtype, str):
        is_dictionary = isinstance(values, pa.DictionaryArray)
        delimited = (
            append_space(values.dictionary).take(values.indices)
            if is_dictionary
            else append_space(values)
        )
        data, word_offsets = flatten_bytes(delimited)
        byte_offsets = word_offsets[offsets].tolist()
    else:
        data = values.astype(np.dtype(dtype).base, copy=False)
        byte_offsets = (offsets * np.dtype(dtype).itemsize).tolist()
    raw = data.tobytes()
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        (
            _COMPRESSED + compress(raw[start:end])
            if end - start > _COMPRESSION_THRESHOLD_BYTES
            else _RAW + raw[start:end]
        )
        for start, end in zip(byte_offsets, byte_offsets[1:])
    ]


def _deserialise_column(cells: Iterable[bytes], dtype):
    decompress = zstandard.ZstdDecompressor().decompress
    raw = b"".join(
        [
            decompress(cell[1:]) if cell.startswith(_COMPRESSED) else cell[1:]
            for cell in cells
        ]
    )
    return (
        split_words(pa.array([raw], pa.binary())).strings()
        if isinstance(dtype, str)
        else np.frombuffer(raw, dtype)
    )
