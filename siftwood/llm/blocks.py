"""Corpus storage in compressed blocks of whole documents, with corpus-wide key counts.

Operators that need a lookup for every window of every document batch their requests by block. Responses
are returned in request order, so neither needs to carry a document id or a position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id

from siftwood.llm.frames import count_partitions
from siftwood.llm.kernels.ragged import count_values
from siftwood.llm.kernels.words import (
    slice_by_bytes,
    flatten_bytes,
    assign_shards,
    to_binary,
)
from siftwood.llm.parcels import (
    PARCEL_SCHEMA,
    Channel,
    map_shards,
    cogroup_shards,
    materialise_parcels,
)
from siftwood.operators.frames import get_parallelism, spread

BLOCK_BYTES = 2 << 20
KEYS_PER_SHARD = 1 << 20

# Counts are capped at this value.
MAX_COUNT = np.iinfo(np.uint16).max

_COUNTS = Channel("counts", key=np.uint32, count=np.uint16)
_TOTALS = Channel("totals", count=np.uint16)

KeyCountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents sorted by id."""

    number: int
    ids: np.ndarray
    texts: pa.BinaryArray


@dataclass(frozen=True)
class KeyCounts:
    """Corpus-wide occurrence counts for the keys in each block."""

    answers: DataFrame
    shards: int


class BlockStore:
    """Materialises ``doc_id`` and ``text`` to scratch storage so that every pass and retry sees the same blocks."""

    def __init__(self, documents_df: DataFrame):
        blocks_df = documents_df.mapInArrow(
            _serialize_blocks,
            "n_bytes long, ids array<long>, bounds array<long>, text binary",
        )
        self.table = materialise_parcels(
            blocks_df.withColumn("shard", monotonically_increasing_id())
        )
        self.count, self.n_bytes = self.table.agg(
            count("*"), coalesce(F.sum("n_bytes"), lit(0))
        ).first()

    def count_keys(
        self,
        extract_keys: Callable[[pa.BinaryArray], np.ndarray],
        bytes_per_key: float,
        aggregate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> KeyCounts:
        """Count 64-bit hashes, pre-aggregating within each block and then aggregating by shard.

        ``aggregate`` receives a shard's keys and their per-block counts and returns a total for each entry.
        Keys are truncated to 32 bits within a shard, so about one total in 4,000 is inflated by a hash
        collision. Totals never undercount, and all blocks get the same total for the same key.
        """
        n_shards = count_partitions(
            self.n_bytes / bytes_per_key,
            KEYS_PER_SHARD,
            get_parallelism(self.table.sparkSession),
        )

        def emit_counts(batches):
            for block in (
                block for batch in batches for block in _deserialize_blocks(batch)
            ):
                keys, counts = count_values(
                    _to_sharded_keys(extract_keys(block.texts), n_shards)
                )
                yield _COUNTS.send(
                    keys >> 32,
                    block.number,
                    key=keys,
                    count=np.minimum(counts, MAX_COUNT),
                )

        def emit_totals(shard, parcels):
            request = _COUNTS.read(parcels)
            yield _TOTALS.send(
                request.sender,
                shard,
                count=np.minimum(aggregate(request.key, request.count), MAX_COUNT),
            )

        return KeyCounts(
            materialise_parcels(
                map_shards(
                    spread(self.table).mapInArrow(emit_counts, PARCEL_SCHEMA),
                    n_shards,
                    emit_totals,
                )
            ),
            n_shards,
        )

    def with_counts(
        self,
        counts: KeyCounts,
        func: Callable[[DocumentBlock, KeyCountLookup], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, passing a lookup from keys to their corpus-wide totals.

        The lookup must be called with all the keys that were counted for that block.
        """
        n_shards = counts.shards

        def process_block(block, parcels):
            def lookup_totals(keys):
                sharded_keys, inverse = np.unique(
                    _to_sharded_keys(keys, n_shards), return_inverse=True
                )
                return _TOTALS.answers(parcels, sharded_keys >> 32).count[inverse]

            return func(block, lookup_totals)

        return self.with_rows(counts.answers, process_block, schema)

    def with_rows(
        self,
        rows: DataFrame,
        func: Callable[[DocumentBlock, pa.Table], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and the rows whose ``shard`` matches its block number."""
        return cogroup_shards(
            self.table,
            rows,
            self.count,
            lambda _, left, right: func(*_deserialize_blocks(left), right),
            schema,
        )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts by key and return each entry's group total."""
    _, inverse = np.unique(keys, return_inverse=True)
    return np.bincount(inverse, counts)[inverse]


def _to_sharded_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (assign_shards(keys, n_shards) << 32) | keys.astype(np.uint32)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], BLOCK_BYTES):
            rows = batch[chunk].sort_by("doc_id")
            data, offsets = flatten_bytes(rows["text"])
            ids = rows["doc_id"].to_numpy()
            yield pa.record_batch(
                {
                    "n_bytes": [len(data)],
                    "ids": [ids],
                    "bounds": [offsets],
                    "text": [compress(data)],
                }
            )


def _deserialize_blocks(rows: pa.RecordBatch | pa.Table) -> Iterator[DocumentBlock]:
    for block_no, ids, offsets, compressed in zip(
        rows["shard"], rows["ids"], rows["bounds"], rows["text"]
    ):
        texts = to_binary(
            zstandard.decompress(compressed.as_buffer()), offsets.values.to_numpy()
        )
        yield DocumentBlock(block_no.as_py(), ids.values.to_numpy(), texts)
