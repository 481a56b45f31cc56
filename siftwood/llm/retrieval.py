"""Exact BM25 search over a sharded index, using batches of corpus documents (seeds) as queries.

One shuffle partitions the query terms by seed group, and tasks encode and compress them for broadcast.
Each task keeps the top candidates from the shards it reads, and a second shuffle merges the per-task
lists. Every unused document is scored against all terms of every seed. A task holds only one unpacked
seed group and one index segment in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from siftwood.llm.kernels.bm25 import (
    Bm25,
    PostingsShard,
    QueryBatch,
    IndexSegment,
    WeightedShard,
    top_k_documents,
)
from siftwood.llm.kernels.ragged import (
    lengths_to_offsets,
    lookup_sorted,
    offsets_to_sequence_ids,
    slice_by_budget,
)
from siftwood.llm.memory import release_memory
from siftwood.llm.parcels import PARCEL_SCHEMA, Channel, map_shards, materialise_parcels
from siftwood.operators.frames import get_parallelism, broadcast_with_classes
from siftwood.sources.workspace import ScratchScope

# Index schema: one row per shard, with its document ids and token counts.
INDEX = "shard long, doc_ids array<long>, lengths array<long>, postings binary"

# Approximate token budget per seed group. A single task collects each group's terms.
TOKENS_PER_GROUP = 1 << 21

_QUERIES = "group long, queries binary"
_SEEDS = Channel("seeds", seed=np.uint32)
_TERMS = Channel("terms", seed=np.uint32, term=np.int64)
_CANDIDATES = Channel("candidates", key=np.int64)
_RANKINGS = Channel("rankings", document=np.uint32)


class CorpusIndex:
    """A BM25 index materialised in scratch space, with documents numbered in id order.

    Attributes:
        shards: The shard of each document.
        places: Each document's position within its shard.
        lengths: Each document's token count.
    """

    def __init__(self, rows: DataFrame, bm25: Bm25):
        self.spark = rows.sparkSession
        self.bm25 = bm25
        index_df = materialise_parcels(rows)
        self._table = index_df.select("shard", "postings").coalesce(
            get_parallelism(self.spark)
        )
        metadata = index_df.drop("postings").toArrow().sort_by("shard")
        shards = metadata["shard"].to_numpy()
        sizes = pc.list_value_length(metadata["doc_ids"]).to_numpy()
        id_order = np.argsort(
            pc.list_flatten(metadata["doc_ids"]).to_numpy(), kind="stable"
        )
        self.shards = np.repeat(shards.astype(np.uint32), sizes)[id_order]
        self.places = np.concatenate(
            [np.arange(size, dtype=np.uint32) for size in sizes]
        )[id_order]
        self.lengths = pc.list_flatten(metadata["lengths"]).to_numpy()[id_order]
        doc_numbers = np.split(
            np.argsort(id_order).astype(np.uint32), np.cumsum(sizes)[:-1]
        )
        self._numbers = broadcast_with_classes(
            self.spark, dict(zip(shards.tolist(), doc_numbers))
        )

    def search(
        self, seeds: np.ndarray, is_unused: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return one row per seed with its top ``depth`` documents among ``is_unused``. Ties go to the smaller id."""
        groups = lengths_to_offsets(
            [
                chunk.stop - chunk.start
                for chunk in slice_by_budget(self.lengths[seeds], TOKENS_PER_GROUP)
            ]
        )
        with ScratchScope(self.spark):
            terms_df = self._table.mapInArrow(
                partial(_extract_seed_terms, self._numbers, seeds, groups),
                PARCEL_SCHEMA,
            )
            queries_df = map_shards(
                terms_df, len(groups) - 1, partial(_pack_queries, groups), _QUERIES
            )
            queries = (
                materialise_parcels(queries_df)
                .toArrow()
                .sort_by("group")["queries"]
                .to_pylist()
            )
            request = self.spark.sparkContext.broadcast(
                (queries, groups, np.packbits(is_unused))
            )
            try:
                lanes = min(get_parallelism(self.spark), len(seeds))
                candidates_df = self._table.mapInArrow(
                    partial(_rank, self._numbers, request, self.bm25, depth, lanes),
                    PARCEL_SCHEMA,
                )
                rankings_df = materialise_parcels(
                    map_shards(candidates_df, lanes, partial(_merge_rankings, depth))
                )
                return _RANKINGS.read(rankings_df.toArrow()).document.reshape(
                    len(seeds), depth
                )
            finally:
                request.destroy()
                pa.default_memory_pool().release_unused()


def _iter_shards(
    numbers: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, PostingsShard]]:
    for batch in batches:
        release_memory()
        for shard, packed_postings in zip(
            batch["shard"].to_pylist(), batch["postings"]
        ):
            yield numbers.value[shard].astype(np.int64), PostingsShard.unpack(
                packed_postings.as_py()
            )


def _extract_seed_terms(
    numbers: Broadcast,
    seeds: np.ndarray,
    groups: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(seeds)
    seed_to_group = offsets_to_sequence_ids(groups)
    for doc_numbers, postings in _iter_shards(numbers, batches):
        positions = lookup_sorted(seeds[order], doc_numbers)
        seed_postings = postings.only(positions >= 0)
        seed_indices = order[positions[positions >= 0]]
        posting_to_seed = seed_indices[seed_postings.documents]
        yield _TERMS.send(
            seed_to_group[posting_to_seed],
            0,
            seed=posting_to_seed,
            term=np.repeat(seed_postings.terms, seed_postings.sizes),
        )
        # A group must be ranked even if none of its seeds has a term.
        yield _SEEDS.send(seed_to_group[seed_indices], 0, seed=seed_indices)


def _pack_queries(
    groups: np.ndarray, group: int, parcels: pa.Table
) -> Iterator[pa.RecordBatch]:
    seed_terms, (start, stop) = _TERMS.read(parcels), groups[group : group + 2].tolist()
    queries = QueryBatch.of(seed_terms.seed - start, seed_terms.term, stop - start)
    yield pa.record_batch({"group": [group], "queries": [queries.pack()]})


def _rank(
    numbers: Broadcast,
    request: Broadcast,
    bm25: Bm25,
    depth: int,
    lanes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    queries, groups, unused_bitmap = request.value
    top_keys = np.full((groups[-1], depth), -1, np.int64)
    is_unused = np.unpackbits(unused_bitmap).view(bool)
    shards = (
        WeightedShard.of(
            postings.only(is_unused[doc_numbers]),
            doc_numbers[is_unused[doc_numbers]],
            bm25,
        )
        for doc_numbers, postings in _iter_shards(numbers, batches)
        if is_unused[doc_numbers].any()
    )
    while segment := IndexSegment.take(shards):
        for packed_queries, group_top_keys in zip(
            queries, np.split(top_keys, groups[1:-1])
        ):
            release_memory()
            QueryBatch.unpack(packed_queries).improve(group_top_keys, segment)
        # Release the segment so it does not stay in memory while the next one is built.
        del segment
        release_memory()
    # Sort each row, because the order left by partial sorting depends on the segments.
    top_keys.sort(axis=1)
    for lane, keys in enumerate(np.array_split(top_keys, lanes)):
        yield _CANDIDATES.send(lane, 0, key=keys.ravel())


def _merge_rankings(
    depth: int, lane: int, parcels: pa.Table
) -> Iterator[pa.RecordBatch]:
    release_memory()
    candidate_lists = (
        _CANDIDATES.read(parcels.slice(task, 1)).key.reshape(-1, depth)
        for task in range(len(parcels))
    )
    top_keys = reduce(
        lambda acc, candidates: np.partition(np.hstack([acc, candidates]), depth)[
            :, depth:
        ],
        candidate_lists,
    )
    yield _RANKINGS.send(0, lane, document=top_k_documents(top_keys, depth).ravel())
