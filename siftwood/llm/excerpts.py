"""Co-locate identical text windows without shuffling each window separately.

A window's *anchor* is its minimiser, the short substring with the lowest hash (Schleimer, Wilkerson and
Aiken, 2003), so identical windows have the same anchor. Adjacent windows usually share an anchor and are
shuffled together as one *excerpt*. Two measures limit skew from common passages: each block deduplicates
its excerpts before the shuffle, and windows with a hot anchor are partitioned individually by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftwood.llm.blocks import DocumentBlock, BlockStore, KeyCountLookup, KeyCounts
from siftwood.llm.frames import count_partitions, choose_task_count
from siftwood.llm.kernels.ragged import merge_spans, slice_by_budget
from siftwood.llm.kernels.words import (
    extract_byte_ranges,
    flatten_bytes,
    mix64,
    assign_shards,
)

# An anchor that occurs more often than this is treated as a hot key.
CROWDED = 16_000

# Corpus bytes per bucket, and the number of excerpts a bucket buffers before deduplicating.
BUCKET_BYTES = 2 << 20
PENDING_EXCERPTS = 50_000

# A null text marks an excerpt that is already known to be a duplicate.
_EXCERPT = "bucket long, anchor long, doc_id long, block long, start long, end long, text binary"
_SPAN = "shard long, start long, end long"


class WindowMatcher(Protocol):
    """Interface for a window deduplication strategy. All positions are byte offsets into the concatenated texts."""

    def candidates(
        self, texts: pa.BinaryArray, totals: KeyCountLookup
    ) -> tuple[np.ndarray, ...]:
        """Return the anchors, starts and ends of a block's excerpts, and a mask of those seen earlier in the block."""

    def copies(self, excerpts: pa.BinaryArray, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the excerpts that duplicate an earlier excerpt."""

    def repeats(
        self, excerpts: pa.BinaryArray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the windows that duplicate an earlier window."""


def find_repeated_spans(
    blocks: BlockStore, counts: KeyCounts, matcher: WindowMatcher
) -> DataFrame:
    """Return byte ranges, keyed by block, that cover every window with an earlier occurrence."""
    n_buckets = count_partitions(blocks.n_bytes, BUCKET_BYTES)

    def deduplicate_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _deduplicate_excerpts(batches, matcher)

    excerpts = blocks.with_counts(
        counts, lambda block, totals: _cut(block, totals, matcher, n_buckets), _EXCERPT
    )
    partitioned = excerpts.repartition(
        choose_task_count(excerpts.sparkSession, n_buckets), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(deduplicate_bucket, _SPAN)


def _cut(
    block: DocumentBlock, totals: KeyCountLookup, matcher: WindowMatcher, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(block.texts)

    def build_batch(anchors, starts, ends, texts):
        return pa.record_batch(
            {
                "bucket": assign_shards(mix64(anchors), n_buckets),
                "anchor": anchors.view(np.int64),
                "doc_id": block.ids[np.searchsorted(offsets, starts, side="right") - 1],
                "block": np.full(len(starts), block.number),
                "start": starts,
                "end": ends,
                "text": texts,
            }
        )

    anchors, starts, ends, is_duplicate = matcher.candidates(block.texts, totals)
    _, duplicate_starts, duplicate_ends = merge_spans(
        starts[is_duplicate], ends[is_duplicate], offsets
    )
    yield build_batch(
        (duplicate_starts + block.number).view(np.uint64),
        duplicate_starts,
        duplicate_ends,
        pa.nulls(len(duplicate_starts)),
    )
    anchors, starts, ends = (
        anchors[~is_duplicate],
        starts[~is_duplicate],
        ends[~is_duplicate],
    )
    for chunk in slice_by_budget(ends - starts, 1 << 20):
        yield build_batch(
            anchors[chunk],
            starts[chunk],
            ends[chunk],
            extract_byte_ranges(data, starts[chunk], ends[chunk]),
        )


def _deduplicate_excerpts(
    batches: Iterator[pa.RecordBatch], matcher: WindowMatcher
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans. Duplicates are dropped incrementally, so memory scales with distinct excerpts."""
    distinct_batches = []
    for batch in _coalesce_batches(batches):
        yield _to_span_batch(batch.filter(batch["text"].is_null()))
        excerpts = pa.concat_batches([*distinct_batches, batch.drop_null()])
        excerpts = excerpts.sort_by(
            [(name, "ascending") for name in ("doc_id", "block", "start")]
        )
        is_duplicate = matcher.copies(
            excerpts["text"], excerpts["anchor"].to_numpy().view(np.uint64)
        )
        yield _to_span_batch(excerpts.filter(is_duplicate))
        distinct_batches = [excerpts.filter(~is_duplicate)]
    for excerpts in distinct_batches:
        _, offsets = flatten_bytes(excerpts["text"])
        repeated_spans = matcher.repeats(
            excerpts["text"], excerpts["anchor"].to_numpy().view(np.uint64)
        )
        excerpt_indices, starts, ends = merge_spans(*repeated_spans, offsets)
        shift = excerpts["start"].to_numpy()[excerpt_indices] - offsets[excerpt_indices]
        yield pa.record_batch(
            {
                "shard": excerpts["block"].take(excerpt_indices),
                "start": starts + shift,
                "end": ends + shift,
            }
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= PENDING_EXCERPTS:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _to_span_batch(excerpts: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": excerpts["block"], "start": excerpts["start"], "end": excerpts["end"]}
    )
