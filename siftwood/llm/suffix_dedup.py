"""Exact byte-level substring deduplication (Lee et al., 2022) using a sharded, hash-based suffix sort.

Suffixes with the same first ``length`` bytes have the same anchor, so the suffix array is partitioned by
anchor and built in independent shards. A suffix whose anchor occurs only once in the corpus cannot be a
duplicate and is never shuffled. Within a sorted shard, equal strings are adjacent, earliest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftwood.llm import excerpts
from siftwood.llm.blocks import DocumentBlock, BlockStore, KeyCountLookup, sum_by_key
from siftwood.llm.frames import select_texts
from siftwood.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flag_run_starts,
    spans_to_mask,
    merge_spans,
    expand_ranges,
    find_runs,
)
from siftwood.llm.kernels.suffix_sort import flag_duplicate_strings
from siftwood.llm.kernels.words import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    sliding_min,
    to_binary,
    window_starts,
)

_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"

# Number of positions per chunk during anchor selection, sized to keep the arrays in the CPU cache.
_STRIDE = 1 << 15


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. They may overlap, but never cross a
    document boundary.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal half-open
    byte ranges) and ``kept``. ``kept`` is binary because a removal may split a multi-byte character.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are not
    truncated. Rows with a null id are dropped. Rows with duplicate ids each produce a result, and one of
    them is treated as the earliest. Other columns are ignored. Empty input gives an empty result.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    matcher = _ByteWindows(length, excerpts.CROWDED)
    blocks = BlockStore(select_texts(documents, id_col, text_col))
    anchor_counts = blocks.count_keys(
        lambda texts: matcher.anchored(texts)[0], length / 3, sum_by_key
    )
    return blocks.with_rows(
        excerpts.find_repeated_spans(blocks, anchor_counts, matcher),
        _remove_spans,
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _ByteWindows:
    length: int
    crowded: int

    def anchored(
        self, texts: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor hash, start and length of each run of windows sharing an anchor occurrence."""
        data, offsets = flatten_bytes(texts)
        runs = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        anchor_bytes = max(8, self.length // 3 // 8 * 8)
        position_mask = np.uint64((1 << (_STRIDE + self.length).bit_length()) - 1)
        for chunk_start in range(0, len(data) - self.length + 1, _STRIDE):
            chunk = data[chunk_start : chunk_start + _STRIDE + self.length - 1]
            hashes = _hash_windows(
                chunk, slice(len(chunk) - anchor_bytes + 1), anchor_bytes
            )
            # Pack the position into the low bits so that ties within a window resolve to the leftmost anchor.
            packed_hashes = hashes & ~position_mask | np.arange(
                len(hashes), dtype=np.uint64
            )
            positions = window_starts(
                np.clip(offsets - chunk_start, 0, len(chunk)), self.length
            )
            minimisers = sliding_min(packed_hashes, self.length - anchor_bytes + 1)[
                positions
            ]
            run_starts, run_lengths = find_runs(flag_run_starts(minimisers))
            runs.append(
                (
                    mix64(hashes[minimisers[run_starts] & position_mask]),
                    positions[run_starts] + chunk_start,
                    run_lengths,
                )
            )
        return tuple(map(np.concatenate, zip(*runs)))

    def candidates(
        self, texts: pa.BinaryArray, lookup_counts: KeyCountLookup
    ) -> tuple[np.ndarray, ...]:
        data, _ = flatten_bytes(texts)
        anchors, starts, run_lengths = self.anchored(texts)
        counts = lookup_counts(anchors)
        anchors, starts, run_lengths, counts = (
            column[counts > 1] for column in (anchors, starts, run_lengths, counts)
        )
        ends = starts + run_lengths + self.length - 1
        is_duplicate = self._equal_earlier(data, starts, ends - starts, anchors)
        should_split = (counts > self.crowded) & ~is_duplicate
        split_starts = expand_ranges(starts[should_split], run_lengths[should_split])
        unsplit_runs = (
            column[~should_split] for column in (anchors, starts, ends, is_duplicate)
        )
        split_windows = (
            _hash_windows(data, split_starts, self.length),
            split_starts,
            split_starts + self.length,
            np.zeros(len(split_starts), bool),
        )
        return tuple(map(np.concatenate, zip(unsplit_runs, split_windows)))

    def copies(self, excerpts: pa.BinaryArray, anchors: np.ndarray) -> np.ndarray:
        data, offsets = flatten_bytes(excerpts)
        return self._equal_earlier(data, offsets[:-1], np.diff(offsets), anchors)

    def repeats(
        self, excerpts: pa.BinaryArray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(excerpts)
        starts = window_starts(offsets, self.length)
        anchors = np.repeat(anchors, np.diff(offsets) - self.length + 1)
        duplicate_starts = starts[
            self._equal_earlier(
                data, starts, np.full(len(starts), self.length), anchors
            )
        ]
        return duplicate_starts, duplicate_starts + self.length

    @staticmethod
    def _equal_earlier(
        data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Flag substrings equal to an earlier one, bucketing by anchor and 8-byte prefix before comparing."""
        return flag_duplicate_strings(
            data, starts, lengths, anchors ^ _hash_windows(data, starts, 8)
        )


def _hash_windows(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start position, reading eight bytes at a time."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = np.uint64(0)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes + uint64_view[offset:][starts]) * GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    return hashes * GOLDEN_RATIO_64


def _remove_spans(block: DocumentBlock, spans: pa.Table) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(block.texts)
    doc_indices, starts, ends = merge_spans(
        spans["start"].to_numpy(), spans["end"].to_numpy(), offsets
    )
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(doc_indices, ends - starts, len(block.ids)).astype(np.int64)
    removed_spans = to_struct_array(
        start=starts - offsets[doc_indices], end=ends - offsets[doc_indices]
    )
    yield pa.record_batch(
        {
            "doc_id": block.ids,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": to_list_array(doc_indices, len(block.ids), removed_spans),
            "kept": to_binary(
                data[~spans_to_mask(starts, ends, len(data))],
                lengths_to_offsets(n_bytes - n_removed),
            ),
        }
    )
