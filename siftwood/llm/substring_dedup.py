"""Exact word-window deduplication, using a count-min sketch to filter out most windows before comparison.

First pass: each block builds a sketch of its windows, and the sketches are summed (Cormode and
Muthukrishnan, 2005). The sketch is sharded by hash, so its width scales with the corpus and it is never
collected in one place. Per-block sketches are nearly empty, so they are shuffled in sparse form, as the
keys that index their cells.

Second pass: only windows with an estimated count of at least two are shuffled, and they are grouped by
their exact words. The sketch never underestimates, so no duplicate is missed, and hash collisions cannot
affect what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from siftwood.llm import excerpts
from siftwood.llm.blocks import DocumentBlock, BlockStore, KeyCountLookup
from siftwood.llm.frames import select_texts
from siftwood.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flag_run_starts,
    spans_to_mask,
    merge_spans,
    find_runs,
    sums,
)
from siftwood.llm.kernels.words import (
    encode,
    hash_strings,
    mix64,
    rolling_hashes,
    assign_shards,
    sliding_min,
    split_words,
    to_binary,
    window_starts,
)

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 20,
    sketch_depth: int = 4,
    cells_per_window: float = 4.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by document id, then
    by start position. The sketch's depth and width affect performance only, never the result.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open ranges
    of word positions) and ``text``, the remaining words joined by single spaces.

    Null or empty texts have no words, texts shorter than the window keep all their words, and long texts
    are not truncated. Rows with a null id are dropped. Rows with duplicate ids each produce a result, and
    one of them is treated as the earliest. Other columns are ignored. Empty input gives an empty result.
    """
    if window < 2 or sketch_depth < 1 or cells_per_window <= 0:
        raise ValueError(
            "A window needs two words, and the sketch a positive depth and width"
        )
    matcher = _WordWindows(window, excerpts.CROWDED)
    blocks = BlockStore(select_texts(documents, id_col, text_col))
    estimated_counts = blocks.count_keys(
        matcher.keys, 6, CountMinSketch(sketch_depth, cells_per_window).estimate
    )
    deduplicated_df = blocks.with_rows(
        excerpts.find_repeated_spans(blocks, estimated_counts, matcher),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return deduplicated_df.withColumn("text", rtrim(col("text").cast("string")))


@dataclass(frozen=True)
class CountMinSketch:
    """A single shard of the count-min sketch."""

    depth: int
    cells_per_key: float

    def estimate(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum the sparse per-block sketches and return each key's minimum count across the sketch rows."""
        width = int(len(keys) * self.cells_per_key) + 1
        min_counts = np.full(len(keys), np.inf)
        for row in range(self.depth):
            cells = assign_shards(mix64(keys + np.uint64(row << 32)), width)
            np.minimum(min_counts, np.bincount(cells, counts)[cells], out=min_counts)
        return min_counts


@dataclass(frozen=True)
class _WordWindows:
    window: int
    crowded: int

    def keys(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return the sketch keys: one per window, plus one per run of windows that share an anchor."""
        words = split_words(texts)
        _, hashes, anchors, is_run_start = self._windows(words.hashes(), words.bounds)
        return np.concatenate([hashes, mix64(anchors[is_run_start])])

    def candidates(
        self, texts: pa.BinaryArray, lookup_counts: KeyCountLookup
    ) -> tuple[np.ndarray, ...]:
        words = split_words(texts)
        codes, vocabulary = encode(words.strings())
        positions, hashes, anchors, is_run_start = self._windows(
            hash_strings(vocabulary)[codes], words.bounds
        )
        window_counts, anchor_counts = np.split(
            lookup_counts(np.concatenate([hashes, mix64(anchors[is_run_start])])),
            [len(hashes)],
        )
        is_hot_anchor = (anchor_counts > self.crowded)[np.cumsum(is_run_start) - 1]
        is_candidate = window_counts > 1
        positions = positions[is_candidate]
        anchors = np.where(is_hot_anchor, hashes, anchors)[is_candidate]
        is_duplicate = self._seen_before(codes, positions)
        run_starts, run_lengths = find_runs(
            flag_run_starts(anchors)
            | flag_run_starts(is_duplicate)
            | flag_run_starts(positions - np.arange(len(positions)))
        )
        last_words = positions[run_starts] + run_lengths + self.window - 2
        return (
            anchors[run_starts],
            words.starts[positions[run_starts]],
            words.ends[last_words],
            is_duplicate[run_starts],
        )

    def copies(self, excerpts: pa.BinaryArray, anchors: np.ndarray) -> np.ndarray:
        return _flag_duplicates(excerpts)

    def repeats(
        self, excerpts: pa.BinaryArray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(excerpts)
        positions = window_starts(words.bounds, self.window)
        duplicate_starts = positions[
            self._seen_before(encode(words.strings())[0], positions)
        ]
        return (
            words.starts[duplicate_starts],
            words.ends[duplicate_starts + self.window - 1],
        )

    def _windows(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each window's start position, hash and anchor, and whether it starts a same-anchor run."""
        anchor_words = max(1, self.window // 4)
        positions = window_starts(offsets, self.window)
        anchors = sliding_min(
            rolling_hashes(word_hashes, anchor_words), self.window - anchor_words + 1
        )[positions]
        is_run_start = flag_run_starts(anchors) | flag_run_starts(
            positions - np.arange(len(positions))
        )
        return (
            positions,
            rolling_hashes(word_hashes, self.window)[positions],
            anchors,
            is_run_start,
        )

    def _seen_before(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Flag each window at ``positions`` whose words exactly match an earlier one."""
        if not len(positions):
            return np.zeros(0, bool)
        windows = sliding_window_view(codes, self.window)[positions]
        return _flag_duplicates(
            to_binary(windows, np.arange(len(windows) + 1) * windows[0].nbytes)
        )


def _flag_duplicates(strings: pa.BinaryArray) -> np.ndarray:
    """Flag every occurrence of a string after its first.

    Codes are assigned in order of first appearance, so only a first occurrence raises their running maximum.
    """
    return ~flag_run_starts(np.maximum.accumulate(encode(strings)[0]))


def _remove_spans(block: DocumentBlock, spans: pa.Table) -> Iterator[pa.RecordBatch]:
    words = split_words(block.texts)
    word_spans = [
        np.searchsorted(words.starts, spans[column].to_numpy())
        for column in ("start", "end")
    ]
    doc_indices, starts, ends = merge_spans(*word_spans, words.bounds)
    keep_mask = ~spans_to_mask(starts, ends, len(words.starts))
    n_words = np.diff(words.bounds)
    n_kept = sums(keep_mask, words.bounds)
    data, word_offsets = words.spaced(keep_mask)
    removed_spans = to_struct_array(
        start=starts - words.bounds[doc_indices], end=ends - words.bounds[doc_indices]
    )
    yield pa.record_batch(
        {
            "doc_id": block.ids,
            "n_words": n_words,
            "n_removed": n_words - n_kept,
            "removed": to_list_array(doc_indices, len(block.ids), removed_spans),
            "text": to_binary(data, word_offsets[lengths_to_offsets(n_kept)]),
        }
    )
