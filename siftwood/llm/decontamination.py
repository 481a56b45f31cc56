"""Benchmark contamination detection using an Aho-Corasick automaton (Aho and Corasick, 1975).

Every word n-gram of every benchmark item is a pattern. Each document is normalised in the same way and
scanned once, and matches are mapped back to offsets in the original text. The corpus is not shuffled.

Normalisation encodes each word as two symbols derived from its index in the benchmark vocabulary. This
reduces the automaton and the scanned text to about a third of their plain-text size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from siftwood.llm.frames import count_partitions, apply_text_udf, total, utf8
from siftwood.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    merge_spans,
    expand_ranges,
    count_values,
)
from siftwood.llm.kernels.words import (
    ALPHANUMERIC,
    Words,
    lookup_codes,
    encode,
    flatten_bytes,
    split_words,
)
from siftwood.operators.frames import broadcast_with_classes
from siftwood.sources.workspace import materialise

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_MATCHES_SCHEMA = (
    f"struct<n_words: long, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"
)


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    output_col: str = "contamination",
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Add a struct column describing where each document overlaps the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window`` consecutive words from one of an item's text columns, such as its question or
    answer; a shorter text forms a single window. The struct contains ``n_words``, ``n_hit`` (words
    covered by any matching window), ``item_ids`` (sorted as strings) and ``spans``: the maximal runs
    of matched words, as half-open ranges of word offsets and of code point offsets in the original text.

    An automaton uses about 200 times as much memory as its input text. If the benchmark text exceeds
    ``automaton_bytes``, it is hash-partitioned into chunks of that size, each with its own automaton and scan.

    Null or empty texts and items have no words and match nothing. Long texts are not truncated.
    All rows are preserved, including duplicates, as are all columns except an existing ``output_col``.
    Items that share an id are listed once; items with a null id produce matches but are not listed. An
    empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = explode(array(*map(utf8, item_text_cols)))
    items = benchmark.select(
        col(item_col).cast("string").alias("item_id"), texts.alias("text")
    ).distinct()
    n_scans = count_partitions(total(items, F.length("text")), automaton_bytes)
    result = col(output_col)
    for scan_index in range(n_scans):
        scan_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_scans)) == scan_index
        )
        matches = _find_benchmark_matches(scan_items, window, text_col)
        if scan_index:
            documents = materialise(documents).withColumn(
                output_col, array(result, matches)
            )
            matches = _merge_matches(result[0], result[1])
        documents = documents.withColumn(output_col, matches)
    n_hit = aggregate(
        result.spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return documents.withColumn(output_col, result.withField("n_hit", n_hit))


class BenchmarkAutomaton:
    """An Aho-Corasick automaton that tracks the word count and source items of each pattern."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        codes, self.vocabulary = encode(words.strings())
        normalised = self._spell(codes)
        item_ids = items["item_id"].to_pylist()
        self.item_ids = sorted({item_id for item_id in item_ids if item_id is not None})
        index_by_id = {item_id: index for index, item_id in enumerate(self.item_ids)}
        items_by_pattern: dict[str, set[int]] = {}
        for item_id, first, end in zip(item_ids, words.bounds, words.bounds[1:]):
            length = min(window, end - first)
            for start in range(first, end - length + 1) if length else ():
                item_indices = items_by_pattern.setdefault(
                    normalised[2 * start : 2 * (start + length)], set()
                )
                if item_id is not None:
                    item_indices.add(index_by_id[item_id])

        self.pattern_words = np.array(
            [len(pattern) // 2 for pattern in items_by_pattern], np.int64
        )
        self.source_bounds = lengths_to_offsets(
            np.array(
                [len(item_indices) for item_indices in items_by_pattern.values()],
                np.int64,
            )
        )
        self.sources = np.array(
            [
                index
                for item_indices in items_by_pattern.values()
                for index in item_indices
            ],
            np.int64,
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, pattern in enumerate(items_by_pattern):
            self.automaton.add_word(pattern, index)
        self.automaton.make_automaton()

    def scan(self, texts: pa.BinaryArray) -> pa.StructArray:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        normalised = self._spell(lookup_codes(words.strings(), self.vocabulary))
        matches = self.automaton.iter(normalised) if len(self.pattern_words) else ()
        last_symbols, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        ends = last_symbols // 2 + 1
        starts = ends - self.pattern_words[pattern_ids]
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        within_one_text = ends <= words.bounds[text_indices + 1]
        text_indices, starts, ends, pattern_ids = (
            column[within_one_text]
            for column in (text_indices, starts, ends, pattern_ids)
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            item_ids=self._items(text_indices, pattern_ids, len(texts)),
            spans=_original_spans(texts, words, starts, ends),
        )

    def _spell(self, codes: np.ndarray) -> str:
        """Encode each word as two symbols from disjoint ranges, so only whole words match. Code -1 is out of vocabulary."""
        base = math.isqrt(len(self.vocabulary)) + 1
        high, low = np.divmod(codes + 1, base)
        return (
            np.column_stack([1 + base + high, 1 + low])
            .astype("<u2")
            .tobytes()
            .decode("utf-16-le")
        )

    def _items(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        text_indices, pattern_ids = np.divmod(
            count_values(text_indices << 32 | pattern_ids)[0], 1 << 32
        )
        sizes = np.diff(self.source_bounds)[pattern_ids]
        item_indices = self.sources[
            expand_ranges(self.source_bounds[pattern_ids], sizes)
        ]
        text_indices, item_indices = np.divmod(
            count_values(np.repeat(text_indices, sizes) << 32 | item_indices)[0],
            1 << 32,
        )
        return to_list_array(
            text_indices,
            n_texts,
            pa.array([self.item_ids[index] for index in item_indices], pa.string()),
        )


def _find_benchmark_matches(items: DataFrame, window: int, text_col: str) -> Column:
    automaton = broadcast_with_classes(
        items.sparkSession, BenchmarkAutomaton(items.toArrow(), window)
    )
    return apply_text_udf(
        lambda texts: automaton.value.scan(texts), _MATCHES_SCHEMA, text_col
    )


def _original_spans(
    texts: pa.BinaryArray, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    text_indices, starts, ends = merge_spans(starts, ends, words.bounds)
    data, text_offsets = flatten_bytes(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets):
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_starts = to_code_point_offsets(text_offsets[text_indices])
    spans = to_struct_array(
        first_word=starts - words.bounds[text_indices],
        end_word=ends - words.bounds[text_indices],
        start=to_code_point_offsets(words.starts[starts]) - text_starts,
        end=to_code_point_offsets(words.ends[ends - 1]) - text_starts,
    )
    return to_list_array(text_indices, len(texts), spans)


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge the matches from two automata for the same text."""

    def merge_span(acc, span):
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", span.end_word).withField("end", span.end)
        merged_span = when(span.end_word > last.end_word, extended).otherwise(last)
        updated_spans = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(span.first_word <= last.end_word, updated_spans).otherwise(
            array_append(acc, span)
        )

    return struct(
        left.n_words.alias("n_words"),
        sort_array(array_union(left.item_ids, right.item_ids)).alias("item_ids"),
        aggregate(
            sort_array(concat(left.spans, right.spans)),
            array().cast(_SPANS_SCHEMA),
            merge_span,
        ).alias("spans"),
    )
