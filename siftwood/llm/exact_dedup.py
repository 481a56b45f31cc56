"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition sorts its digests into a run. In each round, groups of ``radix`` nodes split their runs at
the same digest boundaries, exchange the slices and merge the ones they receive. For a given digest, the
merges form a binomial tree over the partitions. Each round also narrows a node's digest range, so no
node holds more than about one partition of data.

A merge keeps one entry per text, with the smallest identifier and the duplicate count, so even a large
group is reduced to one entry per partition before the shuffle. Runs are sorted by a 64-bit digest, and two
entries merge only if their text lengths and independent SHA-256 hashes also match. The tree merge shuffles
no text. As a final check, the texts in each group are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from siftwood.llm.frames import broadcast_if_small, salted_lookup, settle
from siftwood.llm.kernels.ragged import flag_run_starts, find_runs
from siftwood.llm.kernels.words import flatten_bytes, assign_shards, to_binary
from siftwood.llm.parcels import PARCEL_SCHEMA, Channel, map_shards
from siftwood.operators.frames import spread

# Fields are big-endian so that sorting entries by their bytes is equivalent to sorting by their fields.
_ENTRY = np.dtype(
    [("digest", ">u8"), ("length", ">u8"), ("sha256", "V32")]
    + [("rank", ">u8"), ("doc_id", ">u8"), ("row", ">u8"), ("copies", ">u8")]
)
_RUNS = Channel("runs", entry=_ENTRY)
_SIGN = np.uint64(1 << 63)
_KEEPER = "digest long, length long, sha256 binary, keep_id long, keep_row long, group_size long"

# ``monotonically_increasing_id`` stores the partition id above this many low-order bits.
_ROW_BITS = 33


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace."""
    for character in "\t\n\v\f\r ":
        text = replace(text, lit(character))
    return text


def find_exact_copies(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefer_longest: bool = True,
    radix: int = 4,
    compare_texts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose texts are equal after ``normalise`` and select one per group to keep.

    With ``prefer_longest``, the document with the most code points in its original text is kept. Otherwise,
    and on ties, the smallest id is kept. ``radix`` is the number of partitions that exchange runs in a round.
    ``compare_texts`` rereads the duplicates and raises an error if texts within a group differ. Disable it
    to rely on SHA-256 and skip that pass.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256``, the
    digest of the normalised text.

    Null and empty texts form one group, and long texts are not truncated. Rows with a null id are
    dropped. Duplicate rows are each counted and returned, and exactly one row per group is ``kept``. Other
    columns are ignored. Empty input returns an empty result.
    """
    if radix < 2:
        raise ValueError("At least two partitions must exchange runs")
    text = coalesce(col(text_col).cast("string"), lit(""))
    texts = documents.select(
        col(id_col).cast("long").alias("doc_id"), text.alias("text")
    ).dropna()
    normalised_text = normalise(col("text")).alias("normal")
    rank = (-length("text") if prefer_longest else lit(0)).cast("long").alias("rank")
    normalised = spread(texts).select(
        normalised_text, rank, "doc_id", monotonically_increasing_id().alias("row")
    )
    fingerprints = settle(
        normalised.select(*_fingerprint("normal"), "rank", "doc_id", "row")
    )
    join_key = struct("digest", "length", "sha256").alias("identity")
    representatives = settle(tree_merge_fingerprints(fingerprints, radix)).select(
        join_key, "keep_id", "keep_row", "group_size"
    )
    matched = salted_lookup(
        fingerprints.select(join_key, "doc_id", "row"),
        representatives,
        "identity",
        "row",
    )
    if compare_texts:
        matched = settle(matched)
        duplicate_ids = broadcast_if_small(
            matched.filter(col("group_size") > 1).select("doc_id")
        )
        _require_equal_texts(
            texts.join(duplicate_ids, "doc_id", "left_semi").select(normalised_text)
        )
    return matched.select(
        "doc_id",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("keep_row", "row") == col("row")).alias("kept"),
        "identity.sha256",
    )


def tree_merge_fingerprints(fingerprints: DataFrame, radix: int) -> DataFrame:
    """Return the representative entry for each text that has duplicates.

    A node id has one base-``radix`` digit per round. It starts as the partition id,
    and each round replaces one digit with the next most significant digit of the digest.
    """
    n_partitions = ((fingerprints.agg(F.max("row")).first()[0] or 0) >> _ROW_BITS) + 1
    n_rounds = 1
    while radix**n_rounds < n_partitions:
        n_rounds += 1

    def exchange_run(run: np.ndarray, node_id: int, level: int) -> pa.RecordBatch:
        stride = radix**level
        digit = assign_shards(run["digest"], stride * radix) % radix
        return _RUNS.send(
            node_id + (digit - node_id // stride % radix) * stride, node_id, entry=run
        )

    def merge_leaf_runs(batches):
        for entries in map(_encode_entries, batches):
            node_ids = _decode_int64(entries["row"]) >> _ROW_BITS
            for start, size in zip(*find_runs(flag_run_starts(node_ids))):
                yield exchange_run(
                    merge_sorted_runs(entries[start : start + size]), node_ids[start], 0
                )

    def make_merge_step(level):
        return lambda node_id, parcels: [
            exchange_run(merge_sorted_runs(_RUNS.read(parcels).entry), node_id, level)
        ]

    parcels = fingerprints.mapInArrow(merge_leaf_runs, PARCEL_SCHEMA)
    for level in range(1, n_rounds):
        parcels = map_shards(parcels, radix**n_rounds, make_merge_step(level))
    return map_shards(parcels, radix**n_rounds, _merge_root_runs, _KEEPER)


def merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs, keeping the first entry and the total count for each fingerprint.

    NumPy's stable sort uses Timsort for byte strings, so it detects the existing runs and only merges them.
    """
    merged = np.sort(entries.view(f"S{_ENTRY.itemsize}"), kind="stable").view(_ENTRY)
    group_starts, _ = find_runs(
        flag_run_starts(merged["digest"])
        | flag_run_starts(merged["length"])
        | flag_run_starts(merged["sha256"])
    )
    deduplicated = merged[group_starts]
    deduplicated["copies"] = np.add.reduceat(merged["copies"], group_starts)
    return deduplicated


def _fingerprint(text: str) -> list[Column]:
    return [
        xxhash64(text).alias("digest"),
        octet_length(text).cast("long").alias("length"),
        unhex(sha2(text, 256)).alias("sha256"),
    ]


def _require_equal_texts(duplicates: DataFrame) -> None:
    """Raise if texts with the same fingerprint differ. Each task shuffles only a group's minimum and maximum."""
    comparisons = duplicates.groupBy(*_fingerprint("normal")).agg(
        (F.min("normal") != F.max("normal")).alias("differ")
    )
    if comparisons.filter("differ").count():
        raise RuntimeError("Different texts have the same length and digests")


def _encode_entries(fingerprints: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(len(fingerprints), _ENTRY)
    for name in ("digest", "length", "rank", "doc_id", "row"):
        entries[name] = fingerprints[name].to_numpy().view(np.uint64) ^ _SIGN
    entries["sha256"] = flatten_bytes(fingerprints["sha256"])[0].view("V32")
    entries["copies"] = 1
    return entries


def _decode_int64(field: np.ndarray) -> np.ndarray:
    return (field ^ _SIGN).view(np.int64)


def _merge_root_runs(_: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
    run = merge_sorted_runs(_RUNS.read(parcels).entry)
    run = run[run["copies"] > 1]
    yield pa.record_batch(
        {
            "digest": _decode_int64(run["digest"]),
            "length": _decode_int64(run["length"]),
            "sha256": to_binary(run["sha256"].tobytes(), np.arange(len(run) + 1) * 32),
            "keep_id": _decode_int64(run["doc_id"]),
            "keep_row": _decode_int64(run["row"]),
            "group_size": run["copies"].astype(np.int64),
        }
    )
