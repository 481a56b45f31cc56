"""Near-duplicate detection using an exact, grouped prefix join on word shingles (Bouros, Ge and Mamoulis, 2012).

Shingles are sorted by ascending document frequency. Two similar sets must share one of their first few
shingles, called the *prefix*. Documents with the same prefix and set size form a *group*, which is
indexed once and passes or fails the size and position filters as a unit. Only group pairs that pass
are expanded into their members, whose full sets are then compared.

Candidate pairs are never materialised as rows. Groups that share prefix shingles are assigned to the same
*canopy*, large canopies are split into tiles, and a task joins two tiles. Thousands of near duplicates
produce millions of edges, but few are needed to find the connected components. Each canopy is therefore
joined first with a sample of its members, and then only with the members left outside its largest
component. No edge that could change the components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from siftwood.llm.blocks import DocumentBlock, BlockStore, KeyCountLookup, sum_by_key
from siftwood.llm.components import connected_components, local_connected_components
from siftwood.llm.frames import (
    broadcast_if_small,
    count_partitions,
    salted_lookup,
    settle,
    select_texts,
    total,
)
from siftwood.llm.kernels.prefix_join import (
    PrefixIndex,
    JaccardThreshold,
    verify_candidate_pairs,
)
from siftwood.llm.kernels.ragged import sums
from siftwood.llm.kernels.words import shingle_sets
from siftwood.llm.parcels import map_shards
from siftwood.sources.workspace import ScratchScope

# Approximate number of shingles per tile. Each set counts as at least ``_LEAST_WEIGHT`` shingles.
TILE_SHINGLES = 1 << 18
_LEAST_WEIGHT = 1024

# ``lone`` counts the shingles unique to a document, which are omitted from ``prefix`` and ``shingles``. A document
# whose prefix has only unique shingles cannot match any other, so its keys and arrays are null.
_SETS = "doc_id long, size long, lone long, set_key binary, group_key binary, prefix array<long>, shingles array<long>"


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct shingle sets. ``pairs`` has ``left``, ``right`` (the larger id) and ``similarity``.

    ``sets`` maps each candidate ``doc_id`` to its ``set_id``, the smallest id with the same shingle set.
    """

    pairs: DataFrame
    sets: DataFrame


def near_duplicate_components(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find connected components of documents whose shingle sets have Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Shingles are compared by 64-bit hash. The threshold check uses integer
    arithmetic, so a similarity exactly equal to the threshold is a match.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in
    its connected component.

    Null texts and texts without words match nothing, and long texts are not truncated. Rows with a null
    id are dropped. Rows that share an id are each returned and belong to the same component. Other columns
    are ignored. Empty input returns an empty result.
    """
    with ScratchScope(documents.sparkSession) as scope:
        join = _PrefixJoin(
            select_texts(documents, id_col, text_col),
            JaccardThreshold.of(threshold),
            shingle_words,
        )
        flagged = settle(_flag_initial_probes(join.canopies))
        edges = settle(join.compare(flagged.filter("probe"), flagged, every_link=False))
        if not (unprobed := flagged.filter("not probe")).filter("strong").isEmpty():
            probes, entries = _select_unresolved_candidates(
                unprobed, connected_components(edges)
            )
            edges = edges.union(settle(join.compare(probes, entries, every_link=False)))

        components = broadcast_if_small(
            connected_components(edges.union(join.copies.filter("doc_id != set_id")))
        )
        assignments = join.sets.join(
            components, col("doc_id") == col("node"), "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
        )
        return scope.keep(settle(assignments))


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return all pairs that meet ``threshold``, with the same input handling as ``near_duplicate_components``.

    The pair count is quadratic in the size of a near-duplicate cluster, so prefer components where they suffice.
    """
    with ScratchScope(documents.sparkSession) as scope:
        join = _PrefixJoin(
            select_texts(documents, id_col, text_col),
            JaccardThreshold.of(threshold),
            shingle_words,
        )
        edges = join.compare(
            join.canopies.filter("strong"), join.canopies, every_link=True
        )
        return SimilarPairs(
            scope.keep(settle(edges.distinct())), scope.keep(settle(join.copies))
        )


class _PrefixJoin:
    """Intermediate DataFrames for a prefix join.

    Attributes:
        sets: One row per document.
        copies: Maps each candidate document to the smallest id with the same shingle set.
        members: The distinct candidate sets. A ``group`` is identified by its smallest ``member``.
        canopies: One row per canopy and member. In any matching pair, the smaller set is ``strong`` in a
            canopy containing both: it has enough remaining shingles there to match a set of its own size.
    """

    def __init__(
        self, texts: DataFrame, threshold: JaccardThreshold, shingle_words: int
    ):
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word")
        self.threshold = threshold
        self.sets = _materialise_shingle_sets(texts, threshold, shingle_words)
        candidates = self.sets.filter(col("set_key").isNotNull())
        representatives = candidates.groupBy("set_key").agg(
            F.min(struct("doc_id", "member", "group_key", "size")).alias("set")
        )
        distinct_sets = settle(representatives.select("set_key", "set.*"))
        set_ids = distinct_sets.select("set_key", col("doc_id").alias("set_id"))
        self.copies = salted_lookup(candidates, set_ids, "set_key", "member").select(
            "doc_id", "set_id"
        )

        groups = distinct_sets.groupBy("group_key").agg(
            F.min("member").alias("group"), count("*").alias("n_members")
        )
        grouped = settle(salted_lookup(distinct_sets, groups, "group_key", "member"))
        self.members = candidates.join(
            broadcast_if_small(grouped.select("member", "group", "n_members")), "member"
        )
        weight = greatest("size", lit(_LEAST_WEIGHT)).alias("weight")
        expanded = self._canopies_of_groups().join(grouped, "group")
        self.canopies = settle(
            expanded.select("canopy", "member", "doc_id", "strong", weight)
        )

    def compare(
        self, probes: DataFrame, entries: DataFrame, every_link: bool
    ) -> DataFrame:
        """Match ``probes`` to ``entries`` per canopy. Return all edges if ``every_link``, else enough to preserve connectivity."""
        sides = [
            rows.select("canopy", "member", "weight") for rows in (probes, entries)
        ]
        combined = (
            sides[0]
            .withColumn("probe", lit(True))
            .union(sides[1].withColumn("probe", lit(False)))
        )
        tile_assignments = settle(_assign_tiles(combined))
        member_ids = broadcast_if_small(
            settle(tile_assignments.select("member").distinct())
        )
        sets = self.members.join(member_ids, "member", "left_semi").drop(
            "set_key", "group_key", "n_members"
        )
        # Small canopies share a task. Incidental cross-canopy pairs go through the same filters as any other pair.
        n_shards = count_partitions(
            total(tile_assignments, col("weight") * F.size("tiles")), TILE_SHINGLES
        )
        tiled_sets = (
            sets.join(tile_assignments, "member")
            .withColumn("tile", explode("tiles"))
            .drop("tiles")
        )
        tiled_sets = tiled_sets.withColumn("shard", pmod("tile", lit(n_shards)))
        schema = (
            "left long, right long, similarity double"
            if every_link
            else "left long, right long"
        )
        return map_shards(
            tiled_sets,
            n_shards,
            partial(_join_tiles, self.threshold, every_link),
            schema,
        )

    def _canopies_of_groups(self) -> DataFrame:
        """Assign groups to canopies. A prefix shingle's canopy is the group where its relative position is earliest.

        Near duplicates map most of their shingles to the same group, so each is replicated to few canopies.
        Shingles that occur in only one set, or for which no group is strong, generate no candidates.
        """
        exploded = self.members.filter("member = group").select(
            "*", posexplode("prefix").alias("place", "shingle")
        )
        size = col("size")
        remaining = col("size") - col("lone") - col("place")
        postings = exploded.withColumn(
            "strong", self.threshold.enough(remaining, size, size)
        )
        by_shingle = postings.groupBy("shingle").agg(
            F.max(struct(remaining / size, "group")).group.alias("canopy"),
            (F.max("strong") & (F.sum("n_members") > 1)).alias("useful"),
        )
        candidate_shingles = settle(by_shingle.filter("useful").drop("useful"))
        return (
            postings.join(candidate_shingles, "shingle")
            .groupBy("canopy", "group")
            .agg(F.max("strong").alias("strong"))
        )


def _flag_initial_probes(canopies: DataFrame) -> DataFrame:
    """Set ``probe`` for all strong members of a small canopy, or for a quarter-tile sample of them in a large one."""
    sampling_intervals = (
        canopies.filter("strong")
        .groupBy("canopy")
        .agg(ceil(4 * F.sum("weight") / TILE_SHINGLES).alias("one_in"))
    )
    is_sampled = pmod(xxhash64("member", "canopy"), col("one_in")) == 0
    return salted_lookup(canopies, sampling_intervals, "canopy", "member").withColumn(
        "probe", col("strong") & is_sampled
    )


def _select_unresolved_candidates(
    unprobed: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return probes and entries for the pairs that could still merge two components.

    Such a pair has a member outside its canopy's largest component. Strong members outside it are compared with
    all members. In a copy of the canopy, the other members outside it are compared with the strong members inside it.
    """
    members = unprobed.join(components, col("doc_id") == col("node"), "left")
    members = members.withColumn("component", coalesce("component", "doc_id"))
    component_sizes = members.groupBy("canopy", "component").count()
    largest = component_sizes.groupBy("canopy").agg(
        F.max(struct("count", "component")).component.alias("largest")
    )
    members = settle(salted_lookup(members, largest, "canopy", "member"))
    canopy_copies = members.withColumn("canopy", -1 - col("canopy"))
    is_strong = col("strong")
    in_largest = col("component") == col("largest")
    probes = members.filter(is_strong & ~in_largest).union(
        canopy_copies.filter(~is_strong & ~in_largest)
    )
    return probes, members.union(canopy_copies.filter(is_strong & in_largest))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each canopy's probes into grid rows and its entries into grid columns, and list each member's ``tiles``."""
    is_probe = col("probe")
    n_rows, n_columns = (
        ceil(F.sum(when(side, col("weight"))) / TILE_SHINGLES)
        for side in (is_probe, ~is_probe)
    )
    grids = (
        members.groupBy("canopy")
        .agg(n_rows.alias("n_rows"), n_columns.alias("n_columns"))
        .dropna()
    )
    bucket = pmod(
        xxhash64("member"), when(is_probe, col("n_rows")).otherwise(col("n_columns"))
    )
    opposite_buckets = sequence(
        lit(0), when(is_probe, col("n_columns")).otherwise(col("n_rows")) - 1
    )

    def get_tile_id(opposite_bucket):
        return when(is_probe, xxhash64("canopy", bucket, opposite_bucket)).otherwise(
            xxhash64("canopy", opposite_bucket, bucket)
        )

    with_grid_sizes = salted_lookup(members, grids, "canopy", "member").dropna()
    return with_grid_sizes.select(
        "member",
        "weight",
        "probe",
        transform(opposite_buckets, get_tile_id).alias("tiles"),
    )


def _join_tiles(
    threshold: JaccardThreshold, every_link: bool, _: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    is_probe = rows["probe"].to_numpy()
    left, right, similarity = verify_candidate_pairs(
        PrefixIndex(rows.filter(is_probe)),
        PrefixIndex(rows.filter(~is_probe)),
        threshold,
    )
    if every_link:
        yield pa.record_batch(
            [*np.sort([left, right], axis=0), similarity],
            ["left", "right", "similarity"],
        )
    else:
        yield pa.record_batch(
            list(local_connected_components(left, right)), ["left", "right"]
        )


def _materialise_shingle_sets(
    texts: DataFrame, threshold: JaccardThreshold, length: int
) -> DataFrame:
    with ScratchScope(texts.sparkSession) as scope:
        blocks = BlockStore(texts)
        frequencies = blocks.count_keys(
            lambda batch: shingle_sets(batch, length)[0], 6, sum_by_key
        )
        sets = blocks.with_counts(
            frequencies, partial(_build_set_records, threshold, length), _SETS
        )
        return scope.keep(
            settle(sets.withColumn("member", monotonically_increasing_id()))
        )


def _build_set_records(
    threshold: JaccardThreshold,
    length: int,
    block: DocumentBlock,
    totals: KeyCountLookup,
) -> Iterator[pa.RecordBatch]:
    hashes, offsets = shingle_sets(block.texts, length)
    frequencies = totals(hashes)
    sizes = np.diff(offsets)
    singleton_counts = sums(frequencies == 1, offsets)
    prefix_sizes = threshold.prefix_sizes(sizes)
    set_keys, group_keys, prefixes, shingles = ([None] * len(sizes) for _ in range(4))
    for row in np.flatnonzero(singleton_counts < prefix_sizes):
        doc_slice = slice(offsets[row], offsets[row + 1])
        sorted_hashes = hashes[doc_slice][
            np.argsort(frequencies[doc_slice], kind="stable")
        ].view(np.int64)
        prefix = sorted_hashes[: prefix_sizes[row]]
        set_keys[row] = hashlib.sha256(sorted_hashes).digest()
        group_keys[row] = hashlib.sha256(np.append(prefix, sizes[row])).digest()
        prefixes[row], shingles[row] = (
            prefix[singleton_counts[row] :],
            sorted_hashes[singleton_counts[row] :],
        )
    yield pa.record_batch(
        {
            "doc_id": block.ids,
            "size": sizes,
            "lone": singleton_counts,
            "set_key": set_keys,
            "group_key": group_keys,
            "prefix": prefixes,
            "shingles": shingles,
        }
    )
