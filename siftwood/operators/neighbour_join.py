"""A nearest-neighbour join between missing values (queries) and donor rows that avoids a cross join.

1. Donors are indexed in *views*. A frequent missingness pattern gets a view that compares only its
   observed columns; all other queries share a view over all columns. Each view keeps only the first k
   of any set of duplicate donors.
2. A k-d tree, built in a task from a bounded sample, partitions each view into regions. Regions that
   still exceed the block size are split recursively, so the number of regions scales with the table.
3. Each query searches its own region, which gives an upper bound on the distance to its k-th neighbour.
4. It then searches only the regions within that radius, and the top k of both searches are kept.

The first two steps run once, at fit time. Oversized regions are salted on both sides (donors by
``shard``, queries by ``lane``), so every task's input is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    get,
    inline,
    isnan,
    least,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from siftwood.functions.columns import array_literal
from siftwood.functions.hashing import fingerprint
from siftwood.kernels.arrays import positions_by_value, to_matrix
from siftwood.kernels.neighbours import (
    KDTree,
    build_kd_tree,
    locate_nodes,
    find_nearest_donors,
    find_nodes_in_radius,
)
from siftwood.operators.frames import get_parallelism, broadcast_with_classes
from siftwood.operators.ordering import first_per_group
from siftwood.sources.workspace import ScratchScope, materialise

# Approximate per-task limits on the number of donor values and query rows.
BLOCK_VALUES = 2_000_000
LANE_ROWS = 50_000

# Maximum number of sampled values used to build a tree.
SAMPLED_VALUES = 8_000_000

# Trees and layouts with up to this many regions are broadcast. Larger ones use a shuffle join.
BROADCAST_REGIONS = 500_000

_SMALLEST_LANE = 1000
_SAMPLED_PER_REGION = 64
_MAX_VIEWS = 8

# Each tree partitions one ``region``. Its node n has the region id ``base + n``.
_TREE = (
    "region long, base long, column array<long>, threshold array<double>, left array<long>,"
    " low array<double>, high array<double>"
)
_FOUND = (
    "key struct<high: long, low: long>, column_no int,"
    " neighbours array<struct<distance: double, donor_id: long, value: double>>"
)

# A mask of the columns a view compares, and the index of the column it imputes.
View = tuple[list[bool], int]
# Maps a tree, its occupied-node mask and a table of rows to (row indices, destination nodes) pairs.
Router = Callable[
    [KDTree, np.ndarray, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]
]


class DonorIndex(NamedTuple):
    """Spatial index of ``donors`` by ``region``, with ``n_donors`` per region in ``sizes`` and ``depth`` levels of ``trees``."""

    views: list[View]
    depth: int
    donors: DataFrame
    sizes: DataFrame
    trees: DataFrame | None


@dataclass(frozen=True)
class NeighbourJoin:
    """Finds each query's ``count`` nearest donors among vectors of ``width`` doubles. NaN marks a missing value.

    With ``slack`` above 1 the search is approximate: the farthest donor returned is at most ``slack``
    times as far as the true k-th neighbour. ``probes`` limits each query to that many of the nearest
    other regions per tree. Query cost then no longer grows with the table, but the bound holds for
    most queries rather than all.
    """

    width: int
    count: int
    slack: float = 1.0
    probes: int | None = None

    def index(self, donors: DataFrame, n_donors: int) -> DonorIndex:
        """Index a table of ``donor_id`` and ``vector``, choosing views from its own missingness patterns."""
        views = self._choose_views(donors, n_donors)
        levels = []
        with ScratchScope(donors.sparkSession) as scope:
            donors = materialise(self._donors_by_view(donors, views))
            sizes = new_regions = _region_sizes(donors)
            while not (
                oversized := new_regions.filter(col("n_donors") > self._block_rows)
            ).isEmpty():
                trees = materialise(self._grow_trees(donors, oversized, views))
                if trees.isEmpty():
                    break
                donors = materialise(
                    _route_to_child_regions(
                        donors, trees, partial(_route_to_own_region, to_leaf=False)
                    )
                )
                sizes = _region_sizes(donors)
                nodes = trees.selectExpr(
                    "region as parent",
                    "base",
                    "explode(sequence(0, size(column) - 1)) as node",
                )
                new_regions = nodes.withColumn("region", expr("base + node")).join(
                    sizes, "region"
                )
                occupied = new_regions.groupBy(col("parent").alias("region")).agg(
                    collect_list("node").alias("occupied")
                )
                levels.append(
                    trees.drop("occupied")
                    .join(occupied, "region")
                    .withColumn("level", lit(len(levels)))
                )
            trees = (
                scope.keep(materialise(reduce(DataFrame.union, levels)))
                if levels
                else None
            )
            return DonorIndex(
                views, len(levels), scope.keep(donors), scope.keep(sizes), trees
            )

    def join(self, gaps: DataFrame, n_gaps: int, index: DonorIndex) -> DataFrame:
        """Return ``key``, ``column_no`` and ``neighbours`` (nearest first) for each query that has a donor.

        ``gaps`` holds the queries (``key``, ``vector`` and the missing ``column_no``) and is scanned several times.
        Each neighbour has ``distance``, ``donor_id`` and ``value``. Ties are broken by the lower id.
        """
        queries_per_task = min(
            max(n_gaps // (3 * get_parallelism(gaps.sparkSession)), _SMALLEST_LANE),
            LANE_ROWS,
        )
        gaps = gaps.withColumns(
            {"radius": lit(math.inf), "region": _missing_value_view_index(index.views)}
        )
        if not index.depth:
            return self._search(gaps, index, queries_per_task)

        levels = [
            index.trees.filter(col("level") == level) for level in range(index.depth)
        ]
        for trees in levels:
            gaps = materialise(
                _route_to_child_regions(
                    gaps, trees, partial(_route_to_own_region, to_leaf=True)
                )
            )
        initial_matches = materialise(self._search(gaps, index, queries_per_task))
        radii = initial_matches.select(
            "key", "column_no", get("neighbours.distance", self.count - 1).alias("last")
        )
        radius = coalesce("last", lit(math.inf))
        second_pass_cols = {
            "radius": radius,
            "home": col("region"),
            "region": _missing_value_view_index(index.views),
        }
        queries = (
            gaps.join(radii, ["key", "column_no"], "left")
            .withColumns(second_pass_cols)
            .drop("last")
        )
        router = partial(
            _route_to_candidate_regions, slack=self.slack, probes=self.probes
        )
        for trees in levels[:-1]:
            queries = materialise(_route_to_child_regions(queries, trees, router))
        queries = materialise(
            _route_to_child_regions(queries, levels[-1], router)
            .filter("region != home")
            .drop("home")
        )
        return self._best(
            initial_matches.unionByName(self._search(queries, index, queries_per_task))
        )

    @property
    def _block_rows(self) -> int:
        return max(BLOCK_VALUES // max(self.width, 16), 1)

    def _choose_views(self, donors: DataFrame, n_donors: int) -> list[View]:
        """Select the missingness patterns that justify a dedicated view.

        Each view costs an extra pass over the donors. Without one, a query is compared with about
        sqrt(n_donors) donors, because it must search both sides of every split on a missing column,
        unless the missing columns are only a small fraction of a wide row.
        """
        patterns = donors.groupBy(_presence_mask().alias("present")).count()
        has_many_missing = size(array_remove("present", True)).between(
            self.width / 10, self.width - 1
        )
        candidates = patterns.filter(
            has_many_missing & (col("count") >= 6 * math.sqrt(n_donors))
        )
        top_patterns = candidates.orderBy(desc("count"), "present").take(_MAX_VIEWS)
        views = [
            (mask, col_idx)
            for mask, _ in top_patterns
            for col_idx, is_present in enumerate(mask)
            if not is_present
        ]
        return views[:_MAX_VIEWS]

    def _donors_by_view(self, donors: DataFrame, views: list[View]) -> DataFrame:
        """Assign donors to views, keeping only the first ``count`` duplicates, which are equidistant from any query."""
        view_keys = [
            struct(
                lit(len(views)).alias("view"), fingerprint(col("vector")).alias("seen")
            )
        ]
        for view, (mask, col_idx) in enumerate(views):
            dedup_key = fingerprint(
                expr(
                    f"array({', '.join(f'vector[{i}]' for i in np.flatnonzero(mask))})"
                )
            )
            view_keys.append(
                struct(
                    when(~isnan(col("vector")[col_idx]), view).alias("view"),
                    dedup_key.alias("seen"),
                )
            )
        eligible = donors.select("*", inline(array(*view_keys))).filter(
            "view is not null"
        )
        # Break ties between donors that share an id with a hash instead of the full vector.
        with_tiebreaker = eligible.withColumn("tie", xxhash64("donor_id", "vector"))
        pruned = first_per_group(
            with_tiebreaker,
            ["seen.high", "seen.low", "view"],
            ["donor_id", "tie"],
            self.count,
        )
        return pruned.select(
            "donor_id",
            "vector",
            "tie",
            "view",
            col("view").cast("bigint").alias("region"),
        )

    def _grow_trees(
        self, donors: DataFrame, oversized: DataFrame, views: list[View]
    ) -> DataFrame:
        """Build a k-d tree for each oversized region that can be split."""
        width = self.width
        leaf_size = min(_SAMPLED_PER_REGION, self._block_rows) * 5 // 8 + 1
        view_masks = np.array([mask for mask, _ in views] + [[True] * width])

        def build_tree(sample: pa.Table) -> pa.Table:
            points = to_matrix(sample.sort_by("tie")["vector"], width)
            tree = build_kd_tree(
                points, leaf_size, view_masks[sample["view"][0].as_py()]
            )
            arrays = {name: [values] for name, values in tree._asdict().items()}
            return pa.table(
                {"region": sample["region"][:1], "base": sample["base"][:1], **arrays}
            )

        fraction = least(
            lit(_SAMPLED_PER_REGION / self._block_rows),
            SAMPLED_VALUES / width / col("n_donors"),
        )
        sample = donors.join(_broadcast_if_small(oversized), "region").filter(
            xxhash64("tie", "region") / 2.0**64 + 0.5 <= fraction
        )
        sample_with_base = sample.withColumn("base", shiftright(xxhash64("region"), 1))
        trees = sample_with_base.groupBy("region").applyInArrow(build_tree, _TREE)
        return trees.filter(size("column") > 1).withColumn(
            "occupied", array().cast("array<int>")
        )

    def _search(
        self, gaps: DataFrame, index: DonorIndex, queries_per_task: int
    ) -> DataFrame:
        """Find each query's nearest donors within its assigned region."""
        width = self.width
        limits = (self.count, self.slack, self.probes)

        def search_block(queries: pa.Table, donors: pa.Table) -> pa.Table:
            ids = donors["donor_id"].to_numpy()
            points = to_matrix(donors["vector"], width)
            order = np.lexsort((donors["tie"].to_numpy(), ids))
            target_cols = queries["column_no"].to_numpy()
            vectors = to_matrix(queries["vector"], width)
            row = np.empty(0, int)
            donor = np.empty(0, int)
            distance = np.empty(0)
            if len(queries) and len(donors):
                row, donor, distance = find_nearest_donors(
                    vectors,
                    target_cols,
                    queries["radius"].to_numpy(),
                    points[order],
                    *limits,
                )
            matches = {
                "distance": distance,
                "donor_id": ids[order[donor]],
                "value": points[order[donor], target_cols[row]],
            }
            row, starts = np.unique(row, return_index=True)
            offsets = np.append(starts, len(donor)).astype(np.int32)
            neighbours = pa.ListArray.from_arrays(
                offsets, pa.record_batch(matches).to_struct_array()
            )
            return pa.table(
                {
                    "key": queries["key"].take(row),
                    "column_no": target_cols[row],
                    "neighbours": neighbours,
                }
            )

        region_counts = gaps.groupBy("region").count().join(index.sizes, "region")
        salt_count_exprs = (
            f"ceil(n_donors / {self._block_rows}) as shards",
            f"ceil(count / {queries_per_task}) as lanes",
        )
        layout = materialise(region_counts.selectExpr("region", *salt_count_exprs))
        n_regions, n_blocks, max_shards = layout.selectExpr(
            "count(*)", "sum(shards * lanes)", "max(shards)"
        ).first()
        layout = broadcast(layout) if n_regions <= BROADCAST_REGIONS else layout

        def group_by_block(rows: DataFrame, shard: str, lane: str) -> GroupedData:
            salted = rows.join(layout, "region").withColumns(
                {"shard": expr(shard), "lane": expr(lane)}
            )
            with_block_id = salted.select(
                *rows.columns, xxhash64("region", "shard", "lane").alias("block")
            )
            return with_block_id.repartition(3 * (n_blocks or 1), "block").groupBy(
                "block"
            )

        query_blocks = group_by_block(
            gaps,
            shard="explode(sequence(0L, shards - 1))",
            lane="pmod(key.high, lanes)",
        )
        donor_blocks = group_by_block(
            index.donors,
            shard="pmod(tie, shards)",
            lane="explode(sequence(0L, lanes - 1))",
        )
        matches = query_blocks.cogroup(donor_blocks).applyInArrow(search_block, _FOUND)
        return matches if max_shards == 1 else self._best(matches)

    def _best(self, matches: DataFrame) -> DataFrame:
        """Merge each query's per-block neighbour lists and keep the nearest ``count``."""
        merged = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, self.count)
        # Partition by key alone so that callers can group by it without another shuffle.
        return (
            matches.repartition("key")
            .groupBy("key", "column_no")
            .agg(merged.alias("neighbours"))
        )


def _route_to_own_region(
    tree: KDTree, _: np.ndarray, rows: pa.Table, to_leaf: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(rows)), locate_nodes(
        tree, to_matrix(rows["vector"], -1), to_leaf
    )


def _route_to_candidate_regions(
    tree: KDTree, occupied: np.ndarray, gaps: pa.Table, slack: float, probes: int | None
):
    """Route each query to the regions that could contain a nearer donor."""
    return find_nodes_in_radius(
        tree,
        to_matrix(gaps["vector"], -1),
        gaps["radius"].to_numpy() / slack**2,
        occupied,
        probes,
    )


def _route_to_child_regions(
    rows: DataFrame, trees: DataFrame, router: Router
) -> DataFrame:
    """Reassign rows to child regions. Rows in a region without a tree pass through unchanged."""

    def route_region(region_rows: pa.Table, tree: pa.Table) -> pa.Table:
        if not len(region_rows) or not len(tree):
            return region_rows
        kd_tree = KDTree(*(tree[name][0].values.to_numpy() for name in KDTree._fields))
        occupied = np.isin(
            np.arange(len(kd_tree.column)), tree["occupied"][0].values.to_numpy()
        )
        row, node = map(np.concatenate, zip(*router(kd_tree, occupied, region_rows)))
        # Routed and pass-through rows share an Arrow stream, so the field must keep its nullability.
        col_idx = region_rows.column_names.index("region")
        return region_rows.take(row).set_column(
            col_idx, region_rows.field(col_idx), [node + tree["base"][0].as_py()]
        )

    if trees.agg(F.sum(size("column"))).first()[0] <= BROADCAST_REGIONS:
        broadcast_trees = broadcast_with_classes(
            rows.sparkSession, trees.toArrow().sort_by("region").combine_chunks()
        )

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parent_regions = broadcast_trees.value["region"].to_numpy()
            for batch in batches:
                for region, row_indices in positions_by_value(
                    batch["region"].to_numpy()
                ):
                    tree = broadcast_trees.value[
                        slice(*np.searchsorted(parent_regions, [region, region + 1]))
                    ]
                    yield from route_region(
                        pa.table(batch.take(row_indices)), tree
                    ).to_batches()

        return rows.mapInArrow(route_partition, rows.schema.simpleString())

    sizes = rows.groupBy("region").agg(ceil(F.count("*") / LANE_ROWS).alias("lanes"))
    salt_counts = _broadcast_if_small(materialise(sizes))
    salted = rows.join(salt_counts, "region").select(
        *rows.columns, pmod(xxhash64("vector"), "lanes").alias("lane")
    )
    replicas = trees.join(salt_counts, "region").select(
        *trees.columns, expr("explode(sequence(0L, lanes - 1)) as lane")
    )
    grouped = salted.groupBy("region", "lane").cogroup(
        replicas.toDF(*replicas.columns).groupBy("region", "lane")
    )
    return grouped.applyInArrow(route_region, salted.schema.simpleString()).drop("lane")


def _broadcast_if_small(region_df: DataFrame) -> DataFrame:
    return broadcast(region_df) if region_df.count() <= BROADCAST_REGIONS else region_df


def _region_sizes(donors: DataFrame) -> DataFrame:
    return materialise(donors.groupBy("region").agg(F.count("*").alias("n_donors")))


def _presence_mask() -> Column:
    return transform("vector", lambda value: ~isnan(value))


def _missing_value_view_index(views: list[View]) -> Column:
    view_cases = [
        when(
            (col("column_no") == col_idx)
            & (_presence_mask() == array_literal(mask, "boolean")),
            view,
        )
        for view, (mask, col_idx) in enumerate(views)
    ]
    return coalesce(*view_cases, lit(len(views))).cast("bigint")
