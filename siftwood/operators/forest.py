"""Random forests trained in parallel by tree, stored as a table, and scored without a shuffle.

A node table has ``tree_no``, ``node_no`` (0 at the root), ``feature_no``, ``threshold``, ``left_no``,
``right_no`` and ``class_counts``. The feature and child indices are -1 at a leaf. Newly trained and
saved forests share this schema, so they use the same scoring and explanation code.

MLlib's classifier is not used because it merges sibling leaves that predict the same class. That
preserves each tree's vote but loses its probabilities and feature importances.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from siftwood.functions.columns import (
    column,
    with_pushdown_barrier,
    array_literal,
    quoted,
)
from siftwood.functions.hashing import hash_threshold
from siftwood.kernels.arrays import (
    buffer_batches,
    positions_by_value,
    to_list_array,
    to_matrix,
)
from siftwood.kernels.growing import TrainingSample
from siftwood.kernels.peeling import create_tree_builder
from siftwood.kernels.trees import (
    OPEN_NODES,
    FeatureLayout,
    PackedTrees,
    Trees,
    compute_gini_importances,
    pack_tree,
    unpack_tree,
)
from siftwood.kernels.walking import sum_leaf_values
from siftwood.operators.classes import ClassLabels, typed_labels
from siftwood.operators.features import DENSE_CATEGORIES, FEATURES, Feature
from siftwood.operators.frames import get_parallelism, broadcast_with_classes, spread
from siftwood.operators.sampling import DRAW, SEED, apportion, oversampled_count
from siftwood.operators.stages import Fitted
from siftwood.sources.workspace import ScratchScope, materialise

# Approximate number of values per broadcast batch of trees. Larger forests need one pass per batch.
BROADCAST_VALUES = 80_000_000

# Approximate number of row values a task processes each time it unpacks a large forest.
VALUES_PER_PASS = 4_000_000

_TIE = 1e-12
_SHARES = "feature_no long, share double"
_NODES = "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, class_counts array<bigint>"

# Maps a batch of trees and a feature matrix to one row of output values per feature vector.
ForestFunction = Callable[[PackedTrees, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ForestOptions:
    """Forest hyperparameters. Each tree uses its own bootstrap sample and Gini splits at exact thresholds.

    Attributes:
        max_depth: Maximum tree depth. By default, nodes are split until they are pure or their rows are identical.
        candidates_per_split: Number of features sampled per split. Defaults to the square root of the feature count.
        max_training_rows: The only limit on training cost. Larger tables are reduced to a stratified random
            sample of this size. Preprocessing, scoring and evaluation still use every row.
    """

    trees: int = 300
    max_depth: int | None = None
    candidates_per_split: int | None = None
    max_training_rows: int = 100_000
    seed: int = SEED

    def __post_init__(self) -> None:
        counts = {self.trees, self.max_training_rows, self.candidates_per_split} - {
            None
        }
        if min(counts) < 1 or (self.max_depth or 0) < 0 or not 0 <= self.seed < 2**31:
            raise ValueError(f"Invalid forest options: {self}")


@dataclass(eq=False)
class ForestModel(Fitted):
    """Adds ``probabilities``, in the order of ``labels``, and the ``predicted`` label to preprocessed rows.

    ``slots`` describes the feature vectors (see ``FeatureLayout``), and ``table`` is a node table.
    """

    labels: list[str]
    label_type: str
    slots: list[int]
    table: DataFrame

    def __post_init__(self) -> None:
        super().__post_init__()
        self.layout = FeatureLayout(self.slots)
        self._batches: list[Broadcast] | None = None
        self._n_nodes = 0

    @property
    def width(self) -> int:
        """The number of features."""
        return self.layout.n_features

    @property
    def nodes(self) -> DataFrame:
        return self.table

    @property
    def batches(self) -> list[Broadcast]:
        """The trees, broadcast as ``PackedTrees`` batches of bounded size."""
        if self._batches is None:
            tree_ids, node_counts = np.array(sorted(self._tree_sizes().collect())).T
            self._batches, self._n_nodes = [], int(node_counts.sum())
            for _, indices in positions_by_value(
                np.cumsum(node_counts) * (len(self.labels) + 4) // BROADCAST_VALUES
            ):
                trees = self._packed(
                    self.table.filter(
                        col("tree_no").between(*tree_ids[indices[[0, -1]]].tolist())
                    )
                )
                packed = PackedTrees(
                    trees, self.layout, len(self.labels), len(tree_ids)
                )
                self._batches.append(
                    broadcast_with_classes(self.table.sparkSession, packed)
                )
        return self._batches

    @property
    def is_large(self) -> bool:
        """Whether tasks keep the trees packed and must unpack them on every pass."""
        return bool(self.batches) and self._n_nodes > OPEN_NODES

    def sum_over_trees(
        self,
        rows: DataFrame,
        output_col: str,
        forest_fn: ForestFunction,
        buffer_rows: int = 0,
    ) -> DataFrame:
        """Apply ``forest_fn`` to each batch of trees and add the summed results as an array column.

        Each call receives one Arrow batch of feature vectors, or enough batches to reach ``buffer_rows`` rows.
        """
        for batch_no, batch in enumerate(self.batches):
            values = _apply_forest(batch, forest_fn, buffer_rows)
            if batch_no:
                rows = materialise(rows)
                values = _add_arrays(col(output_col), values)
            rows = rows.withColumn(output_col, with_pushdown_barrier(values))
        return rows

    def sum_over_dealt_trees(
        self, rows: DataFrame, output_col: str, forest_fn: ForestFunction
    ) -> DataFrame:
        """Like ``sum_over_trees``, for a few distinct rows. Each task applies a subset of the trees to all rows."""
        n_shards = get_parallelism(rows.sparkSession)
        replicated_df = rows.withColumn(
            "__lane", expr(f"explode(sequence(0, {n_shards - 1}))")
        ).repartitionById(n_shards, "__lane")
        partials = [
            struct(
                lit(batch_no).alias("batch"),
                "__lane",
                _apply_forest_by_lane(batch, forest_fn, n_shards).alias("amounts"),
            )
            for batch_no, batch in enumerate(self.batches)
        ]
        partials_df = reduce(
            DataFrame.union,
            [replicated_df.withColumn("__part", partial) for partial in partials],
        )
        grouped_df = partials_df.groupBy(*map(quoted, rows.columns)).agg(
            sort_array(collect_list("__part")).alias(output_col)
        )
        values = col(output_col)["amounts"]
        return grouped_df.withColumn(
            output_col,
            aggregate(values, array_repeat(lit(0.0), F.size(values[0])), _add_arrays),
        )

    def base_values(self) -> list[float]:
        """Return the mean class probabilities at the tree roots, i.e. the prediction when no feature is known."""
        return sum(
            trees.value[trees.roots].sum(axis=0)
            for batch in self.batches
            for trees in batch.value
        ).tolist()

    def _transform(self, rows: DataFrame) -> DataFrame:
        is_max_sql = f"transform(probabilities, share -> share >= array_max(probabilities) - {_TIE})"
        predicted = typed_labels(self.labels, self.label_type)[
            expr(f"array_position({is_max_sql}, true) - 1")
        ]
        buffer_rows = (
            VALUES_PER_PASS // (len(self.slots) + len(self.labels))
            if self.is_large
            else 0
        )
        scored_df = self.sum_over_trees(
            rows, "probabilities", _predict_probabilities, buffer_rows
        )
        return scored_df.withColumn("predicted", predicted)

    def _tree_sizes(self) -> DataFrame:
        return self.table.groupBy("tree_no").count()

    def _packed(self, batch_df: DataFrame) -> list[bytes]:
        nodes = batch_df.toArrow().sort_by("node_no")
        return [
            pack_tree(nodes.take(indices))
            for _, indices in positions_by_value(nodes["tree_no"].to_numpy())
        ]


@dataclass(eq=False)
class TrainedForestModel(ForestModel):
    """A forest whose ``table`` has one compressed row per tree, since unpruned trees total millions of nodes."""

    @property
    def nodes(self) -> DataFrame:
        def unpack_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree_no, packed in (
                pair
                for batch in batches
                for pair in zip(batch["tree_no"], batch["tree"])
            ):
                tree = unpack_tree(packed.as_py())
                indexed_nodes = tree.add_column(
                    0, "node_no", pa.array(np.arange(len(tree), dtype=np.int32))
                )
                yield indexed_nodes.add_column(
                    0, "tree_no", pa.repeat(tree_no, len(tree))
                )

        return spread(self.table.select("tree_no", "tree")).mapInArrow(
            unpack_trees, _NODES
        )

    def importances(self) -> DataFrame:
        """Return the normalised Gini importance (``share``) of each ``feature_no`` used in a split, summed over trees."""

        def compute_importances(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                compute_gini_importances(unpack_tree(tree.as_py()))
                for batch in batches
                for tree in batch["tree"]
            )

        return _sum_importances(
            self.table.select("tree").mapInArrow(compute_importances, _SHARES)
        )

    def _tree_sizes(self) -> DataFrame:
        return self.table.select("tree_no", "n_nodes")

    def _packed(self, batch_df: DataFrame) -> list[bytes]:
        return (
            batch_df.select("tree_no", "tree")
            .toArrow()
            .sort_by("tree_no")["tree"]
            .to_pylist()
        )


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training rows, in a deterministic order that depends only on their content."""

    spark: SparkSession
    classes: ClassLabels
    sample: TrainingSample

    @classmethod
    def of(
        cls,
        prepared_df: DataFrame,
        target: str,
        classes: ClassLabels,
        features: list[Feature],
        max_rows: int = ForestOptions.max_training_rows,
    ) -> TrainingSet:
        """Collect all rows, or a stratified sample of ``max_rows`` with at least one row per class.

        ``prepared_df`` must contain the target, ``FEATURES`` and ``DRAW`` columns.
        """
        quotas = class_sizes = classes.sizes
        if sum(class_sizes) > max(max_rows, len(class_sizes)):
            quotas = [
                1 + extra
                for extra in apportion(
                    max(max_rows - len(class_sizes), 0),
                    [size - 1 for size in class_sizes],
                )
            ]
        thresholds = array_literal(
            [
                hash_threshold(oversampled_count(quota) / size)
                for quota, size in zip(quotas, class_sizes)
            ],
            "bigint",
        )
        labelled_df = prepared_df.select(
            classes.index(column(target)).alias("label"), FEATURES, DRAW
        )
        candidates = (
            labelled_df.filter(col(DRAW) <= get(thresholds, "label"))
            .toArrow()
            .sort_by(DRAW)
        )
        labels = candidates["label"].to_numpy().astype(np.int64)
        sample_indices = np.concatenate(
            [indices[: quotas[label]] for label, indices in positions_by_value(labels)]
        )
        vectors = to_matrix(candidates[FEATURES], len(features))
        layout = FeatureLayout([feature.n_indicators for feature in features])
        sample = TrainingSample(
            vectors[sample_indices],
            labels[sample_indices],
            np.divide(class_sizes, quotas),
            layout,
        )
        return cls(prepared_df.sparkSession, classes, sample)

    @property
    def width(self) -> int:
        return self.sample.layout.n_features

    def narrowed(self, kept: list[int]) -> TrainingSet:
        """Return a copy with only the ``kept`` features. Columns with few remaining indicators are one-hot encoded."""
        layout = self.sample.layout
        columns = []
        slots = []
        for slot, indices in positions_by_value(layout.slot_of(np.array(kept))):
            values, codes = (
                self.sample.vectors[:, slot],
                np.array(kept)[indices] - layout.firsts[slot],
            )
            if len(codes) > DENSE_CATEGORIES:
                columns.append(
                    np.where(np.isin(values, codes), np.searchsorted(codes, values), -1)
                )
                slots.append(len(codes))
            else:
                columns += (
                    [values == code for code in codes]
                    if layout.coded[slot]
                    else [values]
                )
                slots += [0] * len(codes)
        vectors = np.column_stack(columns).astype(float)
        return replace(
            self,
            sample=self.sample._replace(vectors=vectors, layout=FeatureLayout(slots)),
        )


def train_forest(
    training_set: TrainingSet, options: ForestOptions = ForestOptions()
) -> ForestModel:
    """Train a random forest. Each task receives the size-limited sample and trains a subset of the trees."""

    def serialise_tree(tree_no: int, tree: pa.RecordBatch) -> pa.RecordBatch:
        row = {
            "tree_no": pa.array([tree_no], pa.int32()),
            "n_nodes": [len(tree)],
            "tree": [pack_tree(tree)],
        }
        return pa.record_batch(row)

    trees_df = _train_trees(
        training_set, options, serialise_tree, "tree_no int, n_nodes long, tree binary"
    )
    return TrainedForestModel(
        training_set.classes.labels,
        training_set.classes.label_type,
        training_set.sample.layout.slots,
        trees_df,
    )


def impurity_importances(
    training_set: TrainingSet, options: ForestOptions
) -> np.ndarray:
    """Train a temporary forest and return each feature's normalised Gini importance."""
    with ScratchScope(training_set.spark):
        importances = _sum_importances(
            _train_trees(
                training_set,
                options,
                lambda _, tree: compute_gini_importances(tree),
                _SHARES,
            )
        ).toArrow()
    return (
        np.bincount(
            importances["feature_no"].to_numpy(),
            importances["share"].to_numpy(),
            training_set.width,
        )
        / options.trees
    )


def forest_mean(trees: Trees, width: int, vector: Column) -> Column:
    """Return the mean leaf value over a few small trees. ``vector`` must have no missing values."""

    @arrow_udf("array<double>")
    def mean_over_trees(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            (
                sum_leaf_values([trees], to_matrix(vectors, width)) / len(trees.roots)
            ).round(13)
        )

    return mean_over_trees(vector)


def _predict_probabilities(trees: PackedTrees, vectors: np.ndarray) -> np.ndarray:
    """Predict class probabilities, rounding away summation error so that an evenly split vote is exactly 0.5."""
    return sum_leaf_values(trees, trees.without_untested(vectors)).round(13)


def _apply_forest(
    batch: Broadcast, forest_fn: ForestFunction, buffer_rows: int
) -> Column:
    @arrow_udf("array<double>")
    def apply_trees(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in buffer_batches(vectors, buffer_rows):
            width = len(batch.value.layout.slots)
            yield to_list_array(
                forest_fn(
                    batch.value,
                    np.concatenate([to_matrix(chunk, width) for chunk in chunks]),
                )
            )

    return apply_trees(FEATURES)


def _apply_forest_by_lane(
    batch: Broadcast, forest_fn: ForestFunction, lanes: int
) -> Column:
    """Apply ``forest_fn`` to one shard of the trees. Each partition must contain a single shard ID (``__lane``)."""

    @arrow_udf("array<double>")
    def apply_tree_shard(vectors: pa.Array, shard_ids: pa.Array) -> pa.Array:
        packed = batch.value
        shard = PackedTrees(
            packed.trees[shard_ids[0].as_py() :: lanes],
            packed.layout,
            packed.n_classes,
            packed.n_trees,
        )
        return to_list_array(
            forest_fn(shard, to_matrix(vectors, len(packed.layout.slots)))
        )

    return apply_tree_shard(FEATURES, "__lane")


def _add_arrays(amounts: Column, others: Column) -> Column:
    return zip_with(amounts, others, lambda x, y: x + y)


def _sum_importances(importances_df: DataFrame) -> DataFrame:
    """Sum importances per feature, using exact decimals so that task completion order cannot affect ties."""
    return importances_df.groupBy("feature_no").agg(
        F.sum(col("share").cast("decimal(20,18)")).cast("double").alias("share")
    )


def _train_trees(
    training_set: TrainingSet,
    options: ForestOptions,
    output_fn: Callable[[int, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Train the trees and apply ``output_fn`` to each. A tree depends only on the sample, the seed and its index."""
    spark = training_set.spark
    broadcast_sample = broadcast_with_classes(training_set.spark, training_set.sample)
    n_candidates = options.candidates_per_split or math.isqrt(training_set.width)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = create_tree_builder(
            broadcast_sample.value, n_candidates, options.max_depth
        )
        for tree_no in (
            tree_id for batch in batches for tree_id in batch["id"].to_pylist()
        ):
            yield output_fn(
                tree_no, builder.grow(np.random.default_rng([options.seed, tree_no]))
            )

    try:
        tree_ids_df = spark.range(
            options.trees, numPartitions=min(options.trees, get_parallelism(spark))
        )
        return materialise(tree_ids_df.mapInArrow(train_partition, schema))
    finally:
        broadcast_sample.destroy()
