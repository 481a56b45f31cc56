"""Isolation forests (Liu, Ting and Zhou 2008): rows isolated by few random splits are outliers.

By design, each tree is trained on a small sample. Spark draws the samples and trains the trees
in parallel; scoring the full table is then a map with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when, xxhash64

from siftwood.functions.columns import count_missing_per_row, numbers
from siftwood.functions.hashing import hash_threshold
from siftwood.kernels.arrays import to_matrix
from siftwood.kernels.trees import build_trees_from_nodes
from siftwood.operators.cleaning import complete_cases, select_columns, filter_rows
from siftwood.operators.forest import forest_mean
from siftwood.operators.frames import get_parallelism
from siftwood.operators.sampling import DRAW, SEED, with_random_draw, oversampled_count
from siftwood.operators.stages import Fitted, Fitter

INLIER_SCORE = 0.5

_NODE_FIELDS = (
    "node_no",
    "feature_no",
    "threshold",
    "left_no",
    "right_no",
    "path_length",
)
_NODE_SCHEMA = "node_no long, feature_no long, threshold double, left_no long, right_no long, path_length double, tree_no long"


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(max(n_rows - 1, 0))
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


@dataclass(eq=False)
class IsolationForestModel(Fitted):
    """Removes outliers. Rows with missing values cannot be scored and are dropped unless ``keep_incomplete`` is set.

    If the training data had no complete rows, ``nodes`` is empty and every row is kept.
    """

    columns: list[str]
    sample_size: int
    keep_incomplete: bool
    nodes: dict[str, list]

    def complete(self) -> Column:
        return count_missing_per_row(self.columns) == 0

    def score(self) -> Column:
        """Return the anomaly score in (0, 1], or null for rows with missing values."""
        if not self.nodes:
            return lit(None).cast("double")
        if self.sample_size == 1:
            return when(self.complete(), INLIER_SCORE)
        normalised_lengths = np.array(self.nodes["path_length"]) / expected_path_length(
            self.sample_size
        )
        trees = build_trees_from_nodes(
            pa.table(self.nodes), len(self.columns), normalised_lengths[:, None]
        )
        return when(
            self.complete(),
            F.pow(
                2.0, -forest_mean(trees, len(self.columns), numbers(self.columns))[0]
            ),
        )

    def inside(self, score: Column | None = None) -> Column:
        """Return a predicate that is true for rows to keep. Pass ``score`` to reuse a precomputed score."""
        score = self.score() if score is None else score
        return coalesce(
            score <= INLIER_SCORE, lit(self.keep_incomplete or not self.nodes)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return filter_rows(df, self.inside())


@dataclass(eq=False)
class IsolationForest(Fitter):
    """Trains each tree on its own sample of the complete rows. See ``with_random_draw`` for ``key``."""

    columns: list[str]
    key: list[str] | None = None
    trees: int = 100
    sample_size: int = 256
    keep_incomplete: bool = False
    seed: int = SEED

    def _fit(self, df: DataFrame) -> IsolationForestModel:
        projected_df = select_columns(
            df, dict.fromkeys([*self.columns, *(self.key or [])])
        )
        complete_df = with_random_draw(
            complete_cases(projected_df, self.columns), self.key, self.seed
        )
        n_complete = complete_df.count() if self.columns else 0
        sample_size = min(self.sample_size, n_complete)
        width = len(self.columns)
        seed = self.seed
        if not sample_size:
            return IsolationForestModel(self.columns, 0, self.keep_incomplete, {})

        def train_tree(candidates: pa.Table) -> pa.Table:
            tree_no = candidates["tree_no"][0].as_py()
            sample = to_matrix(candidates.sort_by("ticket")["vector"], width)[
                :sample_size
            ]
            nodes = _grow_tree(sample, np.random.default_rng([seed, tree_no]))
            return pa.Table.from_pylist(
                [dict(zip(_NODE_FIELDS, node), tree_no=tree_no) for node in nodes]
            )

        candidates_df = self._candidates(
            complete_df, n_complete, sample_size
        ).repartition(get_parallelism(df.sparkSession), "tree_no")
        nodes = (
            candidates_df.groupBy("tree_no")
            .applyInArrow(train_tree, _NODE_SCHEMA)
            .toArrow()
        )
        sorted_nodes = nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        return IsolationForestModel(
            self.columns, sample_size, self.keep_incomplete, sorted_nodes.to_pydict()
        )

    def _candidates(
        self, complete_df: DataFrame, n_complete: int, sample_size: int
    ) -> DataFrame:
        """Oversample candidate rows per tree. Each tree uses the ``sample_size`` rows with the lowest ``ticket`` hash."""
        rows_per_tree = oversampled_count(sample_size)
        pool_size = min(self.trees * rows_per_tree, n_complete)
        pool_df = complete_df.filter(
            col(DRAW) <= hash_threshold(pool_size / n_complete)
        )
        replicated_df = pool_df.select(
            DRAW, numbers(self.columns).alias("vector")
        ).withColumn("tree_no", explode(sequence(lit(0), lit(self.trees - 1))))
        hashed_df = replicated_df.withColumn("ticket", xxhash64(DRAW, "tree_no")).drop(
            DRAW
        )
        return hashed_df.filter(
            col("ticket") <= hash_threshold(rows_per_tree / pool_size)
        )


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, queue = [], [(sample, 0)]
    for node_no, (points, depth) in enumerate(queue):
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            nodes.append(
                (node_no, -1, 0.0, -1, -1, depth + expected_path_length(len(points)))
            )
            continue
        feature = int(splittable_features[rng.integers(len(splittable_features))])
        threshold = float(
            min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
        )
        nodes.append((node_no, feature, threshold, len(queue), len(queue) + 1, 0.0))
        left_mask = points[:, feature] <= threshold
        queue += [(points[left_mask], depth + 1), (points[~left_mask], depth + 1)]
    return nodes
