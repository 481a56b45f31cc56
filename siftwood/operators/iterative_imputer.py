"""Imputation by iteratively regressing each column on the others (van Buuren 2011).

A naive implementation scans the table 10 * p times for ten sweeps over p columns. Here, one scan compresses
the rows of each missingness pattern into at most p + 1 synthetic rows with the same cross products. The
regressions run on the compressed rows, and one more scan finds the sweep at which the imputations converged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, isnan, lit, pmod, transform, xxhash64

from siftwood.functions.columns import (
    double_sql,
    count_missing_per_row,
    number,
    number_sql,
)
from siftwood.kernels.arrays import to_list_array, to_matrix
from siftwood.kernels.regression import (
    ImputationStep,
    fit_bayesian_ridge,
    compress_by_missing_pattern,
    cross_products,
    apply_imputation_steps,
)
from siftwood.operators.cleaning import filter_rows
from siftwood.operators.frames import count_files
from siftwood.operators.moments import collect_moments
from siftwood.operators.stages import Fitted, Fitter
from siftwood.sources.workspace import materialise

# Maximum number of compressed values to keep on the driver. Above this, each regression runs a Spark aggregation.
COLLECTED_VALUES = 2_000_000

# Maximum number of upstream tasks whose compressed rows are merged by a single task.
_FAN_IN = 1000


@dataclass(eq=False)
class IterativeImputerModel(Fitted):
    """Initialises missing values to the column mean and applies the fitted sweeps. Columns with no mean are not imputed."""

    columns: list[str]
    means: dict[str, float]
    sweeps: list[list[ImputationStep]]

    def _transform(self, rows: DataFrame) -> DataFrame:
        steps = [step for sweep in self.sweeps for step in sweep]
        width = len(self.means) + 1

        @arrow_udf("array<double>")
        def impute(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors, width)
            return to_list_array(
                apply_imputation_steps(np.nan_to_num(matrix), np.isnan(matrix), steps)
            )

        output_cols = {
            name: number(name) for name in self.columns if name not in self.means
        }
        for index, (name, mean) in enumerate(self.means.items(), start=1):
            output_cols[name] = expr(
                f"coalesce({number_sql(name)}, __filled[{index}] + {double_sql(mean)})"
            )
        return (
            rows.withColumn("__filled", impute(_centred_vector(self.means)))
            .withColumns(output_cols)
            .drop("__filled")
        )


@dataclass(eq=False)
class IterativeImputer(Fitter):
    """Fits Bayesian ridge regressions, processing columns in ascending order of missing value count.

    Sweeps stop once every row's total absolute change is below ``tolerance`` times the largest
    absolute observed value.
    """

    columns: list[str]
    max_sweeps: int = 10
    tolerance: float = 1e-3

    def _fit(self, rows: DataFrame) -> IterativeImputerModel:
        moments = collect_moments(rows, self.columns)
        means = {name: stats.mean for name, stats in moments.items()}
        if len(means) < 2:
            return IterativeImputerModel(self.columns, means, [])
        index_by_name = {name: index for index, name in enumerate(means, start=1)}
        order = [
            index_by_name[name]
            for name in sorted(means, key=lambda name: (-moments[name].n_present, name))
        ]

        width = len(means) + 1
        vector = _centred_vector(means).alias("vector")
        cross_product_fn = _make_cross_product_fn(rows.select(vector), width)
        steps: list[ImputationStep] = []
        for target in order * self.max_sweeps:
            steps.append(
                (
                    target,
                    fit_bayesian_ridge(
                        cross_product_fn(steps, target), target
                    ).tolist(),
                )
            )
        sweeps = [
            steps[start : start + len(order)]
            for start in range(0, len(steps), len(order))
        ]

        changes = _max_change_per_sweep(
            filter_rows(rows, count_missing_per_row(list(means)) > 0).select(vector),
            width,
            sweeps,
        )
        threshold = self.tolerance * max(
            max(-stats.least, stats.greatest) for stats in moments.values()
        )
        n_sweeps = next(
            (
                sweep_no
                for sweep_no, change in enumerate(changes, start=1)
                if change < threshold
            ),
            len(sweeps),
        )
        return IterativeImputerModel(self.columns, means, sweeps[:n_sweeps])


def _centred_vector(means: dict[str, float]) -> Column:
    values = [
        f"{number_sql(name)} - {double_sql(mean)}" for name, mean in means.items()
    ]
    return expr(f"array({', '.join(['1D', *values])})")


def _make_cross_product_fn(
    vectors: DataFrame, width: int
) -> Callable[[Sequence[ImputationStep], int], np.ndarray]:
    """Return a function computing a column's regression cross products. Its step list must grow by one per call."""
    max_rows = COLLECTED_VALUES // width
    compressed_df = materialise(_condense_partitions(vectors, width))
    table = compressed_df.limit(max_rows + 1).toArrow()
    # Every partition emits rows for the common patterns, so merge them using progressively fewer salt buckets.
    pattern = transform("vector", lambda value: isnan(value))
    n_buckets = count_files(compressed_df)
    while len(table) > max_rows and n_buckets:
        n_buckets //= _FAN_IN
        repartitioned_df = compressed_df.repartition(
            pattern, pmod(xxhash64("vector"), lit(n_buckets + 1))
        )
        compressed_df = materialise(
            _condense_partitions(repartitioned_df.sortWithinPartitions(pattern), width)
        )
        table = compressed_df.limit(max_rows + 1).toArrow()
    if len(table) > max_rows:
        return lambda steps, target: _sum_cross_products(
            compressed_df, width, steps, target
        )

    matrix = to_matrix(table["vector"], width)
    imputed = np.nan_to_num(matrix)
    missing_mask = np.isnan(matrix)
    return lambda steps, target: cross_products(
        apply_imputation_steps(imputed, missing_mask, steps[-1:]), missing_mask, target
    )


def _condense_partitions(vectors: DataFrame, width: int) -> DataFrame:
    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((0, width))
        for batch in batches:
            buffer = compress_by_missing_pattern(
                np.concatenate([buffer, to_matrix(batch["vector"], width)])
            )
            if len(buffer) > 4 * len(batch):
                yield pa.record_batch({"vector": to_list_array(buffer)})
                buffer = buffer[:0]
        yield pa.record_batch({"vector": to_list_array(buffer)})

    return vectors.mapInArrow(compress_partition, "vector array<double>")


def _sum_cross_products(
    vectors: DataFrame, width: int, steps: Sequence[ImputationStep], target: int
) -> np.ndarray:
    def compute_cross_products(matrix: np.ndarray) -> np.ndarray:
        missing_mask = np.isnan(matrix)
        return cross_products(
            apply_imputation_steps(np.nan_to_num(matrix), missing_mask, steps),
            missing_mask,
            target,
        ).ravel()

    return _aggregate_batches(
        vectors, width, compute_cross_products, F.sum, width * width
    ).reshape(width, width)


def _max_change_per_sweep(
    vectors: DataFrame, width: int, sweeps: list[list[ImputationStep]]
) -> np.ndarray:
    def compute_max_changes(matrix: np.ndarray) -> np.ndarray:
        imputed = np.nan_to_num(matrix)
        missing_mask = np.isnan(matrix)
        deltas = (
            np.abs(
                imputed.copy() - apply_imputation_steps(imputed, missing_mask, sweep)
            )
            for sweep in sweeps
        )
        return np.array([delta.sum(axis=1).max(initial=0.0) for delta in deltas])

    return _aggregate_batches(vectors, width, compute_max_changes, F.max, len(sweeps))


def _aggregate_batches(
    vectors: DataFrame,
    width: int,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    agg_fn: Callable[[str], Column],
    size: int,
) -> np.ndarray:
    """Reduce each batch to ``size`` values with ``batch_fn``, then aggregate them element-wise with ``agg_fn``."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "place": np.arange(size),
                    "figure": batch_fn(to_matrix(batch["vector"], width)),
                }
            )

    partials_df = vectors.mapInArrow(summarise, "place bigint, figure double")
    aggregates = dict(partials_df.groupBy("place").agg(agg_fn("figure")).collect())
    return np.array([aggregates.get(index, 0.0) for index in range(size)])
