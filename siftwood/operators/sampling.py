"""Reproducible random samples and train/test splits of exact size.

Each row is assigned a random *draw*, a seeded hash of its content, and the rows with the lowest draws
are selected. The result is therefore independent of row order and file layout.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    struct,
    when,
)

from siftwood.errors import UnstratifiedSplitWarning
from siftwood.functions.columns import column, array_literal, quoted
from siftwood.functions.hashing import hash_threshold, row_hash
from siftwood.operators.classes import ClassLabels
from siftwood.operators.cleaning import deduplicate_with_counts, drop_unlabelled
from siftwood.operators.lookup import KEY, lookup_join
from siftwood.operators.ordering import with_row_number, with_range_slices, top_rows
from siftwood.operators.quantiles import RankBracket, values_at_ranks
from siftwood.sources.workspace import materialise

SEED = 42
DRAW = "__draw"
IS_TEST = "__is_test"
SAMPLE_NO = "__sample_no"

# Duplicates of a row are expanded in batches of this size, so the work can be distributed across tasks.
COPIES_PER_BATCH = 100_000


@dataclass(frozen=True)
class TrainTestSplit:
    """Labelled rows with an ``IS_TEST`` flag and a ``DRAW`` column, which can serve as a row key.

    Unless there are too many classes to collect, ``classes`` holds the class labels and, for a
    stratified split, ``test_sizes`` holds the number of test rows per class.
    """

    rows: DataFrame
    n_rows: int
    n_test: int
    stratified: bool
    classes: ClassLabels | None = None
    test_sizes: list[int] | None = None

    @property
    def n_train(self) -> int:
        return self.n_rows - self.n_test

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~col(IS_TEST)).drop(IS_TEST)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col(IS_TEST)).drop(IS_TEST)

    def materialised(self) -> TrainTestSplit:
        """Return a materialised copy of the split, to avoid recomputing it on every pass during fitting."""
        return replace(self, rows=materialise(self.rows))


def with_random_draw(
    rows: DataFrame, key: Sequence[str] | None = None, seed: int = SEED
) -> DataFrame:
    """Add ``DRAW``, an independent, uniformly distributed 64-bit integer for each row.

    ``key`` lists columns that uniquely identify a row. Without it, duplicate rows are counted and
    numbered, which costs one shuffle.
    """
    if key:
        return rows.withColumn(DRAW, row_hash(key, seed))
    deduplicated = materialise(deduplicate_with_counts(rows, "__copies"))
    batches = deduplicated.withColumn(
        "__first", expr(f"explode(sequence(1L, __copies, {COPIES_PER_BATCH}L))")
    )
    is_skewed = col("__copies") > COPIES_PER_BATCH
    rebalanced = batches.filter(~is_skewed).unionByName(
        batches.filter(is_skewed).repartition(row_hash(batches.columns, seed))
    )
    batch_end = f"least(__copies, __first + {COPIES_PER_BATCH - 1})"
    expanded = rebalanced.withColumn(
        "__copy", expr(f"explode(sequence(__first, {batch_end}))")
    )
    return expanded.withColumn(DRAW, row_hash([*rows.columns, "__copy"], seed)).drop(
        "__copies", "__first", "__copy"
    )


def oversampled_count(count: int) -> float:
    """Add a twelve-sigma margin to ``count`` so that the risk of sampling too few rows is negligible."""
    return count + 12 * math.sqrt(count) + 64


def sample_rows(
    rows: DataFrame,
    count: int,
    key: Sequence[str] | None = None,
    seed: int = SEED,
    population: int | None = None,
) -> DataFrame:
    """Sample ``count`` rows without replacement, or all rows if there are fewer, numbered from 1 in ``SAMPLE_NO``.

    Rows are pre-filtered by a draw threshold before ranking. If the total row count is known, pass it
    as ``population`` to avoid recounting.
    """
    with_draws = with_random_draw(rows, key, seed)
    fraction = oversampled_count(count) / max(
        with_draws.count() if population is None else population, 1
    )
    return top_rows(
        with_draws.filter(col(DRAW) <= hash_threshold(fraction)),
        [col(DRAW)],
        count,
        SAMPLE_NO,
    ).drop(DRAW)


def train_test_split(
    rows: DataFrame,
    target: str,
    test_size: float,
    key: Sequence[str] | None = None,
    seed: int = SEED,
    classes: ClassLabels | None = None,
) -> TrainTestSplit:
    """Hold out exactly ``test_size`` of the labelled rows, rounded up, stratified over any number of classes.

    Warns and falls back to an unstratified split if any class has a single row. With few classes, no
    sort is needed: only each class's cutoff draw is computed, and the test flag becomes a row-level
    expression. Pass ``classes`` if they are known, to avoid recounting them.
    """
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    with_draws = with_random_draw(drop_unlabelled(rows, target), key, seed)
    classes = classes or ClassLabels.if_few(with_draws, target)
    if classes:
        n_rows = sum(classes.sizes)
        singleton_label = next(
            (label for label, size in zip(classes.labels, classes.sizes) if size == 1),
            None,
        )
    else:
        counts = materialise(
            with_draws.groupBy(column(target).alias(KEY)).agg(
                F.count("*").alias("size")
            )
        )
        n_rows, singleton_label = counts.agg(
            F.sum("size"), F.min(when(col("size") == 1, col(KEY)))
        ).first()
    n_test = math.ceil(Fraction(str(test_size)) * n_rows)

    if singleton_label is not None:
        message = f"The split is not stratified, because class {singleton_label!r} has a single row"
        warnings.warn(message, UnstratifiedSplitWarning, stacklevel=2)
        stratum, sizes = when(column(target).isNotNull(), 0), [n_rows]
    elif classes:
        stratum, sizes = classes.index(column(target)), classes.sizes
    else:
        return TrainTestSplit(
            _flag_by_rank(with_draws, target, _quota_table(counts, n_rows, n_test)),
            n_rows,
            n_test,
            True,
        )

    quotas = [
        size - n_train
        for size, n_train in zip(sizes, apportion(n_rows - n_test, sizes))
    ]
    cutoffs = _find_stratum_cutoffs(
        with_draws.select(stratum.alias("group"), col(DRAW).alias("value")),
        sizes,
        quotas,
    )
    is_test = coalesce(
        col(DRAW) <= get(array_literal(cutoffs, "bigint"), stratum), lit(False)
    )
    flagged = with_draws.withColumn(IS_TEST, is_test)
    stratified = singleton_label is None
    return TrainTestSplit(
        flagged, n_rows, n_test, stratified, classes, quotas if stratified else None
    )


def apportion(n_samples: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``n_samples`` in proportion to ``sizes`` by the largest remainder method. Ties go to the lower index."""
    total = sum(sizes)
    allocations = [n_samples * size // total for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(n_samples * sizes[index] % total)
    )
    for index in by_remainder[: n_samples - sum(allocations)]:
        allocations[index] += 1
    return allocations


def _quota_table(counts: DataFrame, n_rows: int, n_test: int) -> DataFrame:
    """Compute each class's ``__quota`` of test rows from a table of class sizes, as a distributed ``apportion``."""
    product = f"cast(size as decimal(18, 0)) * {n_rows - n_test}BD"
    allocations = counts.selectExpr(
        KEY,
        "size",
        f"{product} div {n_rows} as share",
        f"{product} % {n_rows} as remainder",
    )
    n_unallocated = n_rows - n_test - allocations.agg(F.sum("share")).first()[0]
    order = struct((-col("remainder")).alias("shortfall"), KEY)
    ranked = with_row_number(
        with_range_slices(allocations, [], order), [], order, "turn"
    )
    return materialise(
        ranked.selectExpr(KEY, f"size - share - int(turn < {n_unallocated}) as __quota")
    )


def _flag_by_rank(df: DataFrame, target: str, quotas: DataFrame) -> DataFrame:
    """Flag test rows for a high-cardinality target, finding cutoffs by ranking only the draws in even slices."""
    draws = df.select(column(target).alias("label"), DRAW)
    order = col(DRAW)
    ranked = with_row_number(
        with_range_slices(draws, ["label"], order), ["label"], order, "rank", start=1
    )
    table_bytes = quotas.agg(F.sum(octet_length(col(KEY).cast("string")) + 64)).first()[
        0
    ]
    cutoffs = lookup_join(
        ranked, col("label"), quotas, table_bytes, same_keys=draws
    ).filter("rank = __quota")
    joined = lookup_join(
        df,
        column(target),
        materialise(cutoffs.select("label", DRAW).toDF(KEY, "__last")),
        table_bytes,
    )
    is_test = coalesce(col(DRAW) <= col("__last"), lit(False))
    return joined.select(*map(quoted, df.columns), is_test.alias(IS_TEST))


def _find_stratum_cutoffs(
    draws: DataFrame, sizes: Sequence[int], quotas: Sequence[int]
) -> list[int | None]:
    """Return the highest draw within each stratum's quota.

    Draws are uniform, so Hoeffding's inequality brackets the cutoff without a sketch: the probability
    that it deviates from its expected position by more than 5 / sqrt(size) is below 1e-21.
    """
    brackets = []
    for stratum, (size, quota) in enumerate(zip(sizes, quotas)):
        if quota:
            margin = 5 / math.sqrt(size) + 1 / size
            low = hash_threshold(quota / size - margin)
            high = hash_threshold(quota / size + margin)
            brackets.append(
                RankBracket(
                    stratum, [quota - 1], low, high, math.ceil(4 * margin * size)
                )
            )
    rank_values = values_at_ranks(draws, brackets)
    return [
        rank_values.get((stratum, quota - 1)) for stratum, quota in enumerate(quotas)
    ]
