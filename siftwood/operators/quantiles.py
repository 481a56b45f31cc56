"""Exact quantiles of many columns in two scans, without a global sort.

Spark's exact ``percentile`` collects every distinct value of a column in one task. Instead, a sketch
brackets each target rank. The second scan counts the values below the bracket and keeps only the
roughly 0.5% inside it, from which the exact value at that rank is selected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    percentile_approx,
    posexplode,
)

from siftwood.functions.columns import numbers
from siftwood.operators.frames import create_local_df
from siftwood.operators.ordering import running_sums, with_range_slices

# Maximum number of bracketed values to rank on the driver. Larger inputs use a distributed running sum.
COLLECTED_VALUES = 2_000_000

_SKETCH_ACCURACY = 2000
_MARGIN = 0.002
# Minimum number of values for the margin to cover both sketch error and position rounding.
_SKETCHED_FROM = 4000


@dataclass(frozen=True)
class RankBracket:
    """A closed interval containing a group's values at the given 0-based ranks. ``None`` means unbounded."""

    group: int
    ranks: list[int]
    low: float | int | None
    high: float | int | None
    most_values: int


@dataclass(frozen=True)
class Quantiles:
    """A column's non-missing count and its quantiles, which are ``None`` if the count is zero."""

    n_present: int
    values: list[float | None]


def linear_position(count: int, share: float) -> float:
    """Return the standard linear interpolation position: 1, 2, 3, 4 have the quartiles 1.75 and 3.25."""
    return (count - 1) * share


def unbiased_position(count: int, share: float) -> float:
    """Return Cunnane's (1978) approximately unbiased plotting position."""
    return min(max(count * share + 0.4 + 0.2 * share - 1, 0), count - 1)


def unpivot_present_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-missing ``value``, with its column's index in ``columns`` as ``group``."""
    return rows.select(posexplode(numbers(columns)).alias("group", "value")).filter(
        "value is not null"
    )


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = _SKETCH_ACCURACY,
) -> dict[str, Quantiles]:
    """Estimate quantiles in one scan, with a relative rank error of at most ``1 / accuracy``."""
    sketch = percentile_approx(
        "value", [float(prob) for prob in probabilities], accuracy
    )
    estimates = (
        unpivot_present_values(rows, columns)
        .groupBy("group")
        .agg(F.count("*"), sketch)
        .collect()
    )
    by_group = {group: Quantiles(count, values) for group, count, values in estimates}
    return {
        name: by_group.get(group, Quantiles(0, [None] * len(probabilities)))
        for group, name in enumerate(columns)
    }


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    position: Callable[[int, float], float] = linear_position,
) -> dict[str, Quantiles]:
    """Compute quantiles by linear interpolation at the 0-based ``position`` in each column's sorted values."""
    bound_probs = [
        min(max(prob + offset, 0.0), 1.0)
        for prob in probabilities
        for offset in (-_MARGIN, _MARGIN)
    ]
    sketches = approximate_quantiles(rows, columns, bound_probs)

    brackets = []
    for group, name in enumerate(columns):
        count, estimates = sketches[name].n_present, sketches[name].values
        for prob, low, high in zip(
            probabilities if count else (), estimates[::2], estimates[1::2]
        ):
            ranks = sorted(
                {math.floor(position(count, prob)), math.ceil(position(count, prob))}
            )
            if count < _SKETCHED_FROM:
                brackets.append(RankBracket(group, ranks, None, None, count))
                continue
            max_values = math.ceil(count * (2 * _MARGIN + 2 / _SKETCH_ACCURACY)) + 4
            low = low if prob > _MARGIN else None
            high = high if prob < 1 - _MARGIN else None
            brackets.append(RankBracket(group, ranks, low, high, max_values))
    rank_values = values_at_ranks(unpivot_present_values(rows, columns), brackets)

    def interpolate(group: int, count: int, share: float) -> float | None:
        if not count:
            return None
        fractional_rank = position(count, share)
        lower = rank_values[group, math.floor(fractional_rank)]
        upper = rank_values[group, math.ceil(fractional_rank)]
        return lower + (upper - lower) * (fractional_rank % 1)

    counts = [sketches[name].n_present for name in columns]
    return {
        name: Quantiles(
            count, [interpolate(group, count, prob) for prob in probabilities]
        )
        for group, (name, count) in enumerate(zip(columns, counts))
    }


def values_at_ranks(
    values: DataFrame, brackets: Sequence[RankBracket]
) -> dict[tuple[int, int], float | int]:
    """Find the exact value at each bracketed rank in one scan of a table of ``group`` and ``value``."""
    if not brackets:
        return {}
    value_type = values.schema["value"].dataType.simpleString()
    bounds = create_local_df(
        values.sparkSession,
        [
            (i, bracket.group, bracket.ranks, bracket.low, bracket.high)
            for i, bracket in enumerate(brackets)
        ],
        f"bracket int, group int, ranks array<bigint>, low {value_type}, high {value_type}",
    )
    # Values below a bracket are counted under a null key, which sorts first.
    value_counts = (
        values.join(broadcast(bounds), "group")
        .filter("high is null or value <= high")
        .groupBy("bracket", expr("if(value < low, null, value)").alias("value"))
        .count()
    )
    if sum(bracket.most_values for bracket in brackets) <= COLLECTED_VALUES:
        rank_values = _resolve_ranks_in_memory(value_counts, brackets)
    else:
        rank_values = _resolve_ranks_distributed(value_counts, bounds)
    if any(
        rank_values.get((bracket.group, rank)) is None
        for bracket in brackets
        for rank in bracket.ranks
    ):
        raise RuntimeError(
            "A rank lies outside its bracket: the table changed between two scans"
        )
    return rank_values


def _resolve_ranks_in_memory(
    value_counts: DataFrame, brackets: Sequence[RankBracket]
) -> dict:
    table = value_counts.toArrow().sort_by(
        [("bracket", "ascending"), ("value", "ascending")], null_placement="at_start"
    )
    starts = np.searchsorted(table["bracket"].to_numpy(), np.arange(len(brackets) + 1))
    counts = table["count"].to_numpy()
    rank_values = {}
    for bracket, start, stop in zip(brackets, starts, starts[1:]):
        indices = start + np.searchsorted(
            np.cumsum(counts[start:stop]), bracket.ranks, side="right"
        )
        for rank, index in zip(bracket.ranks, indices):
            rank_values[bracket.group, rank] = (
                table["value"][index].as_py() if index < stop else None
            )
    return rank_values


def _resolve_ranks_distributed(value_counts: DataFrame, bounds: DataFrame) -> dict:
    order = col("value")
    cumulative = running_sums(
        with_range_slices(value_counts, ["bracket"], order),
        ["bracket"],
        order,
        ["count"],
    )
    target_ranks = bounds.select("bracket", "group", explode("ranks").alias("rank"))
    matches = cumulative.join(broadcast(target_ranks), "bracket").filter(
        "rank >= count_so_far - count and rank < count_so_far"
    )
    return {
        (group, rank): value
        for group, rank, value in matches.select("group", "rank", "value").collect()
    }
