"""Skewness reduction with a clipped log or a fitted Yeo-Johnson power transform (Yeo and Johnson 2000).

With u = sign(x) ln(1 + |x|), the power transform is expm1(r u) / r, where the rate r is the exponent
for x >= 0 and the exponent minus 2 for x < 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, expr, floor, stddev_pop

from siftwood.functions.columns import array_literal, double_sql, number_sql, quoted
from siftwood.operators.moments import collect_moments, is_non_constant
from siftwood.operators.quantiles import unpivot_present_values
from siftwood.operators.stages import Fitted, Fitter

# Bin width is 0.5% of the distance from the mean, with that distance floored at 0.001 standard deviations.
_BINS_PER_FOLD = 200
_MIN_SCALE = 1e-3
# Upper bound on |r u| during the search, so that squaring transformed values does not overflow.
_MAX_POWER = 150.0
_SEARCH_STEPS = 100


def clipped_log_sql(value: str) -> str:
    """Return the SQL for ln(1 + max(x, 0)). Avoids ``greatest``, which would not preserve nulls."""
    return f"log1p(if({value} < 0, 0D, {value}))"


@dataclass(eq=False)
class ClippedLog(Fitted):
    """Replaces each column with ln(1 + max(x, 0)). Requires no fitting."""

    columns: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(clipped_log_sql(number_sql(name))) for name in self.columns}
        )


@dataclass(eq=False)
class YeoJohnsonModel(Fitted):
    """Applies the Yeo-Johnson transform with each column's fitted exponent.

    A column with an anchor is shifted and scaled to have value 0 and slope 1 where u equals the
    anchor. This has no effect after standardisation, but it preserves precision for columns such
    as years, which an extreme exponent would otherwise collapse to a constant.
    """

    exponents: dict[str, float]
    anchors: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        log_df = df.withColumns(
            {name: expr(_signed_log_sql(name)) for name in self.exponents}
        )
        return log_df.withColumns(
            {name: expr(self._power_sql(name)) for name in self.exponents}
        )

    def _power_sql(self, name: str) -> str:
        exponent = self.exponents[name]
        anchor = self.anchors.get(name, 0.0)
        log = quoted(name)
        anchor_rate, other_rate = (
            (exponent, exponent - 2) if anchor >= 0 else (exponent - 2, exponent)
        )
        intercept = float(_scaled_expm1(anchor_rate, -anchor))
        slope_at_zero = math.exp(-anchor_rate * anchor)
        anchor_branch = _scaled_expm1_sql(
            anchor_rate, f"({log} - {double_sql(anchor)})"
        )
        other_branch = f"{double_sql(intercept)} + {double_sql(slope_at_zero)} * {_scaled_expm1_sql(other_rate, log)}"
        return f"if(({log} >= 0) = {anchor >= 0}, {anchor_branch}, {other_branch})"


@dataclass(eq=False)
class YeoJohnson(Fitter):
    """Fits each column's maximum-likelihood exponent. Constant and empty columns get exponent 1.

    To avoid a table scan per candidate exponent, a single scan groups u into fine bins and computes
    three moments per bin. These approximate the likelihood of any exponent to about eight digits.
    Set ``anchored`` if the output will be standardised.
    """

    columns: list[str]
    anchored: bool = False

    def _fit(self, df: DataFrame) -> YeoJohnsonModel:
        log_df = df.selectExpr(*map(_signed_log_sql, self.columns)).toDF(*self.columns)
        moments = collect_moments(log_df, self.columns)
        non_constant = {
            name: stats for name, stats in moments.items() if is_non_constant(stats)
        }
        exponents = dict.fromkeys(self.columns, 1.0)
        bins = _bin_moments(log_df, non_constant)
        for group, name in enumerate(non_constant):
            exponents[name] = _fit_mle_exponent(
                *_moment_matching_points(bins.filter(pc.field("group") == group))
            )
        return YeoJohnsonModel(
            exponents,
            {name: stats.mean for name, stats in non_constant.items() if self.anchored},
        )


def _signed_log_sql(name: str) -> str:
    return f"(sign({number_sql(name)}) * log1p(abs({number_sql(name)})))"


def _scaled_expm1_sql(rate: float, value: str) -> str:
    return (
        f"expm1({double_sql(rate)} * {value}) / {double_sql(rate)}" if rate else value
    )


def _scaled_expm1(rate: float, value):
    return np.expm1(rate * value) / rate if rate else value


def _bin_moments(log_df: DataFrame, moments: dict[str, Row]) -> pa.Table:
    """Collect the count, mean, standard deviation and skewness of each bin.

    No value is more than sqrt(n) standard deviations from the mean, so even 10^12 rows produce fewer
    than 9,000 bins per column.
    """
    group = col("group")
    mean = array_literal([stats.mean for stats in moments.values()], "double")[group]
    scale = array_literal(
        [math.sqrt(stats.variance) * _MIN_SCALE for stats in moments.values()], "double"
    )[group]
    bin_index = floor(asinh((col("value") - mean) / scale) * _BINS_PER_FOLD).alias(
        "bin"
    )
    bins = unpivot_present_values(log_df, list(moments)).groupBy(group, bin_index)
    summary_df = bins.agg(
        F.count("*").alias("count"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("spread"),
        expr("coalesce(nanvl(skewness(value), null), 0D)").alias("skewness"),
    )
    return summary_df.toArrow().sort_by("bin")


def _moment_matching_points(bins: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return two weighted points per bin that match its count, mean, variance and skewness."""
    count, mean, stddev, skewness = (
        bins[name].to_numpy() for name in ("count", "mean", "spread", "skewness")
    )
    half_gap = np.hypot(1, skewness / 2)
    lower = skewness / 2 - half_gap
    upper = skewness / 2 + half_gap
    weights = np.concatenate([count * upper, -count * lower]) / np.tile(
        2 * half_gap * count.sum(), 2
    )
    return np.concatenate([mean + stddev * lower, mean + stddev * upper]), weights


def _fit_mle_exponent(log_values: np.ndarray, weights: np.ndarray) -> float:
    """Find the maximum-likelihood exponent. Ternary search works because the log-likelihood is concave."""
    mean = weights @ log_values
    if mean < 0:
        return 2 - _fit_mle_exponent(-log_values, weights)
    is_negative = log_values < 0

    def anchored_variance(exponent: float) -> float:
        # Anchoring at the mean absorbs the Jacobian, so minimising the variance maximises the likelihood.
        values = _scaled_expm1(exponent, np.maximum(log_values, 0) - mean)
        values[is_negative] += math.exp(-exponent * mean) * _scaled_expm1(
            exponent - 2, log_values[is_negative]
        )
        return weights @ (values - weights @ values) ** 2

    search_radius = _MAX_POWER / np.abs(log_values).max()
    low, high = 1 - search_radius, 1 + search_radius
    for _ in range(_SEARCH_STEPS):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right)
            if anchored_variance(left) <= anchored_variance(right)
            else (left, high)
        )
    return float(low + high) / 2
