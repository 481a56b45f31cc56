"""Outlier filtering with Tukey's fences: 1.5 times the interquartile range (IQR) beyond the quartiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    posexplode,
    sort_array,
    when,
    zip_with,
)

from siftwood.functions.columns import (
    array_literal,
    display_name,
    double_sql,
    number_sql,
)
from siftwood.operators.quantiles import exact_quantiles
from siftwood.operators.stages import Fitted, Fitter

IQR_MULTIPLIER = 1.5

# Fences are subject to rounding error, so values within this tolerance of a fence count as inliers.
TOLERANCE = 1e-6


def compute_iqr_fences(
    q1: float | None, q3: float | None
) -> tuple[float | None, float | None]:
    """Return the lower and upper fences, or ``(None, None)`` if the quartiles are undefined."""
    return (
        (None, None)
        if q1 is None
        else (q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1))
    )


@dataclass(eq=False)
class IqrFilterModel(Fitted):
    """Keeps rows that are within every column's fences, ignoring missing values. Supports streaming.

    If both quartiles are equal, as in a mostly-zero column, any other value is an outlier.
    """

    quartiles: dict[str, list[float | None]]

    def inside(self) -> Column:
        """Return a predicate that is true for rows within all fences."""
        return expr(
            " and ".join(
                ["true", *[f"not {condition}" for condition in self._breaches()]]
            )
        )

    def breached(self) -> Column:
        """Return the sorted names of the columns in which the row is an outlier."""
        names = array_literal(map(display_name, self.quartiles), "string")
        outlier_flags = expr(f"array({', '.join(self._breaches())})")
        return sort_array(array_compact(zip_with(outlier_flags, names, when)))

    def describe(self, df: DataFrame) -> DataFrame:
        """Return each column's fitted quartiles and fences, with its non-missing and outlier counts in ``df``."""
        stat_exprs = []
        for (name, quartiles), condition in zip(
            self.quartiles.items(), self._breaches()
        ):
            bounds_sql = ", ".join(
                map(double_sql, [*quartiles, *compute_iqr_fences(*quartiles)])
            )
            stat_exprs.append(
                f"struct(count({number_sql(name)}), {bounds_sql}, count_if({condition}))"
            )
        stats_df = df.agg(
            expr(f"array({', '.join(stat_exprs)})").alias("figures")
        ).select(posexplode("figures"))
        named_df = stats_df.select(
            array_literal(map(display_name, self.quartiles), "string")[col("pos")],
            "col.*",
        )
        return named_df.toDF(
            "column_name",
            "n_present",
            "q1",
            "q3",
            "lower_fence",
            "upper_fence",
            "n_outside",
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.filter(self.inside())

    def _breaches(self) -> list[str]:
        def build_outlier_sql(
            name: str, lower: float | None, upper: float | None
        ) -> str:
            if lower is None:
                return "false"
            value = number_sql(name)
            return f"(({value} < {double_sql(lower - TOLERANCE)} or {value} > {double_sql(upper + TOLERANCE)}) is true)"

        return [
            build_outlier_sql(name, *compute_iqr_fences(*quartiles))
            for name, quartiles in self.quartiles.items()
        ]


@dataclass(eq=False)
class IqrFilter(Fitter):
    """Computes exact quartiles for all columns from the same input rows."""

    columns: list[str]

    def _fit(self, df: DataFrame) -> IqrFilterModel:
        return IqrFilterModel(
            {
                name: result.values
                for name, result in exact_quantiles(
                    df, self.columns, [0.25, 0.75]
                ).items()
            }
        )
