"""Mean and median imputation for numeric columns.

MLlib's ``Imputer`` is not used: its median is an observed value rather than the mean of the two middle
values, and it fails on all-null columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftwood.functions.columns import double_sql, number_sql
from siftwood.operators.moments import collect_moments
from siftwood.operators.quantiles import exact_quantiles
from siftwood.operators.stages import Fitted, Fitter


@dataclass(eq=False)
class NumericImputerModel(Fitted):
    """Casts columns to double and imputes missing values. Columns with no values in training become all null."""

    fills: dict[str, float | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        def build_impute_sql(name: str, fill_value: float | None) -> str:
            return (
                double_sql(None)
                if fill_value is None
                else f"coalesce({number_sql(name)}, {double_sql(fill_value)})"
            )

        return df.withColumns(
            {
                name: expr(build_impute_sql(name, fill_value))
                for name, fill_value in self.fills.items()
            }
        )


@dataclass(eq=False)
class MeanImputer(Fitter):
    """Computes each column's mean as its fill value."""

    columns: list[str]

    def _fit(self, df: DataFrame) -> NumericImputerModel:
        means = {
            name: moments.mean
            for name, moments in collect_moments(df, self.columns).items()
        }
        return NumericImputerModel({name: means.get(name) for name in self.columns})


@dataclass(eq=False)
class MedianImputer(Fitter):
    """Computes each column's exact median as its fill value."""

    columns: list[str]

    def _fit(self, df: DataFrame) -> NumericImputerModel:
        return NumericImputerModel(
            {
                name: result.values[0]
                for name, result in exact_quantiles(df, self.columns, [0.5]).items()
            }
        )
