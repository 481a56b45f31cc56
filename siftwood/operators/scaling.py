"""Standardisation to zero mean and unit population variance. MLlib's scaler uses the sample variance."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftwood.functions.columns import double_sql, number_sql
from siftwood.operators.moments import collect_moments, is_non_constant
from siftwood.operators.stages import Fitted, Fitter


@dataclass(eq=False)
class StandardScalerModel(Fitted):
    """Subtracts each column's mean (``centres``) and divides by its standard deviation (``spreads``).

    A column with no values in the training data has no mean and becomes null. A column that was
    constant is centred but not scaled.
    """

    centres: dict[str, float | None]
    spreads: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: expr(
                    f"({number_sql(name)} - {double_sql(mean)}) / {double_sql(self.spreads.get(name, 1))}"
                )
                for name, mean in self.centres.items()
            }
        )


@dataclass(eq=False)
class StandardScaler(Fitter):
    """Computes the mean and standard deviation of each column, ignoring missing values."""

    columns: list[str]

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        moments = collect_moments(df, self.columns)
        return StandardScalerModel(
            {
                name: moments[name].mean if name in moments else None
                for name in self.columns
            },
            {
                name: math.sqrt(stats.variance)
                for name, stats in moments.items()
                if is_non_constant(stats)
            },
        )
