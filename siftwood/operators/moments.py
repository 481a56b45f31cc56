"""Count, mean, variance and range of numeric columns, computed in a single mergeable aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, posexplode, var_pop

from siftwood.functions.columns import array_literal, numbers


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``n_rows``, ``n_present``, ``mean``, ``variance``, ``least`` and ``greatest``.

    Uses the population variance. The mean is clamped to the column's range so that accumulated rounding
    error cannot make a constant column non-constant after mean imputation. Supports streaming.
    """
    unpivoted = df.select(posexplode(numbers(columns)).alias("position", "value"))
    moments = unpivoted.groupBy("position").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_present"),
        least(greatest(avg("value"), F.min("value")), F.max("value")).alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    return moments.select(
        array_literal(columns, "string")[col("position")].alias("column_name"),
        *moments.columns[1:],
    )


def collect_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect ``column_moments`` keyed by column name, in the given order, omitting columns with no values."""
    if not columns:
        return {}
    moments_by_column = {
        row.column_name: row
        for row in column_moments(df, columns).collect()
        if row.n_present
    }
    return {
        name: moments_by_column[name] for name in columns if name in moments_by_column
    }


def is_non_constant(moments: Row) -> bool:
    """Return whether a column's values vary. A positive variance alone could be rounding error."""
    return moments.least < moments.greatest and moments.variance > 0
