"""Stateless row filtering and column selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import DoubleType, FloatType

from siftwood.functions.columns import (
    categorical_columns,
    column,
    columns_of_type,
    with_pushdown_barrier,
    display_name,
    number_sql,
    numeric_columns,
    quoted,
)

# Titanic dataset defaults: free-text columns with too many distinct values to train on, and the target.
FREE_TEXT_COLUMNS = ("Name", "Ticket", "Cabin")
DEFAULT_TARGET = "Survived"


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select(*map(quoted, names))


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for a single condition that is expensive or spans many columns."""
    return (
        df.withColumn("__keep", with_pushdown_barrier(condition))
        .filter("__keep")
        .drop("__keep")
    )


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name or display name. Missing columns are ignored."""
    to_drop = set(names)
    return select_columns(
        df, [name for name in df.columns if not to_drop & {name, display_name(name)}]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(df, (FloatType, DoubleType))
    return df.withColumns(
        {
            name: expr(f"if(isnan({quoted(name)}), null, {quoted(name)})")
            for name in float_cols
        }
    )


def deduplicate_with_counts(
    df: DataFrame, count_column: str = "copies", line_column: str | None = None
) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count. Null and NaN compare equal.

    ``line_column`` holds input line numbers. It is excluded from the deduplication key, and each group
    keeps its minimum value.
    """
    key_cols = [quoted(name) for name in df.columns if name != line_column]
    first_line = [F.min(column(line_column)).alias(line_column)] if line_column else []
    deduplicated = (
        nan_to_null(df)
        .groupBy(*key_cols)
        .agg(count("*").alias(count_column), *first_line)
    )
    return select_columns(deduplicated, [*df.columns, count_column])


def drop_unlabelled(df: DataFrame, target: str) -> DataFrame:
    """Remove the rows whose target is null or NaN."""
    return df.dropna(subset=[quoted(target)])


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows with no missing values in the numeric ``columns``."""
    return df.filter(
        " and ".join(["true", *[f"{number_sql(name)} is not null" for name in columns]])
    )


def choose_target(names: Sequence[str], preferred: str | None = None) -> str | None:
    """Return the target column: ``preferred`` if present, else ``DEFAULT_TARGET``, else the last column."""
    by_display_name = {display_name(name): name for name in names}
    return (
        by_display_name.get(preferred)
        or by_display_name.get(DEFAULT_TARGET)
        or (names[-1] if names else None)
    )


def split_columns_by_type(
    df: DataFrame, exclude: Iterable[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical feature columns, each in schema order."""
    excluded = set(exclude)
    numeric = numeric_columns(df, excluded)
    categorical = categorical_columns(df, excluded)
    unsupported = [
        name for name in df.columns if name not in {*excluded, *numeric, *categorical}
    ]
    if unsupported:
        raise ValueError(
            f"Features must be numbers, text or booleans; drop or expand {unsupported}"
        )
    return numeric, categorical
