"""Helpers for escaping column names, selecting columns by type and handling missing values.

Uploaded tables have column names with dots, commas and backticks, and names that differ only in case.
Every operator therefore references columns through the helpers in this module.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    expr,
    from_json,
    initcap,
    lit,
    posexplode_outer,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

_ESCAPE_MARKER_PATTERN = re.compile(r"<twin \d+>|<plain>")


def quoted(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a reference to the named column, even if the name contains special characters."""
    return col(quoted(name))


def escape_column_names(names: Iterable[str]) -> list[str]:
    """Add escape markers to case-insensitive duplicates and to ``${``, which triggers SQL variable substitution."""
    seen: set[str] = set()
    escaped = []
    for name in (name.replace("${", "$<plain>{") for name in names):
        candidates = (
            f"{name}<twin {suffix}>" if suffix else name for suffix in itertools.count()
        )
        escaped.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(escaped[-1].lower())
    return escaped


def display_name(name: str) -> str:
    """Return the original column name, without any markers added by ``escape_column_names``."""
    return _ESCAPE_MARKER_PATTERN.sub("", name)


def columns_of_type(
    df: DataFrame, dtypes: type | tuple[type, ...], exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns whose type is one of ``dtypes``, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, dtypes) and field.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return columns_of_type(df, NumericType, exclude)


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string and boolean columns."""
    return columns_of_type(df, (StringType, BooleanType), exclude)


def number_sql(name: str) -> str:
    """Return the SQL expression for ``number``. Plans for wide tables build much faster from SQL strings."""
    return f"nanvl(cast({quoted(name)} as double), null)"


def double_sql(value: float | None) -> str:
    """Format a finite double, or null, as an exact SQL literal."""
    return "cast(null as double)" if value is None else f"({float(value)!r}D)"


def number(name: str) -> Column:
    """Cast the column to double and convert NaN to null, so that missing values are always null."""
    return expr(number_sql(name))


def numbers(names: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, with null for each missing value."""
    return expr(f"cast(array({', '.join(map(number_sql, names))}) as array<double>)")


def count_missing_per_row(names: Sequence[str]) -> Column:
    """Count the null or NaN values in each row across the given numeric columns."""
    return expr(
        f"size(array_remove(array({', '.join(f'{number_sql(name)} is null' for name in names)}), false))"
    )


def category_as_string(df: DataFrame, name: str) -> Column:
    """Cast a categorical column to string. Booleans become ``False`` and ``True``."""
    string_col = column(name).cast("string")
    return (
        initcap(string_col)
        if isinstance(df.schema[name].dataType, BooleanType)
        else string_col
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, passed to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_without_pushdown(array_col: str, pos_col: str, value: str) -> Column:
    """Explode an expensive array column without evaluating it twice. The array must be non-empty.

    Catalyst infers a filter on the array's size before a regular explode, and pushing that filter
    down evaluates the array a second time. No such filter is inferred for an outer explode.
    """
    return posexplode_outer(array_col).alias(pos_col, value)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a ``withColumn`` expression in a generator to block predicate pushdown on the result.

    Pushing a filter down duplicates the expression it tests. If that references many columns, Catalyst
    also rewrites it for every combination of their downstream aliases, so planning hangs on a wide table.
    """
    return explode_outer(array(value))
