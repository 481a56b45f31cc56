"""Detect date columns with a full scan and expand them into year, month and day columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    inline,
    lit,
    month,
    posexplode,
    struct,
    when,
    year,
)
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from siftwood.functions.columns import (
    column,
    columns_of_type,
    display_name,
    quoted,
    escape_column_names,
)
from siftwood.functions.dates import (
    DEFAULT_DATE_FORMATS,
    NATIVE_DATE,
    detect_date_format,
    parse_date,
)
from siftwood.operators.stages import Fitted

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_PARTS = {"year": year, "month": month, "day": dayofmonth}


class DateFormatMatch(NamedTuple):
    """Match statistics for a column's best-matching date format."""

    column_name: str
    n_present: int
    best_form: str | None
    n_unfit: int
    is_date: bool


def match_date_formats(
    df: DataFrame,
    exclude: Iterable[str] = (),
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> list[DateFormatMatch]:
    """Match formats for all string and temporal columns in one scan. Any mismatch disqualifies a string column."""
    temporal_cols = columns_of_type(df, _TEMPORAL_TYPES)
    names = columns_of_type(df, (StringType, *_TEMPORAL_TYPES), exclude)
    if not names:
        return []
    values = [
        (
            when(column(name).isNotNull(), NATIVE_DATE)
            if name in temporal_cols
            else column(name)
        )
        for name in names
    ]
    unpivoted = df.select(posexplode(array(*values)).alias("position", "text")).filter(
        "text is not null"
    )
    count_rows = (
        unpivoted.groupBy("position", detect_date_format(col("text"), formats))
        .count()
        .collect()
    )
    match_counts = {(position, fmt): count for position, fmt, count in count_rows}

    matches = []
    for position, name in enumerate(names):
        counts = {fmt: match_counts.get((position, fmt), 0) for fmt in formats}
        n_present = sum(counts.values()) + match_counts.get((position, None), 0)
        best_format = max(counts, key=counts.get)
        if name in temporal_cols:
            matches.append(DateFormatMatch(name, n_present, NATIVE_DATE, 0, True))
        else:
            n_matched = counts[best_format]
            matches.append(
                DateFormatMatch(
                    name,
                    n_present,
                    best_format if n_matched else None,
                    n_present - n_matched,
                    0 < n_matched == n_present,
                )
            )
    return matches


def detect_date_columns(
    df: DataFrame,
    exclude: Iterable[str] = (),
    formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> dict[str, str]:
    """Return the format of each date column, in schema order."""
    return {
        match.column_name: match.best_form
        for match in match_date_formats(df, exclude, formats)
        if match.is_date
    }


def date_part_names(name: str) -> list[str]:
    """Return the year, month and day column names for a date column."""
    return [f"{name}_{part}" for part in _PARTS]


def expand_dates(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Replace each column in ``formats`` with year, month and day columns, appended at the end.

    Unparseable values produce three nulls. New columns overwrite existing columns of the same name.
    """
    parts = _date_parts(formats)
    passthrough_cols = [
        name for name in df.columns if name not in formats and name not in parts
    ]
    names = escape_column_names([*passthrough_cols, *parts])[len(passthrough_cols) :]
    return df.select(
        *map(quoted, passthrough_cols),
        *[part.alias(name) for name, part in zip(names, parts.values())],
    )


def stack_date_parts(
    expanded: DataFrame, names: Iterable[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``expand_dates`` output to ``column_name``, year, month and day, per input row and date column."""
    struct_type = "struct<column_name: string, year: int, month: int, day: int>"
    dates = [
        struct(lit(display_name(name)), *map(column, date_part_names(name))).cast(
            struct_type
        )
        for name in names
    ]
    return expanded.select(
        *map(quoted, passthrough_cols),
        inline(array(*dates).cast(f"array<{struct_type}>")),
    )


@dataclass(eq=False)
class DatePartExtractor(Fitted):
    """Adds date parts for the date columns still present, so a model accepts both raw and cleaned input."""

    forms: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        temporal_cols = columns_of_type(df, _TEMPORAL_TYPES)
        formats = {
            name: NATIVE_DATE if name in temporal_cols else fmt
            for name, fmt in self.forms.items()
            if name in df.columns
        }
        return df.withColumns(_date_parts(formats))


def _date_parts(formats: Mapping[str, str]) -> dict[str, Column]:
    return {
        part: extract(parse_date(column(name), fmt))
        for name, fmt in formats.items()
        for part, extract in zip(date_part_names(name), _PARTS.values())
    }
