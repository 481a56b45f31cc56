"""Supported date formats, strict date parsing and format detection.

Spark's lenient casts accept bare digits and trailing text, which would turn policy numbers into
years. Each format's regex must therefore match the entire string before it is cast to a date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"
MONTH_FIRST = "M/d/yyyy"
FRACTIONAL_TIME = "yyyy-MM-dd HH:mm:ss.S"
YEAR_FIRST = "yyyy/MM/dd"
MONTH_FIRST_TIME = "M/d/yyyy H:mm"
SHORT_MONTH_NAME = "d MMM yyyy"
FULL_MONTH_NAME = "MMMM d, yyyy"
NATIVE_DATE = "typed"

# English month names.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3].lower() for month in _MONTHS]

_YEAR = r"((?!0000)[0-9]{4})"
_TWO = "([0-9]{2})"
_ONE_OR_TWO = "([0-9]{1,2})"
_TIME = "[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Maps each format to its regex and the capture group indices of the year, month and day.
_PATTERNS = {
    ISO_DATE: (f"{_YEAR}-{_TWO}-{_TWO}", (1, 2, 3)),
    ISO_TIME: (f"{_YEAR}-{_TWO}-{_TWO}{_TIME}", (1, 2, 3)),
    MONTH_FIRST: (f"{_ONE_OR_TWO}/{_ONE_OR_TWO}/{_YEAR}", (3, 1, 2)),
    FRACTIONAL_TIME: (rf"{_YEAR}-{_TWO}-{_TWO}{_TIME}\.[0-9]{{1,9}}", (1, 2, 3)),
    YEAR_FIRST: (f"{_YEAR}/{_TWO}/{_TWO}", (1, 2, 3)),
    MONTH_FIRST_TIME: (
        f"{_ONE_OR_TWO}/{_ONE_OR_TWO}/{_YEAR} (?:[01]?[0-9]|2[0-3]):[0-5][0-9]",
        (3, 1, 2),
    ),
    SHORT_MONTH_NAME: (
        f"{_ONE_OR_TWO} ((?i){'|'.join(_SHORT_MONTHS)}) {_YEAR}",
        (3, 2, 1),
    ),
    FULL_MONTH_NAME: (f"((?i){'|'.join(_MONTHS)}) {_ONE_OR_TWO}, {_YEAR}", (3, 1, 2)),
}

# The formats that detection tries by default, and all supported formats.
DEFAULT_DATE_FORMATS = (ISO_DATE, ISO_TIME, MONTH_FIRST)
ALL_DATE_FORMATS = tuple(_PATTERNS)


def parse_date(value: Column, date_format: str) -> Column:
    """Parse a value as a date, returning null if it is not a valid date in the given format."""
    if date_format == NATIVE_DATE:
        return value.cast("date")
    base_pattern, groups = _PATTERNS[date_format]
    pattern = rf"\A{base_pattern}\z"
    if date_format in (SHORT_MONTH_NAME, FULL_MONTH_NAME):
        year, month_name, day = (
            regexp_extract(value, pattern, group) for group in groups
        )
        month = find_in_set(
            lower(substring(month_name, 1, 3)), lit(",".join(_SHORT_MONTHS))
        )
        normalized = concat_ws("-", year, month.cast("string"), day)
    elif date_format.startswith(ISO_DATE):
        normalized = value
    else:
        normalized = regexp_replace(value, pattern, "${}-${}-${}".format(*groups))
    return when(value.rlike(pattern), normalized.try_cast("date"))


def detect_date_format(
    text: Column, date_formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> Column:
    """Return the format in which the text is a valid date, or null. The formats are mutually exclusive."""
    return coalesce(
        *[when(parse_date(text, fmt).isNotNull(), fmt) for fmt in date_formats]
    )
