"""Parse CSV records from files, tables or streams into typed rows.

Type inference scans every record, so a single mismatched value at the end of a file is not missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bit_or,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from siftwood.functions.columns import with_pushdown_barrier, escape_column_names
from siftwood.functions.csv_fields import (
    MISSING_TOKENS,
    is_misquoted,
    parse_as,
    split_fields,
    resolve_type_name,
    unquote,
    infer_type_flag,
)
from siftwood.functions.dates import DEFAULT_DATE_FORMATS, parse_date

# Records with these problems cannot be loaded and are quarantined for review. Blank records are skipped.
QUARANTINE_PROBLEMS = ("overlong", "misquoted")


def validate_records(
    df: DataFrame, expected_fields: Column | int, line_col: str = "line"
) -> DataFrame:
    """Add each record's ``fields`` and its ``problem``: blank, misquoted, overlong, short, or null.

    ``fields`` is null for blank and misquoted records.
    """
    text = col(line_col)
    n_fields = array_size("fields")
    is_blank = trim(text) == ""
    parsed_df = df.withColumn(
        "fields",
        with_pushdown_barrier(
            when(~is_blank & ~is_misquoted(text), split_fields(text))
        ),
    )
    problem = (
        when(is_blank, "blank")
        .when(n_fields.isNull(), "misquoted")
        .when(n_fields > expected_fields, "overlong")
        .when(n_fields < expected_fields, "short")
    )
    return parsed_df.withColumn("problem", problem)


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that can be loaded. Fields absent from a short record are treated as missing values."""
    return validated_df.filter("problem is null or problem = 'short'")


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw records to quarantine."""
    return validated_df.filter(col("problem").isin(*QUARANTINE_PROBLEMS)).drop("fields")


def profile_fields(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Compute ``n_records``, ``n_present``, ``data_type`` and ``is_date`` per group and field ``position``.

    ``n_records`` counts only the records that have a field at that position.
    """
    fields_df = df.select(*group_cols, posexplode("fields").alias("position", "field"))
    text = col("text")
    max_date_matches = greatest(
        *[count(parse_date(text, date_format)) for date_format in DEFAULT_DATE_FORMATS]
    )
    return (
        fields_df.withColumn("text", _unquote_or_null(col("field"), missing))
        .groupBy(*group_cols, "position")
        .agg(
            count("*").alias("n_records"),
            count(text).alias("n_present"),
            resolve_type_name(bit_or(infer_type_flag(text))).alias("data_type"),
            ((count(text) > 0) & (count(text) == max_date_matches)).alias("is_date"),
        )
    )


def build_schema(names: Sequence[str], types: dict[int, str]) -> StructType:
    """Build a schema from header names and type names by position. Fields absent from all records default to double."""
    type_map = {
        "bigint": LongType(),
        "double": DoubleType(),
        "boolean": BooleanType(),
        "string": StringType(),
    }
    return StructType(
        [
            StructField(name, type_map[types.get(index, "double")])
            for index, name in enumerate(names)
        ]
    )


def infer_schema(
    df: DataFrame, names: Sequence[str], missing: Sequence[str] = MISSING_TOKENS
) -> StructType:
    """Infer the narrowest schema that fits all accepted records."""
    return build_schema(
        names,
        dict(
            profile_fields(df, missing=missing)
            .select("position", "data_type")
            .collect()
        ),
    )


def cast_records(
    df: DataFrame,
    schema: StructType,
    passthrough_cols: Sequence[str] = (),
    missing: Sequence[str] = MISSING_TOKENS,
    inferred: bool = False,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the fields, cast to ``schema`` by position.

    Values that do not match their type become null. That check is skipped if the schema was
    ``inferred`` from the same records.
    """
    missing_tokens = lit(list(missing))
    text_cols = [
        unquote(get("fields", index)).alias(f"__text_{index}")
        for index in range(len(schema))
    ]
    typed_cols = []
    for index, field in enumerate(schema):
        text = col(f"__text_{index}")
        value = (
            text.try_cast(field.dataType)
            if inferred
            else parse_as(text, field.dataType)
        )
        typed_cols.append(when(~array_contains(missing_tokens, text), value))
    names = escape_column_names([*passthrough_cols, *schema.names])
    return (
        df.select(*passthrough_cols, *text_cols)
        .select(*passthrough_cols, *typed_cols)
        .toDF(*names)
    )


def _unquote_or_null(field: Column, missing: Sequence[str]) -> Column:
    return when(
        ~field.isin(*missing, *[f'"{token}"' for token in missing]), unquote(field)
    )
