"""Mode imputation, sorted vocabularies and encoders for categorical columns.

Vocabularies of high-cardinality columns, such as names and tickets, can grow with the input, so they
are kept as DataFrames. Values are compared exactly and sorted by code point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import BooleanType

from siftwood.functions.columns import category_as_string, column, array_literal
from siftwood.operators.frames import create_local_df
from siftwood.operators.lookup import KEY, lookup_join
from siftwood.operators.ordering import with_row_number, with_range_slices
from siftwood.operators.stages import Fitted, Fitter
from siftwood.sources.workspace import materialise

# A vocabulary up to this size is sorted in memory instead of by a range shuffle.
SORTED_IN_MEMORY_BYTES = 4 << 20

_ENTRY_OVERHEAD_BYTES = 64


def unpivot_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with ``column_no`` (the index in ``columns``) and ``value`` as a string."""
    values = array(*[category_as_string(rows, name) for name in columns]).cast(
        "array<string>"
    )
    return rows.select(posexplode(values).alias("column_no", "value"))


def indicators(text: Column, categories: Sequence[str]) -> Column:
    """One-hot encode ``text`` as an array with 1 at its index in ``categories`` and 0 elsewhere."""
    n_categories = len(categories)
    padded_one_hot = array_literal(
        [0] * (n_categories - 1) + [1] + [0] * n_categories, "double"
    )
    position = coalesce(
        array_position(array_literal(categories, "string"), text), lit(0)
    )
    return F.slice(
        padded_one_hot, (n_categories + 1 - position).cast("int"), lit(n_categories)
    )


@dataclass(eq=False)
class ModeImputerModel(Fitted):
    """Imputes categorical nulls with the mode. A column with no values in training is set to null."""

    fills: dict[str, str | None]

    def _transform(self, rows: DataFrame) -> DataFrame:
        def impute_column(name: str, fill_value: str | None) -> Column:
            # In a new file, a column of numeric codes or only nulls may have been inferred as numeric.
            dtype = (
                "boolean"
                if isinstance(rows.schema[name].dataType, BooleanType)
                else "string"
            )
            fill_literal = lit(fill_value).try_cast(dtype)
            return (
                fill_literal
                if fill_value is None
                else coalesce(column(name).cast(dtype), fill_literal)
            )

        return rows.withColumns(
            {
                name: impute_column(name, fill_value)
                for name, fill_value in self.fills.items()
            }
        )


@dataclass(eq=False)
class OrdinalEncoderModel(Fitted):
    """Encodes each value as its index in the sorted training vocabulary, or -1 if it is unseen."""

    fills: dict[str, str | None]
    sizes: dict[str, int]
    table_bytes: dict[str, int]
    codes: DataFrame

    def _transform(self, rows: DataFrame) -> DataFrame:
        encoded = imputed = ModeImputerModel(self.fills).transform(rows)
        for column_no, name in enumerate(self.fills):
            lookup = self.codes.filter(col("column_no") == column_no).selectExpr(
                f"value as {KEY}", "code as __code"
            )
            encoded = lookup_join(
                encoded,
                category_as_string(imputed, name),
                lookup,
                self.table_bytes[name],
                same_keys=imputed,
            )
            encoded = encoded.withColumn(name, expr("coalesce(__code, -1L)")).drop(
                "__code"
            )
        return encoded


@dataclass(eq=False)
class IndicatorEncoderModel(OrdinalEncoderModel):
    """Produces codes that a forest treats as one-hot indices rather than ordinal values."""


@dataclass(eq=False)
class SparseOneHotEncoderModel(OrdinalEncoderModel):
    """Replaces the columns with a sparse one-hot vector of any size: its ``width`` and non-zero ``positions``."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        offsets = accumulate(self.sizes.values(), initial=0)
        indices = [
            when(column(name) >= 0, column(name) + offset)
            for name, offset in zip(self.sizes, offsets)
        ]
        encoded = super()._transform(rows)
        return encoded.select(
            *[column(name) for name in rows.columns if name not in self.sizes],
            lit(sum(self.sizes.values())).cast("bigint").alias("width"),
            array_compact(array(*indices)).alias("positions"),
        )


@dataclass(frozen=True)
class Vocabulary:
    """Value counts of categorical columns after mode imputation.

    ``entries`` has ``column_no``, ``value`` and ``n_rows``. The dictionaries are in column order.
    """

    entries: DataFrame
    n_rows: int
    modes: dict[str, str | None]
    sizes: dict[str, int]
    table_bytes: dict[str, int]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> Vocabulary:
        if not columns:
            return cls(_value_counts(rows.limit(0), columns), 0, {}, {}, {})
        counts = materialise(_value_counts(rows, columns))
        modes, sizes, table_bytes, null_counts, row_counts = _summarise_counts(
            counts, columns
        )
        column_no = col("column_no")
        is_mode = col("value") == array_literal(modes.values(), "string")[column_no]
        imputed_count = col("n_rows") + when(
            is_mode, array_literal(null_counts.values(), "bigint")[column_no]
        ).otherwise(0)
        entries = counts.filter("value is not null").withColumn("n_rows", imputed_count)
        return cls(
            entries, max(row_counts.values(), default=0), modes, sizes, table_bytes
        )

    def numbered(self) -> Vocabulary:
        """Return a copy whose entries include ``code``, each value's zero-based sorted index within its column."""
        if sum(self.table_bytes.values()) > SORTED_IN_MEMORY_BYTES:
            sort_key = col("value")
            indexed = with_row_number(
                with_range_slices(self.entries, ["column_no"], sort_key),
                ["column_no"],
                sort_key,
                "code",
            )
            return replace(
                self,
                entries=materialise(
                    indexed.select("column_no", "value", "n_rows", "code")
                ),
            )
        offsets = list(accumulate(self.sizes.values(), initial=0))
        entries = [
            (*entry, index - offsets[entry[0]])
            for index, entry in enumerate(sorted(self.entries.collect()))
        ]
        schema = "column_no int, value string, n_rows bigint, code bigint"
        return replace(
            self, entries=create_local_df(self.entries.sparkSession, entries, schema)
        )

    def indicator_codes(
        self, kept: DataFrame, sizes: dict[str, int]
    ) -> IndicatorEncoderModel:
        """Build an encoder for the categories in ``kept``. ``sizes`` maps each column to encode to its category count."""
        column_no = (
            array_position(array_literal(sizes, "string"), col("column_name")) - 1
        ).cast("int")
        entries = kept.select(
            column_no.alias("column_no"),
            col("category").alias("value"),
            lit(0).alias("n_rows"),
        )
        modes, table_bytes = (
            {name: by_column[name] for name in sizes}
            for by_column in (self.modes, self.table_bytes)
        )
        subset = Vocabulary(
            entries.filter("column_no >= 0"), self.n_rows, modes, sizes, table_bytes
        )
        return IndicatorEncoderModel(
            modes, sizes, table_bytes, subset.numbered().entries.drop("n_rows")
        )

    def ordinal_codes(self) -> OrdinalEncoderModel:
        return OrdinalEncoderModel(
            self.modes, self.sizes, self.table_bytes, self.numbered().entries
        )


@dataclass(eq=False)
class ModeImputer(Fitter):
    """Learns each column's mode. Ties resolve to the first value in code point order."""

    columns: list[str]

    def _fit(self, rows: DataFrame) -> ModeImputerModel:
        return ModeImputerModel(
            _summarise_counts(_value_counts(rows, self.columns), self.columns)[0]
        )


@dataclass(eq=False)
class OrdinalEncoder(Fitter):
    """Learns each column's sorted vocabulary and the mode used to impute its nulls."""

    columns: list[str]

    def _fit(self, rows: DataFrame) -> OrdinalEncoderModel:
        return Vocabulary.of(rows, self.columns).ordinal_codes()


@dataclass(eq=False)
class SparseOneHotEncoder(Fitter):
    """Assigns a vector index to each distinct value of each column, with no cardinality limit."""

    columns: list[str]

    def _fit(self, rows: DataFrame) -> SparseOneHotEncoderModel:
        ordinal = OrdinalEncoder(self.columns).fit(rows)
        return SparseOneHotEncoderModel(
            ordinal.fills, ordinal.sizes, ordinal.table_bytes, ordinal.codes
        )


def _value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_categories(rows, columns)
        .groupBy("column_no", "value")
        .agg(count("*").alias("n_rows"))
    )


def _summarise_counts(counts: DataFrame, columns: Sequence[str]) -> list[dict]:
    """Return dicts keyed by column: mode, cardinality, estimated vocabulary bytes, null count and row count."""
    agg_defaults = {
        "min(if(value is null, null, struct(-n_rows, value))).value": None,
        "count(value)": 0,
        f"coalesce(sum(octet_length(value) + {_ENTRY_OVERHEAD_BYTES}), 0)": 0,
        "sum(if(value is null, n_rows, 0))": 0,
        "sum(n_rows)": 0,
    }
    stats = {
        row[0]: row[1:]
        for row in counts.groupBy("column_no").agg(*map(expr, agg_defaults)).collect()
    }
    stats_by_name = {
        name: stats.get(column_no, list(agg_defaults.values()))
        for column_no, name in enumerate(columns)
    }
    return [
        {name: values[index] for name, values in stats_by_name.items()}
        for index in range(len(agg_defaults))
    ]
