"""Assemble preprocessed columns into a named feature vector: numeric columns first, then categorical."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from siftwood.functions.columns import (
    category_as_string,
    array_literal,
    display_name,
    numbers,
    quoted,
    escape_column_names,
)
from siftwood.operators.categories import OrdinalEncoderModel, Vocabulary, indicators
from siftwood.operators.frames import collect_at_most, create_local_df
from siftwood.operators.scaling import StandardScalerModel
from siftwood.operators.stages import Fitted

FEATURES = "__features"

# Every vector slot is inlined in the query plan, so the number of slots must be capped.
MAX_FEATURES = 20_000

# In training, a column above this cardinality uses a single slot for all of its one-hot indicators.
DENSE_CATEGORIES = 64

_CATALOGUE = "first_slot bigint, column_name string, category string, feature string, variance double"


class Feature(NamedTuple):
    """One vector slot: a preprocessed column or, if ``category`` is set, that category's 0/1 indicator.

    If ``n_indicators`` is set, the slot holds the category code and represents that many indicators.
    """

    name: str
    column: str
    category: str | None = None
    n_indicators: int = 0


@dataclass(eq=False)
class FeatureAssembler(Fitted):
    """Adds ``FEATURES``, an array of doubles. ``inputs`` are the raw columns the preprocessing pipeline reads."""

    inputs: list[str]
    features: list[Feature]

    def __post_init__(self) -> None:
        super().__post_init__()
        self.features = [Feature(*feature) for feature in self.features]

    def names(self, spark: SparkSession) -> DataFrame:
        """Return the ``position`` and name of each ``feature``."""
        return create_local_df(
            spark,
            enumerate(feature.name for feature in self.features),
            "position int, feature string",
        )

    def unpack(self, prepared: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        """Select ``passthrough_cols``, followed by one named column per feature."""
        feature_exprs = [
            f"{FEATURES}[{position}]" for position in range(len(self.features))
        ]
        names = escape_column_names(
            [*passthrough_cols, *[feature.name for feature in self.features]]
        )
        return prepared.selectExpr(*map(quoted, passthrough_cols), *feature_exprs).toDF(
            *names
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        arrays = [numbers([])]
        for name, group in groupby(
            self.features,
            lambda feature: None if feature.category is None else feature.column,
        ):
            if name is None:
                arrays.append(numbers([feature.column for feature in group]))
            else:
                arrays.append(
                    indicators(
                        category_as_string(rows, name),
                        [feature.category for feature in group],
                    )
                )
        return rows.withColumn(FEATURES, concat(*arrays))


def one_hot_catalogue(scaler: StandardScalerModel, vocabulary: Vocabulary) -> DataFrame:
    """Return every candidate feature under one-hot encoding, with its population variance in the training data.

    Variances are derived from the fitted state to avoid another scan. ``first_slot`` is the offset of
    the feature's source column in the vector before feature selection. Extra columns in the vocabulary
    entries are passed through.
    """
    numeric = _scaled_feature_entries(scaler)
    column_no = col("column_no")
    total = float(vocabulary.n_rows)
    offsets = accumulate(vocabulary.sizes.values(), initial=len(numeric))
    prefix = array_literal(map(display_name, vocabulary.sizes), "string")[column_no]
    encoded = vocabulary.entries.withColumns(
        {
            "first_slot": array_literal(offsets, "bigint")[column_no],
            "column_name": array_literal(vocabulary.sizes, "string")[column_no],
            "category": col("value"),
            "feature": concat(prefix, lit("_"), "value"),
            "variance": col("n_rows") * (total - col("n_rows")) / total**2,
        }
    )
    scaled = create_local_df(encoded.sparkSession, numeric, _CATALOGUE)
    return scaled.unionByName(
        encoded.drop("column_no", "value", "n_rows"), allowMissingColumns=True
    )


def ordinal_catalogue(
    scaler: StandardScalerModel, encoder: OrdinalEncoderModel
) -> DataFrame:
    """Return a catalogue like ``one_hot_catalogue``, with one ordinal-encoded feature per categorical column."""
    numeric = _scaled_feature_entries(scaler)
    columns = list(encoder.sizes)
    codes = encoder.codes
    column_no = col("column_no")
    variance_sql = "sum(n_rows * pow(code, 2)) / sum(n_rows) - pow(sum(n_rows * double(code)) / sum(n_rows), 2)"
    variances = codes.groupBy(column_no).agg(expr(variance_sql).alias("variance"))
    encoded = variances.select(
        column_no + len(numeric),
        array_literal(columns, "string")[column_no],
        lit(None),
        array_literal(map(display_name, columns), "string")[column_no],
        "variance",
    )
    return create_local_df(codes.sparkSession, numeric, _CATALOGUE).union(encoded)


def filter_by_variance(catalogue: DataFrame, threshold: float) -> DataFrame:
    """Keep features with variance strictly above the threshold. A threshold of zero disables filtering."""
    return catalogue.filter(col("variance") > threshold) if threshold > 0 else catalogue


def vector_slots(kept: DataFrame, dense_categories: int | None = None) -> list[Feature]:
    """Return catalogue features in vector order. A column with over ``dense_categories`` features uses one slot."""
    slots = []
    if dense_categories is not None:
        high_cardinality = (
            kept.groupBy("first_slot", "column_name")
            .count()
            .filter(col("count") > dense_categories)
            .collect()
        )
        slots = [
            (first_slot, "", Feature(display_name(name), name, None, count))
            for first_slot, name, count in high_cardinality
        ]
        kept = kept.filter(
            ~col("column_name").isin([row.column_name for row in high_cardinality])
        )
    error_message = "Too many features: drop the high-cardinality columns, set a variance threshold or use ordinal codes"
    for row in collect_at_most(kept, MAX_FEATURES, error_message):
        slots.append(
            (
                row.first_slot,
                row.category or "",
                Feature(row.feature, row.column_name, row.category),
            )
        )
    return [feature for _, _, feature in sorted(slots)]


def _scaled_feature_entries(scaler: StandardScalerModel) -> list[tuple]:
    """Return catalogue entries for standardised columns, with variance 1 (0 if constant). Skip all-null columns."""
    non_empty_cols = [
        name for name, centre in scaler.centres.items() if centre is not None
    ]
    return [
        (slot, name, None, display_name(name), float(name in scaler.spreads))
        for slot, name in enumerate(non_empty_cols)
    ]
