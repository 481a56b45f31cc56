"""KNN imputation: fill each missing numeric value with the mean of the nearest training rows that have it (donors).

Distances use the original, unscaled values of the columns observed in both rows (Troyanskaya et al.
2001). Rows with identical values are deduplicated before the neighbour search.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    isnan,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
)
from pyspark.sql.types import IntegralType

from siftwood.functions.columns import (
    column,
    array_literal,
    double_sql,
    explode_without_pushdown,
    count_missing_per_row,
    number_sql,
)
from siftwood.functions.hashing import fingerprint, row_hash
from siftwood.operators.cleaning import filter_rows
from siftwood.operators.lookup import KEY, lookup_join
from siftwood.operators.moments import collect_moments
from siftwood.operators.neighbour_join import DonorIndex, NeighbourJoin
from siftwood.operators.stages import Fitted, Fitter
from siftwood.sources.workspace import ScratchScope, materialise

_IMPUTATIONS_COL = "__answers"
_BYTES_PER_IMPUTATION = 160


@dataclass(eq=False)
class KnnImputerModel(Fitted):
    """Imputes missing values using a ``DonorIndex``, which is saved with the model as its last five fields.

    A value with no usable donor falls back to the column mean, or stays missing if the column has no mean.
    """

    means: dict[str, float | None]
    neighbours: int
    slack: float
    probes: int | None
    views: list
    depth: int
    donors: DataFrame
    sizes: DataFrame
    trees: DataFrame | None

    def _transform(self, df: DataFrame) -> DataFrame:
        output_cols = {
            name: expr(
                f"coalesce({number_sql(name)}, {_IMPUTATIONS_COL}[{column_no}].value, {double_sql(mean)})"
            )
            for column_no, (name, mean) in enumerate(self.means.items())
        }
        return self._with_answers(df).withColumns(output_cols).drop(_IMPUTATIONS_COL)

    def explain_fills(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return one row per missing cell with the row ID, ``column_name``, sorted ``donor_ids`` and imputed ``value``."""
        joined_df = self._with_answers(
            filter_rows(df, count_missing_per_row(list(self.means)) > 0)
        )
        cells_df = joined_df.select(
            column(id_column),
            _IMPUTATIONS_COL,
            posexplode(_to_vector(self.means)).alias("__no", "__value"),
        )
        column_no = col("__no")
        imputation = col(_IMPUTATIONS_COL)[column_no]
        return cells_df.filter(isnan("__value")).select(
            column(id_column),
            array_literal(self.means, "string")[column_no].alias("column_name"),
            coalesce(imputation["donor_ids"], array().cast("array<bigint>")).alias(
                "donor_ids"
            ),
            coalesce(
                imputation["value"],
                array_literal(self.means.values(), "double")[column_no],
            ).alias("value"),
        )

    def _with_answers(self, df: DataFrame) -> DataFrame:
        """Add a map column from column index to donor IDs and their mean value.

        Only rows with both an imputable missing value and an observed value to compute distances on are joined.
        """
        imputable_cols = [name for name, mean in self.means.items() if mean is not None]
        is_searchable = count_missing_per_row(imputable_cols).between(
            1, len(imputable_cols) - 1
        )
        null_map = lit(None).cast(
            "map<int, struct<donor_ids: array<bigint>, value: double>>"
        )
        with ScratchScope(df.sparkSession) as scope:
            queries_df = materialise(
                self._distinct_gaps(filter_rows(df, is_searchable))
            )
            if not (n_queries := queries_df.count()):
                return df.withColumn(_IMPUTATIONS_COL, null_map)
            search = NeighbourJoin(
                len(self.means), self.neighbours, self.slack, self.probes
            )
            index = DonorIndex(
                self.views, self.depth, self.donors, self.sizes, self.trees
            )
            # Materialise the results first so the search cannot hit the broadcast timeout.
            imputations_df = scope.keep(
                materialise(
                    _aggregate_imputations(search.join(queries_df, n_queries, index))
                )
            )
        estimated_bytes = n_queries * (_BYTES_PER_IMPUTATION + 8 * self.neighbours)
        joined_df = lookup_join(
            filter_rows(df, is_searchable),
            fingerprint(_to_vector(self.means)),
            imputations_df,
            estimated_bytes,
        )
        return joined_df.unionByName(
            filter_rows(df, ~is_searchable).withColumn(_IMPUTATIONS_COL, null_map)
        )

    def _distinct_gaps(self, df: DataFrame) -> DataFrame:
        is_imputable = array_literal(
            [mean is not None for mean in self.means.values()], "boolean"
        )
        distinct_df = (
            df.selectExpr(*map(number_sql, self.means)).toDF(*self.means).distinct()
        )
        vectors_df = distinct_df.select(_to_vector(self.means).alias("vector"))
        cells_df = vectors_df.select(
            fingerprint(col("vector")).alias("key"),
            "*",
            explode_without_pushdown("vector", "column_no", "value"),
        )
        return cells_df.filter(isnan("value") & is_imputable[col("column_no")]).drop(
            "value"
        )


@dataclass(eq=False)
class KnnImputer(Fitter):
    """Indexes the training rows as donors. Distance ties are broken by the lowest ``id_column`` value.

    Without an integer ID, a hash of the donor's values breaks ties. A ``slack`` above 1 allows donors up to
    that multiple of the true k-th neighbour's distance, which greatly improves pruning on wide tables.
    ``probes`` also limits the work per missing value; see ``NeighbourJoin``.
    """

    columns: list[str]
    id_column: str | None = None
    neighbours: int = 5
    slack: float = 1.0
    probes: int | None = None

    def _fit(self, df: DataFrame) -> KnnImputerModel:
        if self.neighbours < 1 or self.slack < 1:
            raise ValueError("neighbours and slack must be at least 1")
        donor_id = row_hash(self.columns, seed=0)
        if self.id_column and isinstance(
            df.schema[self.id_column].dataType, IntegralType
        ):
            donor_id = coalesce(column(self.id_column).cast("bigint"), donor_id)
        donors_df = df.select(
            donor_id.alias("donor_id"), _to_vector(self.columns).alias("vector")
        )
        moments = collect_moments(df, self.columns)
        means = {
            name: moments[name].mean if name in moments else None
            for name in self.columns
        }
        n_donors = max((stats.n_rows for stats in moments.values()), default=0)
        index = NeighbourJoin(len(self.columns), self.neighbours).index(
            donors_df, n_donors
        )
        return KnnImputerModel(means, self.neighbours, self.slack, self.probes, *index)


def _to_vector(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, using NaN for missing values because hash functions skip nulls."""
    values = [f"coalesce({number_sql(name)}, double('nan'))" for name in columns]
    return expr(f"array({', '.join(values)})")


def _aggregate_imputations(neighbours_df: DataFrame) -> DataFrame:
    """For each vector, build a map from missing column index to donor IDs and their mean value."""
    donors_df = neighbours_df.select(
        col("key").alias(KEY),
        "column_no",
        sort_array("neighbours.donor_id").alias("donor_ids"),
        sort_array("neighbours.value").alias("values"),
    )
    # Sum offsets from the first value in sorted order, so the mean is deterministic and exact for equal values.
    mean_sql = "values[0] + aggregate(values, 0D, (total, each) -> total + (each - values[0])) / size(values)"
    map_entry = expr(f"struct(column_no, struct(donor_ids, {mean_sql} as value))")
    return donors_df.groupBy(KEY).agg(
        map_from_entries(collect_list(map_entry)).alias(_IMPUTATIONS_COL)
    )
