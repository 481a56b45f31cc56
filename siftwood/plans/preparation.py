"""Fit the preprocessing stages that turn a cleaned table into feature vectors.

Numeric columns are imputed, corrected for skewness and standardised. Categorical columns are imputed
with their mode and encoded. Low-variance features are then dropped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from siftwood.errors import NoTrainingDataError
from siftwood.operators.categories import (
    ModeImputerModel,
    OrdinalEncoderModel,
    Vocabulary,
)
from siftwood.operators.classifier import PreparationPipeline
from siftwood.operators.features import (
    FeatureAssembler,
    filter_by_variance,
    one_hot_catalogue,
    ordinal_catalogue,
    vector_slots,
)
from siftwood.operators.frames import run_concurrently
from siftwood.operators.imputers import MeanImputer, MedianImputer
from siftwood.operators.iterative_imputer import IterativeImputer
from siftwood.operators.knn_imputer import KnnImputer
from siftwood.operators.scaling import StandardScaler
from siftwood.operators.skew import ClippedLog, YeoJohnson
from siftwood.operators.stages import Fitted
from siftwood.plans.settings import Settings
from siftwood.sources.workspace import materialise


class PreparationFit:
    """Fits the numeric and categorical stages on ``rows`` concurrently and keeps intermediate results for reuse."""

    def __init__(
        self,
        rows: DataFrame,
        numeric: list[str],
        categorical: list[str],
        settings: Settings,
    ):
        self._inputs = [*numeric, *categorical]
        self._threshold = settings.variance_threshold
        (self._numeric_stages, self._scaled), self._vocabulary = run_concurrently(
            rows.sparkSession,
            [
                lambda: _fit_numeric(rows, numeric, settings),
                lambda: Vocabulary.of(rows, categorical),
            ],
        )
        is_ordinal = settings.cat_encoding == "Ordinal"
        self._encoder = (
            self._vocabulary.ordinal_codes()
            if is_ordinal
            else ModeImputerModel(self._vocabulary.modes)
        )

    def catalogue(self, numbered: bool = False) -> DataFrame:
        """Return every candidate feature with its variance and, if ``numbered``, each indicator's ``code``."""
        scaler = self._numeric_stages[-1]
        if isinstance(self._encoder, OrdinalEncoderModel):
            return ordinal_catalogue(scaler, self._encoder)
        return one_hot_catalogue(
            scaler, self._vocabulary.numbered() if numbered else self._vocabulary
        )

    def select(
        self, dense_limit: int | None = None
    ) -> tuple[PreparationPipeline, DataFrame]:
        """Apply the variance filter and return the pipeline and the training data with ``FEATURES`` added.

        Input columns are overwritten with their transformed values. A one-hot column that retains more
        than ``dense_limit`` categories is stored as a single category code.
        """
        selected_df = filter_by_variance(self.catalogue(), self._threshold)
        max_cardinality = max(self._vocabulary.sizes.values(), default=0)
        features = vector_slots(
            selected_df,
            dense_limit if dense_limit and max_cardinality > dense_limit else None,
        )
        if self._threshold > 0 and not features:
            raise NoTrainingDataError(
                f"No feature has a variance above {self._threshold}"
            )
        encoders = [self._encoder]
        assembler = FeatureAssembler(self._inputs, features)
        if indicator_counts := {
            feature.column: feature.n_indicators
            for feature in features
            if feature.n_indicators
        }:
            encoders.append(
                self._vocabulary.indicator_codes(selected_df, indicator_counts)
            )
        prepared_df = PipelineModel([*encoders, assembler]).transform(self._scaled)
        return (
            PreparationPipeline([*self._numeric_stages, *encoders], assembler),
            prepared_df,
        )


def _fit_numeric(
    rows: DataFrame, columns: list[str], settings: Settings
) -> tuple[list[Fitted], DataFrame]:
    imputer = {
        "Mean": MeanImputer(columns),
        "Median": MedianImputer(columns),
        "KNN": KnnImputer(columns, id_column=next(iter(settings.identifiers), None)),
        "Iterative": IterativeImputer(columns),
    }[settings.imputation_strategy if columns else "Mean"]
    stages = [imputer.fit(rows)]
    rows = stages[-1].transform(rows)
    if isinstance(imputer, (KnnImputer, IterativeImputer)):
        rows = materialise(rows)

    if settings.skew_strategy != "None":
        is_log = settings.skew_strategy == "Log1p"
        stages.append(
            ClippedLog(columns)
            if is_log
            else YeoJohnson(columns, anchored=True).fit(rows)
        )
        rows = stages[-1].transform(rows)
    stages.append(StandardScaler(columns).fit(rows))
    return stages, stages[-1].transform(rows)
