"""End-to-end classifier combining a fitted preprocessing pipeline with a random forest."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, inline_outer, lit, struct

from siftwood.functions.columns import array_literal, quoted
from siftwood.kernels.trees import FeatureLayout
from siftwood.operators.categories import IndicatorEncoderModel
from siftwood.operators.classes import find_label_index
from siftwood.operators.cleaning import select_columns
from siftwood.operators.dates import DatePartExtractor
from siftwood.operators.features import FEATURES, Feature, FeatureAssembler
from siftwood.operators.forest import ForestModel
from siftwood.operators.frames import create_local_df, spread
from siftwood.operators.iterative_imputer import IterativeImputerModel
from siftwood.operators.knn_imputer import KnnImputerModel
from siftwood.operators.ordering import cluster_by_columns
from siftwood.operators.stages import Fitted


@dataclass(frozen=True)
class PreparationPipeline:
    """Stages that transform raw columns in place, followed by a feature vector assembler."""

    stages: list[Fitted]
    assembler: FeatureAssembler
    dates: DatePartExtractor = field(default_factory=lambda: DatePartExtractor({}))

    @property
    def coupled_columns(self) -> list[str]:
        """The columns whose missing values are imputed from other columns in the same row."""
        imputers = [
            stage
            for stage in self.stages
            if isinstance(stage, (KnnImputerModel, IterativeImputerModel))
        ]
        return [
            name
            for stage in imputers
            for name, mean in stage.means.items()
            if mean is not None
        ]

    @property
    def reorders_rows(self) -> bool:
        """Whether imputation uses a join, which may change the row order."""
        return any(isinstance(stage, KnnImputerModel) for stage in self.stages)

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's ``feature_no``, name, ``column_name``, ``category``, ``slot`` and ``code``, if any."""
        features = self.assembler.features
        offsets = FeatureLayout(
            [feature.n_indicators for feature in features]
        ).firsts.tolist()
        dense_rows = [
            (offsets[slot], *feature[:3], slot, None)
            for slot, feature in enumerate(features)
            if not feature.n_indicators
        ]
        schema = "feature_no long, feature string, column_name string, category string, slot int, code long"
        table = create_local_df(spark, dense_rows, schema)
        for stage in (
            stage for stage in self.stages if isinstance(stage, IndicatorEncoderModel)
        ):
            encoded_slots = [
                slot for slot, feature in enumerate(features) if feature.n_indicators
            ]
            slot = array_literal(encoded_slots, "int")[col("column_no")]
            names, columns = (
                array_literal([feature[field] for feature in features], "string")[slot]
                for field in (0, 1)
            )
            feature_no = array_literal(offsets, "bigint")[slot] + col("code")
            encoded = stage.codes.select(
                feature_no,
                concat_ws("_", names, "value"),
                columns,
                "value",
                slot,
                "code",
            )
            table = table.union(encoded)
        return table

    def narrowed(
        self, spark: SparkSession, feature_indices: list[int]
    ) -> PreparationPipeline:
        """Return a pipeline for a small subset of the features, with one vector slot per feature."""
        selected = sorted(
            self.feature_table(spark)
            .filter(col("feature_no").isin(feature_indices))
            .collect()
        )
        features = [
            Feature(row.feature, row.column_name, row.category) for row in selected
        ]
        stages = [
            stage
            for stage in self.stages
            if not isinstance(stage, IndicatorEncoderModel)
        ]
        return replace(
            self,
            stages=stages,
            assembler=FeatureAssembler(self.assembler.inputs, features),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` column, leaving the input columns unchanged."""
        with_date_parts = self.dates.transform(df)
        if missing_cols := [
            name
            for name in self.assembler.inputs
            if name not in with_date_parts.columns
        ]:
            raise ValueError(
                f"The rows lack columns that the model reads: {missing_cols}"
            )
        input_cols = [name for name in df.columns if name in self.assembler.inputs]
        with_originals = with_date_parts.withColumn(
            "__raw", struct(*map(quoted, input_cols))
        )
        prepared = PipelineModel([*self.stages, self.assembler]).transform(
            with_originals
        )
        # Emit the raw columns and features from a generator, not as aliases. See ``with_pushdown_barrier`` for why.
        output_cols = inline_outer(
            array(col("__raw").withField(FEATURES, col(FEATURES)))
        )
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in input_cols
        ]
        return select_columns(
            prepared.select(*passthrough_cols, output_cols), [*df.columns, FEATURES]
        )


@dataclass(frozen=True)
class Classifier:
    """Scores raw rows. Persisted as a standard ``PipelineModel`` directory."""

    preparation: PreparationPipeline
    forest: ForestModel

    @property
    def inputs(self) -> list[str]:
        """The raw columns that the model reads."""
        return self.preparation.assembler.inputs

    @property
    def features(self) -> DataFrame:
        """Feature metadata from ``PreparationPipeline.feature_table``. May have as many rows as the training set."""
        return self.preparation.feature_table(self.forest.table.sparkSession)

    @property
    def gains_from_sorting(self) -> bool:
        """Whether scoring is faster when similar rows are adjacent."""
        return self.forest.is_large and not self.forest.layout.coded.any()

    def score(self, df: DataFrame) -> DataFrame:
        """Add the per-class ``probabilities`` and the ``predicted`` label."""
        return self.forest.transform(self.preparation.transform(df)).drop(FEATURES)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Partition ``df`` for fast scoring, clustering similar rows for large forests. Requires all ``inputs``."""
        return (
            cluster_by_columns(df, self.inputs)
            if self.gains_from_sorting
            else spread(df)
        )

    def probability_of(self, label: str | None) -> Column:
        """Return a label's probability in scored rows, or 0 if unseen in training. Matched by ``find_label_index``."""
        index = find_label_index(self.forest.labels, self.forest.label_type, label)
        return lit(0.0) if index is None else col("probabilities")[index]

    def reading_dates(self, formats: dict[str, str]) -> Classifier:
        """Return a copy that accepts these date columns in place of their year, month and day columns."""
        return replace(
            self,
            preparation=replace(self.preparation, dates=DatePartExtractor(formats)),
        )

    def save(self, path: str) -> None:
        preparation = self.preparation
        PipelineModel(
            [preparation.dates, *preparation.stages, preparation.assembler, self.forest]
        ).save(path)

    @classmethod
    def load(cls, path: str) -> Classifier:
        dates, *stages, assembler, forest = PipelineModel.load(path).stages
        return cls(PreparationPipeline(stages, assembler, dates), forest)
