"""Feature engineering jobs: skew correction, scaling, encoding, vector assembly and feature selection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    when,
    zip_with,
)

from siftwood.functions.columns import array_literal, numbers
from siftwood.jobs.datasets import (
    CLAIM_FREE_TEXT_COLS,
    PASSENGER_CATEGORICAL_COLS,
    PASSENGER_FEATURE_COLS,
    PASSENGER_NUMERIC_COLS,
    PASSENGER_ROLES,
    PASSENGER_STRING_COLS,
    SENSOR_COLS,
    load_distinct_boardings,
    load_distinct_passengers,
)
from siftwood.operators.categories import OrdinalEncoder, SparseOneHotEncoder
from siftwood.operators.cleaning import drop_columns, split_columns_by_type
from siftwood.operators.dates import date_part_names, expand_dates, detect_date_columns
from siftwood.operators.features import FEATURES, MAX_FEATURES, FeatureAssembler
from siftwood.operators.frames import collect_at_most, create_local_df
from siftwood.operators.scaling import StandardScaler
from siftwood.operators.skew import ClippedLog, YeoJohnsonModel, YeoJohnson
from siftwood.plans.preparation import PreparationFit
from siftwood.plans.settings import BATCH, INTERACTIVE, NOTEBOOK, Settings
from siftwood.sources.tables import read_table
from siftwood.sources.workspace import materialise, resolve_output_folder

SKEWED_SENSOR_COLS = SENSOR_COLS[14:24]
CLAIM_NUMERIC_COLS = [
    "trip_days",
    "amount",
    "receipts",
    "premium",
    "balance",
    "prior_claims",
    "form_version",
    "reserve",
]
CLAIM_CATEGORICAL_COLS = ["channel", "cover", "port", "insured"]


def skew_log1p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ln(1 + max(x, 0)) to the numeric passenger columns."""
    return ClippedLog(PASSENGER_NUMERIC_COLS).transform(
        load_distinct_passengers(spark, data_dir, PASSENGER_NUMERIC_COLS)
    )


def skew_yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted Yeo-Johnson exponent, transformed value and z-score per reading and skewed sensor."""
    readings = read_table(spark, data_dir, "engine_readings").select(
        "reading_id", *SKEWED_SENSOR_COLS
    )
    anchored_model = YeoJohnson(SKEWED_SENSOR_COLS, anchored=True).fit(readings)
    scaler = StandardScaler(SKEWED_SENSOR_COLS).fit(anchored_model.transform(readings))
    unanchored_model = YeoJohnsonModel(
        {
            f"{sensor}_plain": exponent
            for sensor, exponent in anchored_model.exponents.items()
        },
        anchors={},
    )
    transformed_df = readings.withColumns(
        dict(zip(unanchored_model.exponents, map(col, SKEWED_SENSOR_COLS)))
    )
    transformed_df = unanchored_model.transform(
        scaler.transform(anchored_model.transform(transformed_df))
    )
    sensor_structs = arrays_zip(
        array_literal(SKEWED_SENSOR_COLS, "string").alias("sensor"),
        array_literal(anchored_model.exponents.values(), "double").alias("exponent"),
        numbers(list(unanchored_model.exponents)).alias("transformed"),
        numbers(SKEWED_SENSOR_COLS).alias("standardised"),
    )
    return transformed_df.select("reading_id", inline(sensor_structs))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each sensor column of the engine readings to zero mean and unit variance."""
    readings = read_table(spark, data_dir, "engine_readings").select(
        "reading_id", *SENSOR_COLS
    )
    return StandardScaler(SENSOR_COLS).fit(readings).transform(readings)


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each boarding message's sex and port with the manifest's categories, listing active features."""
    passengers = load_distinct_passengers(spark, data_dir, PASSENGER_CATEGORICAL_COLS)
    preprocessor, _ = PreparationFit(
        passengers, [], PASSENGER_CATEGORICAL_COLS, INTERACTIVE
    ).select()
    names = array_literal(
        [feature.name for feature in preprocessor.assembler.features], "string"
    )
    return preprocessor.transform(
        load_distinct_boardings(spark, data_dir, PASSENGER_CATEGORICAL_COLS)
    ).select(
        "message_id",
        col(FEATURES).cast("array<int>").alias("indicators"),
        array_compact(
            zip_with(FEATURES, names, lambda flag, name: when(flag == 1, name))
        ).alias("active"),
    )


def encode_one_hot_high_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all five string columns as one sparse one-hot vector, sized by the manifest's cardinality."""
    encoder = SparseOneHotEncoder(PASSENGER_STRING_COLS).fit(
        load_distinct_passengers(spark, data_dir, PASSENGER_STRING_COLS)
    )
    return encoder.transform(
        load_distinct_boardings(spark, data_dir, PASSENGER_STRING_COLS)
    )


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each boarding message's sex, cabin and port as indices into the manifest's sorted categories."""
    columns = ["sex", "cabin", "embarked"]
    encoder = OrdinalEncoder(columns).fit(
        load_distinct_passengers(spark, data_dir, columns)
    )
    encoded_df = encoder.transform(load_distinct_boardings(spark, data_dir, columns))
    return encoded_df.withColumnsRenamed({name: f"{name}_code" for name in columns})


def assemble_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble feature vectors for boarding messages with the interactive preset, and write the feature names."""
    preprocessor, _ = _fit_on_passengers(spark, data_dir, INTERACTIVE).select()
    _write_feature_names(spark, preprocessor.assembler, out_dir)
    prepared_df = preprocessor.transform(
        load_distinct_boardings(spark, data_dir, PASSENGER_FEATURE_COLS)
    )
    return prepared_df.select("message_id", col(FEATURES).alias("features"))


def prepare_features_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build manifest features with the batch preset: median imputation, Yeo-Johnson, scaling and one-hot encoding."""
    preprocessor, prepared_df = _fit_on_passengers(spark, data_dir, BATCH).select()
    one_hot_features = [
        feature
        for feature in preprocessor.assembler.features
        if feature.category is not None
    ]
    encoded_df = FeatureAssembler(
        PASSENGER_CATEGORICAL_COLS, one_hot_features
    ).transform(prepared_df)
    return encoded_df.select(
        "passenger_id",
        *PASSENGER_NUMERIC_COLS,
        col(FEATURES).cast("array<int>").alias("indicators"),
    )


def prepare_features_knn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build manifest features with the notebook preset, and write the selected feature names."""
    preprocessor, prepared_df = _fit_on_passengers(spark, data_dir, NOTEBOOK).select()
    _write_feature_names(spark, preprocessor.assembler, out_dir)
    return prepared_df.select("passenger_id", col(FEATURES).alias("features"))


def select_variance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each preprocessed claim feature's variance and selection flag, and write the selected feature table."""
    threshold = NOTEBOOK.variance_threshold
    output_dir = resolve_output_folder(spark, "features", out_dir)
    claims = read_table(spark, data_dir, "claims")
    fit = PreparationFit(
        claims,
        CLAIM_NUMERIC_COLS,
        CLAIM_CATEGORICAL_COLS,
        Settings(variance_threshold=threshold),
    )
    preprocessor, prepared_df = fit.select()
    preprocessor.assembler.unpack(prepared_df, ["claim_id"]).write.parquet(
        f"{output_dir}/claim_features"
    )
    return fit.catalogue().select(
        "feature", "variance", (col("variance") > threshold).alias("kept")
    )


def feature_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.01
) -> DataFrame:
    """List claim features after date expansion, encoding and selection, with their source column and encoded index."""
    claims = drop_columns(
        read_table(spark, data_dir, "claims"),
        ["claim_id", "outcome", *CLAIM_FREE_TEXT_COLS],
    )
    date_cols = detect_date_columns(claims)
    expanded_df = expand_dates(claims, date_cols)
    catalogue = PreparationFit(
        expanded_df, *split_columns_by_type(expanded_df), INTERACTIVE
    ).catalogue(numbered=True)
    date_source_exprs = [
        when(col("column_name").isin(date_part_names(name)), name) for name in date_cols
    ]
    selected_df = catalogue.filter(col("variance") > threshold).select(
        expr("first_slot + coalesce(code, 0) as encoded_position"),
        "feature",
        coalesce(*date_source_exprs, "column_name").alias("source_column"),
    )
    sorted_features = sorted(
        collect_at_most(
            selected_df, MAX_FEATURES, "Too many features pass the threshold"
        )
    )
    schema = (
        "position int, encoded_position bigint, feature string, source_column string"
    )
    return create_local_df(
        spark,
        [(position, *feature) for position, feature in enumerate(sorted_features)],
        schema,
    )


def _fit_on_passengers(
    spark: SparkSession, data_dir: str, preset: Settings
) -> PreparationFit:
    passengers = materialise(
        load_distinct_passengers(spark, data_dir, PASSENGER_FEATURE_COLS)
    )
    return PreparationFit(
        passengers,
        PASSENGER_NUMERIC_COLS,
        PASSENGER_CATEGORICAL_COLS,
        replace(preset, **PASSENGER_ROLES),
    )


def _write_feature_names(
    spark: SparkSession, assembler: FeatureAssembler, out_dir: str | None
) -> None:
    assembler.names(spark).coalesce(1).write.parquet(
        f"{resolve_output_folder(spark, 'features', out_dir)}/feature_names"
    )
