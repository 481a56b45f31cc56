"""Run settings, their allowed values, and three presets.

An unrecognised option raises an error instead of falling back to another method.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from numbers import Integral, Real

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from siftwood.errors import InvalidSettingsError
from siftwood.operators.cleaning import FREE_TEXT_COLUMNS
from siftwood.operators.elimination import ELIMINATION_TREES
from siftwood.operators.forest import ForestOptions

# The allowed options, and the inclusive range of each numeric setting.
OPTIONS = {
    "imputation_strategy": ("Mean", "Median", "KNN", "Iterative"),
    "outlier_method": ("None", "IQR", "IsolationForest"),
    "skew_strategy": ("None", "Log1p", "Yeo-Johnson"),
    "cat_encoding": ("One-Hot", "Ordinal"),
}
RANGES = {
    "variance_threshold": (0.0, 0.2),
    "rfe_n_features": (0, 50),
    "test_size": (0.1, 0.4),
}
TEXT_SETTINGS = ("target_col", *OPTIONS)


@dataclass(frozen=True)
class Settings:
    """The complete configuration of a run.

    Attributes:
        target_col: The column to predict. Defaults to ``Survived`` if present, otherwise the last column.
        variance_threshold: Keep features whose variance is above this value. 0 disables the filter.
        rfe_n_features: Number of features to keep in recursive feature elimination (RFE). 0 disables RFE.
        rfe_trees: Number of trees trained in each RFE round.
        rfe_step: Number of features removed in each RFE round.
        positive_label: The positive class for ROC, parsed as the target's type. Defaults to the second of two labels.
        drop_columns: Columns to drop first, by exact name. Missing columns are ignored.
        id_columns: Columns that identify rows. They are passed through but never used as features.
        line_column: An ID column holding the input line number. Ignored during deduplication.
        date_forms: Date formats by column name. Overrides automatic detection.
        more_date_forms: Also detect fractional seconds, year-first dates with slashes, times of day and month names.
        max_distinct: Drop categorical columns with more distinct values than this. Their names are logged.
        keep_incomplete: Keep rows with missing numeric values, which the isolation forest cannot score.
    """

    target_col: str | None = None
    imputation_strategy: str = "Mean"
    outlier_method: str = "None"
    skew_strategy: str = "None"
    cat_encoding: str = "One-Hot"
    variance_threshold: float = 0.0
    rfe_n_features: int = 0
    test_size: float = 0.2
    drop_columns: tuple[str, ...] = FREE_TEXT_COLUMNS
    deduplicate: bool = True
    id_columns: tuple[str, ...] = ()
    line_column: str | None = None
    date_forms: Mapping[str, str] | None = None
    max_distinct: int | None = None
    keep_incomplete: bool = False
    forest: ForestOptions = ForestOptions()
    rfe_trees: int = ELIMINATION_TREES
    rfe_step: int = 1
    positive_label: str | None = None
    more_date_forms: bool = False

    def __post_init__(self) -> None:
        errors = ["target_col must not be empty"] if self.target_col == "" else []
        for name, options in OPTIONS.items():
            if getattr(self, name) not in options:
                errors.append(
                    f"{name} must be one of {', '.join(options)}, not {getattr(self, name)!r}"
                )
        for name, (low, high) in RANGES.items():
            value = getattr(self, name)
            if not (
                isinstance(value, Integral if isinstance(low, int) else Real)
                and low <= value <= high
            ):
                errors.append(
                    f"{name} must be a number from {low} to {high}, not {value!r}"
                )
        errors += [
            f"{name} must be at least 1"
            for name in ("rfe_trees", "rfe_step")
            if getattr(self, name) < 1
        ]
        if errors:
            raise InvalidSettingsError(f"Invalid settings: {'; '.join(errors)}")

    @property
    def identifiers(self) -> list[str]:
        """All ID columns, which are passed through but not used as features."""
        return [*filter(None, [self.line_column]), *self.id_columns]


INTERACTIVE = Settings()
BATCH = Settings(
    imputation_strategy="Median",
    outlier_method="IQR",
    skew_strategy="Yeo-Johnson",
    drop_columns=(),
    deduplicate=False,
)
NOTEBOOK = Settings(
    imputation_strategy="KNN",
    outlier_method="IsolationForest",
    skew_strategy="Log1p",
    variance_threshold=0.17,
    rfe_n_features=32,
    test_size=0.25,
)
PRESETS = {"interactive": INTERACTIVE, "batch": BATCH, "notebook": NOTEBOOK}


def check_settings(runs_df: DataFrame) -> DataFrame:
    """Validate requested runs, adding ``valid`` and ``invalid_settings`` columns. Nulls are always invalid."""
    checks = {"target_col": col("target_col") != ""}
    checks |= {name: col(name).isin(*options) for name, options in OPTIONS.items()}
    checks |= {
        name: col(name).between(low, high) for name, (low, high) in RANGES.items()
    }
    failures = array_compact(
        array(
            *[when(is_valid, None).otherwise(name) for name, is_valid in checks.items()]
        )
    )
    return runs_df.withColumns(
        {"valid": size(failures) == 0, "invalid_settings": failures}
    )
