"""Class labels of a target column, sorted by the column's data type (numeric 2 sorts before 10)."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col

from siftwood.errors import InvalidTargetError
from siftwood.functions.columns import column, array_literal
from siftwood.operators.cleaning import drop_unlabelled

# Class limit for forests, since every tree node stores a count per class. Dataset splits have no limit.
MAX_CLASSES = 1000

_FRACTIONAL_TYPES = ("float", "double", "decimal")
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", *_FRACTIONAL_TYPES)


@dataclass(frozen=True)
class ClassLabels:
    """Sorted labels as strings, their original data type, and the row count of each class."""

    labels: list[str]
    label_type: str
    sizes: list[int]

    @classmethod
    def of(cls, rows: DataFrame, target: str) -> ClassLabels:
        """Return the training classes. Raise ``InvalidTargetError`` for fractional values or too many classes."""
        classes = cls.if_few(rows, target)
        if classes is None:
            raise InvalidTargetError(
                f"{target!r} has over {MAX_CLASSES:,} different values, too many for a classifier"
            )
        if classes.label_type.startswith(_FRACTIONAL_TYPES) and any(
            float(label) % 1 for label in classes.labels
        ):
            raise InvalidTargetError(f"{target!r} holds measurements, not classes")
        return classes

    @classmethod
    def if_few(cls, rows: DataFrame, target: str) -> ClassLabels | None:
        """Return the classes, or None if there are more than ``MAX_CLASSES``."""
        counts = (
            drop_unlabelled(rows, target).groupBy(column(target).alias("label")).count()
        )
        label_rows = counts.withColumn("text", col("label").cast("string")).take(
            MAX_CLASSES + 1
        )
        if len(label_rows) > MAX_CLASSES:
            return None
        label_rows.sort(key=lambda row: row.label)
        label_type = rows.schema[target].dataType.simpleString()
        return cls(
            [row.text for row in label_rows],
            label_type,
            [row["count"] for row in label_rows],
        )

    def index(self, label: Column) -> Column:
        """Return the label's zero-based class index, or -1 if it is unknown."""
        return (
            array_position(typed_labels(self.labels, self.label_type), label) - 1
        ).cast("int")


def find_label_index(
    labels: list[str], label_type: str, value: str | None
) -> int | None:
    """Return a label's index or None, comparing by ``label_type``: ``1.0`` matches 1 and ``TRUE`` matches true."""
    normalise = (
        Decimal
        if label_type.startswith(_NUMERIC_TYPES)
        else str.lower if label_type == "boolean" else str
    )
    try:
        return (
            None
            if value is None
            else [normalise(label) for label in labels].index(normalise(value))
        )
    except (ValueError, InvalidOperation):
        return None


def typed_labels(labels: list[str], label_type: str) -> Column:
    """Return the labels as an array literal cast to their original type."""
    return array_literal(labels, "string").cast(f"array<{label_type}>")
