"""Test weighted metrics, confusion matrices and classification reports."""

import numpy as np
import pytest
from siftwood.operators import metrics
from tests.comparing import collect_tuples

INFINITY = float("inf")


@pytest.fixture
def counts(frame):
    pairs = zip([0, 0, 0, 1, 1, 2, None, 3], [0, 0, 1, 1, 0, 1, 1, None])
    return metrics.confusion_counts(frame(pairs, "actual int, predicted int"))


def test_weighted_metrics_match_hand_computed_values(counts):
    assert collect_tuples(metrics.weighted_metrics(counts)) == [
        pytest.approx((6, 0.5, 4 / 9, 0.5, 7 / 15))
    ]


def test_metrics_are_null_for_empty_input(counts):
    assert collect_tuples(metrics.weighted_metrics(counts.limit(0))) == [
        (0, None, None, None, None)
    ]


def test_confusion_matrix_includes_zero_counts(counts):
    assert [
        row[2] for row in sorted(collect_tuples(metrics.confusion_matrix(counts)))
    ] == [2, 1, 0, 1, 1, 0, 0, 1, 0]


def test_label_with_no_predictions_scores_zero(counts):
    report = {
        row[:2]: row[2:]
        for row in collect_tuples(metrics.classification_report(counts))
    }
    assert report["class", "2"] == (0, 0, 0, 1)
    assert report["macro", ""] == pytest.approx((1 / 3, 7 / 18, 16 / 45, 6))
    assert report["accuracy", ""] == (None, None, 0.5, 6)
