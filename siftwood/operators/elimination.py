"""Recursive feature elimination (Guyon et al. 2002) with random forests."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from siftwood.operators.forest import ForestOptions, TrainingSet, impurity_importances

ELIMINATION_TREES = 150


@dataclass(frozen=True)
class EliminationResult:
    """Indices of the selected features, in original order, and the removed features, in elimination order."""

    kept: list[int]
    removed: list[int]


def eliminate_features(
    training_set: TrainingSet,
    n_features: int,
    options: ForestOptions = ForestOptions(ELIMINATION_TREES),
    step: int = 1,
) -> EliminationResult:
    """Refit a forest and drop its ``step`` least important features until ``n_features`` remain."""
    if n_features < 1 or step < 1:
        raise ValueError("keep and step must be at least 1")
    selected, removed = list(range(training_set.width)), []
    while len(selected) > n_features:
        importances = impurity_importances(training_set.narrowed(selected), options)
        removed += [
            selected[index]
            for index in np.argsort(importances, kind="stable")[
                : min(step, len(selected) - n_features)
            ]
        ]
        selected = sorted(set(selected) - set(removed))
    return EliminationResult(selected, removed)
