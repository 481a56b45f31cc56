"""Brute-force reference implementations that follow each method's definition. NaN marks a missing value."""

import itertools
import math

import numpy as np


def roc_area(is_positive, scores):
    is_positive, scores = np.asarray(is_positive, bool), np.asarray(scores)
    negatives = scores[~is_positive]
    return np.mean(
        [
            (negatives < score).mean() + (negatives == score).mean() / 2
            for score in scores[is_positive]
        ]
    )


def squared_distances(row, donors):
    squared_diffs = (donors - row) ** 2
    n_observed = (~np.isnan(squared_diffs)).sum(axis=1)
    return np.where(
        n_observed > 0,
        len(row) / np.maximum(n_observed, 1) * np.nansum(squared_diffs, axis=1),
        np.inf,
    )


def knn_impute(rows, donors, donor_ids, k=5):
    imputed = rows.copy()
    for row, column in zip(*np.nonzero(np.isnan(rows))):
        distances = squared_distances(rows[row], donors).round(6)
        has_value = ~np.isnan(donors[:, column])
        candidates = np.flatnonzero(has_value & np.isfinite(distances))
        nearest = candidates[
            np.lexsort((donor_ids[candidates], distances[candidates]))
        ][:k]
        if has_value.any():
            imputed[row, column] = donors[
                nearest if len(nearest) else has_value, column
            ].mean()
    return imputed


def fit_bayesian_ridge(features, target):
    """Fit a Bayesian ridge regression directly on the rows and return its coefficients and intercept."""
    x = features - features.mean(axis=0)
    y = target - target.mean()
    gram, noise_precision, weight_precision, prev_coefs = (
        x.T @ x,
        1 / (y.var() + 1e-16),
        1.0,
        None,
    )

    def solve(rhs):
        return np.linalg.solve(
            gram + weight_precision / noise_precision * np.eye(len(gram)), rhs
        )

    for _ in range(300):
        coefs = solve(x.T @ y)
        effective_dof = np.trace(solve(gram))
        weight_precision = (effective_dof + 2e-6) / (coefs @ coefs + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            ((y - x @ coefs) ** 2).sum() + 2e-6
        )
        if prev_coefs is not None and np.abs(coefs - prev_coefs).sum() < 1e-3:
            break
        prev_coefs = coefs
    coefs = solve(x.T @ y)
    return coefs, target.mean() - features.mean(axis=0) @ coefs


def iterative_impute(rows):
    missing_mask = np.isnan(rows)
    imputed = np.where(missing_mask, np.nanmean(rows, axis=0), rows)
    for _ in range(10):
        previous = imputed.copy()
        for column in np.argsort(missing_mask.sum(axis=0), kind="stable"):
            predictors = np.delete(imputed, column, axis=1)
            is_missing = missing_mask[:, column]
            coefs, intercept = fit_bayesian_ridge(
                predictors[~is_missing], imputed[~is_missing, column]
            )
            imputed[is_missing, column] = predictors[is_missing] @ coefs + intercept
        if np.abs(imputed - previous).sum(axis=1).max() < 1e-3 * np.nanmax(
            np.abs(rows)
        ):
            break
    return imputed


def yeo_johnson(values, exponent):
    power = np.where(values >= 0, exponent, 2 - exponent)
    return np.sign(values) * ((np.abs(values) + 1) ** power - 1) / power


def fit_mle_exponent(values):
    def log_likelihood(exponent):
        log_jacobian = (exponent - 1) * (
            np.sign(values) * np.log1p(np.abs(values))
        ).sum()
        return log_jacobian - len(values) / 2 * np.log(
            yeo_johnson(values, exponent).var()
        )

    best_exponent = 0.123456789
    for step in (0.5, 0.03, 2e-3, 1e-4, 1e-5, 1e-6):
        best_exponent = max(
            best_exponent + step * np.arange(-16, 17), key=log_likelihood
        )
    return best_exponent


def dependence_grid(values):
    observed = np.sort(values[~np.isnan(values)])
    if len(np.unique(observed)) < 100:
        return np.unique(observed)
    ranks = [
        len(observed) * quantile + 0.4 + 0.2 * quantile for quantile in (0.05, 0.95)
    ]
    return np.linspace(
        *np.interp(ranks, np.arange(1, len(observed) + 1), observed), 100
    )


class ReferenceForest:
    """Evaluates a forest by recursively traversing its node rows."""

    def __init__(self, nodes):
        self.nodes = {(node.tree_no, node.node_no): node for node in nodes}
        self.trees = sorted({tree for tree, _ in self.nodes})

    def worth(self, tree, vectors, coalition=None, node_no=0):
        """Return class probabilities per vector, marginalising over features outside ``coalition``, if given."""
        node = self.nodes[tree, node_no]
        if node.feature_no < 0:
            return np.tile(
                np.array(node.class_counts) / sum(node.class_counts), (len(vectors), 1)
            )
        if coalition is None or node.feature_no in coalition:
            left_weight = vectors[:, [node.feature_no]] <= node.threshold
        else:
            left_weight = sum(self.nodes[tree, node.left_no].class_counts) / sum(
                node.class_counts
            )
        left, right = (
            self.worth(tree, vectors, coalition, child)
            for child in (node.left_no, node.right_no)
        )
        return left_weight * left + (1 - left_weight) * right

    def probabilities(self, vectors):
        return sum(self.worth(tree, vectors) for tree in self.trees) / len(self.trees)

    def shapley(self, vectors):
        """Return Shapley values of shape (vectors, features, classes) by enumerating each tree's feature subsets."""
        total = np.zeros((*vectors.shape, self.probabilities(vectors).shape[1]))
        for tree in self.trees:
            features = {
                node.feature_no
                for (tree_no, _), node in self.nodes.items()
                if tree_no == tree
            } - {-1}
            coalitions = (
                frozenset(subset)
                for size in range(len(features) + 1)
                for subset in itertools.combinations(features, size)
            )
            values = {
                coalition: self.worth(tree, vectors, coalition)
                for coalition in coalitions
            }
            for coalition, feature in (
                (coalition, feature)
                for coalition in values
                for feature in features - coalition
            ):
                inverse_weight = len(features) * math.comb(
                    len(features) - 1, len(coalition)
                )
                total[:, feature] += (
                    values[coalition | {feature}] - values[coalition]
                ) / inverse_weight
        return total / len(self.trees)
