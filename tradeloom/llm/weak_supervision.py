"""Weak supervision: train a classifier from noisy labeling functions, without ground-truth labels.

Spark counts the rows for each combination of votes and features. The number of combinations is bounded
regardless of input size, and both the label model and the classifier are fitted on these counts.
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COMBINATIONS = 500_000

# Prior accuracy of a labeling function, and the strength of that prior as a pseudocount of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_SHARE_RANGE = (0.25, 0.75)
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9
_RIDGE_PENALTY = 0.1


class WeakClassifier(NamedTuple):
    """A fitted model with each labeling function's estimated accuracy and a logistic weight per (column, value)."""

    reliabilities: Mapping[str, float]
    weights: Mapping[tuple[str, object], float]

    def probability(self) -> Column:
        """Return the positive-class probability. Values not seen in training have zero weight."""
        logit = F.lit(0.0)
        for column in dict.fromkeys(column for column, _ in self.weights):
            pairs = (
                (value, weight)
                for (name, value), weight in self.weights.items()
                if name == column
            )
            logit += F.coalesce(
                F.create_map(*map(F.lit, chain(*pairs)))[F.col(column)], F.lit(0.0)
            )
        return 1 / (1 + F.exp(-logit))


def fit_weak_classifier(
    df: DataFrame, group_col: str, vote_cols: Sequence[str], feature_cols: Sequence[str]
) -> WeakClassifier:
    """Estimate the accuracy of each of `vote_cols` and fit a logistic regression to the resulting soft labels.

    The regression uses `group_col`, `vote_cols` and `feature_cols`, which must be discrete and non-null. Rows
    with no positive vote are treated as negative.
    """
    columns = [group_col, *vote_cols, *feature_cols]
    combinations = sorted(df.groupBy(*columns).count().take(MAX_COMBINATIONS + 1))
    if len(combinations) > MAX_COMBINATIONS:
        raise ValueError(
            f"Votes and features take more than {MAX_COMBINATIONS} combinations of values."
        )
    if not combinations:
        return WeakClassifier(dict.fromkeys(vote_cols, _PRIOR_RELIABILITY), {})

    table = dict(zip([*columns, "count"], map(np.array, zip(*combinations))))
    label_matrix = np.column_stack([table[name] for name in vote_cols])
    groups = np.unique(table[group_col], return_inverse=True)[1]
    reliabilities, posteriors = estimate_reliabilities(
        label_matrix, groups, table["count"]
    )

    terms = [
        (name, value) for name in columns for value in sorted(set(table[name].tolist()))
    ]
    terms = [(name, value) for name, value in terms if name not in vote_cols or value]
    design_matrix = np.column_stack([table[name] == value for name, value in terms])
    weights = _fit_logistic_regression(
        design_matrix, posteriors * (label_matrix > 0).any(axis=1), table["count"]
    )
    return WeakClassifier(
        dict(zip(vote_cols, reliabilities.tolist())), dict(zip(terms, weights.tolist()))
    )


def estimate_reliabilities(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy when it votes, and each row's positive-class posterior.

    Uses expectation-maximization (Dawid and Skene, 1979), assuming independent labeling errors. Each group
    has its own class prior, clipped away from 0 and 1 so that it does not dominate the votes.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    class_priors = np.full(groups.max() + 1, 0.5)
    labeled_counts = counts * votes.any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        posteriors = _sigmoid(
            _logit(class_priors)[groups] + votes @ _logit(reliabilities)
        )
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities, prev_reliabilities = (
            np.clip(estimate, *_RELIABILITY_RANGE),
            reliabilities,
        )
        expected_positives = np.bincount(groups, labeled_counts * posteriors)
        class_priors = np.clip(
            (expected_positives + 1) / (np.bincount(groups, labeled_counts) + 2),
            *_SHARE_RANGE,
        )
        if np.abs(reliabilities - prev_reliabilities).max() < _TOLERANCE:
            break
    return reliabilities, posteriors


def _fit_logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft targets using Newton's method with a capped step size."""
    design_matrix, weights = design_matrix.astype(float), np.zeros(
        design_matrix.shape[1]
    )
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (counts * (predicted - targets))
            + _RIDGE_PENALTY * weights
        )
        hessian = (
            design_matrix.T * (counts * predicted * (1 - predicted))
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights -= step / max(step_norm, 1)
        if step_norm < _TOLERANCE:
            break
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + np.tanh(values / 2) / 2


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
