"""Weak supervision from noisy votes without ground truth (Ratner et al., "Data Programming", 2016)."""

import numpy as np

_PRIOR_PSEUDOCOUNT = 20
_ACCURACY_RANGE = (0.55, 0.99)
_TOLERANCE = 1e-6


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Estimate each labeling function's accuracy, excluding abstentions, by expectation-maximization.

    `votes` has one row of +1, -1 and 0 (abstain) per vote pattern, and `counts` holds each
    pattern's frequency. Agreement alone can't tell which of two labeling functions is more
    accurate, or rule out that all are wrong. Estimates are therefore smoothed toward `prior` with
    a pseudocount of 20 and clipped to stay better than chance.
    """
    accuracies = prior
    for _ in range(max_iterations):
        positive_prob = posterior(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        smoothed = (expected_correct + _PRIOR_PSEUDOCOUNT * prior) / (
            counts @ (votes != 0) + _PRIOR_PSEUDOCOUNT
        )
        previous = accuracies
        accuracies = np.clip(smoothed, *_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability of a positive label for each row, assuming independent votes."""
    return sigmoid((votes * np.log(accuracies / (1 - accuracies))).sum(axis=-1))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalties: np.ndarray, epochs: int = 60
) -> np.ndarray:
    """Fit logistic regression weights to the soft labels in `targets`, given rows of feature indices.

    Each weight has its own L2 penalty. An epoch takes one damped Newton step per column. Features
    in the same column are mutually exclusive, so their weights can be updated simultaneously.
    """
    weights = np.zeros(len(penalties))
    for _ in range(epochs):
        for column in features.T:
            predicted = sigmoid(weights[features].sum(axis=1))
            gradient = (
                np.bincount(column, predicted - targets, len(weights))
                + penalties * weights
            )
            variance = np.maximum(predicted * (1 - predicted), 0.05)
            hessian_diag = np.bincount(column, variance, len(weights)) + penalties
            weights[column] -= np.clip(gradient / hessian_diag, -1, 1)[column]
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
