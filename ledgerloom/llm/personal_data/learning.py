"""Weak supervision: estimate labeler accuracies and train a classifier on soft labels."""

from collections.abc import Sequence

import numpy as np

from ledgerloom.llm.arrays import sizes_to_offsets, sum_runs

# Prior accuracy of each labeler, and the prior's weight as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, steps: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one row per vote pattern, with values 1, 0 (abstain) or -1. ``counts`` holds each
    pattern's frequency. Assumes that labelers make independent errors and are better than chance.
    """
    # Patterns with a single vote carry no information about accuracy.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(steps):
        soft_labels = compute_soft_labels(votes, accuracies)[:, None]
        num_correct = counts @ (
            (votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels)
        )
        num_votes = counts @ np.abs(votes)
        accuracies = np.maximum(
            (num_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (num_votes + PRIOR_VOTES),
            0.55,
        )
    return accuracies


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each span is PII, given its votes."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def fit_classifier(
    features: Sequence[Sequence[str]],
    labels: np.ndarray,
    l2_penalty: float = 0.1,
    steps: int = 300,
) -> dict[str, float]:
    """Fit a logistic regression on soft labels and return its weights by feature name.

    Each step minimises a quadratic upper bound on the loss, so no learning rate is needed.
    """
    sizes = np.array([len(example) for example in features], np.int64)
    offsets = sizes_to_offsets(sizes)
    names, columns = np.unique(
        [name for example in features for name in example], return_inverse=True
    )
    curvature = np.bincount(columns, np.repeat(sizes / 4, sizes)) + l2_penalty
    weights = lookahead = np.zeros(len(names))
    for step in range(steps):
        errors = _sigmoid(sum_runs(lookahead[columns], offsets)) - labels
        gradient = (
            np.bincount(columns, np.repeat(errors, sizes)) + l2_penalty * lookahead
        )
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return dict(zip(names.tolist(), weights.tolist()))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
