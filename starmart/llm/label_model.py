"""Weak supervision: train a classifier from the votes of noisy labelers, without ground truth.

All functions operate on counts of distinct vote patterns. With ``n`` cues that table has at most
``2 ** n`` rows, regardless of the size of the corpus that Spark aggregated. Only relative counts
matter, so corpora with the same pattern distribution produce the same classifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Prior rates, and their weight as a pseudo-count per thousand candidates. Labelers are assumed to
# have high precision but to abstain often.
PRIOR_POSITIVE_RATE = 0.2
PRIOR_CORRECT_VOTE_RATE = 0.4
PRIOR_INCORRECT_VOTE_RATE = 0.005
PRIOR_WEIGHT = 20.0

_TOLERANCE = 1e-7
_RIDGE_PENALTY = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelerReliabilities:
    """The positive rate (``share``) and each labeler's vote rate on positives and on negatives."""

    share: float
    on_true: np.ndarray
    on_false: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the log-odds added by each labeler's vote, followed by the no-vote intercept."""
        abstain_log_ratio = np.log1p(-self.on_true) - np.log1p(-self.on_false)
        prior = np.log(self.share / (1 - self.share))
        return np.append(
            np.log(self.on_true / self.on_false) - abstain_log_ratio,
            prior + abstain_log_ratio.sum(),
        )


def _normalise_per_thousand(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to sum to 1000, making them independent of corpus size."""
    return counts / (counts.sum() or 1) * 1000


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    is_positive: np.ndarray,
    families: Sequence[int] = (),
) -> tuple[LabelerReliabilities, np.ndarray]:
    """Estimate labeler reliabilities and each pattern's probability of being positive.

    Uses expectation-maximisation, following Dawid and Skene (1979). Candidates with no positive
    vote are fixed as negative, which prevents label switching and stops the classes from splitting
    the negatives between them.

    A single class can't model labelers that rarely or never vote together: it would keep one and
    treat the others as noise. Each labeler indexed in ``families`` therefore gets its own latent
    class, with the same polarity as its vote. A positive vote from such a labeler can only be wrong
    where another labeler votes negative.
    """

    def estimate_rate(
        weights: np.ndarray, events: np.ndarray, prior: np.ndarray | float
    ) -> np.ndarray:
        weights = _normalise_per_thousand(weights)
        return (weights @ events + PRIOR_WEIGHT * prior) / (
            weights.sum() + PRIOR_WEIGHT
        )

    frequencies = _normalise_per_thousand(counts)
    has_family = np.isin(np.arange(len(is_positive)), families)
    any_positive = votes[:, is_positive].any(axis=1)
    any_negative = votes[:, ~is_positive].any(axis=1)
    may_be_negative = any_negative | ~votes[:, has_family & is_positive].any(axis=1)
    positive_priors = np.where(
        is_positive, PRIOR_CORRECT_VOTE_RATE, PRIOR_INCORRECT_VOTE_RATE
    )
    negative_priors = np.where(
        is_positive, PRIOR_INCORRECT_VOTE_RATE, PRIOR_CORRECT_VOTE_RATE
    )
    # Negative families are hard negatives, such as places named after people, so they get votes at
    # the same prior rates as positives.
    family_priors = np.where(
        is_positive[:, None], PRIOR_INCORRECT_VOTE_RATE, positive_priors
    )
    np.fill_diagonal(family_priors, 1)

    # Class order: shared negative, shared positive, then the families. Positive families exclude
    # candidates with a negative vote, because hard negatives would dominate a small family.
    in_family = votes * ~np.outer(any_negative, is_positive)
    is_positive_class = np.append([False, True], is_positive[has_family])
    class_mask = np.column_stack(
        [may_be_negative, any_positive, in_family[:, has_family]]
    )
    priors = np.vstack([negative_priors, positive_priors, family_priors[has_family]])
    initial = class_mask * (
        is_positive_class == (any_positive & ~any_negative)[:, None]
    )
    posteriors = _estimate_class_posteriors(
        votes, frequencies, class_mask, initial, priors
    )
    soft_labels = posteriors @ is_positive_class
    reliabilities = LabelerReliabilities(
        estimate_rate(frequencies, soft_labels, PRIOR_POSITIVE_RATE),
        estimate_rate(frequencies * soft_labels, votes, positive_priors),
        estimate_rate(
            frequencies * (posteriors @ ~is_positive_class), votes, negative_priors
        ),
    )
    return reliabilities, soft_labels


def _estimate_class_posteriors(
    votes: np.ndarray,
    frequencies: np.ndarray,
    class_mask: np.ndarray,
    initial: np.ndarray,
    priors: np.ndarray,
) -> np.ndarray:
    """Estimate each pattern's posterior over the latent classes that ``class_mask`` allows it.

    Each class's vote rate ``priors`` are weighted in proportion to its eligible candidates, so rare
    and common classes are smoothed equally.
    """
    pseudo_counts = np.where(
        class_mask.any(axis=0), PRIOR_WEIGHT * (frequencies @ class_mask) / 1000, 1
    )
    posteriors = initial / initial.sum(axis=1, keepdims=True)
    while True:
        sizes = frequencies @ posteriors
        rates = (
            posteriors.T * frequencies @ votes + pseudo_counts[:, None] * priors
        ) / (sizes + pseudo_counts)[:, None]
        joint = (
            class_mask * sizes * np.where(votes[:, None], rates, 1 - rates).prod(axis=2)
        )
        posteriors, previous = joint / joint.sum(axis=1, keepdims=True), posteriors
        if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
            return posteriors


def fit_classifier(
    features: np.ndarray,
    counts: np.ndarray,
    soft_labels: np.ndarray,
    prior_weights: np.ndarray,
    must_match: np.ndarray,
) -> np.ndarray:
    """Run :func:`fit_logistic` so that even rare ``must_match`` patterns are classified correctly.

    Each pattern is weighted by its relative frequency plus a constant. Misclassified ``must_match``
    patterns are upweighted until none remain, so the ``must_match`` patterns must be linearly
    separable.
    """
    sample_weights = _normalise_per_thousand(counts) + PRIOR_WEIGHT
    while True:
        weights = fit_logistic(features, sample_weights, soft_labels, prior_weights)
        misclassified = must_match & (
            (features @ weights[:-1] + weights[-1] > 0) != (soft_labels > 0.5)
        )
        if not misclassified.any():
            return weights
        sample_weights[misclassified] *= 2


def fit_logistic(
    features: np.ndarray,
    counts: np.ndarray,
    soft_labels: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using damped Newton steps.

    The last weight is the intercept. A ridge penalty shrinks the weights towards ``prior_weights``,
    which therefore determine anything the data leave unconstrained.
    """
    design = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> float:
        scores = design @ weights
        penalty = _RIDGE_PENALTY / 2 * np.square(weights - prior_weights).sum()
        return counts @ (np.logaddexp(0, scores) - soft_labels * scores) + penalty

    weights = prior_weights
    while True:
        predicted = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (predicted - soft_labels)) + _RIDGE_PENALTY * (
            weights - prior_weights
        )
        hessian = design.T * (counts * predicted * (1 - predicted)) @ design
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(prior_weights)), gradient
        )
        while loss(weights - step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < _TOLERANCE:
                return weights
        weights = weights - step
