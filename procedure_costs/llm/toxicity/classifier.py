"""Logistic regression on term counts, trained on probabilistic labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from procedure_costs.llm.toxicity.label_model import sigmoid
from procedure_costs.llm.toxicity.terms import TermCounts, count_terms

_L1_PENALTY = 0.3
_L2_PENALTY = 0.01
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3
_MAX_STEP_SIZE = 1.0


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression model over log1p-transformed term counts and total word count."""

    weights: dict[str, float]
    length_weight: float
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        term_counts = count_terms(texts, pa.array(list(self.weights), pa.string()))
        term_scores = term_counts.weighted_sums(
            np.array(list(self.weights.values()))[term_counts.terms]
            * np.log1p(term_counts.counts)
        )
        return sigmoid(
            self.intercept
            + self.length_weight * np.log1p(term_counts.words_per_text)
            + term_scores
        )


def fit_classifier(term_counts: TermCounts, targets: np.ndarray) -> LinearClassifier:
    """Minimise cross-entropy against `targets` by coordinate descent, with an elastic-net penalty.

    Term weights are constrained to be non-negative, so benign terms cannot offset toxic ones.
    With an empty training set, every score is 0.5.
    """
    log_lengths = np.log1p(term_counts.words_per_text)
    all_rows = np.arange(len(targets))
    mean_log_length = float(log_lengths.sum()) / max(len(log_lengths), 1)
    term_order = np.argsort(term_counts.terms, kind="stable")
    term_ends = np.searchsorted(
        term_counts.terms[term_order],
        np.arange(len(term_counts.vocabulary)),
        side="right",
    )
    features = [
        (all_rows, np.ones(len(targets))),
        (all_rows, log_lengths - mean_log_length),
    ]
    features += [
        (term_counts.texts[indices], np.log1p(term_counts.counts[indices]))
        for indices in np.split(term_order, term_ends)[:-1]
    ]

    weights = np.zeros(len(features))
    log_odds = np.zeros(len(targets))

    def update_coordinate(feature: int) -> float:
        (rows, values), weight, is_term = (
            features[feature],
            weights[feature],
            feature >= 2,
        )
        predicted = sigmoid(log_odds[rows])
        gradient = (
            values @ (predicted - targets[rows])
            + _L2_PENALTY * weight
            + _L1_PENALTY * is_term
        )
        hessian = (values * values) @ (predicted * (1 - predicted)) + _L2_PENALTY
        step = min(
            max(-gradient / hessian, -_MAX_STEP_SIZE, -weight if is_term else -np.inf),
            _MAX_STEP_SIZE,
        )
        weights[feature] += step
        log_odds[rows] += step * values
        return abs(step)

    for iteration in range(_MAX_ITERATIONS):
        # Most term weights stay at zero, so only every tenth iteration updates all features.
        is_full_pass = iteration % 10 == 0
        max_change = max(
            map(
                update_coordinate,
                range(len(features)) if is_full_pass else np.flatnonzero(weights),
            ),
            default=0,
        )
        if is_full_pass and max_change < _TOLERANCE:
            break
    intercept, length_weight, *term_weights = weights.tolist()
    nonzero_weights = {
        term: weight
        for term, weight in zip(term_counts.vocabulary.to_pylist(), term_weights)
        if weight > 0
    }
    return LinearClassifier(
        nonzero_weights, length_weight, intercept - length_weight * mean_log_length
    )
