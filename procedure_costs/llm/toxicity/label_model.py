"""A generative model of labelling function votes given a latent label, fitted by expectation maximisation.

Each voter is conditioned on the label and on its parent in a tree of the strongest pairwise
dependencies (Chow and Liu, 1968). This avoids double-counting correlated voters.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
_PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """Chow-Liu label model. `pairs[label, i, j, a, b]` is P(voter i votes a, voter j votes b | label)."""

    prior: float
    pairs: np.ndarray
    parents: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """Each voter's positive vote rate on clean texts (row 0) and toxic texts (row 1)."""
        return self.pairs[:, :, 0, 1, :].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's accuracy, treating abstention as a vote for clean."""
        false_positive_rates, true_positive_rates = self.firing_rates
        return self.prior * true_positive_rates + (1 - self.prior) * (
            1 - false_positive_rates
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(np.intp)
        voters = np.arange(1, len(self.parents))
        parents = self.parents[1:]
        log_conditionals = np.log(self.pairs / self.pairs.sum(axis=-1, keepdims=True))
        log_likelihood = log_conditionals[
            :, parents, voters, votes[:, parents], votes[:, voters]
        ].sum(axis=-1)
        log_likelihood += np.log(self.pairs[:, 0, 0].sum(axis=-1))[:, votes[:, 0]]
        return sigmoid(
            log_likelihood[1]
            - log_likelihood[0]
            + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model to rows of `votes` weighted by `counts`. Unknown `labels` are NaN, and all may be unknown."""
    positive_votes = votes.sum(axis=1)
    posteriors = np.where(
        np.isnan(labels), positive_votes / (positive_votes + 1), labels
    )
    for _ in range(_MAX_ITERATIONS):
        model = _maximisation_step(
            votes, counts * np.stack([1 - posteriors, posteriors])
        )
        previous_posteriors = posteriors
        posteriors = np.where(np.isnan(labels), model.posterior(votes), labels)
        if np.abs(posteriors - previous_posteriors).max(initial=0) < _TOLERANCE:
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximisation_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the smoothed maximum-likelihood model from each row's per-label weights."""
    num_voters = votes.shape[1]
    one_hot_votes = (
        np.stack([~votes, votes], axis=-1)
        .reshape(len(votes), 2 * num_voters)
        .astype(float)
    )
    joint_counts = (
        np.stack([one_hot_votes.T * weight @ one_hot_votes for weight in weights])
        + _PSEUDO_COUNT
    )
    joint = joint_counts.reshape(2, num_voters, 2, num_voters, 2).swapaxes(2, 3)
    joint = joint / joint.sum(axis=(3, 4), keepdims=True)
    class_priors = (weights.sum(axis=1) + 1) / (weights.sum() + 2)

    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_information = np.einsum(
        "l,lijab->ij", class_priors, joint * np.log(joint / marginal_product)
    )
    return LabelModel(
        float(class_priors[1]), joint, _maximum_spanning_tree(mutual_information)
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning tree rooted at voter 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), np.intp)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        crossing_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            crossing_weights.argmax(), crossing_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
