"""A generative label model for weak supervision: votes conditioned on a latent label.

Within each class, the votes follow a Chow-Liu tree (Chow and Liu, 1968), in which each voter may
depend on one parent chosen by mutual information. Voters that are correlated regardless of the
label are therefore not double-counted as evidence. Accuracies, trees and the class balance are
fitted jointly by expectation-maximization (EM), using only the document count per vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trug.llm.logistic import sigmoid

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-6

# EM is initialized once from each of these per-vote error rates, and the best fit is kept.
_INITIAL_ERROR_RATES = (0.01, 0.6)

# Pseudocount, in documents, that shrinks a voter's conditional rates towards its marginal rate.
_SHRINKAGE = 2.0

# Weaker dependencies are ignored because they would explain away agreement about the label.
_MIN_CORRELATION = 0.2


@dataclass(frozen=True)
class VoteTree:
    """A Chow-Liu tree over the votes within one class.

    ``given_parent`` holds each voter's firing rate conditioned on its parent's vote.
    """

    documents: float
    rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    given_parent: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, weights: np.ndarray) -> VoteTree:
        one_hot = np.stack([~votes, votes]).astype(float)
        joint_counts = np.einsum(
            "n,anu,bnv->uvab", weights, one_hot, one_hot, optimize=True
        )
        rates = (weights @ votes + 0.5) / (weights.sum() + 1)
        marginals = np.stack([1 - rates, rates], axis=1)
        independent = np.einsum("ua,vb->uvab", marginals, marginals)
        joint = (joint_counts + independent) / (weights.sum() + 1)
        parents = _chow_liu_tree((joint * np.log(joint / independent)).sum(axis=(2, 3)))

        edge_counts = joint_counts[parents, np.arange(len(parents))]
        fire_counts = edge_counts[:, :, 1] + _SHRINKAGE * rates[:, None]
        given_parent = fire_counts / (edge_counts.sum(axis=2) + _SHRINKAGE)
        std_devs = np.sqrt(rates * (1 - rates))
        correlations = (joint - independent)[:, :, 1, 1] / np.outer(std_devs, std_devs)
        is_independent = (
            np.abs(correlations[parents, np.arange(len(parents))]) < _MIN_CORRELATION
        )
        is_independent[0] = True
        given_parent[is_independent] = rates[is_independent, None]
        return cls(float(weights.sum()), rates, correlations, parents, given_parent)

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the log of this class's expected document count for each vote pattern."""
        rates = self.given_parent[
            np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        return np.log(self.documents + 0.5) + np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=1)


@dataclass(frozen=True)
class LabelModel:
    """Class-conditional vote distributions for voters that either fire or abstain."""

    negative: VoteTree
    positive: VoteTree

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to vote patterns, their counts and their labels (NaN if unknown).

        Labels are optional. If any are given, they anchor the classes: the total weight of the
        unlabelled documents is capped at that of the labelled ones.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts.astype(float)
        if is_labelled.any():
            weights[~is_labelled] *= min(
                1, weights[is_labelled].sum() / max(1, weights[~is_labelled].sum())
            )
        initializations = [
            1 - error_rate ** votes.sum(axis=1) for error_rate in _INITIAL_ERROR_RATES
        ]
        models = [
            cls._converged(votes, weights, labels, probs) for probs in initializations
        ]
        return max(models, key=lambda model: model._merit(votes, weights))

    @property
    def accuracies(self) -> np.ndarray:
        """For each voter, the probability that a document is positive given that it fires."""
        true_positives = self.positive.documents * self.positive.rates
        return true_positives / (
            true_positives + self.negative.documents * self.negative.rates
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each vote pattern."""
        return sigmoid(self.positive.log_joint(votes) - self.negative.log_joint(votes))

    def _merit(self, votes: np.ndarray, weights: np.ndarray) -> float:
        """Return the log-likelihood minus a BIC penalty for each dependency."""
        trees = self.negative, self.positive
        num_dependencies = sum(
            np.count_nonzero(np.diff(tree.given_parent)) for tree in trees
        )
        log_likelihood = weights @ np.logaddexp(
            *[tree.log_joint(votes) for tree in trees]
        )
        return log_likelihood - num_dependencies * np.log(weights.sum() + 1) / 2

    @classmethod
    def _converged(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> LabelModel:
        is_labelled = ~np.isnan(labels)
        probs = np.where(is_labelled, labels, initial_probs)
        model = cls._given(
            votes, weights * is_labelled if is_labelled.any() else weights, probs
        )
        for _ in range(_MAX_ITERATIONS):
            previous_probs = probs
            probs = np.where(is_labelled, labels, model.posterior(votes))
            model = cls._given(votes, weights, probs)
            if np.allclose(probs, previous_probs, rtol=0, atol=_TOLERANCE):
                break
        return model

    @classmethod
    def _given(
        cls, votes: np.ndarray, weights: np.ndarray, probs: np.ndarray
    ) -> LabelModel:
        responsibilities = 1 - probs, probs
        return cls(*[VoteTree.fit(votes, weights * resp) for resp in responsibilities])


def _chow_liu_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum mutual information tree, rooted at voter 0."""
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        crossing_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(
            np.argmax(crossing_weights), crossing_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
