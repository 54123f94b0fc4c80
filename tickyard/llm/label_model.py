"""A generative label model that estimates true-label probabilities from noisy, correlated labelling functions (LFs).

Given the latent label, each LF depends on at most one other. The dependency tree is chosen to explain as much of their
correlation as possible (Chow and Liu, 1968), so redundant LFs aren't double-counted. The tree and rates are fitted by
expectation maximisation on the counts of distinct vote patterns.
"""

from dataclasses import dataclass

import numpy as np

from tickyard.llm.learning import sigmoid

_ITERATIONS = 20
_PSEUDO_COUNT = 0.5
# Weight of a labelled row relative to an unlabelled one. Without it, the latent label can drift to another factor
# that explains the votes, such as the language.
_LABEL_WEIGHT = 30


@dataclass(frozen=True)
class LabelModel:
    """A Chow-Liu label model: the prior of label 1, each LF's parent, and pairwise vote probabilities.

    ``joint`` is indexed by ``[label, lf, other_lf, vote, other_vote]``. The root is its own parent.
    """

    prior: float
    parents: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to patterns of ``votes`` (0 or 1), weighted by their ``counts``.

        ``labels`` is NaN for unlabelled patterns, which are initialised from ``initial_probs``.
        """
        posteriors, counts = initial_probs, counts * np.where(
            np.isnan(labels), 1, _LABEL_WEIGHT
        )
        for _ in range(_ITERATIONS):
            posteriors = np.where(np.isnan(labels), posteriors, labels)
            pooled = _pair_counts(
                votes, counts
            ) + _PSEUDO_COUNT * _expected_pair_probabilities(votes.shape[1])
            pooled /= counts.sum() + _PSEUDO_COUNT
            # Smooth towards the pooled distribution so that unseen votes carry no information about the label.
            joint = np.stack(
                [
                    _pair_counts(votes, counts * probs) + pooled
                    for probs in (1 - posteriors, posteriors)
                ]
            )
            joint /= joint.sum(axis=(3, 4), keepdims=True)
            prior = (counts @ posteriors + _PSEUDO_COUNT) / (
                counts.sum() + 2 * _PSEUDO_COUNT
            )
            model = cls(
                prior,
                _maximum_spanning_tree(_conditional_mutual_information(joint, prior)),
                joint,
            )
            posteriors = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        pair_probs = self.joint[
            :, lf_indices, self.parents, votes, votes[:, self.parents]
        ]
        parent_probs = self.joint.sum(axis=3)[
            :, lf_indices, self.parents, votes[:, self.parents]
        ]
        loglik_0, loglik_1 = np.log(
            pair_probs / np.where(self.parents == lf_indices, 1, parent_probs)
        ).sum(axis=2)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + loglik_1 - loglik_0)

    def firing_rates(self) -> np.ndarray:
        """Return each LF's probability of voting 1, given label 0 and given label 1."""
        return np.diagonal(self.joint[:, :, :, 1, 1], axis1=1, axis2=2)

    def accuracies(self) -> np.ndarray:
        """Return each LF's probability of agreeing with the latent label."""
        false_positive_rates, true_positive_rates = self.firing_rates()
        return self.prior * true_positive_rates + (1 - self.prior) * (
            1 - false_positive_rates
        )

    def correlations(self) -> np.ndarray:
        """Return pairwise LF correlations after controlling for the label."""
        rates = self.firing_rates()
        class_covariances = (
            self.joint[:, :, :, 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot([1 - self.prior, self.prior], class_covariances, 1)
        std_devs = np.sqrt(np.diag(covariance))
        return covariance / np.outer(std_devs, std_devs)


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
    return np.tensordot(one_hot * weights[:, None, None], one_hot, (0, 0)).transpose(
        0, 2, 1, 3
    )


def _expected_pair_probabilities(num_lfs: int) -> np.ndarray:
    probs = np.full((num_lfs, num_lfs, 2, 2), 0.25)
    probs[np.arange(num_lfs), np.arange(num_lfs)] = np.eye(2) / 2
    return probs


def _conditional_mutual_information(joint: np.ndarray, prior: float) -> np.ndarray:
    """Return the mutual information of each pair of LFs, conditioned on the label."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_info = (
        joint * np.log(np.where(joint > 0, joint / marginal_product, 1))
    ).sum(axis=(3, 4))
    return np.tensordot([1 - prior, prior], mutual_info, 1)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(np.argmax(cut_weights), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
