"""Generative label model for noisy, correlated labelling functions (LFs).

Each document has a latent binary label. Conditioned on the label, the votes follow a Chow-Liu tree
(Chow and Liu, 1968), in which each LF depends on the LF it is most correlated with. This avoids
double-counting LFs that fire together for the same reason. Expectation maximisation (EM) estimates
the tree structure and its probabilities from the frequency of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

# Additive smoothing pseudocount, so that unseen vote patterns have non-zero probability.
SMOOTHING = 0.1
# EM stops when an iteration improves the per-document log-likelihood by less than this.
TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """Class prior and Chow-Liu tree over LF votes.

    ``pairs[y, i, a, j, b]`` is the probability that LF i votes a and LF j votes b, given label y.
    ``parents`` holds the index of each LF's parent in the tree. The root is its own parent.
    """

    prior: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """False positive rate (row 0) and true positive rate (row 1) of each LF."""
        return self.pairs[:, :, 1, 0, :].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Probability that each LF agrees with the label."""
        fpr, tpr = self.firing_rates
        return self.prior[0] * (1 - fpr) + self.prior[1] * tpr

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise LF correlations, conditioned on the label."""
        rates = self.firing_rates
        covariances = self.pairs[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        std_devs = np.sqrt(self.prior @ (rates * (1 - rates)))
        return np.tensordot(self.prior, covariances, 1) / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary ``votes``."""
        log_joint = self.log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return joint log-probabilities, indexed by label and then by row of ``votes``."""
        lf_indices = np.arange(len(self.parents))
        marginals = (
            self.pairs[:, lf_indices, :, self.parents, :].sum(axis=-1).swapaxes(0, 1)
        )
        conditionals = self.pairs[:, self.parents, :, lf_indices, :].swapaxes(0, 1)
        conditionals = conditionals / conditionals.sum(axis=-1, keepdims=True)
        vote_probs = np.where(
            self.parents == lf_indices,
            marginals[:, lf_indices, votes],
            conditionals[:, lf_indices, votes[:, self.parents], votes],
        )
        return np.log(self.prior)[:, None] + np.log(vote_probs).sum(axis=-1)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, initial_probs: np.ndarray
) -> LabelModel:
    """Fit a label model with EM to the patterns in ``votes``, weighted by ``counts``.

    ``labels`` holds each pattern's label, or NaN if it is unlabelled; all may be NaN.
    ``initial_probs`` is a rough probability of label 1, and determines which class that label
    represents. Labelled documents are rarely a random sample, so the prior is estimated from the
    unlabelled ones if there are any.
    """
    unlabelled = np.isnan(labels)
    prior_mask = unlabelled if unlabelled.any() else ~unlabelled
    probs = np.where(unlabelled, initial_probs, labels)
    best_log_likelihood = -np.inf
    while True:
        model = _maximize_likelihood(
            votes, np.stack([1 - probs, probs]) * counts, prior_mask
        )
        log_joint = model.log_joint(votes)
        log_conditional = np.where(
            labels == 0, *(log_joint - np.log(model.prior)[:, None])
        )
        pattern_log_probs = np.where(
            unlabelled, np.logaddexp(*log_joint), log_conditional
        )
        log_likelihood = counts @ pattern_log_probs / max(counts.sum(), 1)
        if log_likelihood <= best_log_likelihood + TOLERANCE:
            return model
        probs = np.where(unlabelled, model.posterior(votes), labels)
        best_log_likelihood = log_likelihood


def _maximize_likelihood(
    votes: np.ndarray, counts_by_label: np.ndarray, prior_mask: np.ndarray
) -> LabelModel:
    """Run the M-step: estimate the tree and its probabilities from soft-labelled vote patterns."""
    one_hot = np.stack([1 - votes, votes], axis=-1)
    pairs = (
        np.einsum("yp,pia,pjb->yiajb", counts_by_label, one_hot, one_hot, optimize=True)
        + SMOOTHING
    )
    totals = counts_by_label.sum(axis=1) + 4 * SMOOTHING
    pairs /= totals.reshape(2, 1, 1, 1, 1)
    marginal_products = pairs.sum(axis=2, keepdims=True) * pairs.sum(
        axis=4, keepdims=True
    )
    mutual_info = np.einsum(
        "y,yiajb->ij", totals, pairs * np.log(pairs / marginal_products)
    )
    prior_counts = counts_by_label[:, prior_mask].sum(axis=1) + SMOOTHING
    return LabelModel(
        prior_counts / prior_counts.sum(), pairs, _maximum_spanning_tree(mutual_info)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
