"""A generative label model that combines noisy labeling function votes into the probability that a document is positive.

Votes are generated by a latent binary class. Similar labeling functions (LFs) make correlated errors, so each LF may
also depend on one other: the dependencies form the maximum spanning forest of the within-class correlations.
This prevents five copies of one LF from counting five times. The model is fitted by expectation maximization (EM).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelkin.llm.logistic import sigmoid

EM_STEPS = 50
PSEUDO_COUNT = 0.05

# Weaker correlations aren't modelled, as they could explain away agreement that is due to the class.
MIN_CORRELATION = 0.4


@dataclass(frozen=True)
class LabelModel:
    """``joint[c, i, j, a, b]`` is the joint probability of class ``c``, LF ``i`` voting ``a`` and LF ``j`` voting ``b``.

    ``parents`` holds the index of the LF that each LF depends on, or its own index if it has no parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        """The joint probability of class and vote, indexed by class, LF and vote."""
        return np.einsum("ciiab->cia", self.joint)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that a document is positive given a positive vote."""
        return self.marginals[1, :, 1] / self.marginals[:, :, 1].sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The within-class correlation between the votes of each pair of LFs."""
        vote_probs = self.marginals[:, :, 1]
        priors = self.marginals[:, 0].sum(axis=1)
        covariance = (
            self.joint[..., 1, 1].sum(axis=0) - (vote_probs.T / priors) @ vote_probs
        )
        std = np.sqrt((vote_probs * (1 - vote_probs / priors[:, None])).sum(axis=0))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        votes = votes.astype(np.intp)
        marginals = self.marginals
        priors = marginals[:, 0].sum(axis=1, keepdims=True)
        log_probs = np.log(priors)
        for lf, parent in enumerate(self.parents):
            pair_probs = self.joint[:, lf, parent, votes[:, lf], votes[:, parent]]
            log_probs = log_probs + np.log(
                pair_probs
                / (priors if parent == lf else marginals[:, parent, votes[:, parent]])
            )
        return sigmoid(log_probs[1] - log_probs[0])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of votes weighted by ``counts``. ``labels`` holds each row's class, or NaN if unlabelled.

    Unlabelled rows with at least two positive votes are initialized as positive, so no labels are required.
    """
    is_unlabelled = np.isnan(labels)
    posterior = np.where(is_unlabelled, votes.sum(axis=1) >= 2, labels)
    n_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * n_lfs).astype(float)
    )
    for _ in range(EM_STEPS):
        pair_counts = (
            np.stack(
                [
                    (one_hot.T * counts * probs) @ one_hot
                    for probs in (1 - posterior, posterior)
                ]
            )
            + PSEUDO_COUNT
        )
        joint = pair_counts.reshape(2, n_lfs, 2, n_lfs, 2).swapaxes(2, 3) / (
            counts.sum() + 8 * PSEUDO_COUNT
        )
        model = LabelModel(
            joint,
            _build_dependency_tree(LabelModel(joint, np.arange(n_lfs)).correlations),
        )
        posterior = np.where(is_unlabelled, model.posterior(votes), labels)
    return model


def _build_dependency_tree(correlations: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of correlations (Prim's algorithm), omitting weak edges."""
    parents = np.arange(len(correlations))
    in_tree = parents == 0
    while not in_tree.all():
        candidate_edges = np.where(np.outer(in_tree, ~in_tree), correlations, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        in_tree[child] = True
        if correlations[parent, child] >= MIN_CORRELATION:
            parents[child] = parent
    return parents
