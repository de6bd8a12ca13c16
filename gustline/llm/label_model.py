"""A generative label model for noisy, correlated voters (labelling functions), fitted on vote pattern counts.

Each voter fires with a probability conditioned on the latent class and at most one other voter. These dependencies
form the Chow-Liu tree that best explains the within-class correlation, so redundant voters aren't double-counted.
Expectation maximization (EM) fits the tree and the probabilities jointly.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
_STARTS = (1, 2, 3, 4)
_MAX_STEPS = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """`fires[voter, label, parent_vote]` is the probability that a voter fires, given the class and its parent's vote.

    A voter without a parent has -1 in `parents` and only uses `parent_vote` = 0.
    """

    prior: float
    parents: np.ndarray
    fires: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of binary votes."""
        log_negative, log_positive = self.log_joint(votes)
        return 0.5 * (1 + np.tanh((log_positive - log_negative) / 2))

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and row of votes."""
        log_probs = np.repeat(
            np.log([[1 - self.prior], [self.prior]]), len(votes), axis=1
        )
        for voter, parent in enumerate(self.parents):
            vote_probs = self.fires[voter][:, _get_voter_votes(votes, parent)]
            log_probs += np.log(
                np.where(votes[:, voter] == 1, vote_probs, 1 - vote_probs)
            )
        return log_probs


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model on vote patterns and their counts. `labels` is each pattern's true class, or NaN if unknown.

    All labels may be unknown. Each EM restart initializes class 1 from a different vote threshold, which also resolves
    the symmetry between the classes. Returns the fit with the best log-likelihood after a BIC penalty per dependency.
    """

    def score_model(model: LabelModel) -> float:
        log_probs = model.log_joint(votes)
        log_likelihood = np.where(
            np.isnan(labels),
            np.logaddexp(*log_probs),
            np.where(labels == 1, log_probs[1], log_probs[0]),
        )
        return (
            counts @ log_likelihood - _bic_penalty(counts) * (model.parents >= 0).sum()
        )

    return max(
        (
            _run_em(votes, counts, labels, votes.sum(axis=1) >= min_votes)
            for min_votes in _STARTS
        ),
        key=score_model,
    )


def _bic_penalty(counts: np.ndarray) -> float:
    """Return the Bayesian information criterion (BIC) penalty for the two parameters a dependency adds."""
    return np.log1p(counts.sum())


def _run_em(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_labels: np.ndarray,
) -> LabelModel:
    posterior = np.where(np.isnan(labels), initial_labels, labels)
    for _ in range(_MAX_STEPS):
        model = _fit_max_likelihood(
            votes, np.stack([counts * (1 - posterior), counts * posterior])
        )
        previous = posterior
        posterior = np.where(np.isnan(labels), model.posterior(votes), labels)
        if counts @ np.abs(posterior - previous) <= _TOLERANCE * counts.sum():
            break
    return model


def _get_voter_votes(votes: np.ndarray, voter: int) -> np.ndarray:
    return votes[:, voter] if voter >= 0 else np.zeros(len(votes), votes.dtype)


def _fit_max_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step, where `weights[label]` holds each pattern's expected count in that class."""
    parents = _learn_dependency_tree(votes, weights)
    # Smooth estimates toward each voter's base rate, so a voter that never fires is uninformative about the class.
    base_rates = (weights.sum(axis=0) @ votes + _PSEUDO_COUNT) / (
        weights.sum() + 2 * _PSEUDO_COUNT
    )
    vote_probs = np.empty((len(parents), 2, 2))
    for voter, parent in enumerate(parents):
        parent_votes = _get_voter_votes(votes, parent)
        for label, weight in enumerate(weights):
            fired = np.bincount(parent_votes, weight * votes[:, voter], 2)
            total = np.bincount(parent_votes, weight, 2)
            vote_probs[voter, label] = (fired + _PSEUDO_COUNT * base_rates[voter]) / (
                total + _PSEUDO_COUNT
            )
    return LabelModel(
        (weights[1].sum() + _PSEUDO_COUNT) / (weights.sum() + 2 * _PSEUDO_COUNT),
        parents,
        vote_probs,
    )


def _learn_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of dependencies whose gain exceeds the BIC penalty."""
    gain = sum(_mutual_information(votes, weight) for weight in weights) - _bic_penalty(
        weights
    )
    parents = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gain, -np.inf).argmax()
        unvisited[voter] = False
        improved = unvisited & (gain[voter] > best_gain)
        parents[improved], best_gain[improved] = voter, gain[voter, improved]
    return parents


def _mutual_information(votes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from modelling each pair of voters jointly rather than independently."""
    total = weight.sum() + np.finfo(float).tiny
    joint = votes.T @ (votes * weight[:, None])
    marginal_a = np.diag(joint)[:, None]
    marginal_b = np.diag(joint)[None, :]
    cells = [
        (joint, marginal_a * marginal_b),
        (marginal_a - joint, marginal_a * (total - marginal_b)),
        (marginal_b - joint, (total - marginal_a) * marginal_b),
        (
            total - marginal_a - marginal_b + joint,
            (total - marginal_a) * (total - marginal_b),
        ),
    ]
    eps = 1e-9
    return sum(
        observed * np.log(np.maximum(observed, eps) / np.maximum(product / total, eps))
        for observed, product in cells
    )
