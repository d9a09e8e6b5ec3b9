"""A binary linear-chain conditional random field (CRF), vectorised over batches of chains."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

from ledgersift.llm.arrays import concat_ranges, lengths_to_row_indices

_MAX_LOG_ODDS = 40.0
# The prior favours the same label at adjacent positions.
_PRIOR_TRANSITIONS = np.eye(2)
_PERTURBATION = 1e-4


class ChainBatch(NamedTuple):
    """Concatenated chains, with features and a positive weight per position, and a length per chain."""

    features: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def weighted_means(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the per-position `values` for each chain."""
        chain_idx = lengths_to_row_indices(self.lengths)
        return np.bincount(chain_idx, values * self.weights) / np.bincount(
            chain_idx, self.weights
        )


class LinearChainCRF(NamedTuple):
    """A CRF with emission score `features @ weights + bias` for label 1 and i-to-j score `transitions[i, j]`."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, chains: ChainBatch) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole chain."""
        return forward_backward(
            chains.features @ self.weights + self.bias, self.transitions, chains.lengths
        )[0]

    @classmethod
    def untrained(cls, num_features: int) -> Self:
        """Create a model that assigns equal probability to both labels at every position."""
        return cls(np.zeros(num_features), 0.0, _PRIOR_TRANSITIONS)

    @classmethod
    def fit(
        cls,
        chains: ChainBatch,
        labels: np.ndarray,
        prior_scale: np.ndarray,
        penalty: float = 1.0,
        max_iter: int = 60,
    ) -> Self:
        """Fit the model on one label per chain, treating the per-position labels as latent.

        The loss is the cross-entropy between a chain's label and the weighted mean of its marginals.
        The gradient is estimated by finite differences, perturbing the scores along the loss gradient
        with respect to the marginals (Domke, NIPS 2010). This costs one extra forward-backward pass.

        `prior_scale` is the scale of each feature's Gaussian prior. Lower values regularise more strongly.
        """
        centre = chains.features.mean(axis=0)
        scale = (chains.features.std(axis=0) + 0.01) / prior_scale
        design = np.column_stack(
            [(chains.features - centre) / scale, np.ones(len(chains.weights))]
        )
        chain_idx = lengths_to_row_indices(chains.lengths)
        normalised_weights = (
            chains.weights / np.bincount(chain_idx, chains.weights)[chain_idx]
        )

        def objective(params):
            scores = design @ params[4:]
            transitions = _PRIOR_TRANSITIONS + params[:4].reshape(2, 2)
            probs, counts = forward_backward(scores, transitions, chains.lengths)
            chain_probs = np.bincount(chain_idx, normalised_weights * probs)
            likelihood = np.where(labels == 1, chain_probs, 1 - chain_probs) + 1e-3
            probs_grad = (np.where(labels == 1, -1, 1) / likelihood)[
                chain_idx
            ] * normalised_weights
            step = _PERTURBATION / np.abs(probs_grad).max()
            perturbed_probs, perturbed_counts = forward_backward(
                scores + step * probs_grad, transitions, chains.lengths
            )
            gradient = (
                np.concatenate(
                    [
                        (perturbed_counts - counts).ravel(),
                        (perturbed_probs - probs) @ design,
                    ]
                )
                / step
            )
            return (
                penalty / 2 * params @ params - np.log(likelihood).sum(),
                gradient + penalty * params,
            )

        best_params = _minimise_bfgs(objective, np.zeros(4 + design.shape[1]), max_iter)
        weights = best_params[4:-1] / scale
        return cls(
            weights,
            best_params[-1] - weights @ centre,
            _PRIOR_TRANSITIONS + best_params[:4].reshape(2, 2),
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of label 1 and the expected transition counts over all chains."""
    potentials = np.stack(
        [np.ones(len(scores)), np.exp(scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))]
    )
    edge_potentials = np.exp(transitions)
    positions = concat_ranges(0, lengths)
    forward = _compute_forward_messages(potentials, edge_potentials, positions)
    backward = _compute_forward_messages(
        potentials[:, ::-1], edge_potentials.T, concat_ranges(0, lengths[::-1])
    )[:, ::-1]
    unary = forward * backward / potentials
    successor_idx = np.flatnonzero(positions)
    pairwise = (
        forward[:, None, successor_idx - 1]
        * edge_potentials[:, :, None]
        * backward[None, :, successor_idx]
    )
    return unary[1] / unary.sum(axis=0), (pairwise / pairwise.sum(axis=(0, 1))).sum(
        axis=2
    )


def _compute_forward_messages(
    potentials: np.ndarray, edge_potentials: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the forward messages, up to a scale factor.

    The messages are prefix products of 2 x 2 matrices, computed with a parallel prefix scan, so a chain
    of a million positions needs twenty vectorised steps rather than a million.
    """
    products = (
        np.where(positions == 0, 1.0, edge_potentials[:, :, None]) * potentials[None]
    )
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, active] = combined / (combined[0, 0] + combined[0, 1])
        stride *= 2
        active = active[positions[active] >= stride]
    return products[0]


def _minimise_bfgs(
    objective: Callable, params: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise `objective`, which returns (loss, gradient), using BFGS with backtracking line search."""
    loss, gradient = objective(params)
    identity = np.eye(len(params))
    inv_hessian = identity / max(np.linalg.norm(gradient), 1.0)
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
            if np.abs(step).max() < 1e-8:
                return params
        gradient_delta = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-5 * abs(loss):
            break
        if (curvature := step @ gradient_delta) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params
