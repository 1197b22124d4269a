"""A linear-chain conditional random field (CRF) with binary labels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a sequence as ``features @ weights`` per position labelled 1, plus ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray) -> list[int]:
        """Return the highest-scoring label sequence, given one feature row per position. Ties resolve to 0."""
        if not len(features):
            return []
        first_score, *scores = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0 = 0.0
        best_1 = first_score
        backpointers = []
        for score in scores:
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [int(best_1 > best_0)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    prior: LinearChainCRF,
    prior_std: float = 2.0,
) -> LinearChainCRF:
    """Fit a CRF to (features, labels) pairs by MAP estimation, with a Gaussian prior centred on ``prior``."""
    shape = (max(len(labels) for _, labels in examples), len(examples))
    features, labels, mask = (
        np.zeros((*shape, len(prior.weights))),
        np.zeros(shape, int),
        np.zeros(shape, bool),
    )
    for index, (example_features, example_labels) in enumerate(examples):
        positions = slice(len(example_labels))
        features[positions, index], labels[positions, index], mask[positions, index] = (
            example_features,
            example_labels,
            True,
        )
    features = features[mask]
    transition_counts = np.bincount(
        (2 * labels[:-1] + labels[1:])[mask[1:]], minlength=4
    )
    observed = np.append(labels[mask] @ features, transition_counts)
    prior_mean = np.append(prior.weights, prior.transitions)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.zeros(shape)
        scores[mask] = features @ parameters[:-4]
        log_partition, marginals, expected_transitions = forward_backward(
            scores, mask, parameters[-4:].reshape(2, 2)
        )
        prior_gradient = (parameters - prior_mean) / prior_std**2
        loss = (
            log_partition
            - observed @ parameters
            + prior_gradient @ (parameters - prior_mean) / 2
        )
        gradient = (
            np.append(marginals[mask] @ features, expected_transitions)
            - observed
            + prior_gradient
        )
        return loss / len(examples), gradient / len(examples)

    fitted = _minimise_bfgs(loss_and_gradient, prior_mean)
    return LinearChainCRF(fitted[:-4], fitted[-4:].reshape(2, 2))


def forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on one sequence per column of ``scores``; ``mask`` is false for padding.

    Returns the summed log partition function, the marginal probability of label 1 at each position, and the expected
    transition counts.
    """
    positive_probs = np.exp(-np.logaddexp(0, -scores))
    emissions = np.stack([np.exp(-np.logaddexp(0, scores)), positive_probs], axis=-1)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scale = np.ones_like(scores)
    for t in range(1, len(scores)):
        forward[t] *= forward[t - 1] @ exp_transitions
        scale[t] = forward[t] @ np.ones(2)
        forward[t] /= scale[t, :, None]
    expected_transitions = np.zeros((2, 2))
    for t in range(len(scores) - 1, 0, -1):
        weighted_backward = emissions[t] * backward[t] * (mask[t] / scale[t])[:, None]
        expected_transitions += forward[t - 1].T @ weighted_backward * exp_transitions
        backward[t - 1] = weighted_backward @ exp_transitions.T + ~mask[t, :, None]
    log_partition = (np.log(scale) + np.logaddexp(0, scores))[mask].sum()
    return log_partition, forward[..., 1] * backward[..., 1], expected_transitions


def _minimise_bfgs(
    loss_fn: Callable, x: np.ndarray, tolerance: float = 1e-4, max_steps: int = 200
) -> np.ndarray:
    """Run BFGS with a backtracking line search on a strictly convex ``loss_fn`` that returns its value and gradient."""
    loss, gradient = loss_fn(x)
    inverse_hessian = identity = np.eye(len(x))
    for _ in range(max_steps):
        if np.abs(gradient).max() < tolerance:
            break
        step = -inverse_hessian @ gradient
        step /= max(np.abs(step).max() / 4, 1)
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        x, (loss, gradient) = x + step, trial
    return x
