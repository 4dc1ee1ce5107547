"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

# Floor on the scale used to standardize features, so noise can't give low-variance ones huge weights.
_MIN_FEATURE_SCALE = 0.25


@dataclass(frozen=True)
class ChainCrf:
    """Scores a label sequence as ``features @ weights + bias`` for each 1, plus ``transitions``."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each element's emission score for label 1 relative to label 0."""
        return features @ self.weights + self.bias

    def viterbi(self, emissions: np.ndarray) -> list[bool]:
        """Return the highest-scoring label sequence, breaking ties in favour of label 1."""
        if not len(emissions):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        score_0 = 0.0
        score_1 = float(emissions[0])
        backpointers = []
        for emission in emissions[1:].tolist():
            to_0 = (score_0 + trans_00, score_1 + trans_10)
            to_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
            score_0, score_1 = max(to_0), max(to_1) + emission
        labels = [score_1 >= score_0]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1e-3, steps: int = 200
) -> ChainCrf:
    """Fit a CRF by gradient ascent with momentum on the L2-regularized log-likelihood.

    ``labels`` has one row per equal-length sequence, and ``features`` adds a third, feature axis.
    """
    mean = features.mean(axis=(0, 1))
    scale = np.maximum(features.std(axis=(0, 1)), _MIN_FEATURE_SCALE)
    inputs = np.dstack([(features - mean) / scale, np.ones(labels.shape)])
    observed_pairs = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    parameters = np.zeros(inputs.shape[-1] + 4)
    velocity = np.zeros_like(parameters)
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    for _ in range(steps):
        probabilities, expected_pairs = marginals(inputs @ weights, transitions)
        weight_gradient = np.tensordot(labels - probabilities, inputs, axes=2)
        gradient = (
            np.concatenate([weight_gradient, observed_pairs - expected_pairs.ravel()])
            / labels.size
        )
        velocity = 0.9 * velocity + 0.3 * (gradient - l2_penalty * parameters)
        parameters += velocity
    rescaled_weights = weights[:-1] / scale
    return ChainCrf(
        rescaled_weights, weights[-1] - mean @ rescaled_weights, transitions
    )


def marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get P(label = 1) per element and the expected transition counts."""
    scores = np.stack([np.zeros_like(emissions), emissions], axis=-1)
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for t in range(1, scores.shape[1]):
        forward[:, t] += np.logaddexp.reduce(
            forward[:, t - 1, :, None] + transitions, axis=1
        )
        next_scores = (scores[:, -t] + backward[:, -t])[:, None, :]
        backward[:, -t - 1] = np.logaddexp.reduce(transitions + next_scores, axis=2)
    backward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
    pair_log_probs = (
        forward[:, :-1, :, None] + transitions + (scores + backward)[:, 1:, None, :]
    )
    return np.exp(forward + backward)[..., 1], np.exp(pair_log_probs).sum(axis=(0, 1))
