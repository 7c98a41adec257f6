"""A linear-chain conditional random field (CRF) that labels lines as bad (0) or good (1).

Sequences are concatenated into flat arrays, and `is_first` marks the start of each sequence.
"""

import numpy as np

# Clip log odds to this magnitude so their exponentials do not overflow.
_CERTAIN_LOG_ODDS = 30


class LineCrf:
    """A CRF that scores each line from its own features and those of the previous and next lines."""

    def __init__(self, features: int):
        self.weights = np.zeros((3, features))
        self.transitions = np.zeros((2, 2))

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as `gradients`."""
        return [self.weights, self.transitions]

    def emissions(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Compute each line's emission score as the log odds of good versus bad."""
        own_scores, scores_for_next, scores_for_previous = self.weights @ features.T
        scores = (
            own_scores
            + _lag(scores_for_next, is_first)
            + _lead(scores_for_previous, is_first)
        )
        return np.clip(scores, -_CERTAIN_LOG_ODDS, _CERTAIN_LOG_ODDS)

    def marginals(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute P(good) for each line and expected transition counts using forward-backward."""
        odds = np.exp(self.emissions(features, is_first))
        unary_potentials = np.stack([np.ones(len(odds)), odds])
        transition_potentials = np.exp(self.transitions)
        forward = _forward(unary_potentials, transition_potentials, is_first)
        backward = _forward(
            unary_potentials[:, ::-1],
            transition_potentials.T,
            np.roll(is_first, -1)[::-1],
        )[:, ::-1]
        node_beliefs = forward * backward / unary_potentials
        non_first_idx = np.flatnonzero(~is_first)
        edge_beliefs = (
            forward[:, None, non_first_idx - 1]
            * transition_potentials[:, :, None]
            * backward[None, :, non_first_idx]
        )
        return node_beliefs[1] / node_beliefs.sum(axis=0), (
            edge_beliefs / edge_beliefs.sum(axis=(0, 1))
        ).sum(axis=2)

    def gradients(
        self, features: np.ndarray, is_first: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the labels' negative log likelihood, averaged over lines."""
        good_probs, expected = self.marginals(features, is_first)
        errors = good_probs - labels
        score_grads = np.stack(
            [errors, _lead(errors, is_first), _lag(errors, is_first)]
        )
        observed = np.bincount(
            (2 * np.roll(labels, 1) + labels)[~is_first], minlength=4
        )
        return [
            score_grads @ features / len(labels),
            (expected - observed.reshape(2, 2)) / len(labels),
        ]


def _lag(values: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    return np.roll(values, 1) * ~is_first


def _lead(values: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    return np.roll(values * ~is_first, -1)


def _forward(
    unary_potentials: np.ndarray,
    transition_potentials: np.ndarray,
    is_first: np.ndarray,
) -> np.ndarray:
    """Compute the normalised forward messages, indexed as `[label, line]`.

    Each message is a prefix product of 2x2 matrices, one per line. A parallel prefix scan doubles
    the stride at each step, so the number of array operations is logarithmic in document length.
    """
    products = (
        np.where(is_first, 1, transition_potentials[:, :, None]) * unary_potentials
    )
    line_idx = np.arange(len(is_first))
    positions = line_idx - np.maximum.accumulate(line_idx * is_first)
    stride = 1
    while len(line_idx := line_idx[positions[line_idx] >= stride]):
        combined = np.einsum(
            "abn,bcn->acn", products[:, :, line_idx - stride], products[:, :, line_idx]
        )
        products[:, :, line_idx] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products[0] / products[0].sum(axis=0)
