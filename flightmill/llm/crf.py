"""Binary linear-chain conditional random field (CRF) over sequences stored in one flat array."""

import math
from dataclasses import dataclass

import numpy as np

from flightmill.llm.learning import minimise

# Probabilities saturate beyond these log odds; clipping keeps products of odds within float range.
_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class ChainField:
    """A linear-chain CRF with tags 0 and 1.

    A token tagged 1 scores ``bias`` plus its feature ``weights``, plus ``transition`` if the
    previous token is also tagged 1. With two tags and an implicit tag 0 before and after every
    sequence, any transition matrix reduces to ``bias`` and ``transition``.

    The methods take ``features``, a matrix of indices into ``weights`` with one row per feature
    type and one column per token, and ``is_start``, a mask of each sequence's first token.
    """

    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        tags: np.ndarray,
        num_features: int,
        l2_penalty: float,
    ) -> "ChainField":
        """Fit ``num_features`` weights to boolean ``tags`` by L2-regularised maximum likelihood."""
        active_features, dense_indices = np.unique(features, return_inverse=True)
        observed_transitions = np.count_nonzero(tags[1:] & tags[:-1] & ~is_start[1:])
        # Scale down the steps of frequent features so that all weights converge at a similar rate.
        scale = (
            np.r_[len(tags), len(tags), np.bincount(dense_indices.ravel())] / 1000 + 1
        ) ** -0.5

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            params = params * scale
            model = cls(params[2:], *params[:2])
            scores = model._scores(dense_indices)
            marginals, expected_transitions, log_partition = model._expectations(
                scores, is_start
            )
            nll = (
                log_partition - scores @ tags - model.transition * observed_transitions
            )
            errors = marginals - tags
            feature_gradient = sum(
                np.bincount(row, errors, len(active_features)) for row in dense_indices
            )
            gradient = np.r_[
                errors.sum(),
                expected_transitions - observed_transitions,
                feature_gradient,
            ]
            return (
                nll + l2_penalty * params @ params / 2,
                (gradient + l2_penalty * params) * scale,
            )

        best_params = minimise(loss, np.zeros(len(scale)), tolerance=1e-3) * scale
        weights = np.zeros(num_features, np.float32)
        weights[active_features] = best_params[2:]
        return cls(weights, *best_params[:2].tolist())

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        odds = np.multiply(*self._forward_backward(self._scores(features), is_start))
        return odds / (1 + odds)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features].sum(axis=0, dtype=float) + self.bias
        return scores.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def _forward_backward(
        self, scores: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return forward and backward odds of tag 1; only the former include the token itself."""
        emission_odds = np.exp(scores)
        transition_odds = math.exp(min(self.transition, _MAX_LOG_ODDS))
        backward = _compute_forward_messages(
            emission_odds[::-1], is_start[::-1], transition_odds
        )[::-1]
        return (
            emission_odds
            * _compute_forward_messages(
                emission_odds, np.roll(is_start, -1), transition_odds
            ),
            backward,
        )

    def _expectations(
        self, scores: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, float, float]:
        """Return the marginals, expected 1-to-1 transition count and log partition function."""
        forward, backward = self._forward_backward(scores, is_start)
        marginals = forward * backward / (1 + forward * backward)
        prev_odds = (
            math.exp(min(self.transition, _MAX_LOG_ODDS)) * forward[:-1] * ~is_start[1:]
        )
        return (
            marginals,
            marginals[1:] @ (prev_odds / (1 + prev_odds)),
            np.log1p(forward).sum(),
        )


def _compute_forward_messages(
    emission_odds: np.ndarray, is_end: np.ndarray, transition_odds: float
) -> np.ndarray:
    """Return each token's forward message: the odds of tag 1 from earlier tokens in its sequence.

    The recurrence is sequential, so it is vectorised as a blocked scan over about sqrt(n) blocks.
    The first pass computes each block's transfer matrix, these give every block's incoming odds,
    and a second pass fills in the messages. The result is exact for sequences of any length.
    """
    block_size = math.isqrt(len(emission_odds)) + 1
    blocks = [
        np.resize(values, (block_size, block_size)).T.copy()
        for values in (emission_odds, is_end)
    ]

    alpha0, alpha1 = np.tile(np.eye(2)[:, :, None], block_size)
    for odds, end_mask in zip(*blocks):
        alpha0, alpha1 = (
            alpha0 + odds * alpha1,
            alpha0 + transition_odds * odds * alpha1,
        )
        alpha0[:, end_mask] = alpha1[:, end_mask] = 1
        alpha0, alpha1 = alpha0 / alpha0[0], alpha1 / alpha0[0]

    incoming_odds = [1.0]
    for m00, m01, m10, m11 in zip(*alpha0.tolist(), *alpha1.tolist()):
        incoming_odds.append(
            (m10 + m11 * incoming_odds[-1]) / (m00 + m01 * incoming_odds[-1])
        )

    messages = np.empty((block_size, block_size))
    message = np.array(incoming_odds[:-1])
    for step, (odds, end_mask) in enumerate(zip(*blocks)):
        messages[step], forward = message, message * odds
        message = (1 + transition_odds * forward) / (1 + forward)
        message[end_mask] = 1
    return messages.T.ravel()[: len(emission_odds)]
