"""Forward-backward algorithm for a linear-chain conditional random field (CRF) with two tags, 0 and 1.

A tag sequence's score is the sum of the scores of its tokens tagged 1, plus ``transition_score`` for each 1-to-1
transition. With two tags, this is as expressive as a full transition matrix. All sequences share one flat array,
split into equal blocks that are vectorized together, so one very long text needs no more NumPy calls than many
short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_SCORE = 40.0


def _forward_filter(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the probability of tag 1 at each token, given the tokens up to and including it.

    ``transitions`` holds the 1-to-1 transition potential between each token and its predecessor. Each block is
    evaluated for both possible preceding tags, then the actual mixture is propagated from block to block.
    """
    num_tokens = len(odds)
    block_size = max(1, int(len(odds) ** 0.5) // 2)
    odds, transitions = (
        np.pad(x, (0, -num_tokens % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for x in (odds, transitions)
    )
    num_blocks = odds.shape[1]
    alpha0, alpha1 = np.empty((2, block_size + 1, 2, num_blocks))
    alpha0[0], alpha1[0] = [[1], [0]], [[0], [1]]
    for step in range(block_size):
        next_alpha0 = alpha0[step] + alpha1[step]
        next_alpha1 = odds[step] * (alpha0[step] + transitions[step] * alpha1[step])
        scale = 1 / (next_alpha0[0] + next_alpha1[0])
        alpha0[step + 1], alpha1[step + 1] = next_alpha0 * scale, next_alpha1 * scale

    entry_probs = [0.0]
    for alpha0_from0, alpha0_from1, alpha1_from0, alpha1_from1 in zip(
        *alpha0[-1].tolist(), *alpha1[-1].tolist()
    ):
        weight = alpha1_from0 + entry_probs[-1] * (alpha1_from1 - alpha1_from0)
        entry_probs.append(
            weight
            / (weight + alpha0_from0 + entry_probs[-1] * (alpha0_from1 - alpha0_from0))
        )
    alpha0, alpha1 = (
        alpha[1:, 0] + np.array(entry_probs[:-1]) * (alpha[1:, 1] - alpha[1:, 0])
        for alpha in (alpha0, alpha1)
    )
    return (alpha1 / (alpha0 + alpha1)).T.ravel()[:num_tokens]


@dataclass(frozen=True)
class Marginals:
    """Per-token probabilities of tag 1, marginally (``tagged``) and given a preceding 0 (``tagged_after_untagged``).

    ``bonds`` is the expected number of 1-to-1 transitions and ``log_partition`` is the log partition function,
    both summed over all sequences.
    """

    tagged: np.ndarray
    tagged_after_untagged: np.ndarray
    bonds: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transition_score: float
) -> Marginals:
    """Compute exact marginals for the sequences delimited by ``offsets``. Scores are clipped to +/- ``MAX_SCORE``."""
    odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
    transitions = np.full(
        len(odds) + 1, np.exp(np.clip(transition_score, -MAX_SCORE / 2, MAX_SCORE / 2))
    )
    transitions[offsets] = 1
    forward = _forward_filter(odds, transitions[:-1])
    backward = _forward_filter(odds[::-1], transitions[:0:-1])[::-1]
    prev_probs = np.append(0, forward)
    prev_probs[offsets] = 0
    forward_message = 1 + prev_probs[:-1] * (transitions[:-1] - 1)
    backward_message = 1 + np.roll(backward, -1) * (transitions[1:] - 1)
    conditional_odds = odds * backward_message
    tag_probs = (
        conditional_odds * forward_message / (1 + conditional_odds * forward_message)
    )
    expected_transitions = tag_probs @ (
        prev_probs[:-1] * transitions[:-1] / forward_message
    )
    return Marginals(
        tag_probs,
        conditional_odds / (1 + conditional_odds),
        expected_transitions,
        np.log1p(odds * forward_message).sum(),
    )
