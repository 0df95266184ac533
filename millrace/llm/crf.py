"""Exact inference in a linear-chain conditional random field with the tags "outside" (0) and "inside" (1).

A tag sequence has weight ``exp(sum of inside token scores + transition_weight * number of adjacent inside pairs)``.
With two tags and sequences that begin and end outside, every transition matrix reduces to this single
inside-to-inside weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_SCORE = 40.0


class Marginals(NamedTuple):
    """Per-token probabilities that the token is inside, and that both it and the previous token are inside."""

    inside: np.ndarray
    both_inside: np.ndarray


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` for all ``t``, with initial value 0.

    Two consecutive steps compose into one of the same form, which allows a parallel prefix scan: solve the pairs
    recursively, then fill in the remaining values. This takes O(n) work in O(log n) array operations.
    """
    values = b.copy()
    if len(values) > 1:
        even = slice(0, len(values) - 1, 2)
        odd = slice(1, None, 2)
        scale = 1 / (c[odd] * b[even] + 1)
        values[odd] = _solve_recurrence(
            (a[odd] * a[even] + b[odd] * c[even]) * scale,
            (a[odd] * b[even] + b[odd]) * scale,
            (c[odd] * a[even] + c[even]) * scale,
        )
        prev_values = values[1:-1:2]
        values[2::2] = (a[2::2] * prev_values + b[2::2]) / (c[2::2] * prev_values + 1)
    return values


def forward_backward(
    scores: np.ndarray, transition_weight: float, bounds: np.ndarray
) -> Marginals:
    """Compute marginals for concatenated sequences, where sequence ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition_mask = np.ones(len(scores) + 1)
    transition_mask[bounds] = 0
    forward_mask = transition_mask[:-1]
    backward_mask = transition_mask[:0:-1]
    transition_factor = np.exp(transition_weight)

    forward = _solve_recurrence(
        odds * transition_factor * forward_mask, odds, forward_mask
    )
    backward = _solve_recurrence(
        odds[::-1] * transition_factor * backward_mask, odds[::-1], backward_mask
    )[::-1]
    prev_forward = np.roll(forward, 1) * forward_mask
    both_inside = prev_forward * transition_factor * backward
    total = 1 + prev_forward + backward + both_inside
    return Marginals((backward + both_inside) / total, both_inside / total)
