"""Batched forward-backward inference on two-state linear chains. State 0 is "bad" and state 1 is "good"."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from siftwood.llm.kernels.optimise import sigmoid


@dataclass(frozen=True)
class Posterior:
    """Per-element marginals for state 1, plus expected transition counts and log partition summed over chains."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Compute the posterior for the chains delimited by ``offsets``.

    ``emissions`` scores state 1 relative to state 0, and ``transitions[a, b]`` scores a transition from a to b.
    Messages are log odds, which avoids overflow and underflow on long chains.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    first_idx = offsets[:-1][longest_first]
    last_idx = offsets[1:][longest_first] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    (bad_bad, bad_good), (good_bad, good_good) = transitions

    forward = emissions.copy()
    backward = emissions.copy()
    for step, n_active in enumerate(active_counts.tolist(), start=1):
        idx = first_idx[:n_active] + step
        alpha = forward[idx - 1]
        forward[idx] += np.logaddexp(bad_good, alpha + good_good) - np.logaddexp(
            bad_bad, alpha + good_bad
        )
        idx = last_idx[:n_active] - step
        beta = backward[idx + 1]
        backward[idx] += np.logaddexp(good_bad, beta + good_good) - np.logaddexp(
            bad_bad, beta + bad_good
        )

    idx = non_initial_positions(offsets)
    alpha, beta = forward[idx - 1], backward[idx]
    pair_scores = np.stack(
        [np.zeros(len(idx)), beta, alpha, alpha + beta]
    ) + transitions.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    final_log_norms = np.logaddexp(0, forward[offsets[1:][lengths > 0] - 1])
    return Posterior(
        marginals=sigmoid(forward + backward - emissions),
        transitions=(pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(2, 2),
        log_partition=np.logaddexp(bad_bad, alpha + good_bad).sum()
        + final_log_norms.sum(),
    )


def non_initial_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all elements except the first of each chain."""
    has_predecessor = np.ones(offsets[-1] + 1, bool)
    has_predecessor[offsets] = False
    return np.flatnonzero(has_predecessor)
