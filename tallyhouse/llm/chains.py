"""Batched forward-backward inference for linear-chain sequence labelling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANE_STEPS = 128


class Posterior(NamedTuple):
    """Marginal label probabilities per item and expected transition counts per label pair."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Compute label posteriors from emission and transition log-potentials.

    `scores` has one entry per item and label, and `transitions` has one per label pair. The items
    of all sequences are concatenated, with sequence i starting at `offsets[i]`.
    """
    if not len(scores):
        return Posterior(scores, np.zeros_like(transitions))
    emissions = np.ascontiguousarray(scores.T)
    emissions = np.exp(emissions - emissions.max(axis=0))
    trans_matrix = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[offsets] = True
    forward = _compute_messages(emissions, trans_matrix.T, is_boundary[:-1])
    backward = _compute_messages(emissions[:, ::-1], trans_matrix, is_boundary[:0:-1])[
        :, ::-1
    ]
    forward_beliefs = forward * emissions
    backward_beliefs = backward * emissions
    marginals = forward_beliefs * backward
    source = forward_beliefs[:, :-1]
    target = backward_beliefs[:, 1:]
    scale = ~is_boundary[1:-1] / ((trans_matrix.T @ source) * target).sum(axis=0)
    return Posterior(
        (marginals / marginals.sum(axis=0)).T,
        trans_matrix * ((source * scale) @ target.T),
    )


def _compute_messages(
    emissions: np.ndarray, trans_matrix: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the sum-product message that each item receives from the preceding items.

    Items are reshaped into lanes processed in parallel, so one long sequence takes no more steps
    than many short ones. Each lane starts from the preceding lane's final message in the previous
    sweep. Sweeps repeat until convergence, which gives the same result as one sequential pass.
    """
    num_labels, num_items = emissions.shape
    num_lanes = -(-num_items // LANE_STEPS)
    padding = (0, num_lanes * LANE_STEPS - num_items)
    emissions = np.pad(emissions, ((0, 0), padding), constant_values=1)
    emissions = (
        emissions.reshape(num_labels, num_lanes, LANE_STEPS).transpose(2, 0, 1).copy()
    )
    is_start = np.pad(is_start, padding).reshape(num_lanes, LANE_STEPS).T.copy()
    received = np.zeros_like(emissions)
    message = np.ones_like(emissions[0])
    tolerance = 16 * np.finfo(emissions.dtype).eps
    for iteration in range(num_lanes * LANE_STEPS):
        sweep, step = divmod(iteration, LANE_STEPS)
        if not step:
            message = np.roll(message, 1, axis=1)
        message[:, is_start[step]] = 1
        if sweep and np.allclose(message, received[step], rtol=tolerance, atol=0):
            break
        received[step] = message
        belief = message * emissions[step]
        message = trans_matrix @ (belief / belief.sum(axis=0))
    return received.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_items]
