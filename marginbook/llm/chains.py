"""Exact forward-backward inference on one long linear chain, vectorized along the chain.

The chain is split into blocks. Each block is first reduced to a transfer matrix, which gives the exact
messages at all block boundaries. The standard recursions then run across all blocks at once.
"""

from __future__ import annotations

import math

import numpy as np


class Posterior:
    """Posterior over state sequences, given non-negative factors per position and state, and transition weights."""

    def __init__(self, factors: np.ndarray, transitions: np.ndarray):
        length, num_states = factors.shape
        block_size = math.isqrt(length // 8) + 1
        num_blocks = -(-length // block_size)
        padded = np.ones((num_blocks * block_size, num_states), factors.dtype)
        padded[:length] = factors
        step_factors = np.ascontiguousarray(
            padded.reshape(num_blocks, block_size, num_states).transpose(1, 2, 0)
        )
        last_step = (length - 1) % block_size

        forward = np.empty_like(step_factors)
        backward = np.empty_like(step_factors)
        forward_msgs, backward_msgs = _compute_block_messages(
            step_factors, transitions, last_step
        )
        for step in range(block_size):
            forward[step] = _normalize(forward_msgs * step_factors[step])
            forward_msgs = transitions.T @ forward[step]
        for step in reversed(range(block_size)):
            if step == last_step:
                backward_msgs[:, -1] = 1
            backward[step] = backward_msgs
            backward_msgs = _normalize(
                transitions @ (backward_msgs * step_factors[step])
            )

        self._factors = factors
        self._transitions = transitions
        self._forward, self._backward = (
            messages.transpose(2, 0, 1).reshape(-1, num_states)[:length]
            for messages in (forward, backward)
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each state at each position."""
        joint = self._forward * self._backward
        return joint / np.einsum("ps->p", joint)[:, None]

    def expected_steps(self) -> np.ndarray:
        """Return the expected transition count for each pair of states."""
        forward = self._forward[:-1]
        weighted_backward = (self._factors * self._backward)[1:]
        normalizers = np.einsum(
            "ps,ps->p", forward @ self._transitions, weighted_backward
        )
        return self._transitions * (
            forward.T @ (weighted_backward / normalizers[:, None])
        )


def _compute_block_messages(
    step_factors: np.ndarray, transitions: np.ndarray, last_step: int
) -> tuple[np.ndarray, ...]:
    """Return forward messages into block starts and backward messages into block ends, indexed by (state, block)."""
    block_size, num_states, num_blocks = step_factors.shape
    transfers = (
        np.eye(num_states, dtype=step_factors.dtype)[:, :, None] * step_factors[0]
    )
    last_transfer = transfers[:, :, -1]
    for step in range(1, block_size):
        transfers = _normalize(
            (transitions.T @ transfers) * step_factors[step], axis=(0, 1)
        )
        if step == last_step:
            last_transfer = transfers[:, :, -1]
    block_transfers = [
        *np.ascontiguousarray(transfers.transpose(2, 0, 1))[:-1],
        last_transfer,
    ]

    forward_msgs, backward_msgs = np.ones(
        (2, num_blocks, num_states), step_factors.dtype
    )
    for block in range(1, num_blocks):
        forward_msgs[block] = _normalize(
            forward_msgs[block - 1] @ block_transfers[block - 1] @ transitions
        )
        backward_msgs[-block - 1] = _normalize(
            transitions @ (block_transfers[-block] @ backward_msgs[-block])
        )
    return forward_msgs.T, backward_msgs.T


def _normalize(weights: np.ndarray, axis: int | tuple[int, ...] = 0) -> np.ndarray:
    return weights / weights.sum(axis=axis)
