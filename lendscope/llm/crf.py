"""Batched forward-backward algorithm for linear-chain conditional random fields.

Sequences are concatenated. ``potentials`` holds the exponentiated emission scores, with one row per
element and one column per label. ``transitions[a, b]`` is the score of label b following label a.
"""

import numpy as np

from lendscope.llm.arrays import concat_ranges


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate emission scores, subtracting each row's maximum to avoid overflow."""
    return np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)


def _normalise(rows: np.ndarray) -> np.ndarray:
    rows /= np.einsum("ij->i", rows)[:, None]
    return rows


def _forward_pass(
    potentials: np.ndarray, lengths: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Return each element's label probabilities, given the sequence up to and including that element.

    Rows are packed in time-major order, longest sequence first, so that a single matrix product advances
    all sequences active at a time step.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = np.cumsum(batch_sizes) - batch_sizes
    packed_idx = offsets[concat_ranges(0, lengths)] + np.repeat(rank, lengths)
    alpha = np.empty(potentials.shape, potentials.dtype)
    alpha[packed_idx] = potentials
    ones = np.ones_like(exp_transitions)
    previous = None
    for offset, batch_size in zip(offsets.tolist(), batch_sizes.tolist()):
        current = alpha[offset : offset + batch_size]
        if previous is not None:
            current *= previous[:batch_size].dot(exp_transitions)
        current /= current.dot(ones)
        previous = current
    return alpha.take(packed_idx, axis=0)


def _forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    forward = _forward_pass(potentials, lengths, exp_transitions)
    backward = _forward_pass(potentials[::-1], lengths[::-1], exp_transitions.T.copy())[
        ::-1
    ]
    beta = np.roll(backward, -1, axis=0) @ exp_transitions.T
    beta[np.cumsum(lengths)[lengths > 0] - 1] = 1
    return forward, backward, beta


def marginals(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each element's marginal label probabilities, given its full sequence."""
    forward, _, beta = _forward_backward(potentials, lengths, np.exp(transitions))
    return _normalise(np.multiply(forward, beta, out=forward))


def gradients(
    potentials: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emission and transition gradients of the negative log-likelihood of ``labels``.

    Each gradient is the expected counts minus the observed counts.
    """
    exp_transitions = np.exp(transitions)
    forward, backward, beta = _forward_backward(potentials, lengths, exp_transitions)
    joint = forward * beta
    next_idx = np.flatnonzero(concat_ranges(0, lengths) > 0)
    transition_grad = exp_transitions * (
        (forward / joint.sum(axis=1, keepdims=True))[next_idx - 1].T
        @ backward[next_idx]
    )
    np.subtract.at(transition_grad, (labels[next_idx - 1], labels[next_idx]), 1)
    emission_grad = _normalise(joint)
    emission_grad[np.arange(len(labels)), labels] -= 1
    return emission_grad, transition_grad
