"""Forward-backward inference for linear-chain conditional random fields, in NumPy."""

from __future__ import annotations

import numpy as np

#: Steps of a chain that are taken together; chains are cut into blocks of this length.
BLOCK = 64


def marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every item, and the expected number of each label pair.

    ``scores`` has a row per item and a column per label, ``lengths`` the items of each
    chain.  A chain starts from all labels alike.  Work is done for all blocks of all
    chains at once: first the product of each block's transfer matrices, then the messages
    from block to block, then those inside the blocks.  The result is exact.
    """
    k = scores.shape[1]
    if not len(scores):
        return np.zeros((0, k)), np.zeros((k, k))
    step = np.exp(transitions - transitions.max()).astype(np.float32)
    lengths = lengths[lengths > 0]
    blocks = -(-lengths // BLOCK)
    first_block = np.cumsum(blocks) - blocks
    place = np.arange(len(scores)) + np.repeat(first_block * BLOCK - (np.cumsum(lengths) - lengths), lengths)
    n = int(blocks.sum())
    weight, real = np.ones((n * BLOCK, k), np.float32), np.zeros(n * BLOCK, bool)
    weight[place], real[place] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30, True
    weight = weight.reshape(n, BLOCK, k).transpose(1, 0, 2).copy()
    real = real.reshape(n, BLOCK).T[:, :, None]

    transfer = np.broadcast_to(np.eye(k, dtype=np.float32), (n, k, k))
    for t in range(BLOCK):
        moved = (transfer @ step) * weight[t][:, None, :]
        moved /= moved.sum(axis=(1, 2), keepdims=True)
        transfer = np.where(real[t][:, :, None], moved, transfer)

    entering, leaving = np.full((2, n, k), 1 / k, np.float32)
    order = np.argsort(-blocks, kind="stable")
    longest_first, starts = blocks[order], first_block[order]
    for r in range(1, int(blocks.max())):
        at = starts[: np.searchsorted(-longest_first, -r)] + r
        message = np.einsum("ni,nij->nj", entering[at - 1], transfer[at - 1])
        entering[at] = message / message.sum(axis=1, keepdims=True)
        at = at - 2 * r + blocks[order][: len(at)]
        message = np.einsum("nij,nj->ni", transfer[at], leaving[at])
        leaving[at - 1] = message / message.sum(axis=1, keepdims=True)

    forward = np.empty((BLOCK + 1, n, k), np.float32)
    forward[0] = entering
    for t in range(BLOCK):
        message = (forward[t] @ step) * weight[t]
        forward[t + 1] = np.where(real[t], message / message.sum(axis=1, keepdims=True), forward[t])
    begins = np.zeros((n, 1), bool)
    begins[first_block] = True
    out, pairs, backward = np.empty((BLOCK, n, k), np.float32), np.zeros((k, k)), leaving
    for t in reversed(range(BLOCK)):
        both = forward[t + 1] * backward
        out[t] = both / both.sum(axis=1, keepdims=True)
        ahead = weight[t] * backward
        message = ahead @ step.T
        inner = real[t] & ~begins if t == 0 else real[t]
        total = (forward[t] * message).sum(axis=1, keepdims=True)
        pairs += (forward[t] * inner / total).T @ ahead * step
        backward = np.where(real[t], message / message.sum(axis=1, keepdims=True), backward)
    return out.transpose(1, 0, 2).reshape(-1, k)[place], pairs
