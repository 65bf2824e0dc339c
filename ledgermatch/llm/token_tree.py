"""Hierarchical softmax over a large vocabulary, using a k-ary Huffman tree.

A token's probability is the product of the branch probabilities on the path to its leaf (Morin and
Bengio, 2005). The probabilities sum to one, and each token needs only a few dozen logits instead of
one per vocabulary entry.
"""

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

BRANCHING_FACTOR = 16
MAX_LOGIT = 40


@dataclass(frozen=True)
class TokenTree:
    """A canonical Huffman tree where branch b of internal node n is slot n * BRANCHING_FACTOR + b.

    `leaves` maps each token to its leaf index, in path order with the shortest paths first. Once
    tokens are sorted by leaf, those under any given node are contiguous. `slots[level, leaf]` is
    the slot taken at that level, defined for leaves from `first_leaves[level]` onwards.
    `log_priors` holds each branch's prior log probability, independent of context.
    """

    leaves: np.ndarray
    slots: np.ndarray
    first_leaves: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "TokenTree":
        """Build the tree from token counts, which must be positive."""
        num_padding = -(len(counts) - 1) % (BRANCHING_FACTOR - 1)
        weights = np.append(counts, np.full(num_padding, counts.min() * 1e-9))
        depths = _huffman_depths(weights)
        order = np.argsort(depths, kind="stable")
        weights, depths = weights[order], depths[order]

        # At each level, leaf slots come first and the rest point to the next level's nodes.
        leaf_slots, node_slots, start = [], [0], 0
        for num_leaves in np.bincount(depths)[1:]:
            end = BRANCHING_FACTOR * len(node_slots)
            leaf_slots += range(start, start + num_leaves)
            node_slots += range(start + num_leaves, end)
            start = end
        slots = np.zeros((depths[-1], len(depths)), np.int32)
        slot_weights = np.zeros(start)
        current_slots = np.array(leaf_slots)
        node_slots = np.array(node_slots)
        for height in range(depths[-1]):
            active = np.flatnonzero(depths > height)
            slots[depths[active] - 1 - height, active] = current_slots[active]
            np.add.at(slot_weights, current_slots[active], weights[active])
            current_slots = node_slots[current_slots // BRANCHING_FACTOR]
        node_weights = slot_weights.reshape(-1, BRANCHING_FACTOR)
        log_priors = np.log(
            node_weights / node_weights.sum(axis=1, keepdims=True)
        ).ravel()
        first_leaves = np.searchsorted(depths, np.arange(depths[-1]), "right")
        leaves = np.argsort(order)[: len(counts)].astype(np.min_scalar_type(len(order)))
        return cls(leaves, slots, first_leaves, log_priors)

    def log_probabilities(
        self, weights: np.ndarray, states: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return each leaf's natural log probability given its state. `leaves` must be sorted."""
        log_probs = np.zeros(len(leaves))
        for offset, _, exp_logits, targets in self._choices(
            weights, states, leaves, bounded_exp
        ):
            log_probs[offset:] += np.log(
                exp_logits.ravel().take(targets) / row_sums(exp_logits)
            )
        return log_probs

    def gradients(
        self, weights: np.ndarray, states: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the negative log-likelihood.

        Returns the state gradients, the slots used, and the weight gradients for those slots.
        """
        node_weights = weights.reshape(-1, BRANCHING_FACTOR, weights.shape[1])
        state_grads = np.zeros_like(states)
        scratch = np.empty_like(states)
        nodes = []
        node_grads = []
        for offset, node_slices, logit_grads, targets in self._choices(
            weights, states, leaves, rough_exp
        ):
            logit_grads *= (1 / row_sums(logit_grads))[:, None]
            logit_grads.ravel()[targets] -= 1
            active_states = states[offset:]
            for node, rows in node_slices:
                (node_logit_grads := logit_grads[rows]).dot(
                    node_weights[node], scratch[rows]
                )
                nodes.append(node)
                node_grads.append(node_logit_grads.T.dot(active_states[rows]))
            state_grads[offset:] += scratch[: len(active_states)]
        used_slots = (
            BRANCHING_FACTOR * np.array(nodes)[:, None] + np.arange(BRANCHING_FACTOR)
        ).ravel()
        return state_grads, used_slots, np.concatenate(node_grads)

    @cached_property
    def _levels(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Per-level tuples of (first node, first leaf under each node, branch of each leaf)."""
        levels = []
        for slots, offset in zip(self.slots, self.first_leaves):
            nodes, starts = np.unique(
                slots[offset:] // BRANCHING_FACTOR, return_index=True
            )
            levels.append(
                (
                    int(nodes[0]),
                    offset + starts,
                    slots.astype(np.intp) % BRANCHING_FACTOR,
                )
            )
        return levels

    def _choices(
        self, weights: np.ndarray, states: np.ndarray, leaves: np.ndarray, exp: Callable
    ):
        """Run the forward pass one tree level at a time.

        Yields the offset of the first token that reaches the level, each node's slice of tokens,
        the exponentiated logits, and the flat indices of the target branches.
        """
        node_weights = weights.reshape(
            -1, BRANCHING_FACTOR, weights.shape[1]
        ).transpose(0, 2, 1)
        leaves, row_starts = leaves.astype(np.intp), np.arange(
            0, BRANCHING_FACTOR * len(leaves), BRANCHING_FACTOR
        )
        for first_node, first_leaves, branches in self._levels:
            if leaves[-1] < first_leaves[0]:
                return
            bounds = np.append(np.searchsorted(leaves, first_leaves), len(leaves))
            offset, active_nodes = int(bounds[0]), np.flatnonzero(
                bounds[1:] > bounds[:-1]
            )
            starts, ends = (
                (bounds[active_nodes + side] - offset).tolist() for side in (0, 1)
            )
            node_slices = list(
                zip((first_node + active_nodes).tolist(), map(slice, starts, ends))
            )
            active_states = states[offset:]
            logits = np.empty((len(active_states), BRANCHING_FACTOR), states.dtype)
            for node, rows in node_slices:
                active_states[rows].dot(node_weights[node], logits[rows])
            targets = branches.take(leaves[offset:])
            targets += row_starts[: len(targets)]
            yield offset, node_slices, exp(logits), targets


def bounded_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate logits in place, clipping them first so that sums and ratios stay finite."""
    return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)


def rough_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate `bounded_exp` for gradients: within 7% and several times faster for float32.

    Writes each logit directly into the exponent bits of a float (Schraudolph, 1999).
    """
    if logits.dtype != np.float32:
        return bounded_exp(logits)
    logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
    logits *= np.float32(2**23 / np.log(2))
    logits += 127 << 23
    return logits.astype(np.int32).view(np.float32)


def row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum over a short last axis using a matrix product, which is much faster than `sum`."""
    width = matrix.shape[-1]
    return (matrix.reshape(-1, width) @ np.ones(width, matrix.dtype)).reshape(
        matrix.shape[:-1]
    )


def _huffman_depths(weights: np.ndarray) -> np.ndarray:
    heap = sorted(zip(weights.tolist(), count()))
    parents = {}
    node_ids = count(len(weights))
    while len(heap) > 1:
        children, parent = [heapq.heappop(heap) for _ in range(BRANCHING_FACTOR)], next(
            node_ids
        )
        parents.update((node, parent) for _, node in children)
        heapq.heappush(heap, (sum(weight for weight, _ in children), parent))
    depths = np.zeros(next(node_ids), np.int64)
    for node in sorted(parents, reverse=True):
        depths[node] = depths[parents[node]] + 1
    return depths[: len(weights)]
