"""A small causal self-attention language model in numpy: one head, one layer, hierarchical softmax.

    x      = token embedding + position embedding
    state  = x + softmax(mask(x Q x')) x V
    P(next token) = hierarchical softmax of the state

With a single head, the key matrix folds into Q and the output matrix into V.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import log

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgermatch.llm.token_tree import TokenTree, bounded_exp, rough_exp, row_sums
from ledgermatch.llm.words import Ragged, concat_ranges


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. In scoring, each window repeats `overlap` tokens as context only."""

    width: int = 16
    window: int = 16
    overlap: int = 4
    windows_per_step: int = 512
    learning_rate: float = 0.2

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window or self.width < 2:
            raise ValueError(
                "the overlap must be less than the window, and the width at least 2"
            )


@dataclass(frozen=True)
class WindowBatch:
    """A batch of token windows whose first `old` inputs are context only.

    `owners` holds each window's document index. `positions` holds the flat indices of the
    non-context positions, sorted by their target `leaves`. Padding positions past the end of a
    document sort last and have no leaf.
    """

    owners: np.ndarray
    inputs: np.ndarray
    old: int
    positions: np.ndarray
    leaves: np.ndarray

    def in_leaf_order(self, states: np.ndarray) -> np.ndarray:
        return states.take(self.positions[: len(self.leaves)], axis=0)


@dataclass(frozen=True)
class AttentionModel:
    """A self-attention language model with all parameters stored as rows of `weights`.

    The row order is tree slots, token embeddings by leaf, position embeddings, Q and V. `energy` is
    the Adagrad accumulator: each row's sum of squared gradients. The last token in the vocabulary
    marks both the end and the start of a document (EOS and BOS).
    """

    shape: ModelConfig
    tree: TokenTree
    weights: np.ndarray
    energy: np.ndarray

    @classmethod
    def untrained(
        cls, config: ModelConfig, token_counts: np.ndarray
    ) -> "AttentionModel":
        """Initialize a model that predicts the smoothed unigram distribution."""
        tree = TokenTree.of_counts(token_counts + 0.1)
        num_rows = (
            len(tree.log_priors)
            + tree.slots.shape[1]
            + config.window
            + 2 * config.width
        )
        weights = 0.1 * np.random.RandomState(0).standard_normal(
            (num_rows, config.width)
        )
        weights[: len(tree.log_priors)] = 0
        weights[: len(tree.log_priors), -1] = tree.log_priors
        return cls(
            config, tree, weights.astype(np.float32), np.ones(num_rows, np.float32)
        )

    def copy(self) -> "AttentionModel":
        return replace(self, weights=self.weights.copy(), energy=self.energy.copy())

    def score(self, documents: Ragged) -> np.ndarray:
        """Return the log10 probability of each document, scoring every token exactly once."""
        totals = np.zeros(len(documents))
        for batch in self.windows(documents, self.shape.overlap):
            states = batch.in_leaf_order(self._attend(batch, bounded_exp)[-1])
            log_probs = self.tree.log_probabilities(
                self._parts[0], states, batch.leaves
            )
            by_position = np.bincount(
                batch.positions[: len(log_probs)], log_probs, len(batch.positions)
            )
            np.add.at(
                totals,
                batch.owners,
                row_sums(by_position.reshape(len(batch.owners), -1)),
            )
        return totals / log(10)

    def learn(self, documents: Ragged) -> None:
        """Train for one epoch over the documents with Adagrad, updating the model in place."""
        for batch in self.windows(documents, 0, shuffle=True):
            rows, gradient = self.gradient(batch)
            self.energy[rows] += row_sums(gradient * gradient) / self.shape.width
            gradient *= (self.shape.learning_rate / np.sqrt(self.energy[rows]))[:, None]
            self.weights[rows] = self.weights.take(rows, axis=0) - gradient

    def gradient(self, batch: WindowBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct weight rows that affect the batch's log loss, and their gradients."""
        slot_weights, token_embeddings, _, w_query, w_value = self._parts
        x, queries, attention, context, states = self._attend(batch, rough_exp)
        batch_shape = (*batch.inputs.shape, -1)
        grad_scored, used_slots, grad_slots = self.tree.gradients(
            slot_weights, batch.in_leaf_order(states), batch.leaves
        )
        ranks = np.empty_like(batch.positions)
        ranks[batch.positions] = np.arange(len(ranks))
        grad_states = grad_scored.take(ranks, axis=0, mode="clip")
        grad_states[batch.positions[len(grad_scored) :]] = grad_states[:, -1] = 0

        grad_context = (grad_states @ w_value.T).reshape(batch_shape)
        grad_logits = grad_context @ x.reshape(batch_shape).swapaxes(1, 2)
        grad_logits -= row_sums(grad_context * context.reshape(batch_shape))[:, :, None]
        grad_logits *= attention
        grad_queries = (grad_logits @ x.reshape(batch_shape)).reshape(x.shape)
        grad_x = grad_queries @ w_query.T
        grad_x += grad_states
        grad_x += (attention.swapaxes(1, 2) @ grad_context).reshape(x.shape)
        grad_x += (grad_logits.swapaxes(1, 2) @ queries.reshape(batch_shape)).reshape(
            x.shape
        )

        order = np.argsort(batch.inputs.ravel(), kind="stable")
        inputs = batch.inputs.ravel()[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(inputs, prepend=-1))
        grad_tokens = np.add.reduceat(grad_x.take(order, axis=0), starts)
        dense_rows = np.arange(
            len(slot_weights) + len(token_embeddings), len(self.weights)
        )
        grad_dense = [
            grad_x.reshape(batch_shape).sum(axis=0),
            x.T @ grad_queries,
            context.T @ grad_states,
        ]
        rows = np.concatenate(
            [used_slots, len(slot_weights) + inputs[starts], dense_rows]
        )
        return rows, np.concatenate([grad_slots, grad_tokens, *grad_dense])

    def windows(
        self, documents: Ragged, overlap: int, shuffle: bool = False
    ) -> Iterator[WindowBatch]:
        """Split documents into sliding windows and yield them in batches.

        Every window after a document's first starts with `overlap` context tokens. The last window
        is padded with tokens that are neither attended to nor scored.
        """
        size = self.shape.window
        pad_id = np.iinfo(self.tree.leaves.dtype).max
        leaves = np.pad(self.tree.leaves.take(documents.values), (0, size))
        shifted = np.roll(leaves, 1)
        shifted[documents.offsets] = self.tree.leaves[-1]
        inputs, targets = (sliding_window_view(ids, size) for ids in (shifted, leaves))

        window_counts = np.maximum(
            -((overlap - documents.lengths) // (size - overlap)), documents.lengths > 0
        )
        doc_indices = np.repeat(np.arange(len(documents)), window_counts)
        offsets = (size - overlap) * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        starts = documents.offsets[doc_indices] + offsets
        remaining = documents.lengths[doc_indices] - offsets
        for context_len in sorted({0, overlap}):
            order = np.flatnonzero(np.minimum(offsets, 1) * overlap == context_len)
            order = np.random.RandomState(0).permutation(order) if shuffle else order
            for batch_start in range(0, len(order), self.shape.windows_per_step):
                batch = order[batch_start : batch_start + self.shape.windows_per_step]
                labels = targets[starts[batch], context_len:]
                padded_rows = np.flatnonzero(remaining[batch] < size)
                is_padding = (
                    np.arange(context_len, size) >= remaining[batch[padded_rows], None]
                )
                labels[padded_rows] = np.where(is_padding, pad_id, labels[padded_rows])
                positions = np.argsort(labels, axis=None, kind="stable")
                sorted_labels = labels.take(positions[: labels.size - is_padding.sum()])
                yield WindowBatch(
                    doc_indices[batch],
                    inputs[starts[batch]],
                    context_len,
                    positions,
                    sorted_labels,
                )

    @cached_property
    def _parts(self) -> list[np.ndarray]:
        num_slots = len(self.tree.log_priors)
        num_leaves = self.tree.slots.shape[1]
        return np.split(
            self.weights,
            np.cumsum([num_slots, num_leaves, self.shape.window, self.shape.width]),
        )

    def _attend(self, batch: WindowBatch, exp: Callable) -> tuple[np.ndarray, ...]:
        """Run the forward pass. All outputs but `attention` have one row per non-context position."""
        _, token_embeddings, position_embeddings, w_query, w_value = self._parts
        embedded = token_embeddings.take(batch.inputs, axis=0)
        embedded += position_embeddings
        query_inputs = embedded[:, batch.old :]
        x = query_inputs.reshape(-1, self.shape.width)
        queries = x @ w_query
        attention = exp(queries.reshape(query_inputs.shape) @ embedded.swapaxes(1, 2))
        attention *= np.tri(self.shape.window, dtype=x.dtype)[batch.old :]
        attention *= (1 / row_sums(attention))[:, :, None]
        context = (attention @ embedded).reshape(x.shape)
        states = context @ w_value
        states += x
        # Fix the last coordinate at 1 so the last column of the tree weights acts as the bias.
        states[:, -1] = 1
        return x, queries, attention, context, states
