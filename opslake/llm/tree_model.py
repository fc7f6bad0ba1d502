"""A tree-structured conditional random field with exact inference by sum-product message passing.

Every node is in one of three states. A node's features determine its unary potentials, and a table
per edge type holds the pairwise potentials between parent and child states. Messages are passed
one level at a time, vectorized over many trees, in an upward pass and then a downward pass.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from opslake.llm import batches

# A frame is a container node around the article; it holds both content and boilerplate.
FRAME, CONTENT, BOILERPLATE = range(3)
NUM_STATES = 3
NUM_EDGE_TYPES = 3
NUM_FEATURES = 1 << 18


@dataclass(frozen=True)
class Forest:
    """Trees stored as per-node arrays. `features` is flattened, with `counts[i]` IDs for node i."""

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first. Siblings are adjacent."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(
            order, np.flatnonzero(batches.is_run_start(self.depths[order]))[1:]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: `weights[state, feature]` and `couplings[parent state, state, edge type]`."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals `[state, node]` and the expected count of each `couplings` entry."""
        starts = batches.sizes_to_offsets(forest.counts)[:-1]
        subtree_logits = np.add.reduceat(
            self.weights.take(forest.features, axis=1), starts, axis=1
        )
        potentials = np.exp(self.couplings)
        conditionals = []
        for level in reversed(forest.levels[1:]):
            joint = potentials.take(forest.kinds[level], axis=2) * _softmax(
                subtree_logits[:, level]
            )
            upward_messages = joint.sum(axis=1)
            parents = forest.parents[level]
            sibling_starts = np.flatnonzero(batches.is_run_start(parents))
            subtree_logits[:, parents[sibling_starts]] += np.add.reduceat(
                np.log(upward_messages), sibling_starts, axis=1
            )
            conditionals.append(joint / upward_messages[:, None])
        node_probs = _softmax(subtree_logits)
        expected_counts = np.zeros_like(self.couplings)
        for level, conditional in zip(forest.levels[1:], reversed(conditionals)):
            # The downward message is the parent's belief divided by this child's upward message.
            edge_probs = node_probs[:, None, forest.parents[level]] * conditional
            node_probs[:, level] = edge_probs.sum(axis=0)
            expected_counts += edge_probs @ np.eye(NUM_EDGE_TYPES)[forest.kinds[level]]
        return node_probs, expected_counts


def fit_tree_model(
    examples: list[tuple[Forest, np.ndarray]],
    epochs: int = 16,
    learning_rate: float = 0.5,
    l2: float = 0.01,
) -> TreeModel:
    """Maximize the likelihood of the labelled states with AdaGrad, taking one step per forest."""
    model = TreeModel(
        np.zeros((NUM_STATES, NUM_FEATURES)),
        np.zeros((NUM_STATES, NUM_STATES, NUM_EDGE_TYPES)),
    )
    weight_accumulator = np.ones_like(model.weights)
    coupling_accumulator = np.ones_like(model.couplings)
    prepared = [
        (*example, *np.unique(example[0].features, return_inverse=True))
        for example in examples
    ]
    # Decay the learning rate towards the end so that the last few pages do not bias the model.
    lr_schedule = learning_rate * np.minimum(
        np.linspace(4, 0, len(prepared) * epochs, False), 1
    )
    for lr, (forest, states, active_features, inverse_indices) in zip(
        lr_schedule, prepared * epochs
    ):
        node_probs, coupling_grad = model.marginals(forest)
        has_parent = forest.depths > 0
        observed = (
            states[forest.parents[has_parent]],
            states[has_parent],
            forest.kinds[has_parent],
        )
        np.subtract.at(coupling_grad, observed, 1)
        errors = np.repeat(
            node_probs - np.eye(NUM_STATES)[:, states], forest.counts, axis=1
        )
        weight_grad = (
            np.array([np.bincount(inverse_indices, row) for row in errors])
            + l2 * model.weights[:, active_features]
        )
        weight_accumulator[:, active_features] += weight_grad**2
        model.weights[:, active_features] -= (
            lr * weight_grad / np.sqrt(weight_accumulator[:, active_features])
        )
        coupling_accumulator += coupling_grad**2
        model.couplings[:] -= lr * coupling_grad / np.sqrt(coupling_accumulator)
    return model
