"""Batched skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear chain of adjacent tokens, skip edges connect similar distant tokens. These edges introduce
cycles, so both inference and the likelihood gradient use marginals from loopy belief propagation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

N_SWEEPS = 6

# Bounds on log-potentials that keep products of messages within the range of 32-bit floats.
_MAX_EDGE_WEIGHT = 4.0
_MAX_MARGIN = 25.0


@dataclass(frozen=True)
class Graph:
    """A token graph whose `features` holds feature IDs, with one row per feature template and one column per token.

    `cuts` holds the index of the final token of each text except the last. Each array pair in `skips` holds the
    endpoints of a group of skip edges; a token appears at most once in each array.
    """

    features: np.ndarray
    cuts: np.ndarray
    skips: Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Weights:
    """Log-potentials for feature-label pairs and for label pairs on chain and skip edges.

    The last row of `features` is reserved for unknown features and is always zero.
    """

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def compute_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the marginal probability of each label (rows) for each token (columns)."""
    return _normalise(_propagate_beliefs(graph, weights)[0])


def train(
    examples: Sequence[tuple[Graph, np.ndarray]],
    n_features: int,
    n_labels: int,
    *,
    epochs: int = 10,
    learning_rate: float = 0.3
) -> Weights:
    """Maximise the approximate likelihood of labelled graphs with AdaGrad, one graph per step."""
    shapes = (n_features + 1, n_labels), (n_labels, n_labels), (n_labels, n_labels)
    weights = Weights(*(np.zeros(shape, np.float32) for shape in shapes))
    squared_grad_sums = [np.ones(shape, np.float32) for shape in shapes]
    for graph, labels in list(examples) * epochs:
        params = weights.features, weights.chain, weights.skip
        for param, squared_grad_sum, grad in zip(
            params, squared_grad_sums, _compute_gradient(graph, labels, weights)
        ):
            squared_grad_sum += grad**2
            param += learning_rate * grad / np.sqrt(squared_grad_sum)
        weights.features[-1] = 0
        for param in params[1:]:
            np.clip(param, -_MAX_EDGE_WEIGHT, _MAX_EDGE_WEIGHT, out=param)
    return weights


class _Edges:
    """A group of edges with a shared potential and their latest messages in each direction."""

    def __init__(
        self,
        left: slice | np.ndarray,
        right: slice | np.ndarray,
        weights: np.ndarray,
        cuts=slice(0),
    ):
        self.left = left
        self.right = right
        self.cuts = cuts
        self.potential = np.exp(weights)
        self.to_left = self.to_right = np.float32(1)

    def send(self, beliefs: np.ndarray) -> None:
        """Recompute the messages in both directions and update the receiving tokens' beliefs in place."""
        message = self._message(self.potential.T, beliefs[:, self.left] / self.to_left)
        beliefs[:, self.right] *= message / self.to_right
        self.to_right = message
        message = self._message(self.potential, beliefs[:, self.right] / self.to_right)
        beliefs[:, self.left] *= message / self.to_left
        self.to_left = message

    def surplus(self, beliefs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the observed minus expected count of each label pair on these edges."""
        left = _normalise(beliefs[:, self.left] / self.to_left)
        right = _normalise(beliefs[:, self.right] / self.to_right)
        edge_mask = np.ones(left.shape[1], np.float32)
        edge_mask[self.cuts] = 0
        left *= edge_mask / (self.potential.T @ left * right).sum(axis=0)
        return (targets[:, self.left] * edge_mask) @ targets[
            :, self.right
        ].T - self.potential * (left @ right.T)

    def _message(self, potential: np.ndarray, sender_beliefs: np.ndarray) -> np.ndarray:
        message = _normalise(potential @ sender_beliefs)
        message[:, self.cuts] = 1
        return message


def _propagate_beliefs(
    graph: Graph, weights: Weights
) -> tuple[np.ndarray, list[_Edges]]:
    """Run loopy belief propagation and return the unnormalised beliefs and edge groups.

    The number of sweeps is fixed so that a text's result does not depend on the rest of its batch.
    """
    scores = np.ascontiguousarray(
        sum(
            weights.features.take(feature_ids, axis=0) for feature_ids in graph.features
        ).T
    )
    beliefs = np.exp(np.maximum(scores - scores.max(axis=0), -_MAX_MARGIN))
    edge_groups = [_Edges(slice(0, -1), slice(1, None), weights.chain, graph.cuts)]
    edge_groups += (_Edges(left, right, weights.skip) for left, right in graph.skips)
    for edges in edge_groups * N_SWEEPS:
        edges.send(beliefs)
    return beliefs, edge_groups


def _compute_gradient(
    graph: Graph, labels: np.ndarray, weights: Weights
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_features, n_labels = weights.features.shape
    beliefs, (chain, *skips) = _propagate_beliefs(graph, weights)
    targets = (np.arange(n_labels)[:, None] == labels).astype(np.float32)
    feature_ids = graph.features.ravel() % n_features
    errors = np.tile(targets - _normalise(beliefs), len(graph.features))
    feature_grad = np.stack(
        [np.bincount(feature_ids, error, n_features) for error in errors], axis=1
    )
    skip_grad = sum(
        (edges.surplus(beliefs, targets) for edges in skips),
        np.zeros_like(weights.skip),
    )
    return feature_grad, chain.surplus(beliefs, targets), skip_grad + skip_grad.T


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)
