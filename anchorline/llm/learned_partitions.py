"""Vector space partitioning learned from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions, and a small neural network is trained to
predict, from a vector alone, which partitions contain its neighbours.
"""

from typing import NamedTuple

import numpy as np

from anchorline.llm.optimize import adam

GRAPH_NEIGHBOURS = 15
HIDDEN_UNITS = 128

_BATCH_ROWS = 512


class Router(NamedTuple):
    """A classifier with one hidden layer that maps a normalized vector to partitions."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        """The number of input dimensions."""
        return len(self.hidden_weights)

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return, for each vector and partition, the log-probability that a neighbour lies in that partition."""
        logits = self._layers(_normalize_vectors(vectors))[1]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias


def fit_router(sample: np.ndarray, num_partitions: int, steps: int = 400) -> Router:
    """Train a router on ``sample``, which must have at least ``num_partitions`` rows."""
    rng = np.random.default_rng(0)
    inputs = _normalize_vectors(sample)
    neighbours = build_neighbour_graph(inputs)
    neighbour_labels = partition_graph(neighbours, num_partitions)[neighbours]
    shapes = [
        (inputs.shape[1], HIDDEN_UNITS),
        (HIDDEN_UNITS,),
        (HIDDEN_UNITS, num_partitions),
        (num_partitions,),
    ]
    router = Router(
        *(rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for shape in shapes)
    )

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(inputs), size=_BATCH_ROWS)
        hidden, logits = router._layers(inputs[batch_indices])
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        for labels in neighbour_labels[batch_indices].T:
            grad_logits[np.arange(len(batch_indices)), labels] -= (
                1 / neighbours.shape[1]
            )
        grad_hidden = grad_logits @ router.output_weights.T * (hidden > 0)
        return [
            inputs[batch_indices].T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    adam(router, compute_gradients, steps if num_partitions > 1 else 0, rate=0.02)
    return router


def build_neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbours by inner product, usually including the vector itself."""
    k = min(GRAPH_NEIGHBOURS + 1, len(vectors))
    neighbours = np.zeros((len(vectors), k), np.int64)
    for start in range(0, len(vectors), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        neighbours[batch] = np.argpartition(vectors[batch] @ vectors.T, -k, axis=1)[
            :, -k:
        ]
    return neighbours


def partition_graph(neighbours: np.ndarray, num_partitions: int) -> np.ndarray:
    """Split a neighbour graph into equal-sized partitions with a small edge cut, by recursive spectral bisection."""
    rng = np.random.default_rng(0)
    partition_ids = np.zeros(len(neighbours), np.int64)
    edges = np.stack(
        [np.repeat(np.arange(len(neighbours)), neighbours.shape[1]), neighbours.ravel()]
    )
    stack = [
        (
            np.arange(len(neighbours)),
            np.concatenate([edges, edges[::-1]], axis=1),
            num_partitions,
        )
    ]
    while stack:
        nodes, edges, count = stack.pop()
        if count > 1:
            is_upper = _spectral_bisect(
                len(nodes), edges, len(nodes) * (count // 2) // count, rng
            )
            partition_ids[nodes[is_upper]] += count // 2
            for side_mask, side_count in (
                (~is_upper, count // 2),
                (is_upper, count - count // 2),
            ):
                stack.append(
                    (
                        nodes[side_mask],
                        (np.cumsum(side_mask) - 1)[
                            edges[:, side_mask[edges].all(axis=0)]
                        ],
                        side_count,
                    )
                )
    return partition_ids


def _spectral_bisect(
    num_nodes: int, edges: np.ndarray, lower_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Approximate the Fiedler vector by power iteration, and return a mask of all but its ``lower_size`` lowest nodes."""
    degrees = np.bincount(edges[0], minlength=num_nodes) + 1
    values = rng.normal(size=num_nodes)
    for _ in range(60):
        values = (values + np.bincount(edges[0], values[edges[1]], num_nodes)) / degrees
        values -= np.average(values, weights=degrees)
        # Clip to prevent a few weakly connected nodes from dominating the eigenvector.
        values = np.clip(values / (values.std() + 1e-30), -2, 2)
    return np.argsort(np.argsort(values, kind="stable")) >= lower_size


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit root mean square. Zero vectors have no direction and are treated as all ones."""
    vectors = np.where(vectors.any(axis=1, keepdims=True), vectors, 1)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return (scaled / np.sqrt(np.mean(scaled**2, axis=1, keepdims=True))).astype(
        np.float32
    )
