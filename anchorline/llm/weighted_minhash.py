"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), and exact weighted Jaccard similarity."""

from collections.abc import Sequence

import numpy as np

from anchorline.llm.arrays import splitmix64, ranges

_ENTRY_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 4096


class WeightedSampler:
    """Weighted MinHash sampler. The collision probability of two sets equals their weighted Jaccard similarity."""

    def __init__(self, num_samples: int):
        self._seeds = splitmix64(np.arange(num_samples))[:, None]
        # Precompute a quantile lookup table for Gamma(2, 1) variates, indexed by 16 bits of a hash.
        grid = np.linspace(0, 4, 20_000) ** 2
        quantiles = np.interp(
            (np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + grid) * np.exp(-grid), grid
        )
        self._gamma = quantiles.astype(np.float32)
        self._log_gamma = np.log(quantiles).astype(np.float32)

    def sample(self, vector: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: for each seed, a hash of the sampled shingle and its quantised log-weight."""
        vector = vector[vector["idf"] > 0]
        seed_indices = np.arange(len(self._seeds))
        min_scores = np.full(len(seed_indices), np.inf)
        signature = np.zeros(len(seed_indices), np.uint64)
        for start in range(0, len(vector), _ENTRY_BATCH_SIZE):
            entries = vector[start : start + _ENTRY_BATCH_SIZE]
            hashes = splitmix64(entries["shingle"] ^ self._seeds)
            bits = hashes.view(np.uint16).reshape(*hashes.shape, 4)
            step = self._gamma.take(bits[..., 0])
            offset = bits[..., 1] * np.float32(2**-16)
            levels = np.floor(
                np.log(entries["count"] * entries["idf"], dtype=np.float32) / step
                + offset
            )
            scores = self._log_gamma.take(bits[..., 2]) - step * (levels - offset + 1)
            best = seed_indices, scores.argmin(axis=1)
            signature = np.where(
                scores[best] < min_scores,
                hashes[best] ^ splitmix64(levels[best].astype(np.int64)),
                signature,
            )
            min_scores = np.minimum(min_scores, scores[best])
        return signature


def weighted_jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the weighted Jaccard similarity, sum(min) / sum(max), for every pair of left and right vectors.

    Each occurrence of a shingle is treated as a distinct element, so sum(min) can be computed as a matrix product.
    """
    occurrences = [_flatten_occurrences(vectors) for vectors in (left, right)]
    common_hashes = np.intersect1d(occurrences[0][1], occurrences[1][1])
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, len(common_hashes), _COLUMN_BATCH_SIZE):
        column_hashes = common_hashes[start : start + _COLUMN_BATCH_SIZE]
        intersection += (
            _to_dense_matrix(len(left), column_hashes, *occurrences[0])
            @ np.sign(_to_dense_matrix(len(right), column_hashes, *occurrences[1])).T
        )
    total_weights = [
        np.bincount(row_indices, weights) for row_indices, _, weights in occurrences
    ]
    return intersection / (np.add.outer(*total_weights) - intersection)


def _flatten_occurrences(
    vectors: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector index, hash and weight of every shingle occurrence, sorted by hash."""
    entries = np.concatenate(vectors)
    counts = entries["count"].astype(np.int64)
    hashes = np.repeat(entries["shingle"], counts) + ranges(
        np.zeros_like(counts), counts
    ).view(np.uint64)
    order = np.argsort(hashes)
    row_indices = np.repeat(np.arange(len(vectors)), list(map(len, vectors)))
    return (
        np.repeat(row_indices, counts)[order],
        hashes[order],
        np.repeat(entries["idf"], counts)[order],
    )


def _to_dense_matrix(
    num_rows: int,
    column_hashes: np.ndarray,
    row_indices: np.ndarray,
    hashes: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    starts, stops = (
        np.searchsorted(hashes, column_hashes, side) for side in ("left", "right")
    )
    match_indices = ranges(starts, stops - starts)
    matrix = np.zeros((num_rows, len(column_hashes)))
    matrix[
        row_indices[match_indices],
        np.repeat(np.arange(len(column_hashes)), stops - starts),
    ] = weights[match_indices]
    return matrix
