"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity that it estimates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.words import mix64, lengths_to_offsets, ranges

WEIGHTINGS = ("weight", "tf_weight")

_DRAWS = 5
_FEATURE_BATCH_SIZE = 256


class WeightedSampler:
    """Weighted MinHash sampler. Two vectors' samples collide with probability equal to their weighted Jaccard."""

    def __init__(self, num_samples: int):
        seeds = mix64(
            np.arange(1, _DRAWS * (num_samples + 1) + 1, dtype=np.uint64)
        ).reshape(_DRAWS, -1, 1)
        self._salts = seeds[:, 0]
        self._multipliers = seeds[:, 1:].astype(np.uint32) | np.uint32(1)

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a 64-bit hash of the selected feature and its quantized weight.

        ``weights`` may have one row per weighting scheme. Each scheme then gets its own equal slice of the samples, so
        that the schemes don't miss the same pairs.
        """
        weights = np.atleast_2d(weights)
        sample_indices = np.arange(self._multipliers.shape[1])
        min_log_a = np.full(len(sample_indices), np.inf, np.float32)
        signature = np.zeros(len(sample_indices), np.uint64)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            feature_batch = features[start : start + _FEATURE_BATCH_SIZE].view(
                np.uint64
            )
            log_weights = np.log(
                weights[:, start : start + _FEATURE_BATCH_SIZE]
            ).astype(np.float32)
            r, c, beta = self._draw(feature_batch)
            level = np.floor(
                np.repeat(log_weights, len(sample_indices) // len(weights), 0) / r
                + beta
            )
            log_a = np.log(c) - r * (level - beta + 1)
            argmin = log_a.argmin(1)
            is_new_min = log_a[sample_indices, argmin] < min_log_a
            min_log_a[is_new_min] = log_a[sample_indices, argmin][is_new_min]
            signature[is_new_min] = mix64(
                feature_batch[argmin]
                + level[sample_indices, argmin].astype(np.int64).view(np.uint64)
            )[is_new_min]
        return signature

    def _draw(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deterministically draw two Gamma(2, 1) variates and one uniform variate per sample and feature."""
        bits = (
            mix64(features ^ self._salts).astype(np.uint32)[:, None, :]
            * self._multipliers
        )
        uniform = (
            (bits >> np.uint32(9)).view(np.int32).astype(np.float32) + 0.5
        ) * 2.0**-23
        return (
            -np.log(uniform[0] * uniform[1]),
            -np.log(uniform[2] * uniform[3]),
            uniform[4],
        )


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band, salted by position so that keys from different bands don't collide."""
    salted = mix64(signature + mix64(np.arange(len(signature), dtype=np.uint64)))
    return salted.reshape(num_bands, -1).sum(1).view(np.int64)


def extract_weights(vectors: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature weights and the per-vector ``own_*`` weights, each with one row per weighting."""
    feature_weights = np.stack(
        [vectors[f"{name}s"].flatten().to_numpy() for name in WEIGHTINGS]
    )
    return feature_weights, np.stack(
        [vectors[f"own_{name}"].to_numpy() for name in WEIGHTINGS]
    )


class VectorBlock:
    """A block of weighted vectors that supports vectorized one-to-many comparisons."""

    COLUMNS = (
        "shingles",
        "weights",
        "own_weight",
        "tf_weights",
        "own_tf_weight",
        "own_ratio",
    )

    def __init__(self, vectors: pa.RecordBatch):
        self._lengths = vectors["shingles"].value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self._lengths)
        self._features = pc.dictionary_encode(
            vectors["shingles"].flatten()
        ).indices.to_numpy()
        self._weights, own_weights = extract_weights(vectors)
        self._totals = (
            np.add.reduceat(self._weights, self._starts[:-1], 1) + own_weights
        )

        # Features present in most vectors fill over half of a dense matrix, so it is never much larger than the lists.
        self._is_usual = 2 * np.bincount(self._features) > len(vectors)
        is_frequent = self._is_usual[self._features]
        row_indices = np.repeat(np.arange(len(vectors)), self._lengths)[is_frequent]
        col_indices = np.cumsum(self._is_usual)[self._features[is_frequent]] - 1
        self._usual_roots = np.zeros((*self._totals.shape, self._is_usual.sum()))
        self._usual_roots[:, row_indices, col_indices] = np.sqrt(
            self._weights[:, is_frequent]
        )
        self._unusual_totals = np.add.reduceat(
            self._weights * ~is_frequent, self._starts[:-1], 1
        )

    def upper_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return cheap upper bounds on ``similarities``. The minimum of two weights is bounded by their geometric mean,
        and all infrequent features are assumed to match."""
        frequent_bound = (self._usual_roots @ self._usual_roots[:, query, :, None])[
            :, candidates, 0
        ]
        infrequent_bound = np.minimum(
            self._unusual_totals[:, [query]], self._unusual_totals[:, candidates]
        )
        return self._best_jaccard(query, candidates, frequent_bound + infrequent_bound)

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's weighted Jaccard similarity to the query (sum of per-feature minima over sum of
        maxima), taking the maximum across weighting schemes."""
        query_slice = slice(*self._starts[query : query + 2])
        lengths = self._lengths[candidates]
        query_weights = np.zeros((len(self._weights), len(self._is_usual)))
        query_weights[:, self._features[query_slice]] = self._weights[:, query_slice]
        indices = ranges(self._starts[candidates], lengths)
        min_weights = np.minimum(
            query_weights.take(self._features[indices], 1),
            self._weights.take(indices, 1),
        )
        return self._best_jaccard(
            query,
            candidates,
            np.add.reduceat(min_weights, lengths_to_offsets(lengths)[:-1], 1),
        )

    def _best_jaccard(
        self, query: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        return (
            intersection
            / (self._totals[:, [query]] + self._totals[:, candidates] - intersection)
        ).max(0)
