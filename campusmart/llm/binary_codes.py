"""Binary quantization of unit vectors with an error bound, based on Gao and Long, "RaBitQ" (SIGMOD 2024).

Each vector is randomly rotated and stored as its sign bits plus a correction factor: the cosine similarity between the
vector and its code. The inner product of the code with another vector, divided by that factor, is an unbiased estimate
of the two vectors' cosine similarity. The error is distributed as a scaled coordinate of a random unit vector, which
gives a confidence bound.
"""

from functools import lru_cache
from math import ceil, log, sqrt

import numpy as np


@lru_cache(maxsize=8)
def _random_rotation_matrix(dimension: int, seed: int) -> np.ndarray:
    """Return a uniformly random matrix with orthonormal rows, its output dimension rounded up to a multiple of 64."""
    rng = np.random.default_rng([seed, dimension])
    q, r = np.linalg.qr(rng.normal(size=(64 * ceil(dimension / 64), dimension)))
    return (q * np.sign(np.diag(r))).T


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_and_rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """L2-normalize each row and apply the seeded random rotation."""
    scaled = rescale_rows(vectors)
    return (
        scaled
        / np.linalg.norm(scaled, axis=1, keepdims=True)
        @ _random_rotation_matrix(vectors.shape[1], seed)
    )


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and the correction factor of each row."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / sqrt(
        rotated.shape[1]
    )


def quantise(rotated: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row quantized to int8, with its step size. Stochastic rounding keeps the estimates unbiased."""
    steps = np.abs(rotated).max(axis=1) / 126
    dither = np.random.default_rng(seed).random(rotated.shape[1])
    return np.floor(rotated / steps[:, None] + dither).astype(np.int8), steps


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate the cosine similarity matrix between encoded vectors (rows) and rotated vectors (columns)."""
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    return (signs / (factors[:, None] * sqrt(signs.shape[1]))).astype(
        np.float32
    ) @ rotated.T.astype(np.float32)


def min_cosine_estimates(
    factors: np.ndarray, bits: int, threshold: float, miss_rate: float, step: float = 0
) -> np.ndarray:
    """Return, for each code, a lower confidence bound on the estimated cosine similarity of a matching pair.

    A pair whose true similarity is at least ``threshold`` falls below the bound with probability at most ``miss_rate``.
    The bound allows for the other vector being quantized with a step size of up to ``step``.
    """
    coordinate_bound = min(1.0, sqrt(2 * log(1 / miss_rate) / (bits - 1)))
    error_scale = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
    rounding_error = bits * np.finfo(np.float32).eps + step * sqrt(bits) / factors
    return (
        threshold
        - error_scale * sqrt(1 - threshold**2) * coordinate_bound
        - rounding_error
    )
