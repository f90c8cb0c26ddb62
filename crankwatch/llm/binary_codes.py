"""Binary quantization of unit vectors with unbiased cosine estimates (RaBitQ; Gao and Long, 2024).

Each vector is randomly rotated and quantized to its sign bits. Its correction factor is the cosine
similarity between the rotated and quantized vectors. Dividing the quantized vector's inner product
with any other vector by this factor gives an unbiased estimate of the true inner product, with a
known error distribution.
"""

import numpy as np

# Short vectors are padded with zeros to this many dimensions, as more bits give tighter bounds.
_MIN_BITS = 64
_MIXING_PASSES = 3


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded orthogonal map (random sign flips and Hartley transforms) to each row."""
    rotated = np.pad(vectors, [(0, 0), (0, max(_MIN_BITS - vectors.shape[1], 0))])
    rng = np.random.RandomState(seed)
    for signs in rng.choice([-1.0, 1.0], (_MIXING_PASSES, rotated.shape[1])):
        spectrum = np.fft.fft(rotated * signs, norm="ortho")
        rotated = spectrum.real - spectrum.imag
    return rotated


def quantize(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and the correction factor of each rotated unit vector."""
    factors = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), factors


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate cosine similarity between quantized vectors (rows) and rotated vectors (columns)."""
    num_bits = rotated.shape[1]
    signs = 2.0 * np.unpackbits(codes, axis=1, count=num_bits) - 1
    return signs / (factors[:, None] * np.sqrt(num_bits)) @ rotated.T


def compute_lower_bounds(
    factors: np.ndarray, num_bits: int, min_cosine: float, miss_probability: float
) -> np.ndarray:
    """Return each quantized vector's lower confidence bound on cosine estimates for true matches.

    For a pair at angle a, the estimation error is sin(a) * sqrt(1 / factor^2 - 1) times one
    coordinate of a random unit vector, which exceeds x with probability under exp(-x^2 * d / 2) in
    d dimensions. The estimate for a pair with similarity of at least ``min_cosine`` falls below
    the bound with probability at most ``miss_probability``.
    """
    coordinate_bound = min(np.sqrt(-2 * np.log(miss_probability) / (num_bits - 1)), 1)
    return (
        min_cosine
        - np.sqrt((1 - min_cosine**2) * np.maximum(factors**-2.0 - 1, 0))
        * coordinate_bound
    )
