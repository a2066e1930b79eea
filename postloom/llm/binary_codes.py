"""One-bit quantization of randomly rotated vectors, for unbiased cosine similarity estimates.

A code is the sign vector of a rotated unit vector, and its correction *factor* is the cosine
between the two. Rotating the signs back and dividing by the factor gives the vector plus zero-mean
noise of known variance. See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a
Theoretical Error Bound for Approximate Nearest Neighbor Search" (SIGMOD 2024). Here both sides of a
pair are quantized, so each vector has a left and a right code, from independent rotations.
"""

import numpy as np

MIN_CODE_BITS = 128
# The upper bound is this many standard deviations above the estimate (1 in 30,000 failure rate).
CONFIDENCE_SIGMAS = 4.0
LEFT, RIGHT = 0, 1


class Codebook:
    """Two random rotations for a given dimensionality, seeded to be identical in every task."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions = dimensions
        self.bits = max(-(-dimensions // 64) * 64, MIN_CODE_BITS)
        noise = np.random.default_rng([seed, dimensions]).normal(
            size=(2, self.bits, dimensions)
        )
        q, r = np.linalg.qr(noise)
        signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
        self._rotations = (q * signs[:, None]).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two bit-packed codes and their correction factors for each unit vector."""
        rotated = (unit_vectors.astype(np.float32) @ self._rotations.mT).swapaxes(0, 1)
        factors = np.abs(rotated).sum(axis=2) / self.bits**0.5
        return np.packbits(rotated.reshape(len(unit_vectors), -1) > 0, axis=1), factors

    def decode(self, codes: np.ndarray, factors: np.ndarray, side: int) -> np.ndarray:
        """Return unbiased unit vector estimates; a left-right dot product estimates the cosine."""
        bits = np.unpackbits(codes, axis=1).reshape(len(codes), 2, self.bits)[:, side]
        signs = 2 * bits.astype(np.float32) - 1
        return signs @ self._rotations[side] / (factors[:, [side]] * self.bits**0.5)

    def margins(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return a confidence bound on each pair's underestimation error at a true `cosine`."""
        left_var = ((left_factors[:, LEFT] ** -2 - 1) / (self.bits - 1))[:, None]
        right_var = (right_factors[:, RIGHT] ** -2 - 1) / (self.bits - 1)
        shared_dims = max(self.dimensions - 2 + cosine**2, 0)
        variance = (left_var + right_var) * (
            1 - cosine**2
        ) + left_var * right_var * shared_dims
        return CONFIDENCE_SIGMAS * np.sqrt(variance) + 1e-5
