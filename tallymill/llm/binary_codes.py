"""Binary quantization of unit vectors for unbiased inner product estimation.

A code holds the sign bits of a randomly rotated vector. Its correction factor is the inner product
of the rotated vector and the normalized sign vector. Rotating the sign vector back and dividing by
the factor gives the original vector plus an error in a uniformly random orthogonal direction.
See Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound"
(2024).

In a self-join both sides are quantized, so each vector has two codes from independent rotations.
A pair's inner product is estimated from the first code of one vector and the second of the other.
"""

import math

import numpy as np


class Codebook:
    """Two seeded random rotations from ``dimensions`` input to ``bits`` output dimensions."""

    def __init__(self, dimensions: int, bits: int, seed: int):
        gaussian = np.random.default_rng(seed).standard_normal((2, bits, dimensions))
        q, r = np.linalg.qr(gaussian)
        signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
        self._rotations = (q * signs[:, None, :]).astype(np.float32)
        self.dimensions, self.bits = dimensions, bits

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's two codes, concatenated in one row, and their correction factors."""
        rotated = (
            unit_vectors.astype(np.float32)
            @ self._rotations.reshape(-1, self.dimensions).T
        )
        factors = np.abs(rotated).reshape(-1, 2, self.bits).sum(axis=2) / math.sqrt(
            self.bits
        )
        return rotated > 0, factors

    def decode(self, codes: np.ndarray, factors: np.ndarray, side: int) -> np.ndarray:
        """Return unbiased estimates of the vectors from their first (0) or second (1) code."""
        signs = (
            codes[:, side * self.bits : (side + 1) * self.bits].astype(np.float32) * 2
            - 1
        )
        return (
            signs
            @ self._rotations[side]
            / (math.sqrt(self.bits) * factors[:, side, None])
        )

    def deviation(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return an estimate's standard error, given the correction factors and true cosine."""
        left_sq_error = 1 / left_factors**2 - 1
        right_sq_error = 1 / right_factors**2 - 1
        cross_term = left_sq_error * right_sq_error * self.dimensions / self.bits
        return np.sqrt(
            ((left_sq_error + right_sq_error) * (1 - cosine**2) + cross_term)
            / (self.bits - 1)
        )
