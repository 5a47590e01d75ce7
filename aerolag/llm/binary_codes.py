"""Binary quantization of randomly rotated unit vectors, with inner product estimation.

This follows Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector is stored as its sign bits plus a
correction factor, the inner product of the rotated vector with those signs. Rotating the signs back and
dividing by the factor gives the original vector plus an orthogonal error with a uniformly random direction.

Both sides of a pair are quantized here, so each vector has two codes under independent rotations. The
inner product of one vector's first decoded code and the other's second is then an unbiased estimate of
their cosine similarity.
"""

from __future__ import annotations

import functools
import math

import numpy as np

MIN_CODE_BITS = 256


class Quantizer:
    """RaBitQ quantizer. Low-dimensional vectors are zero-padded before rotation, using more bits to reduce error."""

    def __init__(self, dimension: int, seed: int) -> None:
        self.dimension = dimension
        self.bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
        gaussian = np.random.default_rng([seed, dimension]).standard_normal(
            (2, self.bits, dimension)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes: the sign bits of both codes, then both correction factors."""
        rotated = (
            unit_vectors.astype(np.float32)
            @ self._rotations.reshape(-1, self.dimension).T
        ).reshape(len(unit_vectors), 2, -1)
        factors = np.abs(rotated).sum(axis=2)
        return np.hstack(
            [
                np.packbits(rotated.reshape(len(unit_vectors), -1) > 0, axis=1),
                factors.view(np.uint8),
            ]
        )

    def signs(self, codes: np.ndarray) -> np.ndarray:
        """Unpack the concatenated sign bits of both codes."""
        return np.unpackbits(codes, axis=1, count=2 * self.bits)

    def estimate(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        """Return unbiased estimates of the pairwise cosine similarities between two batches of vectors."""
        return self._decode(codes, 0) @ self._decode(other_codes, 1).T

    def may_reach(
        self,
        codes: np.ndarray,
        other_codes: np.ndarray,
        threshold: float,
        false_negative_rate: float,
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound on cosine similarity is at least ``threshold``.

        A true match is missed with probability at most ``false_negative_rate``.

        For decoded vectors ``a + e`` and ``b + f``, the estimation error is ``e.(b + f) + a.f``. Each
        term projects a random direction onto a vector whose relevant component is at most the sine of
        the threshold angle, plus ``|f|`` in the first term, so both are sub-Gaussian with known variance.
        """
        left = self._decode(codes, 0)
        right = self._decode(other_codes, 1)
        left_errors, right_errors = (
            np.sqrt(np.maximum((decoded * decoded).sum(axis=1) - 1, 0))
            for decoded in (left, right)
        )
        sine = math.sqrt(1 - threshold**2)
        variances = (
            np.outer(left_errors**2, (sine + right_errors) ** 2)
            + (sine * right_errors) ** 2
        )
        margins = np.sqrt(
            variances
            * (-2 * math.log(false_negative_rate) / max(self.dimension - 1, 1))
        )
        return left @ right.T + margins >= threshold - 1e-4

    def _decode(self, codes: np.ndarray, code_index: int) -> np.ndarray:
        n_bytes = self.bits // 8
        signs = np.unpackbits(
            codes[:, code_index * n_bytes : (code_index + 1) * n_bytes], axis=1
        ) - np.float32(0.5)
        factors = np.ascontiguousarray(codes[:, 2 * n_bytes :]).view(np.float32)
        return signs @ self._rotations[code_index] * (2 / factors[:, code_index, None])


@functools.lru_cache(maxsize=8)
def quantizer(dimension: int, seed: int) -> Quantizer:
    return Quantizer(dimension, seed)
