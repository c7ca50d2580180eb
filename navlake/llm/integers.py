"""Vectors as whole numbers, and their exact products by floating-point matrix multiplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EXACT_BITS = 53  # sums below 2 ** 53 are exact in double precision


def limit(width: int) -> int:
    """The largest component for which squared distances of ``width`` components fit a signed 64-bit number."""
    return 1 << (30 - (max(width, 1) - 1).bit_length() // 2 - 1)


def whole_vectors(column: pa.Array, steps: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, matrix) of the usable vectors in an Arrow list column, in whole numbers of 1/``steps``, rounded down.

    Vectors that are null, have another length than ``width`` or hold a null or
    non-finite component are left out. Components beyond ``limit`` count as that limit.
    """
    places = np.flatnonzero(pc.equal(pc.list_value_length(column), width).fill_null(False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(places), width)
    finite = np.isfinite(values).all(1)
    most = float(limit(width))
    return places[finite], np.floor(np.clip(values[finite] * steps, -most, most)).astype(np.int64)


def _limbs(matrix: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of ``bits`` bits, lowest first; all but the last, which has the sign, are non-negative."""
    parts = []
    while np.abs(matrix).max(initial=0) >= 1 << bits:
        parts.append((matrix & ((1 << bits) - 1)).astype(np.float64))
        matrix = matrix >> bits
    return [*parts, matrix.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of two int64 matrices, exact if the result fits int64.

    Numbers are cut into limbs so short that every double-precision product of
    two limb matrices stays below 2 ** 53; those products are shifted and added as int64.
    """
    bits = (EXACT_BITS - max(a.shape[1], 1).bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            if (i + j) * bits < 64:
                total += (x @ y).astype(np.int64) << ((i + j) * bits)
    return total


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance of every vector to every point, in int64."""
    return (vectors ** 2).sum(1)[:, None] - 2 * exact_product(vectors, points.T) + (points ** 2).sum(1)
