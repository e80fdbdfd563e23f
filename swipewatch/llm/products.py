"""Blocked multiplication of tall, skinny matrices, with blocks small enough for OpenBLAS to multiply without copying.

The blocking preserves the summation order OpenBLAS uses for the full product, because training amplifies any rounding
difference. Results with another BLAS library are equally valid but may not be bitwise identical.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np

from swipewatch.llm.arrays import even_parts

_SIMD_WIDTH = 16
_SMALL_PRODUCT_THRESHOLD = 1_000_000
# Above this row count, a large product is accumulated in two halves.
_SUM_BLOCK_ROWS = 448


@lru_cache(maxsize=4096)
def row_blocks(length: int, limit: int, start: int = 0) -> tuple[slice, ...]:
    """Split ``length`` rows evenly into SIMD-aligned blocks of up to roughly ``limit`` rows."""
    n_blocks = -(-length // limit)
    block_size = -(-(length // n_blocks) // _SIMD_WIDTH) * _SIMD_WIDTH
    split_points = range(start + block_size, start + length - 1, block_size)[
        : n_blocks - 1
    ]
    return tuple(
        slice(*bounds) for bounds in pairwise([start, *split_points, start + length])
    )


def multiply(matrix: np.ndarray, weights: np.ndarray, out: np.ndarray) -> None:
    """Compute ``matrix @ weights`` and write the result to ``out``."""
    if len(matrix) < 8 * _SIMD_WIDTH or not _preserves_sum_order(weights.shape[1]):
        matrix.dot(weights, out)
        return
    weights = np.ascontiguousarray(weights)
    for block in row_blocks(
        len(matrix),
        max(_SMALL_PRODUCT_THRESHOLD // weights.size - _SIMD_WIDTH, 4 * _SIMD_WIDTH),
    ):
        np.matmul(matrix[block], weights, out[block])


def sum_products(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
    """Compute ``left.T @ right`` and write the result to ``out``."""
    length, width = right.shape
    if not (
        _SUM_BLOCK_ROWS < length < 2 * _SUM_BLOCK_ROWS
        and left.size * width > _SMALL_PRODUCT_THRESHOLD
        and _preserves_sum_order(width)
    ):
        left.T.dot(right, out)
        return
    top_half, bottom_half = row_blocks(length, _SUM_BLOCK_ROWS)
    for col_block in even_parts(
        len(out), max(_SMALL_PRODUCT_THRESHOLD // (top_half.stop * width), _SIMD_WIDTH)
    ):
        out_block = np.matmul(
            left[top_half, col_block].T, right[top_half], out[col_block]
        )
        out_block += left[bottom_half, col_block].T @ right[bottom_half]


def sum_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute ``matrix.sum(axis=0)`` without NumPy's per-row call overhead.

    The product uses two rows of ones because a single row would change the summation order.
    """
    if matrix.size * 2 > _SMALL_PRODUCT_THRESHOLD or not _preserves_sum_order(
        matrix.shape[1]
    ):
        return np.einsum("ij->j", matrix)
    return _two_rows_of_ones(len(matrix), matrix.dtype).dot(matrix)[0]


def _preserves_sum_order(width: int) -> bool:
    """Return whether a small product with ``width`` columns preserves the summation order.

    The order differs when the trailing columns fill at most half a SIMD vector.
    """
    return -width % _SIMD_WIDTH < _SIMD_WIDTH // 2


@lru_cache(maxsize=16)
def _two_rows_of_ones(width: int, dtype: np.dtype) -> np.ndarray:
    return np.ones((2, width), dtype)
