import numpy as np
import pytest

from swipewatch.llm.products import multiply, sum_rows, sum_products


@pytest.mark.parametrize("width", [3, 64, 66, 79, 400])
def test_blocked_matrix_products_match_numpy(width):
    rng = np.random.default_rng(width)
    for n_rows in (1, 127, 449, 513, 514, 895, 1_023, 2_048):
        # Small integers keep float32 sums exact regardless of summation order.
        shapes = (n_rows, 32), (n_rows, width), (32, width)
        left, right, weights = (
            rng.integers(-9, 10, shape).astype(np.float32) for shape in shapes
        )
        product = np.full_like(right, np.nan)
        product_sum = np.full_like(weights, np.nan)
        multiply(left, weights, product)
        sum_products(left, right, product_sum)
        assert np.array_equal(product, left @ weights) and np.array_equal(
            product_sum, left.T @ right
        )
        assert np.array_equal(sum_rows(right), right.sum(axis=0))
