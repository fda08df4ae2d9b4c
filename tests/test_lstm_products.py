import numpy as np
import pytest

from ledgerlens.functions import vectors


@pytest.mark.parametrize("n_rows", [1, 244, 245, 256, 1001])
def test_blocked_matmul_fills_all_output_rows(n_rows):
    rng = np.random.default_rng(0)
    left = rng.integers(-9, 9, (n_rows, 64)) / 4
    right = rng.integers(-9, 9, (4, 64, 64)) / 4
    product = vectors.matmul_into(np.full((4, n_rows, 64), np.nan), left, right)
    assert np.array_equal(product, left @ right)
