import pickle

import numpy as np
import pytest
from fitloom.plans import blocks


@pytest.mark.parametrize("partitions", [3, 40])
def test_sum_of_compressed_matrices_is_exact(spark, partitions):
    rng = np.random.default_rng(6)
    matrices = (
        rng.integers(-(2**40), 2**40, (30, 1, 50))
        * (rng.random((30, 1, 50)) < 0.3)
        * 2.0**-22
    )
    matrices[0] = 0
    compressed_rdd = spark.sparkContext.parallelize(
        list(map(blocks.deflate, matrices)), partitions
    )
    assert np.array_equal(blocks.sum_compressed(compressed_rdd), matrices.sum(axis=0))
