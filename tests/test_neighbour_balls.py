import tracemalloc

import numpy as np
import pyarrow as pa

from fitloom.operators.neighbours import MANHATTAN
from fitloom.operators.neighbours.balls import BallTile, assign_balls
from fitloom.operators.neighbours.metric import Points
from fitloom.plans.batches import list_column


def test_peak_memory_is_bounded_with_large_k_and_many_balls():
    vectors = np.random.default_rng(0).normal(size=(4000, 32))
    ones = np.ones(4000, int)
    list_columns = {
        "codes": list_column(ones[:0], 0 * ones),
        "ids": list_column(np.arange(4000), ones),
    }
    table = assign_balls(
        pa.table({"numbers": list(vectors)} | list_columns), 48
    ).sort_by("ball")
    points = Points.of(table)
    tile = BallTile(table, MANHATTAN)
    tracemalloc.start()
    try:
        result = tile.nearest(points, 42, np.full(4000, np.inf))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 << 20
    for query_idx in (0, 3999):
        distances = np.abs(points.numbers - points.numbers[query_idx]).sum(axis=1)
        assert (
            result.other[result.query == query_idx].tolist()
            == distances.argsort()[:42].tolist()
        )
