import numpy as np
import pyarrow as pa
import pytest

from fitloom.operators.neighbours import MANHATTAN
from fitloom.operators.neighbours.gaps import DistanceLookupTable
from fitloom.operators.neighbours.metric import Points
from fitloom.operators.neighbours.tiles import Tile


@pytest.mark.parametrize("scale", [1e-11, 1 / 3, 1e30])
@pytest.mark.parametrize("dimensions", [1, 2, 64])
@pytest.mark.parametrize("decimals", [0, 9])
def test_lookup_costs_stay_within_error_bound_and_preserve_neighbours_and_ties(
    scale, dimensions, decimals
):
    rng = np.random.default_rng(0)
    points, queries = (
        Points(
            rng.normal(size=(count, dimensions)).round(decimals) * scale,
            rng.integers(0, 3, (count, 1)),
        )
        for count in (300, 600)
    )
    exact_costs = np.abs(queries.numbers[:, None] - points.numbers).sum(axis=2)
    lookup = DistanceLookupTable.of(queries.numbers, points.numbers.T)
    assert (
        np.abs(lookup.costs(slice(None), np.float64) - exact_costs)
        <= lookup.error[:, None] + 1e-12 * scale
    ).all()

    table = pa.table(
        {
            "numbers": list(points.numbers),
            "codes": list(points.codes),
            "ids": [[i] for i in range(300)],
        }
    )
    result = Tile(table, MANHATTAN).nearest(queries, 5, np.full(600, np.inf))
    query_idx, point_idx = np.divmod(np.arange(600 * 300), 300)
    distances = MANHATTAN.distances(
        queries.take(query_idx), points.take(point_idx)
    ).reshape(600, 300)
    assert np.array_equal(
        result.other,
        np.rint(distances * 1e9).argsort(axis=1, kind="stable")[:, :5].ravel(),
    )


def test_lookup_table_is_skipped_when_outlier_makes_it_too_coarse():
    vectors = np.random.default_rng(0).normal(size=(600, 8))
    assert (
        DistanceLookupTable.of(np.vstack([vectors, np.full(8, 1e6)]), vectors.T) is None
    )
