import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.operators.neighbours import EUCLIDEAN, MANHATTAN, Metric
from fitloom.operators.neighbours.balls import build_tile_index
from fitloom.operators.neighbours.metric import Points
from fitloom.operators.neighbours.tiles import Tile, top_k_indices
from fitloom.operators.one_hot import UNSEEN_CODE
from fitloom.plans.batches import list_column

FEATURE_SKIPPING_METRICS = [
    Metric("manhattan", skipped_numbers=(0,)),
    Metric("euclidean", skipped_codes=(1,)),
]


def make_tile(points, rng):
    ids_per_point = rng.integers(1, 4, points.count)
    ids = list_column(rng.permutation(ids_per_point.sum()), ids_per_point)
    return pa.table(
        {
            "numbers": list(points.numbers),
            "codes": list(points.codes),
            "ids": ids,
            "ball": 0 * ids_per_point,
        }
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(0, 1000),
    count=st.sampled_from([1, 7, 900]),
    widths=st.tuples(st.integers(1, 3), st.sampled_from([2, 4, 12])),
    scale=st.sampled_from([0, 1e-11, 1e-5, 1 / 3, 1, 7.1, 1e30]),
    k=st.sampled_from([1, 4, 41]),
    metric=st.sampled_from([MANHATTAN, EUCLIDEAN, *FEATURE_SKIPPING_METRICS]),
)
def test_cohort_pruning_preserves_neighbours_and_ties(
    seed, count, widths, scale, k, metric
):
    rng, (n_numeric, n_categorical) = np.random.default_rng(seed), widths
    # For very large distances, ties depend on floating-point summation order when there are more than two terms.
    n_numeric = min(n_numeric, 2) if scale > 100 else n_numeric
    points = Points(
        rng.integers(-3, 4, (count, n_numeric)) * float(scale),
        rng.integers(125, 128, (count, n_categorical)),
    )
    raw_queries = Points(
        rng.integers(-9, 9, (8, n_numeric)) * float(scale),
        rng.choice([UNSEEN_CODE, 126, 382], (8, n_categorical)),
    )
    table = make_tile(points, rng)
    queries = metric.view(raw_queries)
    tile = build_tile_index(table, metric)
    unbounded = np.full(8, np.inf)
    expected = Tile(table, metric).nearest(queries, k, unbounded)
    for radius in (unbounded, tile.radius(queries, k)):
        actual = tile.nearest(queries, k, radius)
        assert np.array_equal(actual[:2], expected[:2]) and np.allclose(
            actual.distance, expected.distance, 1e-14, 0
        )


def test_comparisons_grow_sublinearly_with_categorical_features():
    rng = np.random.default_rng(1)
    comparison_counts = []
    queries = Points(rng.random((3000, 2)), rng.integers(0, 3, (3000, 4)))
    for count in (2000, 20_000):
        table = make_tile(
            Points(rng.random((count, 2)), rng.integers(0, 3, (count, 4))), rng
        )
        tile = build_tile_index(table, MANHATTAN)
        unbounded = np.full(queries.count, np.inf)
        expected = Tile(table, MANHATTAN).nearest(queries, 9, unbounded)
        assert np.array_equal(tile.nearest(queries, 9, unbounded), expected)
        comparison_counts.append(tile.compared)
    assert (
        comparison_counts[1] < 5 * comparison_counts[0]
        and comparison_counts[1] < 0.02 * 20_000 * queries.count
    )


def test_returns_no_neighbours_when_no_cohort_is_within_radius():
    table = make_tile(
        Points(np.zeros((3, 2)), np.zeros((3, 2), int)), np.random.default_rng(1)
    )
    result = build_tile_index(table, MANHATTAN).nearest(
        Points(np.zeros((2, 2)), np.ones((2, 2), int)), 2, np.full(2, 3.0)
    )
    assert not len(result.query)


@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=9))
def test_top_k_breaks_ties_by_id_across_int64_range(ids):
    indices = top_k_indices(
        np.zeros(len(ids), int), np.ones(len(ids)), np.array(ids), 5
    )
    assert [ids[i] for i in indices] == sorted(ids)[:5]
