import numpy as np
import pyarrow as pa
import pytest

from fitloom.operators.neighbours import MANHATTAN, NeighbourIndex, tasks
from fitloom.operators.neighbours.balls import build_tile_index
from fitloom.operators.neighbours.metric import Points
from fitloom.operators.neighbours.mismatches import MismatchCounts
from tests.test_neighbour_cohorts import make_tile


@pytest.mark.parametrize("categories", [1, 2, 7, 8, 300])
def test_bitwise_mismatch_counts_match_brute_force(categories):
    rng = np.random.default_rng(categories)
    queries, cohorts = (rng.integers(0, 9, (categories, count)) for count in (30, 77))
    expected_counts = (queries[:, :, None] != cohorts[:, None]).sum(axis=0)
    mismatches = MismatchCounts(queries, cohorts)
    query_idx = np.arange(0, 30, 2)
    max_mismatches = expected_counts[query_idx, 0]
    row_idx, cohort_idx = np.nonzero(
        expected_counts[query_idx] <= max_mismatches[:, None]
    )
    assert np.array_equal(
        mismatches.up_to(query_idx, max_mismatches), (query_idx[row_idx], cohort_idx)
    )
    assert np.array_equal(
        mismatches.of(query_idx[row_idx], cohort_idx),
        expected_counts[query_idx[row_idx], cohort_idx],
    )


def test_tight_radius_avoids_duplicate_comparisons():
    rng = np.random.default_rng(1)
    tile = build_tile_index(
        make_tile(Points(rng.random((40, 2)) / 100, np.zeros((40, 1), int)), rng),
        MANHATTAN,
    )
    result = tile.nearest(
        Points(np.array([[0.0, 1.0]]), np.zeros((1, 1), int)), 9, np.array([1.5])
    )
    assert (len(result.query), tile.compared) == (9, 40)


def test_merge_lists_combines_partial_results_into_few_batches():
    rng = np.random.default_rng(2)
    n_probes = 400
    lists_per_probe = 120
    k = 99
    ids = rng.permutation(n_probes * lists_per_probe)
    distances = rng.integers(0, 30, n_probes * lists_per_probe) / 4
    keys = pa.table(
        {
            "point_id": np.arange(n_probes).repeat(lists_per_probe),
            "metric_no": np.zeros(len(ids), np.int32),
        }
    )
    packed = tasks._pack_neighbours(
        keys,
        np.arange(len(ids)),
        np.rec.fromarrays([ids, ids % 2, distances], tasks._ENTRY_DTYPE),
    )
    merged = list(
        tasks.SearchTasks(None, [MANHATTAN], k, None).merge_lists(
            packed.to_batches(40_000)
        )
    )
    by_probe = zip(
        distances.reshape(n_probes, -1).tolist(), ids.reshape(n_probes, -1).tolist()
    )
    expected = [
        [
            (distance, row_id, row_id % 2)
            for distance, row_id in sorted(zip(*candidates))[:k]
        ]
        for candidates in by_probe
    ]
    actual = (
        pa.Table.from_batches(merged)
        .select(["distances", "neighbour_ids", "labels"])
        .to_pylist()
    )
    assert [list(zip(*row.values())) for row in actual] == expected and len(merged) <= 4


def test_merge_handles_null_labels_extreme_ids_and_signed_zeros(spark, either_plan):
    schema = "id long, label int, numbers array<double>, codes array<int>"
    expected = [(2**63 - 1, None), (-(2**63), -(2**31)), (0, 2**31 - 1)]
    rows = [
        (*id_and_label, [float(i)], [0])
        for i, id_and_label in enumerate([*expected, *((i, 1) for i in range(1, 30))])
    ]
    index = NeighbourIndex.build(
        spark.createDataFrame(rows, schema), 3, region_points=8, tile_points=4
    )
    result = index.search(
        spark.createDataFrame([(1, 0, [0.0], [0]), (2, 0, [-0.0], [0])], schema)
    )
    assert (
        result.pairs()
        .orderBy("id", "place")
        .select("neighbour_id", "neighbour_label")
        .collect()
        == 2 * expected
    )
