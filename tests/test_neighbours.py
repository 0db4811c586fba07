import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fitloom.operators import neighbours
from fitloom.operators.neighbours import EUCLIDEAN, MANHATTAN, Metric, NeighbourIndex
from fitloom.operators.neighbours.balls import BallTile, assign_balls
from fitloom.operators.neighbours.metric import Points
from fitloom.operators.neighbours.regions import RegionStats
from fitloom.operators.neighbours.tiles import Tile
from fitloom.operators.one_hot import UNSEEN_CODE
from fitloom.plans.batches import list_column
from tests.by_hand import nearest
from tests.support import assert_rows, get_physical_plan

PAIR_COLUMNS = ["id", "metric", "place", "neighbour_id", "neighbour_label", "distance"]


def make_points_df(spark, rows):
    return spark.createDataFrame(
        rows, "id long, label int, numbers array<double>, codes array<int>"
    )


def make_mixed_rows(count, seed):
    """Generate rows with numeric and categorical features on a coarse grid, so that many distances tie."""
    rng = np.random.default_rng(seed)
    return [
        (
            row_id,
            int(rng.integers(2)),
            (rng.integers(0, 7, 2) / 3).tolist(),
            (rng.integers(0, 3, 3) + [0, 3, 64]).tolist(),
        )
        for row_id in rng.permutation(count).tolist()
    ]


def make_dense_rows(count, seed, offset=0.0):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(offset, 10, size=(12, 16))
    return [
        (i, i % 2, (centres[i % 12] + rng.normal(size=16)).tolist(), [])
        for i in range(count)
    ]


def expected_pairs(train, queries, k, metrics=(MANHATTAN, EUCLIDEAN)):
    return [
        (query[0], metric.name, rank, *neighbour)
        for query in queries
        for metric in metrics
        for rank, neighbour in enumerate(
            nearest(train, *query[2:], metric.power)[:k], 1
        )
    ]


@pytest.mark.parametrize(
    "layout", [{}, {"region_points": 20}, {"region_points": 100, "tile_points": 8}]
)
def test_mixed_search_matches_brute_force_with_ties_duplicates_and_skew(spark, layout):
    train = make_mixed_rows(240, 1)
    train += [(1000 + i, i % 2, *train[0][2:]) for i in range(100)] + [train[1]] * 30
    queries = make_mixed_rows(30, 2) + [
        (100 + i, 0, *train[i % 2][2:]) for i in range(15)
    ]
    queries += [(200, 0, [-5.0, 9.0], [UNSEEN_CODE, 3, UNSEEN_CODE])]
    index = NeighbourIndex.build(make_points_df(spark, train), 9, **layout)
    result = index.search(make_points_df(spark, queries), [MANHATTAN, EUCLIDEAN])
    assert_rows(result.pairs().select(PAIR_COLUMNS), expected_pairs(train, queries, 9))
    assert "CartesianProduct" not in get_physical_plan(
        result.lists
    ) and "NestedLoop" not in get_physical_plan(result.lists)


@pytest.mark.parametrize("offset", [0.0, 1e7])
@pytest.mark.parametrize(
    "layout",
    [
        {"region_points": 20},
        {"region_points": 100, "tile_points": 60, "ball_points": 3},
    ],
)
def test_dense_search_matches_brute_force_regardless_of_offset(spark, offset, layout):
    train = make_dense_rows(300, 1, offset)
    queries = make_dense_rows(25, 2, offset)
    index = NeighbourIndex.build(make_points_df(spark, train), 4, **layout)
    result = index.search(make_points_df(spark, queries), [MANHATTAN, EUCLIDEAN])
    assert_rows(result.pairs().select(PAIR_COLUMNS), expected_pairs(train, queries, 4))


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 1000),
    shape=st.tuples(st.sampled_from([1, 5, 600]), st.sampled_from([1, 3, 12])),
    scale=st.sampled_from([1e-11, 1e-5, 1 / 3, 7.1, 1e30]),
    k=st.sampled_from([1, 4, 30]),
    metric=st.sampled_from([MANHATTAN, EUCLIDEAN]),
)
def test_approximate_costs_preserve_exact_neighbours(seed, shape, scale, k, metric):
    rng, count = np.random.default_rng(seed), shape[0]
    points = Points(
        rng.integers(-3, 4, shape) * scale, rng.integers(125, 128, (count, 1))
    )
    query = Points(
        rng.integers(-4, 5, (1, shape[1])) * scale,
        rng.choice([UNSEEN_CODE, 126, 382], (1, 1)),
    )
    ids_per_point = rng.integers(1, 4, count)
    ids = rng.permutation(ids_per_point.sum())
    point_idx = np.repeat(np.arange(count), ids_per_point)
    table = pa.table(
        {
            "numbers": list(points.numbers),
            "codes": list(points.codes),
            "ids": list_column(ids, ids_per_point),
        }
    )

    tile = Tile(table, metric)
    result = tile.nearest(query, k, tile.radius(query, k))
    distances = metric.distances(query.take(0 * point_idx), points.take(point_idx))
    assert (
        result.other.tolist()
        == np.lexsort((ids, np.rint(distances * 1e9)))[:k].tolist()
    )


def test_most_regions_are_pruned_for_clustered_points(spark):
    train = make_dense_rows(1200, 1)
    regions = NeighbourIndex.build(
        make_points_df(spark, train), 3, region_points=40
    ).regions
    for _, _, vector, codes in make_dense_rows(10, 2):
        radius = nearest(train, vector, codes, 1)[2][2]
        bounds = regions.lower_bounds(
            Points(np.array([vector]), np.empty((1, 0), int)), MANHATTAN
        )[0]
        assert 0 < regions.sizes[bounds <= radius].sum() < len(train) / 3


@settings(max_examples=100, deadline=None, database=None)
@given(
    seed=st.integers(0, 1000),
    shape=st.tuples(st.sampled_from([2, 40, 300]), st.sampled_from([2, 3, 12])),
    scale=st.sampled_from([1e-11, 1 / 3, 1e30]),
    k=st.sampled_from([1, 4, 50]),
    metric=st.sampled_from(
        [MANHATTAN, EUCLIDEAN, Metric("euclidean", "blind", skipped_numbers=(0,))]
    ),
)
def test_ball_pruning_preserves_neighbours_and_ties(seed, shape, scale, k, metric):
    rng = np.random.default_rng(seed)
    queries = metric.view(
        Points(rng.integers(-4, 5, (6, shape[1])) * scale, np.zeros((6, 0), int))
    )
    ids_per_point = rng.integers(1, 3, shape[0])
    vectors = rng.integers(-3, 4, shape) * scale
    ids = list_column(rng.permutation(ids_per_point.sum()), ids_per_point)
    codes = list_column(np.zeros(0, int), 0 * ids_per_point)
    table = assign_balls(
        pa.table({"numbers": list(vectors), "codes": codes, "ids": ids}), 5
    ).sort_by("ball")
    ball_tile = BallTile(table, metric)
    flat_tile = Tile(table, metric)
    actual = ball_tile.nearest(queries, k, ball_tile.radius(queries, k))
    expected = flat_tile.nearest(queries, k, np.full(6, np.inf))
    assert np.array_equal(actual, expected)


def test_ball_bound_prunes_cluster_when_query_is_inside_bounding_box():
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=(300, 200))
    query = Points(np.full((1, 200), 2.0), np.zeros((1, 0), int))
    region = RegionStats.of_runs(cluster, np.array([0, 300]))
    box_bound = replace(region, radii=np.zeros((1, 0))).lower_bounds(query, EUCLIDEAN)
    assert (
        box_bound < 1
        and 100
        < region.lower_bounds(query, EUCLIDEAN)
        < np.square(cluster - 2).sum(axis=1).min()
    )


def test_reloaded_index_is_exact_and_prunes_most_clustered_vectors(spark, tmp_path):
    train = make_dense_rows(2400, 1)
    queries = make_dense_rows(12, 2)
    path = str(tmp_path / "points")
    metadata = NeighbourIndex.build(
        make_points_df(spark, train), 3, region_points=800, ball_points=50
    ).save(path)
    index = NeighbourIndex.load(spark, path, json.loads(json.dumps(metadata)))
    result = index.search(make_points_df(spark, queries), [MANHATTAN, EUCLIDEAN])
    assert_rows(result.pairs().select(PAIR_COLUMNS), expected_pairs(train, queries, 3))
    assert 0 < result.compared.value < 0.3 * 2 * len(train) * len(queries)


def test_skipping_features_is_equivalent_to_dropping_them(spark):
    train = make_mixed_rows(200, 1)
    queries = make_mixed_rows(20, 2)
    ablated_metric = Metric(
        "manhattan", "blind", skipped_numbers=(0,), skipped_codes=(2,)
    )
    result = NeighbourIndex.build(
        make_points_df(spark, train), 5, region_points=20
    ).search(make_points_df(spark, queries), [ablated_metric])
    ablated_train, ablated_queries = (
        [(*row[:2], row[2][1:], row[3][:2]) for row in rows]
        for rows in (train, queries)
    )
    assert_rows(
        result.pairs().select(PAIR_COLUMNS),
        expected_pairs(ablated_train, ablated_queries, 5, [ablated_metric]),
    )


def test_approximate_search_reaches_expected_recall_with_k_neighbours_per_query(spark):
    rng = np.random.default_rng(5)
    train, queries = (
        [(i, 0, rng.normal(size=12).tolist(), []) for i in range(count)]
        for count in (600, 150)
    )
    index = NeighbourIndex.build(make_points_df(spark, train), 5, region_points=25)
    result = index.search(make_points_df(spark, queries), [EUCLIDEAN], recall=0.85)
    approx_pairs = {(row.id, row.neighbour_id) for row in result.pairs().collect()}
    exact_pairs = {
        (row[0], row[3]) for row in expected_pairs(train, queries, 5, [EUCLIDEAN])
    }
    assert len(approx_pairs) == len(exact_pairs)
    assert 0.8 <= len(approx_pairs & exact_pairs) / len(exact_pairs) < 1


def test_vote_rates_match_majority_vote_per_k_and_ties_predict_negative(spark):
    train = make_mixed_rows(80, 1)
    queries = make_mixed_rows(60, 2)
    index = NeighbourIndex.build(make_points_df(spark, train), 6)

    def count_positive_votes(query, k):
        return sum(label for _, label, _ in nearest(train, *query[2:], 1)[:k])

    def compute_rates(k):
        error_count = sum(
            (2 * count_positive_votes(query, k) > k) != query[1] for query in queries
        )
        return (
            "manhattan",
            k,
            error_count,
            100 * error_count / 60,
            100 * sum(2 * count_positive_votes(query, k) > k for query in queries) / 60,
        )

    assert_rows(
        neighbours.vote_rates(index.search(make_points_df(spark, queries)), [1, 4, 5]),
        map(compute_rates, [1, 4, 5]),
    )
    votes_df = neighbours.majority_vote(
        index.search(make_points_df(spark, queries), k=4)
    ).select("id", "votes", "predicted")
    assert_rows(
        votes_df,
        [
            (
                query[0],
                count_positive_votes(query, 4),
                int(count_positive_votes(query, 4) > 2),
            )
            for query in queries
        ],
    )


def test_without_self_excludes_self_matches_but_keeps_duplicate_points(spark):
    points_df = make_points_df(
        spark, [(i, 0, [0.0], []) for i in range(4)] + [(4, 0, [1.0], [])]
    )
    pairs_df = (
        NeighbourIndex.build(points_df, 2).search(points_df).pairs(without_self=True)
    )
    assert_rows(
        pairs_df.select("id", "neighbour_id", "distance"),
        [(0, 1, 0.0), (1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0), (4, 0, 1.0)],
    )


def test_plurality_vote_breaks_ties_by_smallest_label(spark):
    pairs_df = spark.createDataFrame(
        [(1, label) for label in (7, 7, 3, 3, 1)], "id long, neighbour_label int"
    )
    assert_rows(neighbours.plurality_vote(pairs_df, ["id"]), [(1, 3, 2)])


def test_pair_distances_computes_each_metric(spark):
    train_df = make_points_df(
        spark, [(1, 0, [0.0, 0.0], [0, 2])] * 2 + [(2, 0, [9.0, 9.0], [1, 3])]
    )
    pairs_df = make_points_df(
        spark, [(7, 0, [3.0, -2.0], [1, UNSEEN_CODE])]
    ).withColumn("neighbour_id", lit(1).cast("long"))
    distances_df = neighbours.pair_distances(
        pairs_df,
        train_df,
        [MANHATTAN, EUCLIDEAN, Metric("manhattan", "part", (1,), (0,))],
    )
    assert_rows(
        distances_df.select("manhattan", "euclidean", "part"), [(8.0, 4.0, 4.0)]
    )


@pytest.mark.parametrize("recall", [None, 0.9])
def test_empty_query_set_returns_no_neighbours(spark, recall):
    index = NeighbourIndex.build(
        make_points_df(spark, make_mixed_rows(100, 1)), 3, region_points=20
    )
    assert index.search(make_points_df(spark, []), recall=recall).pairs().count() == 0


def test_rejects_unsupported_metric_and_out_of_range_k(spark):
    train_df = make_points_df(spark, make_mixed_rows(4, 1))
    with pytest.raises(ValueError, match="cosine"):
        Metric("cosine")
    with pytest.raises(ValueError, match="there are 4"):
        NeighbourIndex.build(train_df, 5)
    with pytest.raises(ValueError, match="from 1 to 2"):
        NeighbourIndex.build(train_df, 2).search(train_df, k=3)


def test_vote_rates_scan_each_neighbour_list_once_for_all_k(spark):
    train_df = make_points_df(
        spark,
        [(i, label, [float(i)], [0]) for i, label in enumerate([0, 1, 1, 0, 0, 1, 1])],
    )
    result = NeighbourIndex.build(train_df, 7).search(
        make_points_df(spark, [(9, 1, [0.0], [0])])
    )
    rates_df = neighbours.vote_rates(result, range(1, 8))
    assert "slice(" not in get_physical_plan(rates_df)
    assert_rows(
        rates_df.select("k", "errors"), [(k, int(k not in (3, 7))) for k in range(1, 8)]
    )
