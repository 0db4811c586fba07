import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fitloom.llm import queries
from fitloom.llm.hard_negatives import Mining, mine_hard_negatives
from fitloom.llm.rtree import TopKResults, WindowQueries, RTree
from fitloom.plans.partitioning import create_local_frame
from tests.support import assert_rows, read_rows

SMALL_BATCH_CONFIG = Mining(leaf_points=2, tile_components=150, wave_bytes=12_000)


def make_embeddings_df(spark, rows):
    df = create_local_frame(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return df.withColumns(
        {
            name: lit("theirs")
            for name in ("vector", "given", "is_anchor", "tile", "x", "rank")
        }
    )


def reference_hard_negatives(rows, anchor_stride, config=Mining()):
    valid_rows = [
        (vec_id, np.array([math.floor(config.scale * x) for x in vector]), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, label)
        and vector
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (int(anchor @ vector), vec_id, label)
            for vec_id, vector, label in valid_rows
            if len(vector) == len(anchor)
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            entry
            for entry in scored
            if entry[2] == anchor_label and entry[1] != anchor_id
        ]
        negatives = [entry for entry in scored if entry[2] != anchor_label]
        for positive_score, positive_id, _ in positives[: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            hard_negatives = [
                (vec_id, positive_score, score)
                for score, vec_id, _ in negatives
                if low <= 100 * score <= high
            ]
            triplets += [
                (anchor_id, positive_id, rank, *entry)
                for rank, entry in enumerate(hard_negatives[: config.negatives], 1)
            ]
    return triplets


def run_search(ids, labels, vectors, window_queries, leaf_points):
    top_k = TopKResults(window_queries)
    serialised_tree = RTree.pack(ids, labels, vectors, leaf_points).to_bytes()
    RTree.from_bytes(serialised_tree).search(top_k, np.arange(len(window_queries.ids)))
    return top_k


@settings(max_examples=80, deadline=None, database=None)
@given(
    seed=st.integers(0, 1000),
    shape=st.tuples(st.sampled_from([1, 7, 700]), st.sampled_from([1, 2, 9])),
    spread=st.sampled_from([1, 3, 128, 10**6]),
    same_label=st.booleans(),
)
def test_rtree_returns_top_k_for_each_score_window(seed, shape, spread, same_label):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(shape[0])
    labels = rng.integers(0, 3, shape[0])
    vectors = rng.integers(-spread, spread + 1, shape)
    scores = vectors[:5] @ vectors.T
    lows, highs = np.sort(
        rng.choice(scores.ravel(), (2, len(scores), 3)), axis=0
    ).astype(float)
    window_queries = WindowQueries(
        ids[:5], labels[:5], vectors[:5].astype(float), lows, highs, same_label, 4
    )
    top_k = run_search(ids, labels, vectors, window_queries, leaf_points=2)
    for anchor, window in np.ndindex(lows.shape):
        anchor_scores = scores[anchor]
        is_eligible = ((labels == labels[anchor]) == same_label) & (ids != ids[anchor])
        in_window = (
            is_eligible
            & (lows[anchor, window] <= anchor_scores)
            & (anchor_scores <= highs[anchor, window])
        )
        actual = top_k.ids[anchor, window][np.isfinite(top_k.scores[anchor, window])]
        assert (
            actual.tolist()
            == ids[in_window][np.lexsort((ids[in_window], -anchor_scores[in_window]))][
                :4
            ].tolist()
        )


@pytest.mark.parametrize(
    ("low", "high"),
    [(-np.inf, np.inf), (1e5, 1.1e5)],
    ids=["below the k-th", "outside a window"],
)
def test_rtree_prunes_most_clustered_points(low, high):
    rng, count = np.random.default_rng(1), 8000
    vectors = rng.integers(-250, 250, (40, 8))[np.arange(count) % 40] + rng.integers(
        -5, 6, (count, 8)
    )
    ids = np.arange(count)
    labels = np.zeros(count, int)
    ones = np.ones((80, 1))
    window_queries = WindowQueries(
        ids[:80],
        labels[:80],
        vectors[:80].astype(float),
        low * ones,
        high * ones,
        True,
        5,
    )
    assert (
        0
        < run_search(ids, labels, vectors, window_queries, leaf_points=16).scored
        < 0.2 * 80 * count
    )


def test_triplets_match_brute_force_with_ties_skew_and_edge_cases(spark, either_plan):
    rng = np.random.default_rng(2)
    rows = [
        (vec_id, (rng.integers(-3, 4, 4) / 7).tolist(), int(rng.integers(3)))
        for vec_id in range(-40, 200)
    ]
    rows += [
        (vec_id, [0.4, 0.4, -0.1, 0.0], vec_id % 4 // 3) for vec_id in range(200, 320)
    ]
    edge_cases = [
        None,
        [],
        [0.1, None, 0.1, 0.1],
        [math.nan] * 4,
        [math.inf, 0.0, 0.0, 0.0],
        [0.0] * 4,
    ]
    rows += [(400 + 10 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [(500, [1.0] * 4, None), (None, [1.0] * 4, 1), (510, [0.3] * 4, 99)]
    rows += [
        (600, [1.0], 0),
        (601, [1.0], 0),
        (602, [0.9], 1),
        (603, [-1.0], 0),
        (604, [-0.9], 1),
    ]
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, rows + rows[:30]),
        col("vec_id") % 10 == 0,
        SMALL_BATCH_CONFIG,
    )
    assert_rows(result_df, reference_hard_negatives(rows, 10))


def test_custom_config_matches_brute_force_on_embeddings_table(spark, medium):
    config = replace(
        Mining(), positives=2, negatives=7, low_percent=50, high_percent=95, scale=100
    )
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(medium, "embeddings")
    ]
    result_df = mine_hard_negatives(
        queries.read_table(spark, medium, "embeddings"), col("vec_id") % 50 == 0, config
    )
    assert result_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
    assert_rows(result_df, reference_hard_negatives(rows, 50, config))


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 1)]])
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(make_embeddings_df(spark, rows), col("vec_id") == 0).count()
        == 0
    )


def test_rejects_vectors_too_large_for_exact_scores_and_invalid_config(spark):
    with pytest.raises(Exception, match="Vector 3 is too large"):
        mine_hard_negatives(make_embeddings_df(spark, [(3, [1e30], 0)]), lit(True))
    with pytest.raises(ValueError, match="window"):
        Mining(low_percent=101)
