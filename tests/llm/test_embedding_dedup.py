import numpy as np
import pytest

from fitloom.llm import queries, queries_sql
from fitloom.llm.embedding_dedup import QuantisedVectors, find_similar_embeddings
from fitloom.plans.partitioning import create_local_frame
from tests.llm.corpora import reference_connected_components
from tests.support import assert_matches_sql, assert_rows

SCHEMA = (
    "vec_id bigint, embedding array<double>, first string, digest string, tile string"
)


def pairwise_cosine_similarity(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def make_clustered_vectors():
    """Generate clusters with cosine similarities near 0.95. One repeated vector makes up a third of the rows."""
    rng = np.random.default_rng(0)
    clustered = np.repeat(rng.normal(size=(8, 16)), 25, axis=0) + rng.normal(
        0, 0.27, (200, 16)
    )
    return np.concatenate(
        [clustered * rng.uniform(0.01, 100, (200, 1)), np.tile(clustered[0], (100, 1))]
    )


@pytest.mark.parametrize("tile_vectors", [4096, 40, 9])
def test_matches_brute_force(spark, tile_vectors):
    vectors = make_clustered_vectors()
    adjacency = (pairwise_cosine_similarity(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    result_df = find_similar_embeddings(
        create_local_frame(spark, list(enumerate(vectors)), SCHEMA), 0.95, tile_vectors
    )
    assert_rows(
        result_df,
        [
            (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


def test_invalid_vectors_have_no_matches_and_threshold_is_exact(spark, either_plan):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    invalid_vectors = 2 * [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, make_unit_vector(0.95 + 1e-12, 1)),
        (3, make_unit_vector(0.95 - 1e-12, -1)),
        (4, [1.0]),
    ]
    result_df = find_similar_embeddings(
        create_local_frame(
            spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 5)], SCHEMA
        )
    )
    assert_rows(
        result_df,
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            *((vec_id, 0, vec_id, True) for vec_id in range(3, 17)),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_similar_embeddings(create_local_frame(spark, [], SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_quantisation_bound_is_tight_and_has_no_false_negatives(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_t(3, dimensions) + rng.normal(0, 0.4, (300, dimensions))
    similarities = pairwise_cosine_similarity(vectors)
    quantised = QuantisedVectors.of(vectors)
    threshold = np.median(similarities)
    is_candidate = np.zeros(similarities.shape, bool)
    for left, right in quantised.possible_pairs(quantised, threshold):
        is_candidate[left, right] = True
    assert is_candidate[similarities >= threshold].all()
    assert (
        similarities[is_candidate].min()
        > threshold - 4.1 * quantised.errors.max() - 1e-4
    )


def test_embedding_duplicates_query_matches_sql(spark, tiny):
    assert_matches_sql(
        queries.embedding_duplicates(spark, tiny),
        queries_sql.EMBEDDING_DUPLICATES,
        tiny,
    )
