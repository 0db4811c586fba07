"""SQL queries for exact, brute-force nearest-neighbour search over embeddings."""

_VALID_VECTORS_CTE = """
    sound AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    usable AS (
        SELECT * FROM sound
        WHERE len(v) = (SELECT len(v) AS n FROM sound GROUP BY n ORDER BY count(*) DESC, n LIMIT 1))"""
_DISTANCES = {
    "euclidean": "list_distance(q.v, t.v)",
    "manhattan": "list_sum(list_transform(list_zip(q.v, t.v), lambda pair: abs(pair[1] - pair[2])))",
}


def _ranked(metric: str, join_condition: str = "true") -> str:
    return f"""
        SELECT q.vec_id, q.label, '{metric}' AS metric, t.vec_id AS neighbour_id, t.label AS vote,
               {_DISTANCES[metric]} AS distance,
               row_number() OVER (PARTITION BY q.vec_id ORDER BY round(distance, 9), t.vec_id)::INT AS place
        FROM usable q JOIN usable t ON q.vec_id <> t.vec_id AND {join_condition}"""


NEAREST_NEIGHBOURS = f"""
    WITH {_VALID_VECTORS_CTE}
    SELECT vec_id, metric, place, neighbour_id, distance
    FROM ({_ranked("euclidean")} UNION ALL {_ranked("manhattan")}) WHERE place <= 3"""

KNN_CLASSIFY = f"""
    WITH {_VALID_VECTORS_CTE}
    SELECT vec_id, label, vote AS predicted, count(*)::INT AS votes
    FROM ({_ranked("manhattan", "t.label IS NOT NULL")}) WHERE place <= 41
    GROUP BY vec_id, label, vote
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY votes DESC, vote) = 1"""
