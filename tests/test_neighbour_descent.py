import numpy as np
import pyarrow as pa

from fitloom.operators.neighbours import descent


def test_single_seeding_round_reaches_target_recall_on_large_input(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(4500, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    monkeypatch.setattr(descent, "_MOST_SEEDINGS", 1)
    monkeypatch.setattr(descent, "_STALLED_BELOW", 1.0)
    points_df = spark.createDataFrame(
        pa.table({"id": np.arange(4500), "numbers": list(vectors)})
    )
    pairs = descent.find_approx_neighbours(points_df, 3, 2, 0.9).pairs.toPandas()
    exact_distances = np.linalg.norm(
        vectors[pairs["id"]] - vectors[pairs["neighbour_id"]], axis=1
    )
    kth_distances = np.sqrt(np.partition(2 - 2 * vectors @ vectors.T, 3, axis=1)[:, 3])
    assert (
        len(pairs.drop_duplicates(["id", "neighbour_id"])) == 3 * 4500
        and exact_distances.min() > 0
    )
    assert (
        np.allclose(pairs["distance"], exact_distances, rtol=1e-12)
        and (exact_distances <= kth_distances[pairs["id"]] + 1e-9).mean() >= 0.9
    )
