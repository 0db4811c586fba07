"""Jobs that run a k-nearest-neighbour self-join on dense vectors, excluding self-matches."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from fitloom.jobs.results import JobResult
from fitloom.operators.neighbours import Metric, NeighbourIndex, plurality_vote
from fitloom.operators.neighbours.descent import find_approx_neighbours
from fitloom.plans.partitioning import create_local_frame, union_with_key
from fitloom.sources.embeddings import read_embeddings
from fitloom.sources.tables import Source

_NEIGHBOUR_SCHEMA = (
    "vec_id bigint, metric string, place int, neighbour_id bigint, distance double"
)
_VOTE_SCHEMA = "vec_id bigint, label int, predicted int, votes int"


def list_neighbours(
    spark: SparkSession,
    vectors: Source,
    k: int = 3,
    norms: Sequence[str] = ("euclidean", "manhattan"),
    recall: float | None = None,
) -> JobResult:
    """List each vector's k nearest neighbours per metric, using approximate search if a target ``recall`` is set."""
    distance_metrics = [Metric(norm) for norm in norms]
    points = read_embeddings(spark, vectors)
    if points.isEmpty():
        return JobResult(create_local_frame(spark, [], _NEIGHBOUR_SCHEMA))
    if recall is None:
        index = NeighbourIndex.build(points, k + 1, allow_fewer=True)
        pairs = index.search(points, distance_metrics).pairs(without_self=True)
        report = {}
    else:
        results = {
            metric.norm: find_approx_neighbours(points, k, metric.power, recall)
            for metric in distance_metrics
        }
        pairs = union_with_key(
            "metric", {norm: result.pairs for norm, result in results.items()}
        )
        report = {norm: result.findings for norm, result in results.items()}
    return JobResult(
        pairs.select(
            col("id").alias("vec_id"), "metric", "place", "neighbour_id", "distance"
        ),
        report,
    )


def classify(
    spark: SparkSession, vectors: Source, k: int = 41, norm: str = "manhattan"
) -> JobResult:
    """Classify each vector by plurality vote of its k nearest labelled neighbours; fail if it has fewer than k."""
    distance_metrics = [Metric(norm)]
    points = read_embeddings(spark, vectors)
    if points.isEmpty():
        return JobResult(create_local_frame(spark, [], _VOTE_SCHEMA))
    index = NeighbourIndex.build(points.where(col("label").isNotNull()), k + 1)
    pairs = index.search(points, distance_metrics).pairs(without_self=True)
    return JobResult(
        plurality_vote(pairs, ["id", "label"]).withColumnRenamed("id", "vec_id")
    )
