"""Distributed k-nearest-neighbour join.

Training rows are partitioned into regions. An exact search shuffles each query twice: first to its closest
region, whose k-th nearest row bounds the search radius, and then to only the regions that intersect that
radius (following Lu, Shen, Chen and Ooi, 2012). Each local search returns at most k candidates, which are then
merged per query. Dense vectors are further partitioned into balls, which the local search prunes where possible.

Duplicates are cheap: identical queries are searched once, and identical training rows are deduplicated into one
point that keeps only the k rows that can ever be selected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rand,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from fitloom.functions.values import collection_literal, named
from fitloom.operators.neighbours.balls import MAX_BALL_POINTS, assign_balls
from fitloom.operators.neighbours.cohorts import MAX_COHORT_NUMERIC_FEATURES
from fitloom.operators.neighbours.metric import MANHATTAN, Metric, Points
from fitloom.operators.neighbours.regions import (
    MAX_SPLIT_DIMENSIONS,
    RegionStats,
    region_column,
)
from fitloom.operators.neighbours.tasks import (
    LIST_SCHEMA,
    PACKED_SCHEMA,
    PROBE_KEY,
    ROUTE_SCHEMA,
    SearchTasks,
)
from fitloom.operators.neighbours.visits import (
    explode_range,
    queries_per_lane,
    lookup_by_region,
    search_regions,
)
from fitloom.plans.batches import to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.joins import chained_lookup_join, lookup_join

POINT_COLUMNS = ["numbers", "codes"]
TILE_POINTS = 32_768

_REGION_POINTS = 6144
_CALIBRATION_QUERIES = 160
# With fewer balls than this, ball partitioning costs more than it saves.
_MIN_BALLS = 8


class Queries(NamedTuple):
    """Query rows and their distinct points. Independent of the index, so they can be computed while it is built."""

    rows: DataFrame
    points: SizedFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        return cls(df, _assign_point_ids(df.select(*POINT_COLUMNS).distinct()))


@dataclass(frozen=True)
class Neighbours:
    """Search results for each distinct query point.

    ``lists`` has ``point_id``, ``metric`` and the arrays ``neighbour_ids``, ``labels`` and ``distances``, nearest
    first. ``compared`` counts the point pairs compared so far, including those from re-executed tasks.
    """

    queries: DataFrame
    points: SizedFrame
    lists: DataFrame
    k: int
    compared: Accumulator

    def query_rows(self) -> DataFrame:
        """Return the query rows with their ``point_id``."""
        if self.points.fits_broadcast:
            return lookup_join(self.queries, self.points, POINT_COLUMNS)
        # Sorting by arrays is slow. With a hash as the leading join key, arrays are compared only when hashes match.
        point_hash = xxhash64(*POINT_COLUMNS).alias("_point_hash")
        queries_df = self.queries.select("*", point_hash)
        points = self.points.select("*", point_hash)
        return chained_lookup_join(
            queries_df, points, ["_point_hash", *POINT_COLUMNS]
        ).drop("_point_hash")

    def per_query(self, per_point_df: DataFrame) -> DataFrame:
        """Join per-point results derived from ``lists`` back to the query rows."""
        return lookup_join(
            self.query_rows(), materialize_with_stats(per_point_df), "point_id"
        ).drop("point_id")

    def pairs(self, without_self: bool = False) -> DataFrame:
        """Return ``neighbour_id``, ``neighbour_label`` and ``distance`` per query row, metric and 1-based ``place``.

        With ``without_self``, return the first ``k - 1`` neighbours whose ``id`` differs from the query row's.
        """
        entries = arrays_zip("neighbour_ids", "labels", "distances")
        if without_self:
            entries = F.slice(
                F.filter(entries, lambda entry: entry.neighbour_ids != col("id")),
                1,
                self.k - 1,
            )
        query_cols = [*map(named, self.queries.columns), "metric"]
        exploded_df = self.per_query(self.lists).select(
            *query_cols, posexplode(entries).alias("_at", "_entry")
        )
        return exploded_df.select(
            *query_cols,
            (col("_at") + 1).alias("place"),
            col("_entry.neighbour_ids").alias("neighbour_id"),
            col("_entry.labels").alias("neighbour_label"),
            col("_entry.distances").alias("distance"),
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """Index of distinct training points that supports searches for up to ``k`` neighbours.

    Each point has a ``region``, a ``tile`` within that region, a ``ball`` within that tile, and ``members``: the id
    and label of its first k rows. ``tiles`` holds the number of tiles per region.
    """

    points: DataFrame
    regions: RegionStats
    tiles: np.ndarray
    k: int

    @classmethod
    def build(
        cls,
        train: DataFrame,
        k: int,
        *,
        allow_fewer: bool = False,
        approximate: bool = False,
        region_points: int | None = None,
        tile_points: int = TILE_POINTS,
        ball_points: int = MAX_BALL_POINTS,
    ) -> Self:
        """Index rows with ``id``, an integer ``label``, ``numbers`` and ``codes``. Duplicate rows count separately.

        Raises ValueError with fewer than k rows, unless ``allow_fewer`` is set. If ``region_points`` is omitted,
        the region size is tuned for exact search, or for approximate search when ``approximate`` is set.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}.")
        points = _deduplicate_points(train, k)
        num_members, num_numeric, num_categorical = (
            points.totals[name] or 0 for name in ("members", *POINT_COLUMNS)
        )
        if num_members < (1 if allow_fewer else k):
            raise ValueError(
                f"{k} neighbours need as many training rows, but there are {num_members}."
            )
        if not num_numeric + num_categorical:
            raise ValueError("Neighbour search needs at least one feature.")

        region_points = max(
            region_points or _target_region_size(points, approximate, tile_points),
            2 * k,
        )
        region = region_column(
            points, math.ceil(points.rows / region_points), num_numeric, num_categorical
        )
        assigned_df = points.frame.withColumn("region", region)
        regions = RegionStats.single(points.rows, num_numeric, num_categorical)
        if points.rows > region_points:
            assigned_df = materialize(assigned_df)
            regions = RegionStats.summarise(assigned_df, num_numeric, num_categorical)
        region_indices = np.searchsorted(
            regions.labels, np.arange(regions.labels.max() + 1)
        )
        tile_counts = np.ceil(regions.sizes / tile_points)
        tiled_df = assigned_df.withColumn(
            "region", lookup_by_region(region_indices)
        ).withColumn("tile", pmod("hash", lookup_by_region(tile_counts)))
        if num_categorical or points.rows < _MIN_BALLS * ball_points:
            return cls(tiled_df.withColumn("ball", lit(0)), regions, tile_counts, k)
        schema = StructType([*tiled_df.schema, StructField("ball", IntegerType())])
        by_tile = tiled_df.repartition(
            int(tile_counts.sum()), "region", "tile"
        ).groupBy("region", "tile")
        return cls(
            materialize(
                by_tile.applyInArrow(
                    lambda tile: assign_balls(tile, ball_points), schema
                )
            ),
            regions,
            tile_counts,
            k,
        )

    def save(self, path: str) -> dict[str, Any]:
        """Write the points to ``path`` and return the index metadata for a manifest."""
        self.points.write.parquet(path)
        regions = {
            name: summary.tolist() for name, summary in vars(self.regions).items()
        }
        return {"regions": regions, "tiles": self.tiles.tolist(), "k": self.k}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        """Load an index written by `save`."""
        regions = RegionStats(
            **{name: np.array(summary) for name, summary in metadata["regions"].items()}
        )
        return cls(
            spark.read.parquet(path),
            regions,
            np.array(metadata["tiles"]),
            metadata["k"],
        )

    @property
    def rows(self) -> DataFrame:
        """The training rows that can be neighbours, with their ``region``."""
        return self.points.select(inline("members"), *POINT_COLUMNS, "region")

    def search(
        self,
        queries: DataFrame | Queries,
        metrics: Sequence[Metric] = (MANHATTAN,),
        *,
        k: int | None = None,
        recall: float | None = None,
    ) -> Neighbours:
        """Find the k nearest training rows of every query under each metric, in one pass for all metrics.

        The search is exact unless ``recall`` is given. Then every query visits only its closest few regions:
        as many as a trial on sampled queries needed to find that share of their true neighbours.
        """
        if len({metric.name for metric in metrics}) != len(metrics) or not metrics:
            raise ValueError("Give at least one metric, and none twice.")
        k = self.k if k is None else k
        if not 1 <= k <= self.k:
            raise ValueError(f"This index serves k from 1 to {self.k}, not {k}.")
        queries, points = (
            queries if isinstance(queries, Queries) else Queries.of(queries)
        )
        tasks = SearchTasks(
            self.regions,
            tuple(metrics),
            k,
            queries.sparkSession.sparkContext.accumulator(0),
        )
        if recall is None or self.regions.count == 1:
            routes_df = self._exact_routes(points, tasks)
        else:
            route_fn = partial(
                tasks.route_to_closest, count=self._regions_for(recall, queries, tasks)
            )
            routes_df = materialize(
                _build_probes(points, tasks).mapInArrow(route_fn, ROUTE_SCHEMA)
            )
        probe_counts = (
            np.array([points.rows * len(metrics)], float)
            if self.regions.count == 1
            else None
        )
        return Neighbours(
            queries,
            points,
            self._lists(routes_df, tasks, probe_counts).drop("metric_no"),
            k,
            tasks.compared,
        )

    def _lane_size(self, k: int) -> int:
        return queries_per_lane(
            self.regions.mean.shape[1] + self.regions.masks.shape[1], k
        )

    def _exact_routes(self, points: SizedFrame, tasks: SearchTasks) -> DataFrame:
        if self.regions.count == 1:
            return _build_probes(points, tasks).withColumns(
                {"radius": lit(math.inf), "regions": array(lit(0))}
            )
        initial_routes_df = materialize(
            _build_probes(points, tasks).mapInArrow(tasks.route_home, ROUTE_SCHEMA)
        )
        tile_counts = np.ones_like(self.tiles)
        tile_sizes = self.regions.sizes / self.tiles
        lane_size = self._lane_size(tasks.k)
        route_fn = tasks.route_within_radius
        num_metrics = len(tasks.metrics)
        return materialize(
            search_regions(
                initial_routes_df,
                self.points,
                tile_counts,
                tile_sizes,
                lane_size,
                route_fn,
                ROUTE_SCHEMA,
                num_metrics,
            )
        )

    def _lists(
        self,
        routes_df: DataFrame,
        tasks: SearchTasks,
        probe_counts: np.ndarray | None = None,
    ) -> DataFrame:
        tile_sizes = self.regions.sizes / self.tiles
        lane_size = self._lane_size(tasks.k)
        needs_merge = self.tiles.sum() > 1
        search_fn, schema = (
            (tasks.packed_in_tile, PACKED_SCHEMA)
            if needs_merge
            else (tasks.nearest_in_tile, LIST_SCHEMA)
        )
        neighbours_df = search_regions(
            routes_df,
            self.points,
            self.tiles,
            tile_sizes,
            lane_size,
            search_fn,
            schema,
            len(tasks.metrics),
            probe_counts,
        )
        if needs_merge:
            sorted_df = neighbours_df.repartition("point_id").sortWithinPartitions(
                *PROBE_KEY
            )
            neighbours_df = sorted_df.mapInArrow(tasks.merge_lists, LIST_SCHEMA)
        metric_names = collection_literal(
            [metric.name for metric in tasks.metrics], "array<string>"
        )
        return neighbours_df.withColumn("metric", metric_names[col("metric_no")])

    def _regions_for(
        self, recall: float, queries_df: DataFrame, tasks: SearchTasks
    ) -> int:
        """Estimate from sampled query rows how many of the closest regions must be searched to reach ``recall``."""
        if not 0 < recall <= 1:
            raise ValueError(f"Recall lies above 0 and at most at 1, not at {recall}.")
        sample_points = _assign_point_ids(
            queries_df.select(*POINT_COLUMNS, rand(0).alias("_draw"))
            .orderBy("_draw")
            .limit(_CALIBRATION_QUERIES)
        )
        exact_df = self._lists(self._exact_routes(sample_points, tasks), tasks)
        ground_truth = materialize_with_stats(
            exact_df.select(*PROBE_KEY, explode("neighbour_ids").alias("neighbour_id"))
        )
        neighbour_regions_df = self.rows.select(
            col("id").alias("neighbour_id"), "region"
        ).distinct()
        matches = lookup_join(
            neighbour_regions_df, ground_truth, "neighbour_id"
        ).toArrow()
        if not len(matches):
            return 1
        sample = sample_points.frame.toArrow().sort_by("point_id")
        region_distances = np.stack(
            [
                self.regions.remoteness(m.view(Points.of(sample)), m)
                for m in tasks.metrics
            ]
        )
        ranks = region_distances.argsort(axis=2, kind="stable").argsort(axis=2)
        query_indices = np.searchsorted(
            to_vector(sample["point_id"]), to_vector(matches["point_id"])
        )
        regions_needed = (
            ranks[
                to_vector(matches["metric_no"]),
                query_indices,
                to_vector(matches["region"]),
            ]
            + 1
        )
        return int(np.quantile(regions_needed, recall, method="higher"))


def _deduplicate_points(train: DataFrame, k: int) -> SizedFrame:
    """Group rows into distinct points with up to k members. Totals hold the member count and feature array lengths."""
    hashed_df = train.select(
        col("id").cast("long"),
        col("label").cast("int"),
        *POINT_COLUMNS,
        xxhash64(*POINT_COLUMNS).alias("hash"),
    )
    # Spark also applies this limit before the shuffle, so a hot key shuffles only k rows per partition.
    row_number = F.row_number().over(
        Window.partitionBy("hash", *POINT_COLUMNS).orderBy("id")
    )
    top_k_df = hashed_df.withColumn("place", row_number).where(col("place") <= k)
    points_df = top_k_df.groupBy("hash", *POINT_COLUMNS).agg(
        collect_list(struct("id", "label")).alias("members")
    )
    return materialize_with_stats(
        points_df,
        members=F.sum(size("members")),
        **{name: F.max(size(name)) for name in POINT_COLUMNS},
    )


def _target_region_size(points: SizedFrame, approximate: bool, tile_points: int) -> int:
    if approximate:
        return 3 * math.isqrt(points.rows)
    # Routing costs more than it saves if all points fit in one tile.
    if points.rows <= tile_points:
        return tile_points
    # These tiles have neither a cohort nor a ball index, so searching one requires a full scan.
    if (
        points.totals["codes"]
        and points.totals["numbers"] > MAX_COHORT_NUMERIC_FEATURES
    ):
        return _REGION_POINTS
    # Splits produce uneven regions, and a region that overflows its tile is searched twice. In high dimensions
    # bounding boxes prune little, so use large regions there to reduce query replication.
    return (
        tile_points * 3 // 5
        if points.totals["numbers"] <= MAX_SPLIT_DIMENSIONS
        else tile_points
    )


def _assign_point_ids(points_df: DataFrame) -> SizedFrame:
    # Fresh aliases avoid ambiguous columns in a cogroup when queries and training rows come from the same table.
    return materialize_with_stats(
        points_df.select(monotonically_increasing_id(), *POINT_COLUMNS).toDF(
            "point_id", *POINT_COLUMNS
        )
    )


def _build_probes(points: SizedFrame, tasks: SearchTasks) -> DataFrame:
    return points.frame.withColumn("metric_no", explode_range(lit(len(tasks.metrics))))
