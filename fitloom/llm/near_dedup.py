"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles, using SetSketch.

1. Sketch each document's shingles. Documents with identical sets are linked and reduced to one representative.
2. Assign documents that match on a band of registers to the same locality-sensitive hashing (LSH) bucket.
3. Compare the documents in each bucket in tiles of bounded size. A joint likelihood estimate prunes pairs that
   cannot reach the threshold, and the remaining candidates are verified on their full shingle sets.

Tasks emit only group members and one edge per member, never all pairs. Members of a large bucket are first compared
via its leader, which connects a large cluster of near duplicates in linear time. If a bucket still needs many tiles,
for example due to boilerplate, documents with too many unique shingles to match anything are pruned. Tiles then cover
every pair that still spans two components, so buckets are never truncated.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from fitloom.llm.arrays import (
    TextBuffer,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
    split_batches,
)
from fitloom.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from fitloom.llm.corpus import Corpus, join_by_id
from fitloom.llm.set_sketch import SetSketch
from fitloom.llm.shingles import ShingleSets
from fitloom.llm.spans import mark_copies, new_spans, resolve_spans, total_length
from fitloom.plans.batches import to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import estimate_num_tasks

_LARGE_BUCKET_SIZE = 8
_MANY_TILES = 8
_PAIRS_PER_CHUNK = 1 << 14
_DOCUMENTS_PER_TASK = 20_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the default bands, the false negative rate is 3 in a million at 80% and below 1 in 10^12 at 90%.
    A tile holds about ``tile_documents`` documents, or fewer if they reach ``tile_shingles`` shingles in total.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_registers: int = 5
    tile_documents: int = 256
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 100 percent."
            )

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept`` for each document.

    ASCII letters are lower-cased. A text shorter than a shingle counts as one shingle. Null texts and texts without
    words have no shingles and never match. See `Corpus` for the handling of null and duplicate ids. Empty input
    returns no rows.
    """
    search = _Search.over(Corpus.of(docs), similarity)
    clustered = with_component(
        search.sketches.select("doc_id", "n_shingles"), search.components(), "doc_id"
    )
    return clustered.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with their original columns."""
    corpus = Corpus.of(docs)
    duplicate_ids = (
        _Search.over(corpus, similarity)
        .components()
        .select(col("node").alias("doc_id"))
    )
    return corpus.restore(
        join_by_id(corpus.frame, duplicate_ids, "doc_id", "left_anti")
    )


@dataclass(frozen=True)
class _Search:
    corpus: Corpus
    similarity: SimilarityConfig
    sketches: DataFrame

    @classmethod
    def over(cls, corpus: Corpus, similarity: SimilarityConfig) -> "_Search":
        schema = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
        return cls(
            corpus,
            similarity,
            materialize(
                corpus.texts.mapInArrow(partial(_compute_sketches, similarity), schema)
            ),
        )

    def components(self) -> SizedFrame:
        components = self._equal_sets()
        members = self._bucket_members(components)
        prev_unmerged = math.inf
        is_pruned = False
        for iteration in count():
            buckets = self._open_buckets(members, iteration)
            active_members = lookup_join(members, buckets, "bucket")
            if 0 < 2 * (buckets.totals["crowd"] or 0) <= prev_unmerged:
                prev_unmerged = buckets.totals["crowd"]
                components = self._connect(
                    components, _build_leader_groups(active_members.where("crowded"))
                )
                members = with_component(
                    members.drop("component_id"), components, "doc_id"
                )
            elif buckets.totals["costly"] and not is_pruned:
                members = self._thin_out(active_members).select(*members.columns)
                prev_unmerged = math.inf
                is_pruned = True
            else:
                return (
                    self._connect(components, _build_tile_pair_groups(active_members))
                    if buckets.rows
                    else components
                )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        """Coalesce a DataFrame of ids, which needs far fewer partitions than a session sized for the texts provides."""
        return df.coalesce(
            estimate_num_tasks(
                df.sparkSession, self.corpus.documents, _DOCUMENTS_PER_TASK
            )
        )

    def _equal_sets(self) -> SizedFrame:
        digests = self.sketches.where(col("n_shingles") > 0).select(
            col("doc_id").alias("node"), "digest"
        )
        roots = digests.groupBy("digest").agg(
            F.min("node").alias("root"), F.count("*").alias("copies")
        )
        duplicates = lookup_join(
            digests,
            materialize_with_stats(self._narrowed(roots.where(col("copies") > 1))),
            "digest",
        )
        return materialize_with_stats(
            duplicates.where(col("node") != col("root")).select("node", "root")
        )

    def _bucket_members(self, duplicates: SizedFrame) -> DataFrame:
        """Return the deduplicated members of non-singleton buckets, each with its ``load`` as a fraction of a tile."""
        config = self.similarity
        band_bytes = 2 * self.similarity.band_registers
        distinct = join_by_id(
            self.sketches,
            duplicates.select(col("node").alias("doc_id")),
            "doc_id",
            "left_anti",
        )
        load = least(
            greatest(
                col("n_shingles") / config.tile_shingles, lit(1 / config.tile_documents)
            ),
            lit(1),
        )
        bucket = xxhash64(
            "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
        )
        banded = (
            distinct.where(col("n_shingles") > 0)
            .withColumn("band", explode(sequence(lit(0), lit(config.bands - 1))))
            .select("doc_id", "band", bucket.alias("bucket"), load.alias("load"))
        )
        shared_buckets = (
            banded.groupBy("bucket").count().where(col("count") > 1).select("bucket")
        )
        members = materialize(
            lookup_join(
                banded,
                materialize_with_stats(self._narrowed(shared_buckets)),
                "bucket",
                "left_semi",
            )
        )
        return self._narrowed(members).withColumns(
            {"component_id": col("doc_id"), "n_own": lit(0)}
        )

    def _open_buckets(self, members: DataFrame, iteration: int) -> SizedFrame:
        """Return multi-component buckets, each with its largest component (``main``) and a ``leader`` from it."""
        # Prefer documents with fewer unique shingles, as they match more often. Ties are re-randomized each iteration.
        priority = F.hash("doc_id", lit(iteration)) - col("n_own") * 2**32
        component_stats = members.groupBy("bucket", "component_id").agg(
            F.count("*").alias("size"),
            F.sum("load").alias("load"),
            F.max(priority).alias("draw"),
            max_by("doc_id", priority).alias("leader"),
        )
        buckets = component_stats.groupBy("bucket").agg(
            F.sum("size").alias("size"),
            F.sum("load").alias("load"),
            F.max(struct("size", "draw", "component_id", "leader", "load")).alias(
                "main"
            ),
        )
        n_unmerged = col("size") - col("main.size")
        active_buckets = buckets.where(n_unmerged > 0).select(
            "bucket",
            "main.leader",
            col("main.component_id").alias("main"),
            col("load").alias("total_load"),
            col("main.load").alias("main_load"),
            n_unmerged.alias("outsiders"),
            (n_unmerged >= _LARGE_BUCKET_SIZE).alias("crowded"),
            (col("load") - col("main.load") > _MANY_TILES).alias("costly"),
        )
        large_bucket_unmerged = F.sum(when(col("crowded"), col("outsiders")))
        return materialize_with_stats(
            self._narrowed(active_buckets),
            crowd=large_bucket_unmerged,
            costly=F.max("costly"),
        )

    def _thin_out(self, members: DataFrame) -> DataFrame:
        """Compute ``n_own`` and prune the members of costly buckets that cannot reach the similarity threshold.

        ``n_own`` counts the shingles unique to a document across all costly buckets. These bound the similarity: they
        are never in a pair's intersection, but those of both documents are in its union.
        """
        ids = materialize_with_stats(
            self._narrowed(members.where("costly").select("doc_id").distinct())
        )
        sizes = join_by_id(self.sketches.select("doc_id", "n_shingles"), ids, "doc_id")
        sizes = materialize_with_stats(sizes, shingles=F.sum("n_shingles"))
        texts = join_by_id(self.corpus.texts, ids, "doc_id")
        generate_spans = partial(_generate_shingle_spans, self.similarity)
        shared_spans = resolve_spans(
            texts, generate_spans, mark_copies, sizes.totals["shingles"]
        ).withColumnRenamed("owner", "doc_id")
        n_unique = (col("n_shingles") - coalesce(total_length(), lit(0))).alias("n_own")
        unique_counts = materialize_with_stats(
            self._narrowed(
                sizes.frame.join(shared_spans, "doc_id", "left").select(
                    "doc_id", "n_shingles", n_unique
                )
            )
        )

        with_counts = join_by_id(members.drop("n_own"), unique_counts, "doc_id", "left")
        bucket_minimums = (
            with_counts.where("costly")
            .groupBy("bucket")
            .agg(F.min("n_own").alias("fewest"))
        )
        with_minimums = lookup_join(
            with_counts,
            materialize_with_stats(self._narrowed(bucket_minimums)),
            "bucket",
            "left",
        )
        max_intersection = col("n_shingles") - col("n_own")
        min_union = col("n_shingles") + col("fewest")
        candidates = with_minimums.where(
            ~col("costly")
            | (100 * max_intersection >= self.similarity.percent * min_union)
        )
        return materialize(candidates.fillna({"n_own": 0}))

    def _connect(
        self, components: SizedFrame, comparison_groups: DataFrame
    ) -> SizedFrame:
        """Find candidates in each group from their sketches, verify them, and merge the edges into ``components``."""
        sketches = self.sketches.select("doc_id", "n_shingles", "registers")
        member_sketches = join_by_id(
            sketches,
            materialize_with_stats(self._narrowed(comparison_groups)),
            "doc_id",
        )
        member = struct("doc_id", "component_id", "side", "n_shingles", "registers")
        sketch_groups = member_sketches.groupBy("meeting", "band").agg(
            collect_list(member).alias("seats")
        )
        schema = "meeting bigint, first bigint, doc_id bigint"
        candidates = materialize_with_stats(
            self._narrowed(sketch_groups).mapInArrow(
                partial(_find_candidate_groups, self.similarity), schema
            )
        )

        texts = join_by_id(self.corpus.texts, candidates, "doc_id")
        candidate_groups = texts.groupBy("meeting", "first").agg(
            sort_array(collect_list(struct("doc_id", "text"))).alias("members"),
            F.sum(octet_length("text")).alias("bytes"),
        )
        edges = self._narrowed(candidate_groups).mapInArrow(
            partial(_verify_candidates, self.similarity), "node bigint, root bigint"
        )
        return connected_components(edges.unionByName(components.frame))


def _tile_id(n_tiles: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_tiles)


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Group each document outside a main component with the one leader it shares the most buckets with."""
    group_id = xxhash64("bucket", _tile_id(ceil("total_load")))
    votes = (
        members.where(col("component_id") != col("main"))
        .groupBy("doc_id", "component_id", "leader", "main")
        .agg(F.count("*").alias("votes"), min_by(group_id, "band").alias("meeting"))
    )
    best_leader = F.max(struct("votes", "meeting", "leader", "main")).alias("choice")
    assignments = votes.groupBy("doc_id", "component_id").agg(best_leader)
    leader = struct(
        col("choice.leader").alias("doc_id"), col("choice.main").alias("component_id")
    )
    group_members = assignments.select(
        "choice.meeting", inline(array(struct("doc_id", "component_id"), leader))
    )
    return group_members.distinct().withColumns({"band": lit(0), "side": lit(0)})


def _build_tile_pair_groups(members: DataFrame) -> DataFrame:
    """Build a comparison group for each pair of tiles in a bucket.

    The main component's tiles are numbered last and are not paired with each other.
    """
    is_split = col("total_load") > 1
    n_other_tiles = greatest(ceil(col("total_load") - col("main_load")), lit(1))
    n_main_tiles = when(is_split, ceil("main_load")).otherwise(0)
    in_main_tile = is_split & (col("component_id") == col("main"))
    tiled = members.withColumn(
        "tile",
        when(in_main_tile, n_other_tiles + _tile_id(n_main_tiles)).otherwise(
            _tile_id(n_other_tiles)
        ),
    )
    partner_tiles = sequence(
        lit(0),
        when(in_main_tile, n_other_tiles).otherwise(n_other_tiles + n_main_tiles) - 1,
    )
    return tiled.withColumn("partner", explode(partner_tiles)).select(
        xxhash64("bucket", least("tile", "partner"), greatest("tile", "partner")).alias(
            "meeting"
        ),
        "doc_id",
        "component_id",
        "band",
        signum(col("tile") - col("partner")).cast("int").alias("side"),
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        bounds = pairwise(counts_to_offsets(sets.sizes).tolist())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "digest": [
                    hashlib.sha256(sets.elements[start:end]).digest()[:16]
                    for start, end in bounds
                ],
                "registers": [
                    row.tobytes()
                    for row in similarity.sketch.of(sets.elements, sets.sizes)
                ],
            }
        )


def _generate_shingle_spans(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in split_batches(batches):
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        doc_ids = np.repeat(to_vector(batch["doc_id"]), sets.sizes)
        yield new_spans(
            key=sets.elements,
            owner=doc_ids,
            start=concat_ranges(0, sets.sizes),
            length=1,
        )


def _find_candidate_groups(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield clusters of candidate duplicates within each comparison group, keyed by their ``first`` document's id."""
    for batch in batches:
        group_sizes = to_vector(pc.list_value_length(batch["seats"])).astype(np.int64)
        for rows in slice_by_size(group_sizes**2, 8 * _PAIRS_PER_CHUNK):
            sizes = group_sizes[rows]
            members = pc.list_flatten(batch["seats"][rows])
            left, right = _find_candidate_pairs(
                similarity,
                members,
                sizes,
                np.repeat(to_vector(batch["band"])[rows], sizes),
            )
            roots = find_local_roots(len(members), left, right)
            candidate_indices = np.union1d(left, right)
            ids = to_vector(members.field("doc_id"))
            group_ids = np.repeat(to_vector(batch["meeting"])[rows], sizes)
            yield pa.record_batch(
                {"meeting": group_ids, "first": ids[roots], "doc_id": ids}
            ).take(candidate_indices)


def _find_candidate_pairs(
    similarity: SimilarityConfig,
    members: pa.StructArray,
    group_sizes: np.ndarray,
    bands: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of members that may reach the threshold. A pair counts only in its first matching band."""
    components, sides, n_shingles = (
        to_vector(members.field(name))
        for name in ("component_id", "side", "n_shingles")
    )
    registers = (
        TextBuffer.of(members.field("registers"))
        .data.view("<u2")
        .reshape(len(members), -1)
    )
    n_following = (
        np.repeat(np.cumsum(group_sizes), group_sizes) - np.arange(len(members)) - 1
    )
    left = np.repeat(np.arange(len(members)), n_following)
    right = concat_ranges(np.arange(len(members)) + 1, n_following)
    smaller = np.minimum(n_shingles[left], n_shingles[right])
    larger = np.maximum(n_shingles[left], n_shingles[right])
    eligible = (components[left] != components[right]) & (sides[left] == -sides[right])
    eligible = np.flatnonzero(eligible & (100 * smaller >= similarity.percent * larger))

    is_candidate = np.zeros(len(left), bool)
    for start in range(0, len(eligible), _PAIRS_PER_CHUNK):
        pairs = eligible[start : start + _PAIRS_PER_CHUNK]
        register_matches = (registers[left[pairs]] == registers[right[pairs]]).reshape(
            len(pairs), similarity.bands, -1
        )
        pairs = pairs[register_matches.all(axis=2).argmax(axis=1) >= bands[left[pairs]]]
        chunk_left = left[pairs]
        chunk_right = right[pairs]
        comparison = similarity.sketch.compare(
            registers[chunk_left],
            registers[chunk_right],
            n_shingles[chunk_left],
            n_shingles[chunk_right],
        )
        is_candidate[pairs] = comparison.may_reach(similarity.percent / 100)
    return left[is_candidate], right[is_candidate]


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare full shingle sets within each group and yield edges that span the confirmed near duplicates."""
    for batch in batches:
        for rows in slice_by_size(to_vector(batch["bytes"])):
            groups = batch["members"][rows]
            members, sizes = pc.list_flatten(groups), to_vector(
                pc.list_value_length(groups)
            )
            sets = ShingleSets.of(
                members.field("text"), similarity.shingle_words
            ).split(sizes)
            pairs = [
                np.add(group_sets.similar_pairs(similarity.percent), offset)
                for group_sets, offset in zip(sets, counts_to_offsets(sizes))
            ]
            ids = to_vector(members.field("doc_id"))
            roots = ids[find_local_roots(len(ids), *np.concatenate(pairs, axis=1))]
            yield pa.record_batch(
                {"node": ids[ids != roots], "root": roots[ids != roots]}
            )
