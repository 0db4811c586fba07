"""Token counts, vocabularies and count vectors.

*Documents* are rows with an ``id`` and an array of ``tokens``. Per-document operators use every column except
``tokens`` as the grouping key and pass those columns through, so keep them few and narrow.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sort_array,
    transform,
    when,
    xxhash64,
)

from fitloom.functions.values import collection_literal
from fitloom.plans.batches import list_column, rebatch, to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import get_shuffle_partitions
from fitloom.plans.ranking import with_row_index

_BUCKETS_PER_FREQUENT_TOKEN = 25
# The vocabulary hash table is rebuilt for each chunk of documents.
_CHUNK_ROWS, _CHUNK_BYTES = 100_000, 16 << 20


def partition_by_document(documents: DataFrame) -> DataFrame:
    """Repartition distinct documents by id so their exploded tokens can be regrouped without a shuffle."""
    return documents.repartition(get_shuffle_partitions(documents.sparkSession), "id")


def document_keys(documents: DataFrame, content_column: str = "tokens") -> list[str]:
    """Return the document key columns: every column except ``content_column``."""
    return [name for name in documents.columns if name != content_column]


def _explode_occurrences(documents: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``token`` occurrence, with its position in ``place``."""
    # With a non-outer explode, Spark infers an empty-array filter that would tokenize every document twice.
    exploded = documents.select(
        *columns, posexplode_outer("tokens").alias("place", "token")
    )
    return exploded.where(col("token").isNotNull())


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Explode distinct documents to one row per ``token`` occurrence. An empty document yields one null token."""
    return partition_by_document(documents).select(
        *document_keys(documents), explode_outer("tokens").alias("token")
    )


def bag_of_words(documents: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` in each distinct document."""
    return token_counts(partition_by_document(documents), by=document_keys(documents))


def token_counts(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the total ``occurrences`` of each ``token``, without deduplicating documents."""
    return (
        _explode_occurrences(documents, *by)
        .groupBy(*by, "token")
        .agg(count("*").alias("occurrences"))
    )


def token_and_row_counts(documents: DataFrame) -> DataFrame:
    """Return `token_counts` plus each token's document frequency in ``n_rows``."""
    token_lists = documents.select(
        posexplode(array("tokens", array_distinct("tokens"))).alias(
            "distinct", "tokens"
        )
    )
    return (
        token_lists.select("distinct", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            count_if(col("distinct") == 0).alias("occurrences"),
            count_if(col("distinct") == 1).alias("n_rows"),
        )
    )


def meets_min_count(min_count: Column | int) -> Column:
    """Check whether a token occurs at least ``min_count`` times. A threshold of 1 or less keeps every token."""
    return col("occurrences") >= min_count


def _aggregate_by_min_count(counts: DataFrame, min_counts: Sequence[int]) -> DataFrame:
    """Sum by ``occurrences``, capped at the highest threshold, then pair each group with every threshold."""
    capped_count = least(
        coalesce("occurrences", lit(0)), lit(max(1, *min_counts))
    ).alias("occurrences")
    sums = (F.sum(name).alias(name) for name in counts.columns if name != "occurrences")
    thresholds = explode(collection_literal(list(min_counts), "array<int>"))
    return counts.groupBy(capped_count).agg(*sums).withColumn("min_count", thresholds)


def pruning_effects(
    counts: SizedFrame, held_out: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    """Report vocabulary sizes, out-of-vocabulary occurrences and documents left empty for each ``min_count``."""
    held_out_tokens = lookup_join(explode_tokens(held_out), counts, "token", "left")
    per_document = held_out_tokens.groupBy(*document_keys(held_out)).agg(
        F.max("occurrences").alias("occurrences")
    )
    metrics = (
        counts.frame.select("occurrences", lit(1).alias("tokens"))
        .unionByName(
            held_out_tokens.where(col("token").isNotNull()).select(
                "occurrences", lit(1).alias("uses")
            ),
            True,
        )
        .unionByName(
            per_document.select("occurrences", lit(1).alias("documents")), True
        )
    )
    in_vocabulary = meets_min_count(greatest("min_count", lit(1)))

    def sum_if(metric: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(metric))), lit(0))

    return (
        _aggregate_by_min_count(metrics, min_counts)
        .groupBy("min_count")
        .agg(
            sum_if("tokens", lit(True)).alias("total_tokens"),
            sum_if("tokens", in_vocabulary).alias("kept_tokens"),
            sum_if("tokens", ~in_vocabulary).alias("pruned_tokens"),
            sum_if("uses", ~in_vocabulary).alias("unknown"),
            sum_if("documents", ~in_vocabulary).alias("empty_rows"),
        )
    )


def build_vocabulary(
    documents: DataFrame, min_count: int = 2, max_size: int | None = None
) -> SizedFrame:
    """Return the tokens that meet ``min_count``, with ``occurrences`` and a ``token_index`` in code point order.

    If ``max_size`` is set, keep only that many of the most frequent tokens. Ties are broken by first occurrence:
    lowest document id, then earliest position.
    """
    if max_size is None:
        vocabulary = token_counts(documents).where(meets_min_count(min_count))
    else:
        occurrences = _explode_occurrences(documents, "id")
        # Encode id and position as one decimal instead of a struct so Spark can use hash aggregation.
        order_key = col("id").cast("decimal(20,0)") * (1 << 31) + col("place")
        counts = occurrences.groupBy("token").agg(
            count("*").alias("occurrences"), F.min(order_key).alias("first_seen")
        )
        ranked = with_row_index(
            materialize_with_stats(counts.where(meets_min_count(min_count))),
            [desc("occurrences"), "first_seen"],
            "rank",
        )
        vocabulary = ranked.where(col("rank") < max_size).select("token", "occurrences")
    return materialize_with_stats(
        with_row_index(
            materialize_with_stats(vocabulary), ["token"], "token_index"
        ).select("token", "token_index", "occurrences")
    )


def filter_by_vocabulary(documents: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Remove out-of-vocabulary tokens from distinct documents. Order is not guaranteed.

    If the vocabulary fits the broadcast limit, documents are filtered map-side without exploding their tokens.
    """
    vocab_tokens = materialize_with_stats(vocabulary.frame.select("token"))
    keys = document_keys(documents)
    if vocab_tokens.fits_broadcast:
        projected = documents.select(*keys, "tokens")
        return projected.mapInArrow(
            partial(
                _filter_token_batches,
                vocab_tokens.frame.toArrow()["token"].combine_chunks(),
            ),
            projected.schema,
        )
    flagged = lookup_join(
        explode_tokens(documents),
        vocab_tokens.select("token", lit(True).alias("_kept")),
        "token",
        "left",
    )
    matched_tokens = collect_list(when(col("_kept"), col("token")))
    return flagged.groupBy(*keys).agg(matched_tokens.alias("tokens"))


def _filter_token_batches(
    listed: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, _CHUNK_ROWS, _CHUNK_BYTES):
        token_lists = chunk["tokens"].combine_chunks()
        tokens = token_lists.flatten()
        lengths = to_vector(token_lists.value_lengths().fill_null(0))
        in_vocabulary = to_vector(pc.is_in(tokens, listed, skip_nulls=True))
        counts = np.bincount(
            np.arange(len(token_lists)).repeat(lengths)[in_vocabulary],
            minlength=len(token_lists),
        )
        pruned = list_column(tokens.filter(in_vocabulary), counts).cast(
            token_lists.type
        )
        yield from chunk.drop_columns("tokens").append_column(
            chunk.field("tokens"), pruned
        ).to_batches()


def count_vectors(documents: DataFrame, vocabulary: SizedFrame) -> DataFrame:
    """Build a sparse vector per distinct document: ascending vocabulary ``indices`` and their ``counts``."""
    keys = document_keys(documents)
    indexed = lookup_join(
        explode_tokens(documents),
        vocabulary.select("token", "token_index"),
        "token",
        "left",
    )
    sorted_indices = col("_found")
    ends = col("_ends")
    # Run-length encoding each document's sorted indices is faster than a second groupBy on token.
    run_ends = transform(
        sorted_indices,
        lambda index, pos: when(~index.eqNullSafe(get(sorted_indices, pos + 1)), pos),
    )
    counts = transform(
        ends, lambda end, run: end - coalesce(get(ends, run - 1), lit(-1))
    )
    return (
        indexed.groupBy(*keys)
        .agg(sort_array(collect_list("token_index")).alias("_found"))
        .withColumn("_ends", array_compact(run_ends))
        .select(
            *keys,
            array_distinct(sorted_indices).alias("indices"),
            counts.alias("counts"),
        )
    )


def frequent_tokens(documents: DataFrame, min_support: float = 0.0002) -> DataFrame:
    """Return tokens with a relative frequency of at least ``min_support``, their counts and the overall ``total``.

    The first pass counts occurrences in a fixed number of hash buckets. A frequent token must be in a frequent
    bucket, so the second pass counts only the tokens in those buckets (Fang et al., 1998). The result is exact.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"A share lies above 0 and at most at 1, not at {min_support}."
        )
    bucket = pmod(
        xxhash64("token"), lit(math.ceil(_BUCKETS_PER_FREQUENT_TOKEN / min_support))
    )
    occurrences = _explode_occurrences(documents).select(
        "token", bucket.alias("bucket")
    )
    buckets = materialize_with_stats(
        occurrences.groupBy("bucket").count(), total=F.sum("count")
    )
    total = buckets.totals["total"] or 0
    is_frequent = col("count") / max(1, total) >= min_support
    candidates = (
        lookup_join(occurrences, buckets.where(is_frequent), "bucket", "left_semi")
        .groupBy("token")
        .count()
    )
    return (
        candidates.where(is_frequent)
        .toDF("token", "occurrences")
        .withColumn("total", lit(total).cast("bigint"))
    )
