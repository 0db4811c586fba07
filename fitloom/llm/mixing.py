"""Mixing sources to target weights by systematic sampling, in built-in SQL only.

Sizes are words. Within a source the documents line up by size, each as long as its expected copies. One random
offset shifts the line, and a document is taken once for each whole number that it covers. So a source's words miss
its target by less than its longest document, where independent draws would miss it by many. As even that can be much,
the few documents that are long beside the target are sampled first, and the rate of the others makes up for their luck.

Sources are ranked and documents summed with range-partitioned running totals, so neither a source that holds
most of the corpus nor millions of sources burden one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from fitloom.llm.corpus import Corpus, join_by_id, words
from fitloom.plans.checkpoints import SizedFrame, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.ranking import with_row_index, with_running_total

# Gives a source's weight from its name and its place among all sources by code point, from 0 and with null last.
WeightFunction = Callable[[Column, Column], Column]

# Expected copies are summed as whole multiples of one over this, so the sums are exact in any order.
_UNITS_PER_COPY = 1 << 24
_LONG_DOC_TARGET_FRACTION = 0.02


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Weights by the name of the source."""
    table = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda name, _: coalesce(try_element_at(table, name), lit(default))


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Weights that repeat along the sources in the order of their names."""
    return lambda _, place: lit([float(weight) for weight in weights])[
        (place % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class Mixture:
    """Sources share ``total_share`` times the words of the corpus by their ``weights``.

    No source gets more than ``max_epochs`` times its own words. The excess goes to the others, by weight.
    """

    weights: WeightFunction
    total_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, and its ``copies``.

    A null ``source`` is a source of its own. A text without words, or null, has size 0 and no copies. Null and
    repeated ids are treated as `Corpus` says, and no documents give no rows. Reruns agree on any cluster.
    """
    return _plan_copies(Corpus.of(docs), mixture)


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each document, in its own columns, as many times as `plan_mixture` says."""
    corpus = Corpus.of(docs)
    taken = materialize_with_stats(
        _plan_copies(corpus, mixture)
        .where(col("copies") > 0)
        .select("doc_id", "copies")
    )
    copy = explode(sequence(lit(1), "copies"))
    return corpus.restore(
        join_by_id(corpus.frame, taken, "doc_id").withColumn("copy", copy)
    )


def _plan_copies(corpus: Corpus, mixture: Mixture) -> DataFrame:
    # As an array, a null source can be joined on like any other.
    source = array(col("rest.source").cast("string")).alias("key")
    sizes = materialize_with_stats(
        corpus.frame.select(
            "doc_id", source, F.size(words(col("text"))).cast("bigint").alias("size")
        )
    )
    aimed = materialize_with_stats(
        lookup_join(
            sizes.frame, _compute_source_targets(sizes.frame, mixture), "key"
        ).withColumn("source", col("key")[0])
    )
    size = col("size")
    target = col("target")
    source_size = col("source_size")
    rate = try_divide(target, source_size)
    is_long = size > _LONG_DOC_TARGET_FRACTION * target
    long = _sample_copies(aimed.where(is_long), rate, mixture.seed)

    spent = long.groupBy("place").agg(
        F.sum(size).alias("long_size"), F.sum(size * col("copies")).alias("long_taken")
    )
    others = replace(
        aimed,
        frame=lookup_join(
            aimed.frame.where(~is_long), materialize_with_stats(spent), "place", "left"
        ),
    )
    making_up = coalesce(
        try_divide(target - col("long_taken"), source_size - col("long_size")), rate
    )
    short = _sample_copies(
        others, least(greatest(making_up, floor(rate)), ceil(rate)), mixture.seed
    )
    return long.union(short).drop("place")


def _sample_copies(documents: SizedFrame, rate: Column, seed: int) -> DataFrame:
    """The documents with their ``copies``, of which each with words expects ``rate``."""
    expected = (
        when(col("size") > 0, F.round(rate * _UNITS_PER_COPY))
        .otherwise(0)
        .cast("bigint")
    )
    order = ["size", xxhash64("doc_id", lit(seed)), "doc_id"]
    lined_up = with_running_total(
        documents, order, expected, "before", within=["place"]
    )
    start = col("before") + pmod(xxhash64("source", lit(seed)), lit(_UNITS_PER_COPY))
    crossed = floor((start % _UNITS_PER_COPY + expected) / _UNITS_PER_COPY)
    return lined_up.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        crossed.alias("copies"),
        "place",
    )


def _compute_source_targets(sizes: DataFrame, mixture: Mixture) -> SizedFrame:
    """Fill the sources to a common level of words per weight, each up to its cap.

    Sources reach their caps in the order of cap over weight. Supposing that exactly those before a source are
    capped gives a level that is too low or right, so the highest of these levels is the answer.
    """
    sources = materialize_with_stats(
        sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    )
    name = col("key")[0]
    weight = col("weight")
    cap = col("source_size") * float(mixture.max_epochs)
    placed = with_row_index(sources, [name.asc_nulls_last()], "place")
    given = greatest(mixture.weights(name, col("place")).cast("double"), lit(0.0))
    weighted = materialize_with_stats(
        placed.withColumn("weight", given),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )

    order = [try_divide(cap, weight), "place"]
    capped = materialize_with_stats(
        with_running_total(weighted.where(weight > 0), order, cap, "capped_words")
    )
    filled = with_running_total(capped, order, weight, "capped_weight")
    free_words = mixture.total_share * (weighted.totals["words"] or 0) - col(
        "capped_words"
    )
    free_weight = greatest(
        (weighted.totals["weight"] or 0) - col("capped_weight"), weight
    )
    level = filled.agg(F.max(free_words / free_weight)).first()[0] or 0.0
    return weighted.select(
        "key", "place", "source_size", least(cap, level * weight).alias("target")
    )
