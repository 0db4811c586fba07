"""Skew-aware joins against lookup tables of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from fitloom.plans.checkpoints import (
    SizedFrame,
    broadcast_limit,
    materialize,
    materialize_with_stats,
)

SAMPLE_FRACTION = 0.05
# The rest of the broadcast budget is reserved for hot keys detected by sampling.
_FREQUENT_FRACTION = 0.8
# The Bloom filter stores one 64-bit word per row. A key sets one bit per shift, indexed by its shifted hash.
_KEYS_PER_WORD, _WORD_ROW_BYTES = 6, 24
_BIT_SHIFTS = (40, 46, 52, 58)


def lookup_join(
    frame: DataFrame, lookup: SizedFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``frame`` to a lookup table that has a bounded number of rows per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A table within the broadcast limit is
    broadcast in full. Otherwise, hot keys use a broadcast join and the remaining keys use a sort-merge join.
    This avoids shuffle skew and, when the keys are words, shuffles only a small fraction of the rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if lookup.fits_broadcast:
        return frame.join(broadcast(lookup.frame), keys, how)
    hot_keys, hot_entries = _select_hot_entries(
        frame.sample(SAMPLE_FRACTION, seed=0), lookup, keys
    )
    hot_joined = _join_hot_keys(frame, keys, hot_keys, "left_semi").join(
        broadcast(hot_entries), keys, how
    )
    return hot_joined.unionByName(
        _join_hot_keys(frame, keys, hot_keys, "left_anti").join(
            lookup.frame.hint("merge"), keys, how
        )
    )


def partition_preserving_join(
    frame: DataFrame,
    lookup: SizedFrame,
    keys: list[str],
    how: str,
    frequency_column: str,
    repartition: Callable[[DataFrame], DataFrame],
    sample: DataFrame,
) -> DataFrame:
    """Like `lookup_join`, but preserve the partitioning that ``repartition`` has already applied to ``frame``.

    Only rows with rare keys are shuffled and then repartitioned. To minimize them, the broadcast is filled with the
    lookup entries that rank highest by ``frequency_column``, and a Bloom filter keeps most unmatched keys out of
    the shuffle. ``sample`` holds a sample of the input's join keys and is used to detect hot keys.
    """
    if lookup.fits_broadcast:
        return lookup_join(frame, lookup, keys, how)
    hot_keys, hot_entries = _select_hot_entries(sample, lookup, keys, frequency_column)
    cold_entries = _join_hot_keys(lookup.frame, keys, hot_keys, "left_anti")
    probe_filter = _build_bloom_filter(
        cold_entries.select(xxhash64(*keys).alias("_hash")), lookup.rows
    )
    hot_positives = (
        probe_filter(hot_keys.toDF("_hash"))
        .where("_passes")
        .select("_hash", lit(True).alias("_is_hot"))
        .distinct()
    )
    flagged = probe_filter(frame.withColumn("_hash", xxhash64(*keys))).join(
        broadcast(hot_positives), "_hash", "left"
    )
    needs_shuffle = col("_passes") & col("_is_hot").isNull()
    local_rows, shuffle_rows = (
        flagged.where(condition).drop("_hash", "_passes", "_is_hot")
        for condition in (~needs_shuffle, needs_shuffle)
    )
    return local_rows.join(broadcast(hot_entries), keys, how).unionByName(
        repartition(shuffle_rows.join(cold_entries.hint("merge"), keys, how))
    )


def chained_lookup_join(
    frame: DataFrame, lookup: SizedFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `lookup_join` whose result is the input to another lookup join.

    Joining to a large table scans the input several times, so the result is materialized to keep a chain's cost linear.
    """
    joined = lookup_join(frame, lookup, on, how)
    return joined if lookup.fits_broadcast else materialize(joined)


def _build_bloom_filter(
    hashes: DataFrame, count: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter and return a function that adds ``_passes``, true if a row's ``_hash`` may be in it."""
    num_words = max(
        1,
        min(
            count // _KEYS_PER_WORD,
            broadcast_limit(hashes.sparkSession) // _WORD_ROW_BYTES,
        ),
    )
    word_index = pmod("_hash", lit(num_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bitset = materialize(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )

    def probe_filter(frame: DataFrame) -> DataFrame:
        joined = frame.withColumn("_word", word_index).join(
            broadcast(bitset), "_word", "left"
        )
        return joined.withColumn(
            "_passes", col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        ).drop("_word", "_bits")

    return probe_filter


def _join_hot_keys(
    frame: DataFrame, keys: list[str], hot_keys: DataFrame, how: str
) -> DataFrame:
    return frame.join(broadcast(hot_keys), xxhash64(*keys) == col("_hot_key"), how)


def _select_hot_entries(
    sample: DataFrame,
    lookup: SizedFrame,
    keys: list[str],
    frequency_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the hashes and lookup entries of as many hot keys as fit the broadcast limit.

    Hashing also handles null and unmatched keys. The sample affects only a key's join strategy, not the join result.
    """
    sampled_hashes = sample.select(xxhash64(*keys).alias("_hot_key"))
    counts = materialize_with_stats(
        sampled_hashes.groupBy("_hot_key").count(), sampled=F.sum("count")
    )
    max_keys = max(
        0, lookup.rows * broadcast_limit(sample.sparkSession) // max(1, lookup.bytes)
    )
    while True:
        hot_keys = counts.frame.where(
            col("count") * float(max_keys) > counts.totals["sampled"]
        ).select("_hot_key")
        if frequency_column and max_keys:
            threshold = approx_percentile(
                frequency_column, 1 - _FREQUENT_FRACTION * max_keys / lookup.rows
            )
            frequent_entries = lookup.frame.where(
                col(frequency_column) > lookup.frame.agg(threshold).first()[0]
            )
            hot_keys = hot_keys.union(frequent_entries.select(xxhash64(*keys)))
        hot_entries = materialize_with_stats(
            _join_hot_keys(lookup.frame, keys, hot_keys, "left_semi")
        )
        if hot_entries.fits_broadcast or not max_keys:
            return hot_keys, hot_entries.frame
        max_keys //= 4
