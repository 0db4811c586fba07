"""Select documents similar to a target corpus using importance resampling on hashed n-grams (Xie et al., 2023).

Each corpus is modelled as a distribution of word n-grams over hash buckets. A document's weight is its log-likelihood
ratio under the two models. Adding Gumbel noise and taking the top-k scores gives a weighted sample without
replacement. Weights and scores are fixed-point integers (thousandths), so sums and ties are exact.

N-grams are never materialized as strings: each pass scans the normalised text once and derives each n-gram's CRC-32
from two prefix CRCs (`prefix_crc`). The first pass counts features and the second computes weights. Only bucket counts
and a few numbers per document are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    desc,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
)

from fitloom.llm.arrays import TextBuffer, WordBuffer, counts_to_offsets, split_batches
from fitloom.llm.corpus import Corpus, join_by_id
from fitloom.llm.prefix_crc import PrefixCrc
from fitloom.plans.batches import to_vector
from fitloom.plans.checkpoints import materialize_with_stats
from fitloom.plans.partitioning import run_concurrently
from fitloom.plans.ranking import with_row_index

# Bucket counts are collected to the driver and their log ratios are broadcast, at eight bytes per bucket.
MAX_BUCKETS = 1 << 22

_UNITS_PER_NAT = 1000
_WEIGHTS_SCHEMA = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets all space-joined n-grams of up to ``longest`` words by CRC-32.

    ASCII letters are lower-cased. A word is a run of ASCII letters, digits and non-ASCII characters.
    """

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"N-grams need a word or more and from 1 to {MAX_BUCKETS} buckets, unlike {self}."
            )

    def count(self, texts: DataFrame) -> np.ndarray:
        """Count the features in each bucket across the ``text`` column."""
        partial_counts = texts.select(col("text").cast("string")).mapInArrow(
            self._count_partition, "bucket bigint, n bigint"
        )
        table = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[to_vector(table["bucket"])] = to_vector(table["n"])
        return counts

    def features(
        self, words: WordBuffer, crc: PrefixCrc
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the flattened bucket indices and the number of n-grams per text."""
        prefix_crcs = crc.running(words.data)
        text_indices = words.owners()
        for offset in range(min(self.longest, len(text_indices))):
            first_words = np.flatnonzero(
                text_indices[offset:] == text_indices[: len(text_indices) - offset]
            )
            crcs = crc.between(
                prefix_crcs,
                words.starts.take(first_words),
                words.ends.take(first_words + offset),
            )
            yield crcs % np.uint32(self.buckets), np.maximum(words.counts - offset, 0)

    def _count_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.buckets, np.int64)
        crc = PrefixCrc()
        for batch in split_batches(batches):
            for buckets, _ in self.features(_normalise_words(batch["text"]), crc):
                np.add.at(counts, buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: float = 5
    min_words: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"A draw takes from 0 to 100 percent, not {self.percent}.")

    def noise(self) -> Column:
        """Return deterministic Gumbel noise derived from the seed and ``doc_id``."""
        digest = sha2(concat(lit(f"{self.seed}:"), col("doc_id").cast("string")), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
        return floor(-_UNITS_PER_NAT * log(-log(uniform)))


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weighting model. ``gains`` holds each bucket's log ratio of target to raw corpus probability."""

    ngrams: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
    ) -> Self:
        """Fit the model on the full feature counts of ``docs`` and ``target``. The target only needs a ``text`` column.

        Counts use add-one smoothing, so an empty DataFrame gives a uniform distribution. Null texts have no features.
        """
        texts = Corpus.of(docs, sized=False).texts
        bucket_counts = run_concurrently(
            docs.sparkSession, lambda: ngrams.count(texts), lambda: ngrams.count(target)
        )
        raw_counts, target_counts = (counts + 1.0 for counts in bucket_counts)
        ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
        return cls(ngrams, np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64))

    def rank(
        self, docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, noisy ``score`` and ``rank`` for each document.

        Sampled documents are ranked from 1 by descending score, then ascending id; the rest have a null rank.
        Texts are never truncated, and null or empty texts have weight 0. See `Corpus` for the handling of null and
        duplicate ids. Other columns are ignored, and empty input returns no rows.
        """
        return self._rank(Corpus.of(docs, sized=False), sampling)

    def resample(
        self, docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
    ) -> DataFrame:
        """Return the documents sampled by `rank`, with their original columns."""
        corpus = Corpus.of(docs, sized=False)
        sampled_ids = materialize_with_stats(
            self._rank(corpus, sampling).where(col("rank").isNotNull()).select("doc_id")
        )
        return corpus.restore(
            join_by_id(corpus.frame, sampled_ids, "doc_id", "left_semi")
        )

    def _rank(self, corpus: Corpus, sampling: SamplingConfig) -> DataFrame:
        is_eligible = col("n_words") >= sampling.min_words
        scored = self._weigh(corpus.texts).withColumn(
            "score", col("weight") + sampling.noise()
        )
        materialized = materialize_with_stats(scored, eligible=count_if(is_eligible))
        sample_size = int(
            sampling.percent * (materialized.totals["eligible"] or 0) // 100
        )
        ranked = with_row_index(
            materialized, [~is_eligible, desc("score"), "doc_id"], "place"
        )
        return ranked.select(
            *scored.columns,
            when(col("place") < sample_size, col("place") + 1).alias("rank"),
        )

    def _weigh(self, texts: DataFrame) -> DataFrame:
        ngrams = self.ngrams
        log_ratios = texts.sparkSession.sparkContext.broadcast(self.gains)

        def compute_weights(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            crc = PrefixCrc()
            for batch in split_batches(batches):
                words, (n_features, weights) = _normalise_words(
                    batch["text"]
                ), np.zeros((2, len(batch)), np.int64)
                for buckets, counts in ngrams.features(words, crc):
                    n_features += counts
                    weights += np.diff(
                        counts_to_offsets(log_ratios.value.take(buckets)).take(
                            counts_to_offsets(counts)
                        )
                    )
                doc_stats = {
                    "n_words": words.counts,
                    "n_features": n_features,
                    "weight": weights,
                }
                yield pa.record_batch({"doc_id": batch["doc_id"]} | doc_stats)

        return texts.mapInArrow(compute_weights, _WEIGHTS_SCHEMA)


def _normalise_words(column: pa.Array) -> WordBuffer:
    """Tokenize texts into lower-cased words, each followed by a single space."""
    texts = TextBuffer.of(column).lower_ascii()
    word_mask = (
        (texts.data - ord("a") < 26) | (texts.data - ord("0") < 10) | (texts.data > 127)
    )
    words = texts.words(word_mask)
    offsets = counts_to_offsets(words.ends - words.starts + 1)
    output = np.full(offsets[-1], ord(" "), np.uint8)
    output_mask = np.ones(offsets[-1], bool)
    output_mask[offsets[1:] - 1] = False
    output[output_mask] = texts.data[word_mask]
    return WordBuffer(output, offsets[:-1], offsets[1:] - 1, words.bounds)
