"""Score documents for toxicity with a factorization machine over hashed terms.

A word can be harmless alone but abusive next to the name of a group. Latent factors capture these pairwise
interactions, which a linear bag-of-words model cannot express.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    try_divide,
    xxhash64,
)

from fitloom.llm.arrays import (
    TextBuffer,
    distinct_per_group,
    hash_slices,
    mix64,
    run_start_mask,
    split_batches,
    slice_by_text_bytes,
)
from fitloom.llm.corpus import binary_labels, join_by_id, deduplicate_by_id, share_out
from fitloom.llm.factorization_machine import (
    FEATURE_DTYPE,
    FactorizationMachine,
    FeatureSets,
    TrainingConfig,
)
from fitloom.plans.batches import ArrowColumn, to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.partitioning import get_parallelism

# Word prefixes approximate stems, so the model generalizes to unseen inflections.
_STEM_BYTES = (4, 5, 6, 7)
# Relative term frequencies. A long non-toxic text contains a few toxic terms by chance, but at low density.
_DENSITY_THRESHOLDS = (1 / 2048, 1 / 512, 1 / 128)
_FEATURES_PER_TERM = 2 + len(_DENSITY_THRESHOLDS)
# Hash buckets for out-of-vocabulary terms, since any of them may matter in an interaction.
_BUCKETS = 1 << 16
# UTF-8 sequence length by lead byte for Latin-1 punctuation, general punctuation and symbols, and emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}
# Chi-squared critical value for term-label association at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
_MIN_DOCUMENTS = 3
_COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: a hashed vocabulary, a mask of toxicity-associated terms, and a factorization machine."""

    terms: np.ndarray
    is_tied: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 40_000,
        max_terms: int = 8192,
        training: TrainingConfig = TrainingConfig(),
        examples_per_common_term: int = 25,
    ) -> Self:
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 (toxic) in ``labels``.

        At most ``max_rows`` documents are sampled by id hash. Every term is used. Up to ``max_terms`` get dedicated
        features: those associated with toxicity, plus one of the most frequent terms for every
        ``examples_per_common_term`` minority-class examples. The rest are hashed into shared buckets, each with a
        weight and factors. Documents are deduplicated by id. Without toxic examples, nothing is classified as toxic.
        """
        matched_labels = binary_labels(labels).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = materialize_with_stats(
            matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows),
            toxic=F.sum("label"),
        )
        texts_df = join_by_id(
            docs.select("doc_id", make_valid_utf8("text").alias("text")),
            sampled_labels,
            "doc_id",
        )
        examples = deduplicate_by_id(materialize(texts_df), "doc_id", lit(0)).frame
        terms, is_toxic_term = _select_informative_terms(
            examples, sampled_labels, max_terms, examples_per_common_term
        )

        def featurize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = pd.Index(terms)
            for batch in split_batches(batches):
                feature_sets = _extract_features(
                    batch["text"], vocabulary, is_toxic_term
                )
                packed = [
                    row.tobytes()
                    for row in np.split(
                        feature_sets.features.astype(FEATURE_DTYPE),
                        feature_sets.bounds[1:-1],
                    )
                ]
                yield batch.select(["doc_id", "label"]).append_column(
                    "features", pa.array(packed, pa.binary())
                )

        features_df = examples.mapInArrow(
            featurize_partition, "doc_id bigint, label int, features binary"
        )
        n_features = _FEATURES_PER_TERM * len(terms) + _BUCKETS
        machine = FactorizationMachine.fit(
            features_df.withColumnRenamed("doc_id", "id"),
            n_features,
            training,
            _BUCKETS,
        )
        return cls(terms, is_toxic_term, machine)

    def probability(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts are scored as having no terms."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            vocabulary = pd.Index(self.terms)
            chunks = (
                _extract_features(texts[rows], vocabulary, self.is_tied)
                for rows in slice_by_text_bytes(texts)
            )
            return pa.array(
                np.concatenate([self.machine.probabilities(chunk) for chunk in chunks])
            )

        return toxicity(make_valid_utf8(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including null or duplicate ids. Empty input gives no rows."""
        return share_out(docs).select(
            "doc_id", self.probability(col("text")).alias("score")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving the input columns."""
        return share_out(docs).where(self.probability(col("text")) < threshold)


def _select_informative_terms(
    examples: DataFrame,
    sampled_labels: SizedFrame,
    max_terms: int,
    examples_per_common_term: int,
) -> tuple[np.ndarray, np.ndarray]:
    n_docs = float(sampled_labels.rows)
    n_toxic = float(sampled_labels.totals["toxic"] or 0)
    if not 0 < n_toxic < n_docs:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    counts = examples.mapInArrow(
        _count_terms, "term bigint, documents int, toxic int"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    doc_freq = col("documents")
    counts = materialize(
        counts.where(doc_freq >= _MIN_DOCUMENTS).coalesce(
            get_parallelism(examples.sparkSession)
        )
    )

    # Yates's correction keeps rare terms from passing by chance. The test is one-sided: terms associated with the
    # non-toxic class reflect a text's length or topic, and would let padding mask toxic content.
    excess = greatest(col("toxic") * n_docs - doc_freq * n_toxic - n_docs / 2, lit(0))
    chi_squared = try_divide(
        n_docs * excess**2,
        doc_freq * (n_docs - doc_freq) * n_toxic * (n_docs - n_toxic),
    )
    n_common = min(
        max_terms // 2, int(min(n_toxic, n_docs - n_toxic)) // examples_per_common_term
    )
    toxic_terms = (
        counts.where(chi_squared >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(chi_squared.desc(), "term")
        .limit(max_terms - n_common)
    )
    common_terms = counts.orderBy(doc_freq.desc(), "term").limit(n_common)
    is_toxic_term = coalesce(chi_squared >= _SIGNIFICANCE_THRESHOLD, lit(False)).alias(
        "is_tied"
    )
    selected = toxic_terms.union(common_terms).select("term", is_toxic_term).toArrow()
    terms, first_indices = np.unique(to_vector(selected["term"]), return_index=True)
    return terms, to_vector(selected["is_tied"])[first_indices]


def _extract_terms(text: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased alphanumeric word and each of its stems."""
    buffer = TextBuffer.of(pc.utf8_lower(text))
    is_word_byte = (
        (buffer.data - ord("a") < 26)
        | (buffer.data - ord("0") < 10)
        | (buffer.data >= 0x80)
    )
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        is_word_byte[
            np.flatnonzero(buffer.data == lead_byte)[:, None] + np.arange(length)
        ] = False
    words = buffer.words(is_word_byte)
    rows, hashes = [words.owners()], [words.hashes()]
    for length in _STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > length)
        rows.append(rows[0][longer_words])
        hashes.append(
            mix64(
                hash_slices(
                    words.data,
                    words.starts[longer_words],
                    words.starts[longer_words] + length,
                )
            )
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _extract_features(
    text: ArrowColumn, vocabulary: pd.Index, is_toxic_term: np.ndarray
) -> FeatureSets:
    """Extract the sparse binary features of each text.

    A term in ``vocabulary`` has indicators for presence, repetition and, if it is associated with toxicity, each
    density threshold it exceeds. An out-of-vocabulary term sets its hash bucket.
    """
    rows, hashes = _extract_terms(text)
    term_ids = vocabulary.get_indexer(hashes)
    packed_keys, counts = np.unique(
        (rows << 32 | _FEATURES_PER_TERM * term_ids)[term_ids >= 0], return_counts=True
    )
    densities = (
        is_toxic_term[(packed_keys & 2**32 - 1) // _FEATURES_PER_TERM]
        * counts
        / np.bincount(rows)[packed_keys >> 32]
    )
    indicators = [
        counts > 0,
        counts > 1,
        *(densities > threshold for threshold in _DENSITY_THRESHOLDS),
    ]
    bucket_keys = (
        rows << 32 | _FEATURES_PER_TERM * len(vocabulary) + hashes % _BUCKETS
    )[term_ids < 0]
    packed_keys = np.sort(
        np.concatenate(
            [
                bucket_keys,
                *(packed_keys[mask] + offset for offset, mask in enumerate(indicators)),
            ]
        )
    )
    packed_keys = packed_keys[run_start_mask(packed_keys)]
    return FeatureSets(
        packed_keys & 2**32 - 1,
        np.searchsorted(packed_keys >> 32, np.arange(len(text) + 1)),
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, overall and among toxic documents."""
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        for label in np.unique(to_vector(batch["label"])):
            doc_terms = []
            for chunk in split_batches([batch.filter(pc.equal(batch["label"], label))]):
                rows, hashes = _extract_terms(chunk["text"])
                doc_terms.append(
                    distinct_per_group(
                        hashes[np.argsort(rows, kind="stable")], np.bincount(rows)
                    )[0]
                )
            terms, counts = np.unique(np.concatenate(doc_terms), return_counts=True)
            counts = counts.astype(np.int32)
            yield pa.record_batch(
                {"term": terms, "documents": counts, "toxic": counts * label}
            )
