"""Queries that run the corpus operators with default settings on a folder of ``NAME.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    sha2,
)

from fitloom.llm.byte_dedup import find_repeated_bytes
from fitloom.llm.corpus import words
from fitloom.llm.digest_index import DigestIndex, IndexLayout
from fitloom.llm.embedding_dedup import find_similar_embeddings
from fitloom.llm.importance import SamplingConfig, HashedNgrams, ImportanceModel
from fitloom.llm.mixing import Mixture, cycling_weights, plan_mixture
from fitloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from fitloom.llm.packing import pack_pieces
from fitloom.llm.quality_classifier import QualityModel
from fitloom.llm.quality_rules import evaluate_quality
from fitloom.llm.substring_dedup import find_repeated_words
from fitloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from fitloom.llm.toxicity import ToxicityModel
from fitloom.plans.checkpoints import scratch_path
from fitloom.plans.partitioning import get_shuffle_partitions
from fitloom.queries.folders import table_path

MIXTURE = Mixture(cycling_weights([5, 2, 1]), total_share=1.5, max_epochs=2)
REPEAT_WINDOW_WORDS = 20
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's match count at cosine similarity >= 0.95, and its connected component."""
    return find_similar_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    return _scores_to_predictions(
        ToxicityModel.fit(docs, read_training_labels(spark, folder, "toxic")).score(
            docs
        ),
        TOXICITY_THRESHOLD,
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document, along with its source's target."""
    plan = plan_mixture(read_table(spark, folder, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte spans; return per-document removal counts and a digest of the remaining bytes."""
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return find_repeated_bytes(
        read_table(spark, folder, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.cast("bigint").alias("n_removed"),
        array_size("removed").cast("bigint").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    return _scores_to_predictions(
        QualityModel.fit(docs, read_training_labels(spark, folder, "quality")).score(
            docs
        ),
        QUALITY_THRESHOLD,
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove later repeats of 20-word spans; return per-document removal counts and a digest of the remaining words."""
    deduplicated = find_repeated_words(
        read_table(spark, folder, "documents"), REPEAT_WINDOW_WORDS
    )
    digest = sha2(array_join(words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and pass/fail result under the default quality rules."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_with_defaults(read_table(spark, folder, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=4, percent=80),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group identical texts by ingesting them as the first batch of a new index. Each group keeps its highest id."""
    index = DigestIndex.create(
        spark,
        scratch_path(spark, "digests"),
        IndexLayout(buckets=get_shuffle_partitions(spark)),
    )
    results = index.admit(
        read_table(spark, folder, "documents"), batch="documents", keep="highest_id"
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return results.select(
        "doc_id", "keep_id", col("copies").alias("group_size"), "kept", digest
    )


def importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight for the benchmark texts, and its rank if it is in the 5% sample."""
    docs = read_table(spark, folder, "documents")
    target = read_table(spark, folder, "benchmark")
    model = ImportanceModel.fit(docs, target, HashedNgrams(longest=3, buckets=10_000))
    ranked = model.rank(docs, SamplingConfig(percent=5, min_words=20, seed=42))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def tokenize_with_defaults(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit the default sequence length."""
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding the 20% holdout set."""
    return (
        read_table(spark, folder, "labels")
        .where(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
