"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Every stage takes a Spark session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns, regardless of their names. Texts are never truncated, and empty input produces empty
output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm import queries
from fitloom.llm.mixing import mix_sources
from fitloom.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from fitloom.llm.packing import pack_pieces
from fitloom.llm.substring_dedup import remove_repeated_words
from fitloom.llm.toxicity import ToxicityModel
from fitloom.plans.checkpoints import scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Decorate a stage to lower the session's Arrow batch size, unless it is already configured.

    Executors hold several off-heap copies of each batch and retain that memory through all later stages.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents classified as toxic.

    Every row is scored, including rows with null or duplicate ids. Null text is scored as empty, and a score equal to
    the threshold counts as toxic. If there are no toxic training examples, all rows are kept.
    """
    model = ToxicityModel.fit(
        docs, queries.read_training_labels(spark, sf_dir, "toxic")
    )
    return model.drop_toxic(docs, queries.TOXICITY_THRESHOLD)


@_with_small_arrow_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest id in each group.

    Rows with null ids are dropped, and one row is kept per id. Null and empty texts never count as near-duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


@_with_small_arrow_batches
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence in the corpus.

    Documents that lose all their words are dropped; null and empty texts are kept. Ids are handled as in
    `drop_near_copies`.
    """
    return remove_repeated_words(docs, queries.REPEAT_WINDOW_WORDS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their ``doc_id``.

    Texts with no words are dropped, null is treated as a separate source, and texts of equal size are ordered by id
    hash. Rows with null ids are dropped, and duplicate ids count once.
    """
    return mix_sources(docs, queries.MIXTURE)


@_with_small_arrow_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and assign each chunk of token ids a position in a training sequence.

    Every row is packed regardless of its id. Null text yields only the end token; long texts span several sequences.
    """
    return pack_pieces(queries.tokenize_with_defaults(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
