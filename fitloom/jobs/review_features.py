"""Jobs that profile review sentences and convert them to sparse vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fitloom.functions.targets import encode_label
from fitloom.functions.text import char_ngrams, strip, tokens, word_ngrams
from fitloom.jobs.results import JobResult, publish
from fitloom.operators import sparse, vocabulary
from fitloom.operators.metrics import positive_weight
from fitloom.operators.tfidf import Blocks, TfIdf, term_space
from fitloom.plans.checkpoints import materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import sort_evenly, union_with_key
from fitloom.sources.csv_files import read_csv
from fitloom.sources.reviews import NEGATIVE, POSITIVE, REVIEW_TYPES, read_reviews
from fitloom.sources.tables import Source, conform

TERM_BLOCKS: Blocks = {"w": word_ngrams, "c": char_ngrams}
"""Word unigrams and bigrams, and character 3- to 5-grams."""


def tokenize_reviews(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Tokenize each review, returning ``id``, any extra keys, and ``tokens``."""
    return reviews.select("id", *keys, tokens(col("sentence")).alias("tokens"))


def texts(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``id``, any extra keys, and the review sentence as ``text``."""
    return reviews.select("id", *keys, col("sentence").alias("text"))


def signed_label() -> Column:
    """Return the label column ``y``: 1 for a positive review and -1 otherwise."""
    return encode_label(col("target"), POSITIVE, -1).alias("y")


def _read_sentences(spark: SparkSession, source: Source) -> DataFrame:
    return read_reviews(spark, source, labelled=False)


def _read_distinct_sentences(
    spark: SparkSession, **sources: Source | None
) -> DataFrame:
    """The distinct sentences of the given splits; only training rows repeat."""
    splits = {
        name: _read_sentences(spark, source)
        for name, source in sources.items()
        if source is not None
    }
    return union_with_key(
        "split",
        {name: df.distinct() if name == "train" else df for name, df in splits.items()},
    )


def _fit_tfidf(spark: SparkSession, train: Source, blocks: Sequence[str]) -> TfIdf:
    if not blocks or not set(blocks) <= set(TERM_BLOCKS):
        raise ValueError(
            f"Blocks must be among {list(TERM_BLOCKS)}, unlike {list(blocks)}."
        )
    return TfIdf.fit(
        texts(_read_sentences(spark, train)),
        {name: TERM_BLOCKS[name] for name in blocks},
    )


def export_csv(spark: SparkSession, train: Source, output: str) -> JobResult:
    """Write the labelled sentences to ``<output>/sentences`` as CSV sorted by id, and return the rows read back."""
    path = publish(
        output, {}, csv={"sentences": sort_evenly(read_reviews(spark, train), "id")}
    )
    exported_df = read_csv(spark, f"{path}/sentences", multi_line=True, line_end="\n")
    return JobResult(conform(exported_df, REVIEW_TYPES), path=path)


def balance_classes(spark: SparkSession, train: Source, dev: Source) -> JobResult:
    """Compute class counts and the balancing positive class weight, for both exact and trimmed labels."""
    reviews = union_with_key(
        "split", {"train": read_reviews(spark, train), "dev": read_reviews(spark, dev)}
    )
    labels_df = reviews.select(
        "split", col("target").alias("exact"), strip(col("target")).alias("trimmed")
    )
    label = encode_label(col("target"), POSITIVE)
    summary_df = (
        labels_df.unpivot("split", None, "label_rule", "target")
        .groupBy("split", "label_rule")
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
            count_if((label == 0) & ~col("target").eqNullSafe(NEGATIVE)).alias(
                "odd_labels"
            ),
            positive_weight(label).alias("positive_weight"),
        )
    )
    return JobResult(summary_df)


def count_tokens(spark: SparkSession, train: Source, min_count: int = 1) -> JobResult:
    """Count tokens per distinct sentence, keeping those that occur at least ``min_count`` times in the full input."""
    sentences = _read_sentences(spark, train)
    bag_of_words = vocabulary.bag_of_words(tokenize_reviews(sentences.distinct()))
    if min_count > 1:
        frequent_tokens = materialize_with_stats(
            vocabulary.token_counts(tokenize_reviews(sentences)).where(
                vocabulary.meets_min_count(min_count)
            )
        )
        bag_of_words = lookup_join(bag_of_words, frequent_tokens, "token", "left_semi")
    return JobResult(bag_of_words.select("id", "token", "occurrences"))


def compare_pruning(
    spark: SparkSession,
    train: Source,
    dev: Source,
    min_counts: Sequence[int] = tuple(range(1, 11)),
) -> JobResult:
    """Report the vocabulary size and how much dev text is out of vocabulary for each minimum count."""
    counts = materialize_with_stats(
        vocabulary.token_counts(tokenize_reviews(_read_sentences(spark, train)))
    )
    pruning_stats = vocabulary.pruning_effects(
        counts, tokenize_reviews(_read_sentences(spark, dev)), min_counts
    )
    return JobResult(
        pruning_stats.withColumnsRenamed(
            {"unknown": "dev_unknown", "empty_rows": "dev_empty_rows"}
        )
    )


def build_vocabulary(
    spark: SparkSession, train: Source, min_count: int = 2, max_size: int | None = None
) -> JobResult:
    """Index tokens that occur at least ``min_count`` times, optionally only the ``max_size`` most frequent."""
    vocab = vocabulary.build_vocabulary(
        tokenize_reviews(_read_sentences(spark, train)), min_count, max_size
    )
    return JobResult(vocab.frame, {"vocabulary_size": vocab.rows})


def find_frequent_tokens(
    spark: SparkSession, train: Source, share: float = 0.0002
) -> JobResult:
    """Find tokens with a relative frequency of at least ``share``, without counting rare tokens."""
    return JobResult(
        vocabulary.frequent_tokens(
            tokenize_reviews(_read_sentences(spark, train)), share
        )
    )


def size_term_space(spark: SparkSession, train: Source) -> JobResult:
    """Estimate the cardinality of tokens, word n-grams and character n-grams to size a feature space before fitting."""
    analyzers = {"token": tokens, "word": word_ngrams, "char": char_ngrams}
    return JobResult(term_space(texts(_read_sentences(spark, train)), analyzers))


def vectorize_counts(
    spark: SparkSession,
    train: Source,
    dev: Source,
    test: Source,
    min_count: int = 2,
    max_size: int | None = None,
) -> JobResult:
    """Convert the sentences of all three splits to count vectors over the pruned training vocabulary."""
    vocab = vocabulary.build_vocabulary(
        tokenize_reviews(_read_sentences(spark, train)), min_count, max_size
    )
    vectors = vocabulary.count_vectors(
        tokenize_reviews(
            _read_distinct_sentences(spark, train=train, dev=dev, test=test), "split"
        ),
        vocab,
    )
    array_cols = (col(name).cast("array<int>") for name in ("indices", "counts"))
    return JobResult(
        vectors.select(
            "split", "id", *array_cols, lit(vocab.rows).cast("bigint").alias("width")
        )
    )


def fit_idf(
    spark: SparkSession, train: Source, blocks: Sequence[str] = tuple(TERM_BLOCKS)
) -> JobResult:
    """Return each retained term's index, document frequency and IDF. Block 'w' is words and 'c' is characters."""
    model = _fit_tfidf(spark, train, blocks)
    return JobResult(
        model.terms.frame.select(
            model.feature_name().alias("feature"), "term", "term_index", "df", "idf"
        )
    )


def weigh_terms(
    spark: SparkSession,
    fit_on: Source,
    train: Source | None = None,
    dev: Source | None = None,
    test: Source | None = None,
    blocks: Sequence[str] = tuple(TERM_BLOCKS),
) -> JobResult:
    """Fit TF-IDF on ``fit_on`` and return one weight per sentence and retained term for each split provided."""
    if train is None and dev is None and test is None:
        raise ValueError("Name at least one of train, dev and test to weigh.")
    model = _fit_tfidf(spark, fit_on, blocks)
    sources = {
        name: source
        for name, source in {"train": train, "dev": dev, "test": test}.items()
        if source is not None
    }
    splits = {
        name: read_reviews(spark, source, labelled=False, levelled=False)
        for name, source in sources.items()
    }
    weights = model.weights(texts(union_with_key("split", splits), "split"))
    named_weights = weights.withColumn("feature", model.feature_name())
    return JobResult(
        named_weights.select("split", "id", "feature", "term", "term_index", "weight")
    )


def _sum_class_vectors(reviews: DataFrame) -> DataFrame:
    """Sum token counts per class ``y`` and return them as a vector table."""
    return vocabulary.token_counts(
        tokenize_reviews(reviews, signed_label()), by=["y"]
    ).withColumnRenamed("occurrences", "value")


def _compute_class_means(
    reviews: DataFrame, class_sums: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the mean vectors of the positive and negative classes."""
    class_counts = dict(reviews.groupBy(signed_label()).count().collect())
    positive, negative = (
        sparse.divide(class_sums.where(col("y") == y).drop("y"), class_counts.get(y, 1))
        for y in (1, -1)
    )
    return positive, negative


def total_signed_tokens(spark: SparkSession, train: Source, dev: Source) -> JobResult:
    """Sum the label-signed token vectors of train and dev, and return both totals with their sum and difference."""
    train_total, dev_total = (
        materialize(
            sparse.add(
                sparse.scale(
                    _sum_class_vectors(read_reviews(spark, source)), col("y")
                ).drop("y")
            )
        )
        for source in (train, dev)
    )
    totals = {"train_total": train_total, "dev_total": dev_total}
    combined = {
        "merged": sparse.add(train_total, dev_total),
        "difference": sparse.subtract(train_total, dev_total),
    }
    return JobResult(sparse.side_by_side(totals | combined))


def contrast_classes(spark: SparkSession, train: Source) -> JobResult:
    """Subtract the negative class's mean token vector from the positive class's to find discriminative tokens."""
    reviews = read_reviews(spark, train)
    class_sums = materialize(_sum_class_vectors(reviews))
    positive, negative = _compute_class_means(reviews, class_sums)
    token_stats = sparse.side_by_side(
        {
            "occurrences": class_sums.drop("y"),
            "positive_mean": positive,
            "negative_mean": negative,
        }
    )
    output_cols = {
        "occurrences": col("occurrences").cast("bigint"),
        "contrast": col("positive_mean") - col("negative_mean"),
    }
    return JobResult(token_stats.withColumns(output_cols))


def score_by_class_means(spark: SparkSession, train: Source, test: Source) -> JobResult:
    """Score each test sentence by its dot product with the positive and negative class mean vectors."""
    reviews = read_reviews(spark, train)
    positive, negative = _compute_class_means(
        reviews, materialize(_sum_class_vectors(reviews))
    )
    class_means = materialize_with_stats(
        sparse.side_by_side({"positive_dot": positive, "negative_dot": negative})
    )
    occurrences = vocabulary.explode_tokens(
        tokenize_reviews(_read_sentences(spark, test))
    )
    bag_of_words = occurrences.groupBy("id", "token").agg(count("*").alias("value"))
    dot_products = sparse.dot(bag_of_words, class_means, "token", ["id"])
    return JobResult(
        dot_products.select(
            "id", col("shared").alias("known_tokens"), "positive_dot", "negative_dot"
        )
    )
