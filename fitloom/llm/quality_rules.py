"""Filter documents whose character or word distributions are atypical for their language, using only built-in SQL.

Character class frequencies detect all-caps text, markup and tables. Keyword lists and menus are detected by their
lack of the short function words (stop words) found in all prose.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    percentile,
    posexplode,
    regexp_count,
    regexp_replace,
    rint,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from fitloom.functions.values import collection_literal
from fitloom.llm.corpus import share_out, words
from fitloom.llm.text_measures import (
    jensen_shannon_distance,
    evaluate_once,
    repeated_line_count,
    repeated_word_count,
    total,
)
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import union_with_key

# Character classes: lowercase and caseless letters (plain); uppercase, digits and sentence punctuation (marked); other.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:?'"()\-\p{Pi}\p{Pf}、。，""")
_CLASS_COUNT = len(_MARKED_CLASSES) + 2
_SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs ``min_words`` words, with at most ``max_repeat_percent`` in repeated trigrams. The character and
    word distances are checked only for documents with at least ``min_characters`` and ``min_words``, respectively.
    A language with fewer than ``min_reference_documents`` falls back to the character class distribution pooled over
    all languages and skips the word check. The word histogram has a bin for each of the language's ``common_words``
    most frequent words of up to ``common_word_length`` characters, and one for all others. To allow for sampling
    noise in short texts, the word distance threshold is raised by ``word_noise / sqrt(n_words)``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 200
    min_reference_documents: int = 5
    common_words: int = 24
    common_word_length: int = 4
    max_character_distance: float = 0.33
    max_word_distance: float = 0.25
    word_noise: float = 1.2


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> SizedFrame:
    """Build reference histograms per ``language``: ``class_shares``, ``common_words`` and ``word_counts``.

    Class shares are medians across documents, so low-quality outliers do not skew the reference. The shares pooled
    over all languages are stored in the null-language row and in ``totals["pooled_shares"]``.
    """
    counts = materialize(_reference_counts(docs, rules))
    medians = (
        counts.where(col("share").isNotNull())
        .withColumn("language", explode(array("language", lit(None))))
        .groupBy("language", "kind")
        .agg(
            percentile("share", 0.5, col("count")).alias("share"),
            F.sum("count").alias("documents"),
        )
        .where(col("documents") >= rules.min_reference_documents)
        .select("language", struct("kind", "share").alias("median"))
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "word")
    )
    ranked = (
        counts.where(col("word").isNotNull())
        .withColumn("rank", rank)
        .where(col("rank") <= rules.common_words)
    )
    top_words = ranked.select("language", struct("rank", "word", "count").alias("top"))
    word_totals = counts.where(col("kind") == -1).select(
        "language", col("count").alias("size")
    )
    by_language = union_with_key(
        "part", {"medians": medians, "commonest": top_words, "sizes": word_totals}
    ).groupBy("language")
    list_aggs = (
        sort_array(collect_list(name)).alias(name) for name in ("median", "top")
    )
    language_stats = by_language.agg(F.sum("size").alias("size"), *list_aggs).where(
        size("median") > 0
    )
    other_word_count = (col("size") - total(col("top.count"))).cast("bigint")
    return materialize_with_stats(
        language_stats.select(
            "language",
            col("median.share").alias("class_shares"),
            col("top.word").alias("common_words"),
            array_append("top.count", other_word_count).alias("word_counts"),
        ),
        pooled_shares=F.max(when(col("language").isNull(), col("class_shares"))),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: SizedFrame | None = None,
) -> DataFrame:
    """Evaluate each row against the rules and the reference for its ``lang``, built from ``docs`` by default.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept``, ``character_distance`` and ``word_distance``.

    A skipped distance check yields null and never rejects a row. Null text is treated as empty, so it is too short.
    Rows without a language are grouped as a separate language. Every row is evaluated, including those with null or
    duplicate ids. Empty input gives empty output.
    """
    references = references or build_language_references(docs, rules)
    doc_words = col("words")
    n_words = col("n_words")
    word_chars = col("word_chars")
    features = _with_text_features(
        lookup_join(_select_texts(docs), references, "language", "left"), rules
    )
    class_shares = coalesce(
        "class_shares",
        collection_literal(references.totals["pooled_shares"], "array<double>"),
    )
    character_distance = jensen_shannon_distance(col("classes"), class_shares)
    word_distance = jensen_shannon_distance(_common_word_counts(), col("word_counts"))
    metrics = struct(
        size(doc_words).cast("bigint").alias("n_words"),
        word_chars.cast("bigint").alias("word_chars"),
        regexp_count("marked", lit(_SYMBOLS)).cast("bigint").alias("n_symbols"),
        repeated_line_count(col("text")).alias("n_dup_lines"),
        repeated_word_count(doc_words).alias("n_repeat_words"),
        when(word_chars >= rules.min_characters, character_distance).alias(
            "character_distance"
        ),
        when(size(doc_words) >= rules.min_words, word_distance).alias("word_distance"),
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    word_threshold = rules.max_word_distance + try_divide(
        lit(rules.word_noise), sqrt(n_words)
    )
    is_outlier = (col("character_distance") > rules.max_character_distance) | (
        col("word_distance") > word_threshold
    )
    return features.select("doc_id", inline(array(metrics))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~coalesce(is_outlier, lit(False))).alias("kept"),
        "character_distance",
        "word_distance",
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    language = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    return share_out(docs).select(
        "doc_id",
        coalesce("text", lit("")).alias("text"),
        coalesce(language, lit("")).alias("language"),
    )


def _reference_counts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute all reference counts in one pass. Each row holds a per-``language`` ``count`` of one of:

    - occurrences of a short ``word``;
    - documents in which the character class ``kind`` has the given ``share``, in thousandths;
    - all words, where ``kind`` is -1.
    """
    word_chars = col("word_chars")
    shares = transform(
        "classes", lambda count: rint(1000.0 * count / word_chars).cast("int")
    )
    features = _with_text_features(_select_texts(docs), rules).select(
        "language",
        when(word_chars >= max(1, rules.min_characters), shares).alias("shares"),
        size("words").alias("size"),
        concat(array_repeat(lit(None).cast("string"), 1 + _CLASS_COUNT), "short").alias(
            "entries"
        ),
    )
    exploded = features.select(
        "language", "shares", "size", posexplode("entries").alias("place", "word")
    )
    kind = when(col("word").isNull(), col("place") - 1)
    count = F.sum(when(kind == -1, col("size")).otherwise(1)).alias("count")
    return exploded.groupBy(
        "language", "word", kind.alias("kind"), get("shares", kind).alias("share")
    ).agg(count)


def _with_text_features(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``words``, ``word_chars``, the lowercased ``short`` words, ``marked`` characters and counts of ``classes``.

    Each step goes through a generator (``inline``) so Spark does not duplicate an expensive expression at every use.
    """
    # Strip the most common characters with a cheap regex first, so the other patterns have less to scan.
    marked = regexp_replace(
        regexp_replace("text", "[a-z ]+", ""), rf"[{_PLAIN_LETTERS}\x09-\x0D]+", ""
    )
    tokenized = texts.select(
        "*",
        inline(
            array(struct(words(col("text")).alias("words"), marked.alias("marked")))
        ),
    )
    short_words = transform(
        F.filter("words", lambda word: length(word) <= rules.common_word_length), lower
    )
    counts = array(
        *(
            regexp_count("marked", lit(f"[{char_class}]"))
            for char_class in _MARKED_CLASSES
        )
    )
    word_chars = length(array_join("words", ""))
    features = struct(
        word_chars.alias("word_chars"),
        short_words.alias("short"),
        counts.alias("counts"),
    )
    n_plain = col("word_chars") - length("marked")
    n_other = length("marked") - total(col("counts")).cast("int")
    class_counts = concat(array(n_plain), "counts", array(n_other))
    return tokenized.select("*", inline(array(features))).withColumn(
        "classes", class_counts
    )


def _common_word_counts() -> Column:
    """Count occurrences of each of the row's ``common_words``, and append the count of all other words."""
    common_counts = transform(
        "common_words", lambda word: size("short") - size(array_remove("short", word))
    )
    return evaluate_once(
        common_counts,
        lambda counts: array_append(
            counts, (size("words") - total(counts)).cast("int")
        ),
    )
