import math

import pytest
from pyspark.sql.functions import array, col, sort_array, when

from fitloom.functions.text import char_ngrams, word_ngrams
from fitloom.operators import vocabulary
from fitloom.plans.checkpoints import materialize_with_stats
from tests.support import assert_rows, get_physical_plan


def documents(spark, *sentences):
    return spark.createDataFrame(
        [(doc_id, sentence.split()) for doc_id, sentence in sentences],
        "id long, tokens array<string>",
    )


def texts(spark, *sentences):
    return spark.createDataFrame(enumerate(sentences), "id long, text string")


def make_vector_df(spark, **entries):
    return spark.createDataFrame(
        [(1, *entry) for entry in entries.items()],
        "id long, feature string, value long",
    )


def test_vocabulary_limit_breaks_ties_by_first_occurrence_and_indices_are_lexicographic(
    spark,
):
    train_df = documents(spark, (2**62, "a a Z Z Z once"), (5, "c b b c"))
    assert_rows(
        vocabulary.build_vocabulary(train_df, 2, 2).frame, [("Z", 0, 3), ("c", 1, 2)]
    )
    assert_rows(
        vocabulary.build_vocabulary(train_df, 2).frame,
        [("Z", 0, 3), ("a", 1, 2), ("b", 2, 2), ("c", 3, 2)],
    )
    assert vocabulary.build_vocabulary(train_df, 0).rows == 5


def test_documents_without_vocabulary_tokens_are_retained(spark, either_plan):
    vocab = vocabulary.build_vocabulary(
        documents(spark, (1, "b a rare"), (1, "b a other"))
    )
    test_df = documents(spark, (1, "b rare a b"), (2, "rare"), (3, ""))
    assert_rows(
        vocabulary.count_vectors(test_df, vocab),
        [(1, [0, 1], [1, 2]), (2, [], []), (3, [], [])],
    )
    filtered_df = vocabulary.filter_by_vocabulary(test_df, vocab).select(
        "id", sort_array("tokens")
    )
    assert_rows(filtered_df, [(1, ["a", "b", "b"]), (2, []), (3, [])])


def test_count_vectors_does_not_truncate_long_documents(spark):
    long_document_df = documents(
        spark, (1, " ".join(f"t{i // 2}" for i in range(200_000)))
    )
    vectors_df = vocabulary.count_vectors(
        long_document_df, vocabulary.build_vocabulary(long_document_df)
    )
    assert_rows(vectors_df, [(1, list(range(100_000)), [2] * 100_000)])


def test_frequent_tokens_are_found_among_many_rare_ones(spark):
    row_id = col("id")
    token = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 3000 == 1, "warm")
        .otherwise(row_id.cast("string"))
    )
    frequent_df = vocabulary.frequent_tokens(
        spark.range(300_000, numPartitions=3).select(array(token).alias("tokens"))
    )
    assert_rows(frequent_df, [("hot", 100_000, 300_000), ("warm", 100, 300_000)])


def test_filtering_by_broadcast_vocabulary_avoids_shuffle(spark):
    rows = [(1, ["a", "b", "a", "é"]), (2, ["b"]), (3, []), (4, None), (5, [None, "a"])]
    vocab = materialize_with_stats(
        spark.createDataFrame([("a",), ("é",)], "token string")
    )
    filtered_df = vocabulary.filter_by_vocabulary(
        spark.createDataFrame(rows, "id long, tokens array<string>"), vocab
    )
    assert_rows(
        filtered_df, [(1, ["a", "a", "é"]), (2, []), (3, []), (4, []), (5, ["a"])]
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
