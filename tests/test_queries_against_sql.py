"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from fitloom.queries import (
    deliveries,
    deliveries_sql,
    embeddings,
    embeddings_sql,
    houses,
    houses_sql,
    income,
    income_sql,
    reviews,
    reviews_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, plan_nodes

SQL_BY_QUERY = {
    income.knn_submission: income_sql.KNN_SUBMISSION,
    income.knn_tuned_submission: income_sql.KNN_TUNED_SUBMISSION,
    income.knn_unit_range_sweep: income_sql.KNN_UNIT_RANGE_SWEEP,
    income.knn_metric_sweep: income_sql.KNN_METRIC_SWEEP,
    income.knn_group_audit: income_sql.KNN_GROUP_AUDIT,
    income.knn_feature_ablation: income_sql.KNN_FEATURE_ABLATION,
    income.vote_threshold_sweep: income_sql.VOTE_THRESHOLD_SWEEP,
    income.nearest_neighbours: income_sql.NEAREST_NEIGHBOURS,
    income.distance_features: income_sql.DISTANCE_FEATURES,
    income.onehot_encoding: income_sql.ONEHOT_ENCODING,
    embeddings.nearest_neighbours: embeddings_sql.NEAREST_NEIGHBOURS,
    embeddings.knn_classify: embeddings_sql.KNN_CLASSIFY,
    deliveries.income_records: deliveries_sql.INCOME_RECORDS,
    deliveries.house_records: deliveries_sql.HOUSE_RECORDS,
    deliveries.house_schema: deliveries_sql.HOUSE_SCHEMA,
    deliveries.house_coercion_report: deliveries_sql.HOUSE_COERCION_REPORT,
    deliveries.labelled_reviews: deliveries_sql.LABELLED_REVIEWS,
    deliveries.unlabelled_reviews: deliveries_sql.UNLABELLED_REVIEWS,
    deliveries.review_file_check: deliveries_sql.REVIEW_FILE_CHECK,
    houses.feature_census: houses_sql.FEATURE_CENSUS,
    houses.numeric_statistics: houses_sql.NUMERIC_STATISTICS,
    houses.unseen_categories: houses_sql.UNSEEN_CATEGORIES,
    houses.outlier_trim: houses_sql.OUTLIER_TRIM,
    houses.imputed_table: houses_sql.IMPUTED_TABLE,
    houses.feature_dictionary: houses_sql.FEATURE_DICTIONARY,
    houses.linear_features: houses_sql.LINEAR_FEATURES,
    houses.tree_features: houses_sql.TREE_FEATURES,
    houses.indexed_neighbours: houses_sql.INDEXED_NEIGHBOURS,
    reviews.csv_export: reviews_sql.CSV_EXPORT,
    reviews.class_balance: reviews_sql.CLASS_BALANCE,
    reviews.bag_of_words: reviews_sql.BAG_OF_WORDS,
    reviews.pruned_bag_of_words: reviews_sql.PRUNED_BAG_OF_WORDS,
    reviews.vocabulary_pruning: reviews_sql.VOCABULARY_PRUNING,
    reviews.capped_vocabulary: reviews_sql.CAPPED_VOCABULARY,
    reviews.frequent_tokens: reviews_sql.FREQUENT_TOKENS,
    reviews.count_vectors: reviews_sql.COUNT_VECTORS,
    reviews.word_idf: reviews_sql.WORD_IDF,
    reviews.char_idf: reviews_sql.CHAR_IDF,
    reviews.word_tfidf: reviews_sql.WORD_TFIDF,
    reviews.char_tfidf: reviews_sql.CHAR_TFIDF,
    reviews.tfidf_union: reviews_sql.TFIDF_UNION,
    reviews.signed_token_totals: reviews_sql.SIGNED_TOKEN_TOTALS,
    reviews.class_contrast: reviews_sql.CLASS_CONTRAST,
    reviews.class_dot_scores: reviews_sql.CLASS_DOT_SCORES,
    streams.income_scoring: streams_sql.INCOME_SCORING,
    streams.income_group_monitor: streams_sql.INCOME_GROUP_MONITOR,
    streams.income_delivery_merge: streams_sql.INCOME_DELIVERY_MERGE,
    streams.house_scaling_statistics: streams_sql.HOUSE_SCALING_STATISTICS,
    streams.review_vocabulary: streams_sql.REVIEW_VOCABULARY,
}
LOOKUP_OR_RANK_QUERIES = [
    income.knn_submission,
    income.nearest_neighbours,
    embeddings.knn_classify,
    deliveries.house_records,
    deliveries.labelled_reviews,
    houses.numeric_statistics,
    houses.linear_features,
    houses.indexed_neighbours,
    reviews.capped_vocabulary,
    reviews.count_vectors,
    reviews.word_tfidf,
    reviews.class_dot_scores,
    reviews.vocabulary_pruning,
    streams.income_delivery_merge,
]


def name_of(query):
    return f"{query.__module__.rpartition('.')[2]}.{query.__name__}"


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_dirty_and_skewed_tables(spark, rough, tmp_path, query):
    with plan_nodes(spark, tmp_path) as nodes:
        assert_matches_sql(query(spark, rough), SQL_BY_QUERY[query], rough)
    assert "Scan" in nodes and not nodes & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


@pytest.mark.parametrize("query", LOOKUP_OR_RANK_QUERIES, ids=name_of)
def test_matches_sql_with_large_table_plans(spark, rough, as_if_large, query):
    assert_matches_sql(query(spark, rough), SQL_BY_QUERY[query], rough)
