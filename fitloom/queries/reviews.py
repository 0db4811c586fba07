"""Vocabulary, vectorization and sentence classification queries for the review dataset."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import review_boosting, review_features, review_perceptron
from fitloom.plans.checkpoints import scratch_path
from fitloom.queries.folders import split_paths


def _table_paths(folder: str, *splits: str) -> list[str]:
    return split_paths(folder, "review", *splits)


def _output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "reviews")


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training sentences to CSV and read them back."""
    return review_features.export_csv(
        spark, *_table_paths(folder, "train"), _output_path(spark)
    ).table


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return class counts and the positive class weight, per split and label rule."""
    return review_features.balance_classes(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return token counts for each training sentence."""
    return review_features.count_tokens(spark, *_table_paths(folder, "train")).table


def pruned_bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return token counts for each training sentence, excluding tokens seen only once in the training set."""
    return review_features.count_tokens(
        spark, *_table_paths(folder, "train"), min_count=2
    ).table


def vocabulary_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Report vocabulary size and dev coverage for each minimum token count from 1 to 10."""
    return review_features.compare_pruning(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def capped_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2,000 most frequent training tokens with their vocabulary indices."""
    return review_features.build_vocabulary(
        spark, *_table_paths(folder, "train"), max_size=2000
    ).table


def frequent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens with a relative frequency of at least 0.02% in the training set."""
    result = review_features.find_frequent_tokens(spark, *_table_paths(folder, "train"))
    return result.table.withColumnRenamed("occurrences", "estimate")


def term_space(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct terms of each type."""
    return review_features.size_term_space(spark, *_table_paths(folder, "train")).table


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return count vectors for the train, dev and test splits."""
    return review_features.vectorize_counts(
        spark, *_table_paths(folder, "train", "dev", "test")
    ).table


def word_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDF of each word unigram and bigram in the vocabulary."""
    return review_features.fit_idf(
        spark, *_table_paths(folder, "train"), blocks=["w"]
    ).table.drop("feature")


def char_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDF of each character 3- to 5-gram in the vocabulary."""
    return review_features.fit_idf(
        spark, *_table_paths(folder, "train"), blocks=["c"]
    ).table.drop("feature")


def word_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return word TF-IDF weights for the train, dev and test splits."""
    train_path, dev_path, test_path = _table_paths(folder, "train", "dev", "test")
    weights_df = review_features.weigh_terms(
        spark, train_path, train_path, dev_path, test_path, blocks=["w"]
    ).table
    return weights_df.select("split", "id", "term", "weight")


def char_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return character TF-IDF weights for the dev sentences."""
    train_path, dev_path = _table_paths(folder, "train", "dev")
    return review_features.weigh_terms(
        spark, train_path, dev=dev_path, blocks=["c"]
    ).table.select("id", "term", "weight")


def tfidf_union(spark: SparkSession, folder: str) -> DataFrame:
    """Return word and character TF-IDF weights for the test sentences, indexed in one feature space."""
    train_path, test_path = _table_paths(folder, "train", "test")
    weights_df = review_features.weigh_terms(spark, train_path, test=test_path).table
    return weights_df.withColumnRenamed("term_index", "feature_index").select(
        "id", "feature_index", "feature", "weight"
    )


def signed_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return token counts weighted by label (+1 or -1) for train and dev, with their sum and difference."""
    return review_features.total_signed_tokens(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def class_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's mean count per class and the difference between the two means."""
    return review_features.contrast_classes(spark, *_table_paths(folder, "train")).table


def class_dot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dot product of each test sentence's count vector with each class centroid."""
    return review_features.score_by_class_means(
        spark, *_table_paths(folder, "train", "test")
    ).table


def perceptron_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Return dev and test predictions from the best of ten perceptron epochs."""
    return review_perceptron.predict(
        spark, *_table_paths(folder, "train", "dev", "test"), _output_path(spark)
    ).table


def pruned_perceptron_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Return dev and test predictions from a perceptron that ignores tokens seen only once."""
    return review_perceptron.predict(
        spark,
        *_table_paths(folder, "train", "dev", "test"),
        _output_path(spark),
        min_count=2
    ).table


def perceptron_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the 64-shard perceptron's most confident dev errors and most heavily weighted tokens."""
    return review_perceptron.report_errors(
        spark, *_table_paths(folder, "train", "dev", "test"), _output_path(spark)
    ).table


def perceptron_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the averaged weights of the 64-shard perceptron."""
    return review_perceptron.save_model(
        spark, *_table_paths(folder, "train"), _output_path(spark)
    ).table


def perceptron_epoch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 64-shard perceptron's update count, dev errors and model size after each epoch."""
    return review_perceptron.trace_epochs(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def perceptron_min_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 64-shard perceptron's lowest dev error for each of four minimum token counts."""
    return review_perceptron.tune_min_count(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def perceptron_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Train for five epochs, resume from the checkpoint and return the final dev scores."""
    input_paths = _table_paths(folder, "train", "dev")
    checkpoint_path = _output_path(spark)
    review_perceptron.continue_training(spark, *input_paths, checkpoint_path, epochs=5)
    return review_perceptron.continue_training(
        spark, *input_paths, checkpoint_path
    ).table


def tfidf_boost_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Return dev and test predictions from boosted trees on TF-IDF, with the threshold tuned on the dev set."""
    return review_boosting.predict_from_tfidf(
        spark, *_table_paths(folder, "train", "dev", "test"), _output_path(spark)
    ).table


def count_boost_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Return dev and test predictions from boosted trees on token counts."""
    return review_boosting.predict_from_counts(
        spark, *_table_paths(folder, "train", "dev", "test"), _output_path(spark)
    ).table


def boost_log_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dev log loss and errors after each boosting round on TF-IDF features."""
    return review_boosting.trace_log_loss(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Report the three sentence classifiers' dev scores and the sentences on which they disagree."""
    return review_boosting.compare_models(
        spark, *_table_paths(folder, "train", "dev")
    ).table
