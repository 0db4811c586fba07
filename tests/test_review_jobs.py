import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from fitloom.jobs import review_features
from fitloom.queries import reviews, streams
from fitloom.queries.folders import split_paths
from fitloom.streaming.reviews import learn_online
from tests import by_hand
from tests.by_hand import label_sign
from tests.support import assert_rows, read_csv_folder, read_rows


class ReviewReference:
    def __init__(self, data_dir):
        self.paths = split_paths(data_dir, "review", "train", "dev", "test")
        self.train, self.dev, self.test = (
            read_rows(data_dir, f"review_{split}") for split in ("train", "dev", "test")
        )
        self.counts = Counter(
            token for row in self.train for token in (row["sentence"] or "").split()
        )
        self.is_positive = {row["id"]: row["target"] == "+" for row in self.dev}

    def error_share(self, predictions):
        """Return the ratio of dev-set errors to those of the majority-class baseline."""
        error_count = sum(
            (predictions[row_id] == "+") != is_positive
            for row_id, is_positive in self.is_positive.items()
        )
        return error_count / min(Counter(self.is_positive.values()).values())


@pytest.fixture(scope="module")
def data(rough):
    return ReviewReference(rough)


@pytest.fixture(scope="module")
def larger(small):
    return ReviewReference(small)


@pytest.fixture(scope="module")
def largest(medium):
    return ReviewReference(medium)


@pytest.fixture(scope="module")
def models(data):
    return by_hand.train_perceptron(data.train, 10, 64)


def expected_prediction(model, row):
    score = model.score(row["sentence"])
    return row["id"], row["sentence"], float(score), "+" if score > 0 else "-"


def test_export_is_globally_sorted_and_overwrites_on_rerun(
    spark, data, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    review_features.export_csv(spark, data.paths[1], str(tmp_path))
    result = review_features.export_csv(spark, data.paths[0], str(tmp_path))
    assert result.path == str(tmp_path)
    expected = [
        [str(row["id"]), row["sentence"] or "", row["target"] or ""]
        for row in sorted(data.train, key=lambda r: r["id"])
    ]
    assert read_csv_folder(f"{result.path}/sentences").values.tolist() == expected


def test_term_space_reports_exact_occurrences_and_approx_distinct_count(
    spark, rough, data
):
    token_stats = reviews.term_space(spark, rough).where("kind = 'token'").first()
    assert token_stats.occurrences == data.counts.total()
    assert token_stats.distinct_estimate == pytest.approx(len(data.counts), rel=0.05)


def test_perceptron_weights(spark, rough, models):
    expected = [
        (token, float(weight))
        for token, weight in models[-1].weights.items()
        if weight or not token
    ]
    assert_rows(reviews.perceptron_weights(spark, rough), expected)


def test_perceptron_epoch_history(spark, rough, data, models):
    dev_errors = [model.errors(data.dev) for model in models]
    expected = [
        (
            epoch,
            model.updates,
            100 * model.updates / len(data.train),
            error_count,
            100 * error_count / len(data.dev),
            sum(bool(token and weight) for token, weight in model.weights.items()),
            epoch == dev_errors.index(min(dev_errors)) + 1,
        )
        for epoch, (model, error_count) in enumerate(zip(models, dev_errors), 1)
    ]
    assert_rows(reviews.perceptron_epoch_history(spark, rough), expected)


def test_perceptron_min_count_sweep(spark, rough, data):
    rows = []
    for min_count in (1, 2, 3, 5):
        dev_errors = [
            model.errors(data.dev)
            for model in by_hand.train_perceptron(data.train, 10, 64, min_count)
        ]
        vocab_size = sum(count >= min_count for count in data.counts.values())
        rows.append(
            (
                min_count,
                vocab_size,
                dev_errors.index(min(dev_errors)) + 1,
                min(dev_errors),
            )
        )
    best_row = min(rows, key=lambda row: row[3])
    assert_rows(
        reviews.perceptron_min_count_sweep(spark, rough),
        [(*row, row == best_row) for row in rows],
    )


def test_resumed_perceptron_matches_uninterrupted_training(spark, rough, data, models):
    expected = [
        (
            row["id"],
            label_sign(row),
            *expected_prediction(models[-1], row)[2:],
            models[-1].errors([row]) == 1,
        )
        for row in data.dev
    ]
    assert_rows(reviews.perceptron_resume(spark, rough), expected)


def test_saved_perceptron_scores_streaming_input(spark, rough, data, models):
    assert_rows(
        streams.review_scoring(spark, rough),
        [expected_prediction(models[-1], row) for row in data.test],
    )


@pytest.mark.parametrize(
    "query", [reviews.perceptron_submission, reviews.pruned_perceptron_submission]
)
def test_perceptron_beats_majority_class_baseline(spark, small, larger, query):
    dev_df = query(spark, small).where("split = 'dev'").select("id", "prediction")
    assert larger.error_share(dict(dev_df.collect())) <= 0.8


def test_boosting_beats_constant_baseline_log_loss_and_stops_early(
    spark, small, larger
):
    curve = reviews.boost_log_loss_curve(spark, small).collect()
    best_row = min(curve, key=lambda row: row.dev_log_loss)
    pos_rate = np.mean(list(larger.is_positive.values()))
    assert [row for row in curve if row.is_best] == [best_row]
    assert [row.n_trees for row in curve] == list(range(1, best_row.n_trees + 151))
    assert best_row.dev_log_loss <= -0.75 * (
        pos_rate * math.log(pos_rate) + (1 - pos_rate) * math.log(1 - pos_rate)
    )


def test_model_comparison_lists_each_disagreement_for_all_models(spark, rough, data):
    comparison = reviews.model_comparison(spark, rough).toPandas()
    scores, disagreements = (
        comparison[comparison.section == name] for name in ("model", "disagreement")
    )
    assert (
        disagreements.groupby("id").prediction.agg(["size", "nunique"]) == [3, 2]
    ).all(axis=None)
    correct_in_disagreements = (
        (disagreements.prediction == disagreements.actual)
        .groupby(disagreements.model)
        .sum()
    )
    correct_in_agreements = (
        scores.set_index("model").accuracy * len(data.dev)
    ).round() - correct_in_disagreements
    assert len(correct_in_agreements) == 3 and correct_in_agreements.nunique() == 1
