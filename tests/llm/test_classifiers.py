import random
import re
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from fitloom.llm import queries, toxicity
from fitloom.llm.document_statistics import STATISTICS, document_statistics
from fitloom.llm.factorization_machine import (
    FEATURE_DTYPE,
    FactorizationMachine,
    FeatureSets,
    TrainingConfig,
)
from fitloom.llm.quality_classifier import FourierFeatures, QualityModel, isotonic_means
from fitloom.llm.toxicity import ToxicityModel
from fitloom.plans.checkpoints import BROADCAST_LIMIT_SETTING
from fitloom.plans.partitioning import create_local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_rows, read_rows

SCORERS = [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")]


def make_labels_df(spark, rows):
    return create_local_frame(spark, rows, "doc_id bigint, label int, text string")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("scores, label", SCORERS)
def test_held_out_recall_is_high_for_both_classes(spark, medium, scores, label):
    predictions = {row.doc_id: row for row in scores(spark, medium).collect()}
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(doc_id)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row for row in read_rows(medium, "labels") if is_held_out(row["doc_id"])
    ]
    if label == "toxic":
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted
                    for row in held_out
                    if row["toxic"]
                ]
            )
            > 0.9
        )
        # Low-quality toxic documents retain few insults, so exclude them from the stricter recall check.
        held_out = [row for row in held_out if row["quality"] or not row["toxic"]]
    for true_label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == true_label
                    for row in held_out
                    if row[label] == true_label
                ]
            )
            > 0.93
        )


@pytest.mark.parametrize("scores, label", SCORERS)
def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, tiny, tmp_path, scores, label
):
    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"])}
        for row in read_rows(tiny, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    projected_docs = pq.read_table(
        Path(tiny, "documents.parquet"), columns=["doc_id", "text"]
    )
    pq.write_table(projected_docs, tmp_path / "documents.parquet")
    assert_rows(
        scores(spark, str(tmp_path)), scores(spark, tiny).collect(), tolerance=1e-6
    )


@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (0, 0), (1, None), (None, 1), (2, 7), (3, 0), (5, 1), (99, 1)]],
)
def test_scores_every_edge_case_row(spark, model, labels):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    fitted = model.fit(documents(spark, rows), make_labels_df(spark, labels))
    scored_rows = fitted.score(documents(spark, rows)).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert dict(scored_rows)[0] == pytest.approx(dict(scored_rows)[1])
    assert fitted.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
def test_fit_accepts_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert (
        model.fit(empty_df, make_labels_df(spark, [(1, 1)])).score(empty_df).collect()
        == []
    )


def test_latent_factors_learn_interactions_that_linear_model_misses(spark):
    # Synthetic slurs and groups: each word is equally frequent in both classes, and only two pairings are toxic.
    rng = random.Random(6)
    slurs = ["blarg", "snorf"]
    groups = ["quuxes", "zibbles"]
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1600)]
    texts = [
        " ".join(
            [
                *generate_words(rng, 20),
                slurs[a].upper() + ",",
                *generate_words(rng, 5),
                f"“{groups[b]}”",
            ]
        )
        for a, b in pairs
    ]
    docs = documents(spark, enumerate(texts))
    y_true = [int(a == b) for a, b in pairs]
    labels = make_labels_df(spark, list(enumerate(y_true[:1200])))
    test_docs = docs.where("doc_id >= 1200")

    filtered_df = ToxicityModel.fit(docs, labels).drop_toxic(test_docs)
    assert filtered_df.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(1200, 1600) if not y_true[doc_id]
    }
    linear_scores = (
        ToxicityModel.fit(docs, labels, training=TrainingConfig(rank=0))
        .score(test_docs)
        .collect()
    )
    assert (
        np.mean([(score >= 0.5) == y_true[doc_id] for doc_id, score in linear_scores])
        < 0.8
    )


def test_learns_interaction_between_rare_individually_neutral_words(spark):
    # Synthetic words: "blarg" is toxic alone, "snorf" only with the group "quuxes". The toxic rate is 10% both overall
    # and among texts containing either word of the pair. About 50 stop words are more frequent than both words.
    rng = random.Random(7)
    phrase_counts = {
        "blarg": 500,
        "snorf quuxes": 100,
        "snorf": 900,
        "quuxes": 900,
        "": 3600,
    }
    phrases = [
        phrase for phrase, count in phrase_counts.items() for _ in range(count)
    ] + [*phrase_counts] * 40
    texts = [
        " ".join(
            [*generate_words(rng, 40, vocabulary=50), phrase, *generate_words(rng, 20)]
        )
        for phrase in phrases
    ]
    docs = documents(spark, enumerate(texts))
    y_true = [int(phrase in ("blarg", "snorf quuxes")) for phrase in phrases]

    model = ToxicityModel.fit(
        docs, make_labels_df(spark, list(enumerate(y_true[:6000])))
    )
    assert not np.isin(
        toxicity._extract_terms(pa.array(["snorf quuxes"]))[1], model.terms
    ).any()
    filtered_df = model.drop_toxic(docs.where("doc_id >= 6000"))
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(6000, 6200) if not y_true[doc_id]
    }


def test_keeps_long_text_that_only_quotes_an_insult(spark):
    # The synthetic insult appears twice in each text that has it: short texts are toxic, long ones only quote it.
    rng = random.Random(8)
    y_true = [rng.random() < 0.3 for _ in range(400)]
    insults_per_doc = [
        ["blarg", "blarg"] if is_toxic or rng.random() < 0.4 else []
        for is_toxic in y_true
    ]
    texts = [
        " ".join([*insults, *generate_words(rng, 30 if is_toxic else 1500)])
        for insults, is_toxic in zip(insults_per_doc, y_true)
    ]
    docs = documents(spark, enumerate(texts))
    labels = make_labels_df(spark, list(enumerate(map(int, y_true[:300]))))
    model = ToxicityModel.fit(docs, labels)
    assert {row.doc_id for row in model.drop_toxic(docs).collect()} == {
        doc_id for doc_id in range(400) if not y_true[doc_id]
    }


def reference_toxicity_score(model, text):
    """Compute the expected score by extracting terms word by word and summing over all feature pairs."""
    words = re.findall(r"\w+", text or "")
    counts = Counter(
        term
        for word in words
        for term in toxicity._extract_terms(pa.array([word]))[1].tolist()
    )
    term_index, features, fm = (
        {term: i for i, term in enumerate(model.terms.tolist())},
        set(),
        model.machine,
    )
    for term, count in counts.items():
        if term not in term_index:
            features.add(5 * len(term_index) + term % 2**16)
            continue
        frequency = count / counts.total() * model.is_tied[term_index[term]]
        level_flags = [
            True,
            count > 1,
            frequency > 1 / 2048,
            frequency > 1 / 512,
            frequency > 1 / 128,
        ]
        features |= {
            5 * term_index[term] + level
            for level, is_active in enumerate(level_flags)
            if is_active
        }
    interaction_sum = sum(
        fm.factors[:, i] @ fm.factors[:, j] for i, j in combinations(features, 2)
    )
    return float(
        1 / (1 + np.exp(-fm.bias - sum(fm.weights[list(features)]) - interaction_sum))
    )


def test_toxicity_scores_match_reference_regardless_of_query_plan(spark, configure):
    # Every third text contains a synthetic insult.
    rng = random.Random(9)
    config = TrainingConfig(steps=12, batch_rows=600)
    rows = [
        (
            doc_id,
            " ".join(generate_words(rng, 12, 60) + ["Blargish!"] * (doc_id % 3 == 0)),
        )
        for doc_id in range(900)
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows]
    )
    model = ToxicityModel.fit(docs, labels, training=config)
    eval_rows = [
        *rows[:30],
        (-1, None),
        (-2, "blargish blargish " + "w1 " * 900),
        (-3, "never seen before"),
    ]
    expected = [
        (doc_id, reference_toxicity_score(model, text)) for doc_id, text in eval_rows
    ]
    assert_rows(model.score(documents(spark, eval_rows)), expected)

    configure(BROADCAST_LIMIT_SETTING, -1)
    no_broadcast_model = ToxicityModel.fit(docs.repartition(5), labels, training=config)
    assert_rows(no_broadcast_model.score(documents(spark, eval_rows)), expected)
    assert (
        0
        <= no_broadcast_model.score(documents(spark, [(1, "w1 w2 " * 500_000)]))
        .first()
        .score
        < 0.5
    )


def test_higher_term_frequency_activates_more_features():
    texts = pa.array(
        [
            "ugh" + " a" * 4000,
            "ugh ugh" + " a" * 3000,
            "ugh" + " a" * 300,
            "ugh ugh",
            "a",
            None,
        ]
    )
    feature_sets = toxicity._extract_features(
        texts, pd.Index(toxicity._extract_terms(pa.array(["ugh"]))[1]), np.array([True])
    )
    actual = [
        features.tolist()
        for features in np.split(feature_sets.features, feature_sets.bounds[1:-1])
    ]
    (bucket,) = 5 + toxicity._extract_terms(pa.array(["a"]))[1] % toxicity._BUCKETS
    assert actual == [
        [0, bucket],
        [0, 1, 2, bucket],
        [0, 2, 3, bucket],
        [0, 1, 2, 3, 4],
        [bucket],
        [],
    ]


def test_factorization_machine_sums_all_pairs_and_gradient_matches_finite_differences():
    params = np.random.default_rng(0).normal(size=13)
    labels = np.array([1, 0, 0])
    feature_sets = FeatureSets(np.array([0, 1, 3, 1, 2]), np.array([0, 3, 3, 5]))

    def build_model(theta):
        return FactorizationMachine(theta[0], theta[1:5], theta[5:].reshape(2, 4))

    def log_loss(theta):
        return -np.log(
            np.abs(1 - labels - build_model(theta).probabilities(feature_sets))
        ).mean()

    interactions = build_model(params).factors.T @ build_model(params).factors
    margin = (
        params[[0, 1, 2, 4]].sum()
        + interactions[0, 1]
        + interactions[0, 3]
        + interactions[1, 3]
    )
    assert build_model(params).probabilities(feature_sets)[0] == pytest.approx(
        1 / (1 + np.exp(-margin))
    )
    numerical_gradient = [
        (log_loss(params + step) - log_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(13)
    ]
    assert build_model(params).gradient(feature_sets, labels) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_factorization_machine_trains_when_partitions_split_unevenly_into_batches(
    spark, monkeypatch
):
    examples = [
        (i, i % 2, np.array([i % 2], FEATURE_DTYPE).tobytes()) for i in range(2000)
    ]
    train_df = create_local_frame(
        spark, examples, "id bigint, label int, features binary"
    )
    repartition = type(train_df).repartitionById
    monkeypatch.setattr(
        type(train_df), "repartitionById", lambda df, _, key: repartition(df, 7, key)
    )
    model = FactorizationMachine.fit(
        train_df, 2, TrainingConfig(steps=12, batch_rows=1000)
    )
    negative_score, positive_score = model.probabilities(
        FeatureSets(np.arange(2), np.arange(3))
    )
    assert negative_score < 0.5 < positive_score


def test_quality_scores_match_local_reference_fit(spark, either_plan):
    rng = random.Random(8)
    vocab_sizes = [rng.choice([3, 10, 40, 5000]) for _ in range(240)]
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(20, 90), size)))
        for doc_id, size in enumerate(vocab_sizes)
    ]
    labels = np.array(
        [(size > 10) != (rng.random() < 0.15) for size in vocab_sizes], int
    )
    docs = documents(spark, rows + rows[:20]).repartition(5)
    model = QualityModel.fit(
        docs,
        make_labels_df(spark, [(*row, "") for row in enumerate(labels.tolist())]),
        48,
    )

    stats_df = documents(spark, rows).select(
        document_statistics(col("text")), xxhash64("doc_id"), "doc_id"
    )
    statistics, hashes, _ = map(np.array, zip(*stats_df.orderBy("doc_id").collect()))
    design = model.features.of(statistics)

    def fit_ridge(train_rows):
        augmented = np.vstack([design[train_rows], np.sqrt(0.1) * np.eye(49)])
        return np.linalg.lstsq(augmented, np.append(labels[train_rows], np.zeros(49)))[
            0
        ]

    fold_weights = np.stack([fit_ridge(hashes % 4 != fold) for fold in range(4)])
    weights = fit_ridge(slice(None))
    bins, bin_indices = np.unique(
        np.rint(512 * (design * fold_weights[hashes % 4]).sum(axis=1)),
        return_inverse=True,
    )
    calibration_curve = isotonic_means(
        np.bincount(bin_indices, labels), np.bincount(bin_indices)
    )
    assert model.weights == pytest.approx(weights, abs=1e-8)
    expected = dict(
        enumerate(np.interp(design @ weights, bins / 512, calibration_curve))
    )
    assert dict(model.score(docs).collect()) == pytest.approx(expected, abs=1e-6)


def test_document_statistics_match_known_values(spark):
    docs = documents(spark, [(1, "a b C\na b C\n#1"), (2, None)]).coalesce(1)
    text_stats, null_stats = (
        dict(zip(STATISTICS, row[0]))
        for row in docs.select(document_statistics(col("text"))).collect()
    )
    expected = {
        "upper_share": 2 / 14,
        "symbol_share": 1 / 14,
        "repeated_word_share": 3 / 7,
        "top_word_share": 1 / 7,
    }
    expected |= {
        "repeated_trigram_share": 1 / 7,
        "repeated_line_share": 1 / 3,
        "log_words": np.log(8),
    }
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)
    assert not any(null_stats.values())


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    length_scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(length_scales, 20_000, seed=0).of(points)[:, :-1]
    kernel = np.exp(
        -(((points[:, None] - points) / length_scales) ** 2).sum(axis=2) / 2
    )
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(1, 5)), min_size=1, max_size=8)
)
def test_isotonic_means_match_min_max_formula(bins):
    (totals, weights), count = np.transpose(bins), len(bins)
    expected = [
        max(
            min(totals[a:b].sum() / weights[a:b].sum() for b in range(i + 1, count + 1))
            for a in range(i + 1)
        )
        for i in range(count)
    ]
    assert isotonic_means(totals, weights) == pytest.approx(expected)
