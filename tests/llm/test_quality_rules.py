import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.llm import queries
from fitloom.llm.quality_rules import evaluate_quality
from fitloom.llm.text_measures import jensen_shannon_distance
from fitloom.plans.partitioning import create_local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words
from tests.support import assert_rows, get_physical_plan, read_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def generate_synthetic_text(rng, function_words, count=300):
    long_words = ("".join(rng.choices("abcdeéfgh", k=7)) for _ in range(count))
    return (
        " ".join(
            rng.choice(function_words) if rng.random() < 0.4 else word
            for word in long_words
        )
        + "."
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices([*"abé  \n\r", "<#"], k=rng.randrange(400)))
        for _ in range(80)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS + ["la " * 30_000, "a a a a"]),
        (0, texts[0]),
        (None, "x\nx\n \n \nx "),
    ]
    assert_rows(
        evaluate_quality(documents(spark, rows)).select(BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )


def test_histogram_rules_reject_outliers_and_handle_small_samples(spark, either_plan):
    rng = random.Random(8)
    en_words = "the of and to a in is it".split()
    de_words = "der die und das zu mit von im".split()
    clean = [
        (generate_synthetic_text(rng, words), lang)
        for words, lang in [(en_words, "en"), (de_words, None)] * 30
    ]
    edge_cases = {
        -1: (generate_synthetic_text(rng, en_words).upper(), "en"),
        -2: (generate_synthetic_text(rng, de_words), "en"),
        -3: (generate_synthetic_text(rng, en_words).upper(), "rare"),
        -4: ("SHORT!!", "en"),
        -5: (generate_synthetic_text(rng, ["le", "la", "et"]), "rare"),
    }
    rows = [
        (doc_id, *row) for doc_id, row in (dict(enumerate(clean)) | edge_cases).items()
    ]
    actual = {
        row.doc_id: row
        for row in evaluate_quality(documents(spark, rows, "lang string")).collect()
    }
    assert {doc_id for doc_id, row in actual.items() if not row.kept} == {
        -1,
        -2,
        -3,
        -4,
    }
    assert actual[-1].character_distance > 0.9 and actual[-1].word_distance < 0.2
    assert actual[-2].character_distance < 0.1 and actual[-2].word_distance > 0.5
    assert actual[-3].character_distance > 0.9 and actual[-5].character_distance < 0.1
    assert {
        actual[-4].character_distance,
        *(actual[doc_id].word_distance for doc_id in (-3, -4, -5)),
    } == {None}


def reference_js_distance(counts, reference):
    p, q = (np.array(histogram) / sum(histogram) for histogram in (counts, reference))
    return (
        float(
            abs(
                sum(
                    a * np.log2(2 * a / (a + b))
                    for a, b in [*zip(p, q), *zip(q, p)]
                    if a
                )
            )
            / 2
        )
        ** 0.5
    )


def classes_by_hand(text):
    characters = "".join(split_words(text))
    counts = [
        sum(map(predicate, characters))
        for predicate in (str.islower, str.isupper, str.isdigit, ".,".__contains__)
    ]
    return np.array([*counts, len(characters) - sum(counts)])


def test_distances_and_filter_decisions_match_reference(spark):
    rng, rows = random.Random(9), []
    for doc_id, lang in enumerate(["en"] * 16 + ["de"] * 15 + ["rare"] * 4):
        text = generate_synthetic_text(
            rng, [f"{lang[0]}{letter}" for letter in "abcdefghijklmnopqrstuvwxyzAB"]
        )
        rows.append(
            (
                doc_id,
                text
                + rng.choice([" 12,5", " <#>", " LOUD"]) * rng.choice([0, 3, 30, 250]),
                lang,
            )
        )

    def compute_expected_row(doc_id, text, lang):
        reference_texts = [
            other_text
            for _, other_text, other_lang in rows
            if lang in (other_lang, "rare")
        ]
        median_histogram = np.median(
            [
                np.rint(1000 * counts / counts.sum())
                for counts in map(classes_by_hand, reference_texts)
            ],
            axis=0,
        )
        character_distance = reference_js_distance(
            classes_by_hand(text), median_histogram
        )
        word_distance = None
        doc_counts, corpus_counts = (
            Counter(split_words(" ".join(texts).lower()))
            for texts in ([text], reference_texts)
        )
        if lang != "rare":
            top_words = sorted(
                (word for word in corpus_counts if len(word) <= 4),
                key=lambda word: (-corpus_counts[word], word),
            )[:24]
            bins = [
                ([counts[word] for word in top_words], counts.total())
                for counts in (doc_counts, corpus_counts)
            ]
            word_distance = reference_js_distance(
                *([*top_counts, total - sum(top_counts)] for top_counts, total in bins)
            )
        is_outlier = (
            character_distance > 0.33
            or (word_distance or 0) > 0.25 + 1.2 / doc_counts.total() ** 0.5
        )
        return (
            doc_id,
            not (is_outlier or reference_quality_metrics(doc_id, text)[-1]),
            character_distance,
            word_distance,
        )

    actual_df = evaluate_quality(documents(spark, rows, "lang string"))
    assert_rows(
        actual_df.select("doc_id", "kept", "character_distance", "word_distance"),
        [compute_expected_row(*row) for row in rows],
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1, 1], [5, 5]),
        ([3, 0], [0, 2]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    df = create_local_frame(spark, pairs, "p array<int>, q array<int>")
    actual = [
        row[0]
        for row in df.select(jensen_shannon_distance(col("p"), col("q"))).collect()
    ]
    assert actual == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5, None, None])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_default_rules_match_labels_without_python_udfs(spark, small):
    verdicts_df = queries.quality_verdicts(spark, small)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))
    actual = {row.doc_id: row for row in verdicts_df.collect() if not row.base_failed}
    for quality in (0, 1):
        doc_ids = [
            row["doc_id"]
            for row in read_rows(small, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    actual[doc_id].kept == quality
                    for doc_id in doc_ids
                    if doc_id in actual
                ]
            )
            > 0.97
        )
