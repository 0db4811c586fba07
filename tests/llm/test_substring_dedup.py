import random
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import queries, queries_sql, spans, substring_dedup
from fitloom.llm.arrays import mix64
from fitloom.llm.recompression import levels, window_anchors
from fitloom.llm.substring_dedup import find_repeated_words, remove_repeated_words
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    HASH_COLLISION_PAIR,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)
from tests.support import assert_matches_sql


def reference_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return results


def make_repetitive_rows():
    rng = random.Random(1)
    boilerplate = generate_words(rng, 45)
    original = generate_words(rng, 300)
    long_doc = generate_words(rng, 70_000)
    texts = [
        generate_words(rng, 30)
        + boilerplate[rng.randrange(28) :]
        + generate_words(rng, rng.randrange(3))
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, original, edits) for edits in (0, 0, 1, 5, 20)]
    texts += [["la"] * count for count in (19, 20, 21, 300)] + [
        ["a", "b", "b"] * 40,
        original[:19],
        original[:20],
    ]
    texts += [
        generate_words(rng, 3000, vocabulary=2),
        long_doc + long_doc[65_500:65_600],
    ]
    texts += [
        ["ho"] * 10 + [colliding_word] + ["hum"] * 9
        for colliding_word in HASH_COLLISION_PAIR
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("window", [2, 20])
def test_matches_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(spans, "_SPANS_AT_ONCE", 2000)
    monkeypatch.setattr(substring_dedup, "_COMMON_ANCHOR", 4)
    rows = make_repetitive_rows()
    actual = find_repeated_words(documents(spark, rows), window).collect()
    assert {
        r.doc_id: (r.n_words, r.n_removed, split_words(r.text)) for r in actual
    } == reference_substring_dedup(rows, window)
    assert all(
        sum(span.end - span.start for span in row.removed) == row.n_removed
        for row in actual
    )
    assert all(
        row.text == dict(rows)[row.doc_id] for row in actual if not row.n_removed
    )


@settings(deadline=None)
@given(st.data(), st.sampled_from([2, 3, 40]), st.sampled_from([2, 5, 20, 50]))
def test_window_anchor_is_independent_of_context(data, alphabet_size, width):
    symbols = st.integers(1, alphabet_size)
    window = data.draw(st.lists(symbols, min_size=width, max_size=width))
    prefix, suffix = (data.draw(st.lists(symbols, max_size=15)) for _ in range(2))
    isolated_anchors = window_anchors(mix64(np.array(window, np.uint64)), width)[0]
    assert (
        window_anchors(mix64(np.array(prefix + window + suffix, np.uint64)), width)[0][
            len(prefix)
        ]
        == isolated_anchors[0]
    )


def test_task_emits_one_pending_span_per_repeated_phrase():
    segments = spans.new_spans(
        key=7,
        value=np.arange(1, 1001),
        owner=np.arange(1000),
        start=np.zeros(1000),
        length=3,
    )
    pending, resolved = substring_dedup._resolve_segments(segments, final=False)
    assert (len(pending), len(resolved)) == (1, 1000)


def test_each_recompression_round_shrinks_text_by_about_a_quarter():
    sizes = [
        len(level.names)
        for level in islice(levels(mix64(np.arange(1, 10_001, dtype=np.uint64))), 5)
    ]
    assert np.divide(sizes[1:], sizes[:-1]) == pytest.approx(0.75, abs=0.02)


def test_removal_preserves_schema_and_drops_emptied_and_duplicate_documents(
    spark, either_plan
):
    rows = [(1, "a b c\nd"), (1, "a b c\nd"), (2, "a b  c"), (3, "x\ta b c  y\n")]
    docs_df = documents(spark, [*rows, (4, None), (None, "a b c"), (1, None)])
    deduped_df = remove_repeated_words(docs_df, window=3)
    assert deduped_df.dtypes == docs_df.dtypes
    passthrough = ("theirs",) * len(CONFLICTING_COLUMN_NAMES)
    assert sorted(deduped_df.collect()) == [
        (1, "a b c\nd", *passthrough),
        (3, "x\ty\n", *passthrough),
        (4, None, *passthrough),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_words(documents(spark, [])).collect() == []


def test_default_settings_match_sql(spark, tiny):
    assert_matches_sql(
        queries.repeated_words(spark, tiny), queries_sql.REPEATED_WORDS, tiny
    )
