import hashlib
import random
from collections import Counter
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import byte_dedup, queries, run_length_index
from fitloom.llm.arrays import TextBuffer
from fitloom.llm.byte_dedup import find_repeated_bytes
from fitloom.llm.run_length_index import RunLengthIndex, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_rows, read_rows


def reference_byte_dedup(rows, length):
    """Compute each document's byte count, removed span lengths and remaining bytes by brute force."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(
        text[i : i + length]
        for text in texts.values()
        for i in range(len(text) - length + 1)
    )
    result = {}
    for doc_id, text in texts.items():
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        span_lengths = [
            len(list(span)) for is_kept, span in groupby(keep_mask) if not is_kept
        ]
        result[doc_id] = (len(text), span_lengths, bytes(compress(text, keep_mask)))
    return result


def run_byte_dedup(docs_df, *args):
    rows = find_repeated_bytes(docs_df, *args).collect()
    return {
        row.doc_id: (
            row.n_bytes,
            [end - start for start, end in row.removed],
            row.remaining,
        )
        for row in rows
    }


@pytest.mark.parametrize(
    "length, max_shard_bytes", [(400, 1 << 20), (400, 1500), (12, 1 << 20)]
)
def test_matches_brute_force(spark, length, max_shard_bytes):
    rng = random.Random(2)
    boilerplate = generate_words(rng, 90)
    original = generate_words(rng, 1500)
    source_text = " ".join(generate_words(rng, 300))
    texts = [
        generate_words(rng, 30)
        + boilerplate[rng.randrange(30) :]
        + generate_words(rng, rng.randrange(3))
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(rng, original, num_edits) for num_edits in (0, 0, 3, 25)
    ]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS
        + ["y" * 400, "z" * 401, "ab" * 201, "cd" * 200 + "c"]
    )
    texts += [
        source_text,
        source_text[:399],
        source_text[500:900],
        source_text[1000:1200],
        source_text[1200:1400],
    ]
    rows = list(enumerate(texts, start=-5))
    assert run_byte_dedup(
        documents(spark, rows), length, max_shard_bytes
    ) == reference_byte_dedup(rows, length)


def make_pages_with_boilerplate(count):
    """Generate pages of which a third share boilerplate. Its context uses a small vocabulary, so it often matches by chance."""
    rng = random.Random(5)
    boilerplate = generate_words(rng, 20)
    pages = (
        generate_words(rng, 12, 6)
        + (generate_words(rng, 20) if doc_id % 3 else boilerplate)
        + generate_words(rng, 12, 6)
        for doc_id in range(count)
    )
    return list(enumerate(map(" ".join, pages)))


def test_detects_frequent_boilerplate_across_index_shards(spark, either_plan):
    rows = make_pages_with_boilerplate(900)
    rows += [(-1, rows[0][1]), (-2, "ab" * 3000), (-3, "ab" * 700)]
    assert run_byte_dedup(
        documents(spark, rows).repartition(5), 90, 4000
    ) == reference_byte_dedup(rows, 90)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        byte_dedup,
        "hash_windows",
        lambda data, width, _: np.zeros(len(data) - width + 1, np.uint64),
    )
    rows = make_pages_with_boilerplate(300)
    actual = run_byte_dedup(documents(spark, rows), 90, 4000)
    expected = reference_byte_dedup(rows, 90)
    assert any(span_lengths for _, span_lengths, _ in actual.values())
    assert all(
        sum(actual[doc_id][1]) <= sum(span_lengths)
        for doc_id, (_, span_lengths, _) in expected.items()
    )


def test_detects_duplicate_at_end_of_long_document(spark):
    rng = random.Random(6)
    suffix = " ".join(generate_words(rng, 100))
    rows = [
        (1, " ".join(generate_words(rng, 40_000)) + " la" * 400_000 + suffix),
        (2, suffix),
    ]
    assert run_byte_dedup(documents(spark, rows)) == reference_byte_dedup(rows, 400)


def test_deduplicates_identical_rows_and_drops_null_ids(spark, either_plan):
    docs_df = documents(
        spark, [(1, "abcdef"), (1, "abcdef"), (None, "abcdef"), (2, "xxdefé")]
    )
    assert run_byte_dedup(docs_df, 3) == {
        1: (6, [3], b"abc"),
        2: (7, [3], "xxé".encode()),
    }


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, rows):
    assert run_byte_dedup(documents(spark, rows)) == reference_byte_dedup(rows, 400)


def test_default_settings_match_brute_force(spark, tiny):
    expected = reference_byte_dedup(
        [(row["doc_id"], row["text"]) for row in read_rows(tiny, "documents")], 400
    )
    assert any(span_lengths for _, span_lengths, _ in expected.values())
    assert_rows(
        queries.repeated_bytes(spark, tiny),
        [
            (
                doc_id,
                n,
                sum(span_lengths),
                len(span_lengths),
                hashlib.sha256(remaining).hexdigest(),
            )
            for doc_id, (n, span_lengths, remaining) in expected.items()
        ],
    )


@given(st.lists(st.integers(1, 3), max_size=80), st.sampled_from([1, 2**30]))
def test_suffixes_are_sorted(symbols, scale):
    text = [symbol * scale for symbol in symbols] + [0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=25), min_size=1, max_size=4), st.integers(1, 20)
)
def test_matching_statistics_return_longest_common_prefix_with_other_suffixes(
    passages, limit
):
    suffixes = [passage[i:] for passage in passages for i in range(len(passage))]
    expected = [
        max(
            (
                len(commonprefix([suffix, other])[:limit])
                for j, other in enumerate(suffixes)
                if i != j
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        RunLengthIndex.build(TextBuffer.of(pa.array(passages)))
        .matching_statistics(limit)
        .tolist()
        == expected
    )


def test_duplicates_add_bwt_rows_but_few_runs():
    passage = " ".join(generate_words(random.Random(3), 200))
    single_index, duplicated_index = (
        RunLengthIndex.build(TextBuffer.of(pa.array([passage] * copies)))
        for copies in (1, 30)
    )
    assert duplicated_index.lengths.sum() == 30 * single_index.lengths.sum()
    assert len(duplicated_index.letters) <= len(single_index.letters) + 30


def test_suffix_array_sort_cost_is_bounded_for_long_repeats(monkeypatch):
    rng = random.Random(7)
    sort_sizes = []
    original_sort = run_length_index._sort
    original = generate_words(rng, 400)
    text = (
        " ".join(
            word
            for num_edits in (0, 0, 4)
            for word in apply_random_edits(rng, original, num_edits)
        ).encode()
        + b"\0"
    )
    monkeypatch.setattr(
        run_length_index,
        "_sort",
        lambda keys, bits: sort_sizes.append(len(keys)) or original_sort(keys, bits),
    )
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    assert sum(sort_sizes) < 4 * len(text)


@pytest.mark.parametrize("shared_bytes, most_dealt", [(250, 0.0), (6000, 1.5)])
def test_shuffle_volume_is_bounded_for_repeated_templates(
    spark, monkeypatch, shared_bytes, most_dealt
):
    template = " ".join(generate_words(random.Random(8), 2000))[:6000]
    captured_dfs = []
    original_mark = byte_dedup._mark_passages
    parts = [
        template[i : i + shared_bytes] for i in range(0, len(template), shared_bytes)
    ]
    rows = [(doc_id, chr(ord("!") + doc_id).join(parts)) for doc_id in range(40)]
    monkeypatch.setattr(
        byte_dedup,
        "_mark_passages",
        lambda df, *args: captured_dfs.append(df) or original_mark(df, *args),
    )
    assert run_byte_dedup(documents(spark, rows)) == reference_byte_dedup(rows, 400)
    assert sum(len(row.text) for row in captured_dfs[0].collect()) <= most_dealt * sum(
        len(text.encode()) for _, text in rows
    )
