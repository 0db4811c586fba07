import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import queries
from fitloom.llm.importance import SamplingConfig, HashedNgrams, ImportanceModel
from fitloom.llm.prefix_crc import PrefixCrc
from fitloom.plans.partitioning import create_local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_rows, read_rows


def reference_importance_ranking(
    docs, target, ngrams=HashedNgrams(), draw=SamplingConfig()
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def count_hashed_ngrams(words):
        word_ngrams = (
            words[i : i + n]
            for n in range(1, ngrams.longest + 1)
            for i in range(len(words) - n + 1)
        )
        return Counter(
            zlib.crc32(b" ".join(ngram)) % ngrams.buckets for ngram in word_ngrams
        )

    counts_by_doc = {
        doc_id: count_hashed_ngrams(tokenize(text)) for doc_id, text in docs
    }
    raw_counts = Counter()
    target_counts = Counter()
    for counter, parts in (
        (raw_counts, counts_by_doc.values()),
        (target_counts, (count_hashed_ngrams(tokenize(text)) for text in target)),
    ):
        for part in (range(ngrams.buckets), *parts):
            counter.update(part)
    totals = raw_counts.total(), target_counts.total()
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                target_counts[bucket] * totals[0] / (raw_counts[bucket] * totals[1])
            )
        )
        for bucket in raw_counts
    }
    rows = []
    for doc_id, text in docs:
        weight = sum(
            log_ratios[bucket] * count
            for bucket, count in counts_by_doc[doc_id].items()
        )
        uniform = (
            int(hashlib.sha256(f"{draw.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows.append(
            (doc_id, len(tokenize(text)), counts_by_doc[doc_id].total(), weight, score)
        )
    eligible = sorted(
        (-score, doc_id)
        for doc_id, n_words, _, _, score in rows
        if n_words >= draw.min_words
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            eligible[: draw.percent * len(eligible) // 100], 1
        )
    }
    return [(*row, ranks.get(row[0])) for row in rows]


def texts(spark, values):
    return create_local_frame(spark, [(text,) for text in values], "text string")


@settings(max_examples=60, deadline=None, database=None)
@given(st.binary(max_size=140))
def test_prefix_crc_matches_zlib_for_every_substring(data):
    crc, (starts, ends) = PrefixCrc(), np.triu_indices(len(data) + 1)
    actual = crc.between(crc.running(np.frombuffer(data, np.uint8)), starts, ends)
    assert actual.tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


def test_prefix_crc_matches_zlib_for_multi_megabyte_ranges():
    crc = PrefixCrc()
    data = np.random.default_rng(0).integers(0, 256, 17_000_000, np.uint8)
    ends = 77 + np.array(
        [length + delta for length in (64, 64**2, 64**3, 64**4) for delta in (-1, 0, 1)]
    )
    actual = crc.between(crc.running(data), np.full(len(ends), 77), ends)
    assert actual.tolist() == [zlib.crc32(data[77:end]) for end in ends]


@pytest.mark.parametrize(
    "ngrams",
    [HashedNgrams(), HashedNgrams(longest=5, buckets=13)],
    ids=["standard", "coarse"],
)
def test_ranks_match_reference(spark, either_plan, ngrams):
    rng = random.Random(2)
    config = SamplingConfig(percent=30, min_words=3, seed=7)
    random_texts = [
        rng.choice([" ", ", ", "_\n"]).join(generate_words(rng, rng.randrange(12), 30))
        for _ in range(100)
    ]
    special_texts = [
        "It's 3.14; @A[Z`a{z~\x7f/0:9",
        "ÀB İ K ß",
        "end",
        "start",
        "--",
        *["a hot text"] * 50,
    ]
    docs = list(enumerate([*EDGE_CASE_TEXTS, *special_texts, *random_texts], -5))
    target = [None, *random_texts[:9], *random_texts[:3], "W1 w2!W3"]
    model = ImportanceModel.fit(documents(spark, docs), texts(spark, target), ngrams)
    assert_rows(
        model.rank(documents(spark, docs), config),
        reference_importance_ranking(docs, target, ngrams, config),
    )


def test_million_word_text_is_not_truncated(spark):
    docs = [(1, " ".join(generate_words(random.Random(3), 1_000_000))), (2, "w1 w2")]
    target = ["w1 w2 w3"]
    model = ImportanceModel.fit(documents(spark, docs), texts(spark, target))
    assert_rows(
        model.rank(documents(spark, docs), SamplingConfig(100)),
        reference_importance_ranking(docs, target, draw=SamplingConfig(100)),
    )


def test_ties_break_by_lowest_id_and_empty_target_is_uniform(spark):
    docs = [(doc_id, "the same") for doc_id in range(400)]
    config = SamplingConfig(percent=100, min_words=0)
    expected = reference_importance_ranking(docs, [], draw=config)
    assert len({row[4] for row in expected}) < len(docs)
    model = ImportanceModel.fit(documents(spark, docs), texts(spark, []))
    assert_rows(model.rank(documents(spark, docs), config), expected)


def test_resample_selects_documents_similar_to_target_and_preserves_columns(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(generate_words(rng, 40, 20 if doc_id % 10 == 0 else 5000)))
        for doc_id in range(200)
    ]
    docs = documents(spark, [*rows, rows[0], (None, rows[0][1])])
    model = ImportanceModel.fit(
        docs, texts(spark, [" ".join(generate_words(rng, 8000, 20))])
    )
    sampled_df = model.resample(docs, SamplingConfig(percent=10))
    assert sampled_df.columns == docs.columns
    assert_rows(sampled_df, documents(spark, rows[::10]).collect())


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        ImportanceModel.fit(empty_df, texts(spark, ["a b"])).rank(empty_df).count() == 0
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: HashedNgrams(0),
        lambda: HashedNgrams(3, 2**30),
        lambda: SamplingConfig(101),
    ],
)
def test_rejects_invalid_config(make):
    with pytest.raises(ValueError):
        make()


def test_importance_ranks_query_matches_reference(spark, small):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    expected = reference_importance_ranking(
        docs, [row["text"] for row in read_rows(small, "benchmark")]
    )
    result_df = queries.importance_ranks(spark, small)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_rows(
        result_df.select("doc_id", "n_words", "n_features", "weight", "score", "rank"),
        expected,
    )
