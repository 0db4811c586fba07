import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from fitloom.llm import queries
from fitloom.llm.mixing import Mixture, mix_sources, named_weights, plan_mixture
from fitloom.plans.ranking import SLICE_BYTES_SETTING
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words
from tests.support import get_physical_plan, read_rows


def reference_source_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in weights
            if allocations[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(plan, rows):
    sizes_by_source = defaultdict(list)
    sampled_words = Counter()
    for _, text, source in rows:
        sizes_by_source[source].append(len(split_words(text)))
    targets = reference_source_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }
    for row in plan:
        assert (row.source_size, row.target) == (
            sum(sizes_by_source[row.source]),
            pytest.approx(targets[row.source]),
        )
        assert row.copies <= 2 and (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
        sampled_words[row.source] += row.size * row.copies
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes)
        for source, sizes in sizes_by_source.items()
    )


def test_plan_meets_source_targets_and_is_independent_of_partitioning(spark, configure):
    rng = random.Random(9)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "～", "", None], [40, 1, 2, 20, 5, 1, 3, 8], k=900
    )
    rows = [
        (doc_id, "w " * rng.randrange(1, 80), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (doc_id, text, "odd" if split_words(text) else "wordless")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 900)
    ]
    plan = plan_mixture(
        documents(spark, rows, "source string"), queries.MIXTURE
    ).collect()
    assert_meets_targets(plan, rows)

    configure(SLICE_BYTES_SETTING, 9000)
    reordered_df = documents(
        spark, [*reversed(rows), rows[0], (None, "no id", "hot")], "source string"
    )
    assert sorted(plan_mixture(reordered_df, queries.MIXTURE).collect()) == sorted(plan)


def reference_copy_counts(rows, rate, offset):
    """Return copy counts by systematic sampling: one copy per integer in each document's interval."""
    return {
        row.doc_id: int(offset + (i + 1) * rate) - int(offset + i * rate)
        for i, row in enumerate(rows)
    }


def test_copy_counts_match_systematic_sampling_per_source(spark, either_plan):
    rng = random.Random(4)
    lengths = [
        rng.randrange(1, 30) if doc_id % 50 else rng.randrange(300, 600)
        for doc_id in range(700)
    ]
    rows = [
        (doc_id, "w " * length, rng.choice(["hot"] * 4 + ["a", "b", None]))
        for doc_id, length in enumerate(lengths)
    ]
    hashes = {
        name: xxhash64(column, lit(0))
        for name, column in (("turn", "doc_id"), ("offset", "source"))
    }
    plan = (
        plan_mixture(documents(spark, rows, "source string"), queries.MIXTURE)
        .withColumns(hashes)
        .collect()
    )

    rows_by_source, expected = defaultdict(list), {}
    for row in sorted(plan, key=lambda row: (lengths[row.doc_id], row.turn)):
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(lengths[row.doc_id] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_source_targets(sizes).items():
        rate = target / sizes[source]
        offset = rows_by_source[source][0].offset % 2**24 / 2**24
        long_docs, short_docs = (
            [
                row
                for row in rows_by_source[source]
                if (row.size > target / 50) == is_long
            ]
            for is_long in (True, False)
        )
        expected |= reference_copy_counts(long_docs, rate, offset)
        residual_rate = (
            target - sum(row.size * expected[row.doc_id] for row in long_docs)
        ) / sum(row.size for row in short_docs)
        expected |= reference_copy_counts(
            short_docs,
            min(max(residual_rate, math.floor(rate)), math.ceil(rate)),
            offset,
        )
    assert {row.doc_id: row.copies for row in plan} == expected and len(
        set(expected.values())
    ) > 1


def test_short_documents_compensate_for_sampling_error_of_long_documents(
    spark, either_plan
):
    rng, sources = random.Random(3), "abcdef"
    rows = [
        (doc_id, "w " * rng.randrange(1, 80), sources[doc_id % 6])
        for doc_id in range(900)
    ]
    rows += [(-1 - i, "w " * 2500, source) for i, source in enumerate(sources)]
    mixture = Mixture(named_weights(dict.fromkeys(sources, 1)), total_share=1.5)
    plan = plan_mixture(documents(spark, rows, "source string"), mixture).toPandas()
    sampled_words = (plan["size"] * plan.copies).groupby(plan.source).sum()
    assert list(sampled_words) == pytest.approx(
        list(plan.groupby("source").target.first()), rel=0.01
    )


def test_mix_sources_replicates_rows_and_preserves_schema(spark):
    docs = documents(
        spark,
        [(doc_id, "a b", ("books", "web", "spam")[doc_id % 3]) for doc_id in range(12)],
        "source string",
    )
    mixed_df = mix_sources(
        docs, Mixture(named_weights({"books": 4, "web": 1}), total_share=10 / 12)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.source for row in mixed_df.collect()) == {"books": 8, "web": 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mixture(documents(spark, [], "source string"), queries.MIXTURE).collect()
        == []
    )


def test_source_mixture_query_meets_targets_without_python_udfs(spark, tiny):
    mixture_df = queries.source_mixture(spark, tiny)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixture_df))
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(tiny, "documents")
    ]
    assert_meets_targets(mixture_df.collect(), rows)
