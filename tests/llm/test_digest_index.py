import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fitloom.llm import queries, queries_sql
from fitloom.llm.digest_index import DigestIndex, IndexLayout
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import assert_matches_sql, assert_rows, get_physical_plan


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex.create(
        spark, str(tmp_path / "it's an index"), IndexLayout(buckets=3)
    )


def reference_dedup_decisions(seen, rows, select_id=min):
    """Return the expected deduplication decisions for a batch and add its new texts to ``seen``."""
    texts = {doc_id: text or "" for doc_id, text in rows}
    counts = Counter(texts.values())
    new_entries = {
        text: select_id(doc_id for doc_id in texts if texts[doc_id] == text)
        for text in counts
        if text not in seen
    }
    seen.update(new_entries)
    return [
        (
            doc_id,
            seen[text],
            counts[text],
            new_entries.get(text) == doc_id,
            hashlib.sha256(text.encode()).digest(),
        )
        for doc_id, text in texts.items()
    ]


def test_incremental_deduplication_matches_reference(spark, either_plan, index):
    rng, seen = random.Random(1), {}
    for i, (keep, select_id) in enumerate([("lowest_id", min), ("highest_id", max)]):
        texts = [
            *EDGE_CASE_TEXTS[i::2],
            *EDGE_CASE_TEXTS[:3],
            *["hot"] * 40,
            *(f"t{rng.randrange(90)}" for _ in range(70)),
        ]
        rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
        assert_rows(
            index.admit(documents(spark, rows), f"batch {i}", keep),
            reference_dedup_decisions(seen, rows, select_id),
        )
    assert sorted(row.keep_id for row in index.entries().collect()) == sorted(
        seen.values()
    )


def test_reopened_index_recovers_from_partial_append_on_retry(spark, index, tmp_path):
    rows = [(doc_id, f"text {doc_id % 40}") for doc_id in range(60)]
    index_dir = tmp_path / "it's an index"
    first_result = index.admit(documents(spark, rows), "monday").collect()
    next(index_dir.glob("*.parquet")).unlink()
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex.open(spark, str(index_dir))
    assert 0 < reopened.entries().count() < 40
    assert_rows(reopened.admit(documents(spark, rows), "monday"), first_result)
    assert reopened.drop_copies(documents(spark, rows), "tuesday").count() == 0
    assert reopened.entries().count() == 40


def test_bucketed_join_does_not_shuffle_index_and_files_are_sorted(
    spark, index, tmp_path
):
    for batch in "ab":
        index.admit(
            documents(spark, [(doc_id, f"{batch}{doc_id}") for doc_id in range(50)]),
            batch,
        )
    plan = get_physical_plan(
        index.unseen(
            spark.range(9).select(
                col("id").cast("string").cast("binary").alias("digest")
            )
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1

    compacted = index.compact_into(str(tmp_path / "copy"), buckets=4)
    assert_rows(compacted.entries(), index.entries().collect())
    for name, file_count in (("it's an index", 6), ("copy", 4)):
        digests_per_file = [
            pq.read_table(path)["digest"].to_pylist()
            for path in (tmp_path / name).glob("*.parquet")
        ]
        assert len(digests_per_file) == file_count and all(
            digests == sorted(digests) for digests in digests_per_file
        )


def test_deduplication_preserves_columns_and_returns_unique_ids(spark, index):
    long_text = "word " * 1_000_000
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "a")]
    rows += [(4, long_text + "x"), (5, long_text + "y"), (6, long_text + "x")]
    docs = documents(spark, rows)
    deduplicated_df = index.drop_copies(docs, "all")
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df,
        documents(spark, [rows[0], rows[2], rows[6], rows[7]]).collect(),
    )


@pytest.mark.parametrize(
    ("normalisation", "kept"), [("spacing", [1, 3, 4]), ("spacing_and_case", [1, 4])]
)
def test_deduplication_applies_index_normalisation(
    spark, tmp_path, normalisation, kept
):
    DigestIndex.create(spark, str(tmp_path), IndexLayout(2, normalisation))
    docs = documents(
        spark, [(1, "a é"), (2, " a\n\té "), (3, "A É"), (4, None), (5, " ")]
    )
    assert (
        sorted(
            row.doc_id
            for row in DigestIndex.open(spark, str(tmp_path))
            .drop_copies(docs, "x")
            .collect()
        )
        == kept
    )


def test_empty_input_returns_no_rows(spark, index):
    assert (
        index.admit(documents(spark, []), "nothing").count()
        == index.entries().count()
        == 0
    )


def test_rejects_invalid_paths_and_options(spark, index, tmp_path):
    with pytest.raises(FileExistsError):
        DigestIndex.create(spark, str(tmp_path), IndexLayout(1))
    with pytest.raises(FileNotFoundError):
        DigestIndex.open(spark, str(tmp_path))
    with pytest.raises(ValueError, match="longest"):
        index.admit(documents(spark, []), "x", keep="longest")
    with pytest.raises(ValueError, match="stemmed"):
        IndexLayout(1, "stemmed")


def test_exact_duplicates_query_matches_sql(spark, small):
    assert_matches_sql(
        queries.exact_duplicates(spark, small), queries_sql.EXACT_DUPLICATES, small
    )
