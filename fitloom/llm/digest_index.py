"""Incremental exact deduplication against a persistent index of previously seen texts.

The index is a Parquet table with one SHA-256 digest per distinct text, bucketed and sorted by digest. Each batch is
reduced to its distinct digests, and a sort-merge anti-join against the index finds the new ones to append. Only the
batch's digests are shuffled, never the index or the texts.
"""

import hashlib
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    lit,
    lower,
    sha2,
    unhex,
)

from fitloom.llm.corpus import Corpus, join_by_id, words
from fitloom.plans.checkpoints import materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.sources.versions import Folder

_LAYOUT_FILE = "_layout.json"
_NORMALISERS = {
    "none": lambda text: text,
    "spacing": lambda text: array_join(words(text), " "),
    "spacing_and_case": lambda text: lower(array_join(words(text), " ")),
}
_KEEP_AGGREGATES = {"lowest_id": F.min, "highest_id": F.max}


@dataclass(frozen=True)
class IndexLayout:
    """Index settings that are fixed at creation.

    Every join runs one task per bucket, so allow one bucket per ten million expected texts. ``normalisation`` is
    applied before hashing: 'none', 'spacing' (single spaces between words) or 'spacing_and_case'.
    """

    buckets: int
    normalisation: str = "none"

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.normalisation not in _NORMALISERS:
            raise ValueError(
                f"An index needs a bucket or more and one of {list(_NORMALISERS)}, unlike {self}."
            )

    def digest(self, text: Column) -> Column:
        return unhex(
            sha2(_NORMALISERS[self.normalisation](coalesce(text, lit(""))), 256)
        )


@dataclass(frozen=True)
class DigestIndex:
    """A persistent mapping from text digest to canonical document. Concurrent writers are not supported."""

    spark: SparkSession
    table: str
    layout: IndexLayout

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: IndexLayout) -> Self:
        """Create a new index in an empty folder."""
        folder = Folder(spark, path)
        if any(folder.names()):
            raise FileExistsError(f"{folder.path} is not empty.")
        folder.write_json(_LAYOUT_FILE, asdict(layout))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing index and register it in the session catalog so that Spark can use its bucketing."""
        folder = Folder(spark, path)
        if (stored_layout := folder.read_json(_LAYOUT_FILE)) is None:
            raise FileNotFoundError(f"There is no digest index in {folder.path}.")
        layout = IndexLayout(**stored_layout)
        table = f"digest_index_{layout.buckets}_{hashlib.sha256(folder.uri.encode()).hexdigest()[:24]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {layout.buckets} BUCKETS LOCATION {{location}}""",
            location=folder.uri,
        )
        return cls(spark, table, layout)

    def entries(self) -> DataFrame:
        """Return one row per text with its ``digest`` and the canonical document's ``keep_id`` and ``batch``."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index. Expects one row per digest."""
        return self._merge(df, "left_anti")

    def admit(
        self, docs_df: DataFrame, batch: str, keep: str = "lowest_id"
    ) -> DataFrame:
        """Add a named batch's new texts to the index and flag which documents to keep.

        Returns ``doc_id``, ``keep_id`` (the text's canonical document), ``copies`` (occurrences of the text in this
        batch), ``kept`` and ``digest``. Texts from earlier batches retain their canonical document. For new texts,
        ``keep`` selects the 'lowest_id' or the 'highest_id'. The call is idempotent: rerunning a batch under the same
        name, for example after a crash, appends only the missing entries and returns the same rows.

        Null text is treated as empty, and texts are hashed without truncation. Null and duplicate ids are handled as
        in `Corpus`, other columns are ignored, and empty input yields an empty result.
        """
        return self._admit(Corpus.of(docs_df, sized=False), batch, keep)

    def drop_copies(
        self, docs_df: DataFrame, batch: str, keep: str = "lowest_id"
    ) -> DataFrame:
        """Index the batch as in `admit` and return the deduplicated documents with their original columns."""
        corpus = Corpus.of(docs_df, sized=False)
        duplicate_ids = materialize_with_stats(
            self._admit(corpus, batch, keep).where(~col("kept")).select("doc_id")
        )
        return corpus.restore(
            join_by_id(corpus.frame, duplicate_ids, "doc_id", "left_anti")
        )

    def compact_into(self, path: str, buckets: int | None = None) -> Self:
        """Write a copy with the per-batch files merged into one sorted file per bucket, optionally rebucketing."""
        compacted = self.create(
            self.spark,
            path,
            replace(self.layout, buckets=buckets or self.layout.buckets),
        )
        self.entries().repartition(compacted.layout.buckets, "digest").write.insertInto(
            compacted.table
        )
        return compacted

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.layout.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def _admit(self, corpus: Corpus, batch: str, keep: str) -> DataFrame:
        if keep not in _KEEP_AGGREGATES:
            raise ValueError(f"Keep one of {list(_KEEP_AGGREGATES)}, not {keep!r}.")
        digests_df = materialize(
            corpus.frame.select(
                "doc_id", self.layout.digest(col("text")).alias("digest")
            )
        )
        candidate_id = _KEEP_AGGREGATES[keep]("doc_id").alias("choice")
        copy_count = count("*").alias("copies")
        distinct_df = materialize(
            digests_df.groupBy("digest").agg(candidate_id, copy_count)
        )
        self.unseen(distinct_df).select(
            "digest", "choice", lit(batch)
        ).write.insertInto(self.table)

        # A document with new, unique text is its own canonical document, so only duplicates need a lookup.
        indexed_df = self._merge(distinct_df, "inner").withColumn(
            "is_new", col("batch") == batch
        )
        is_unique = (
            col("is_new") & (col("copies") == 1) & (col("keep_id") == col("choice"))
        )
        duplicates = materialize_with_stats(
            indexed_df.where(~is_unique).select("digest", "keep_id", "copies", "is_new")
        )
        joined_df = lookup_join(digests_df, duplicates, "digest", "left").fillna(
            {"copies": 1, "is_new": True}
        )
        keep_id = coalesce("keep_id", "doc_id")
        is_kept = col("is_new") & (keep_id == col("doc_id"))
        return joined_df.select(
            "doc_id",
            keep_id.alias("keep_id"),
            "copies",
            is_kept.alias("kept"),
            "digest",
        )
