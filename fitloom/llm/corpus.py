"""The standard input for corpus operators: documents deduplicated by id, with size statistics."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    regexp_extract_all,
    spark_partition_id,
    struct,
)

from fitloom.functions.values import named
from fitloom.plans.checkpoints import SizedFrame, materialize
from fitloom.plans.partitioning import get_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def share_out(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the number of non-empty partitions is below half the core count."""
    nonempty_partitions = (
        df.select(spark_partition_id().alias("part"))
        .agg(approx_count_distinct("part"))
        .first()[0]
    )
    parallelism = get_parallelism(df.sparkSession)
    return df.repartition(parallelism) if 2 * nonempty_partitions < parallelism else df


def join_by_id(
    df: DataFrame, lookup: SizedFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a non-skewed key, broadcasting ``lookup`` when it fits the limit to avoid shuffling ``df``."""
    return df.join(
        (
            broadcast(lookup.frame)
            if lookup.fits_broadcast
            else lookup.frame.hint("merge")
        ),
        key,
        how,
    )


def deduplicate_by_id(df: DataFrame, key: str, row_size: Column) -> SizedFrame:
    """Return one row per non-null ``key``, along with the row count and total ``row_size``.

    Among duplicates, keep the first row ordered by the other columns cast to strings, nulls last. The
    deduplication shuffle is skipped when all keys are unique.
    """
    df = df.where(col(key).isNotNull())
    id_stats_df = df.groupBy(key).agg(
        count("*").alias("rows"), F.max(row_size).alias("size")
    )
    num_ids, total_size, max_rows_per_id = id_stats_df.agg(
        count("*"), F.sum("size"), F.max("rows")
    ).first()
    if num_ids and max_rows_per_id > 1:
        value_cols = [col(name) for name in df.columns if name != key]
        sort_key = struct(
            *(
                expr
                for column in value_cols
                for expr in (column.isNull(), column.cast("string"))
            )
        )
        df = materialize(
            df.groupBy(key)
            .agg(min_by(struct(*value_cols), sort_key).alias("row"))
            .select(key, "row.*")
        )
    return SizedFrame(share_out(df), num_ids, total_size or 0)


@dataclass(frozen=True)
class Corpus:
    """Documents with columns ``doc_id``, ``text`` and ``rest``, a struct of the caller's passthrough columns.

    Rows with a null id are dropped because results could not reference them. Duplicate ids are resolved by
    keeping the row whose text sorts first.
    """

    frame: DataFrame
    documents: int
    text_bytes: int
    columns: tuple[str, ...]

    @classmethod
    def of(cls, docs_df: DataFrame, sized: bool = True) -> Self:
        """Build a corpus. If ``sized`` is false, only ids are scanned for statistics and ``text_bytes`` is 0."""
        passthrough = struct(
            *(named(name) for name in docs_df.columns if name != "text")
        )
        typed_df = docs_df.select(
            col("doc_id").cast("bigint"),
            col("text").cast("string"),
            passthrough.alias("rest"),
        )
        deduped = deduplicate_by_id(
            typed_df, "doc_id", octet_length("text") if sized else lit(0)
        )
        return cls(deduped.frame, deduped.rows, deduped.bytes, tuple(docs_df.columns))

    @property
    def texts(self) -> DataFrame:
        return self.frame.select("doc_id", "text")

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the caller's original columns from ``text`` and the ``rest`` struct."""
        return df.select(
            *(
                name if name == "text" else col("rest")[name].alias(name)
                for name in self.columns
            )
        )


def binary_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring labels other than 0 and 1 and resolving conflicts to 1."""
    valid_df = labels_df.select(col("doc_id").cast("bigint"), col("label").cast("int"))
    valid_df = valid_df.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
