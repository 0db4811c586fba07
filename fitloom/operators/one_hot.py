"""Sparse one-hot encoding backed by a category-to-code lookup table.

An encoded row stores the indices of its active indicators rather than the full indicator vector, so its size
does not depend on the number of categories.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cache, cached_property
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    nvl2,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from fitloom.functions.values import collection_literal, named
from fitloom.operators.profile import category_counts
from fitloom.plans.batches import list_column
from fitloom.plans.checkpoints import (
    SizedFrame,
    inline_or_materialize,
    materialize_with_stats,
)
from fitloom.plans.joins import chained_lookup_join
from fitloom.plans.ranking import with_row_index

UNSEEN_CODE = -1
"""The code for a value not seen during training; it sets no indicator."""

# Lookup tables up to this total size are inlined in the query plan. Above it, only single-bucket columns are inlined.
_MAX_INLINE_BYTES = 4 << 20
# Spark scans array literals linearly, so each column's categories are split into hash buckets of about this size.
_CATEGORIES_PER_BUCKET = 64

_Buckets = list[dict[str, int]]
"""A column's category-to-code mappings, bucketed by value hash and ordered by descending frequency."""


@dataclass(frozen=True)
class CategoricalColumn:
    """A column's cardinality, its mode (ties broken by lowest code), and the code used for nulls."""

    name: str
    size: int
    mode: str
    missing_code: int


@dataclass(frozen=True)
class OneHotModel:
    """A fitted one-hot encoder. ``entries`` has ``column_name``, ``category``, ``n_rows`` and ``code``."""

    columns: tuple[CategoricalColumn, ...]
    entries: SizedFrame
    missing: str | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], missing: str | None = None
    ) -> Self:
        """Assign 0-based codes to the training categories, ordered by column and then by each type's sort order.

        If ``missing`` is given, nulls are treated as the category with that name. Otherwise nulls are ignored
        and all-null columns are dropped.
        """
        counts = category_counts(train_df, columns)
        if missing is None:
            counts = counts.where(col("category").isNotNull())
        else:
            counts = counts.fillna({"category": missing}).groupBy(
                "column_name", "category"
            )
            counts = counts.agg(F.sum("n_rows").alias("n_rows"))
        return cls.of_counts(
            materialize_with_stats(counts),
            [train_df.schema[column] for column in columns],
            missing,
        )

    @classmethod
    def of_counts(
        cls, counts: SizedFrame, columns: Sequence[StructField], missing: str | None
    ) -> Self:
        """Build a model for ``columns`` from precomputed category counts (``n_rows``)."""
        name_col = col("column_name")
        names = [column.name for column in columns]
        numeric_names = [
            column.name
            for column in columns
            if isinstance(column.dataType, NumericType)
        ]
        sort_keys = [
            array_position(collection_literal(names, "array<string>"), name_col),
            when(name_col.isin(numeric_names), col("category").try_cast("double")),
            "category",
        ]
        indexed_df = with_row_index(counts, sort_keys, "code").withColumn(
            "code", col("code").cast("int")
        )
        entries = inline_or_materialize(indexed_df, like=counts.select("*", lit(0)))

        mode = min_by("category", struct(-col("n_rows"), "code"))
        missing_code = F.max(
            when(col("category") == missing, col("code")).otherwise(UNSEEN_CODE)
        )
        by_column = (
            entries.frame.coalesce(1) if entries.frame.isLocal() else entries.frame
        ).groupBy(name_col)
        stats = {
            row[0]: row
            for row in by_column.agg(count("*"), mode, missing_code).collect()
        }
        return cls(
            tuple(
                CategoricalColumn(*stats[column]) for column in names if column in stats
            ),
            entries,
            missing,
        )

    @property
    def width(self) -> int:
        return self.entries.rows

    @cached_property
    def _inline_columns(self) -> list[CategoricalColumn]:
        """The columns whose lookups are inlined to avoid joins, since each join would copy the whole row."""
        is_small = (
            self.entries.fits_broadcast and self.entries.bytes <= _MAX_INLINE_BYTES
        )
        return [
            column
            for column in self.columns
            if is_small or column.size <= _CATEGORIES_PER_BUCKET
        ]

    @cached_property
    def _buckets(self) -> Callable[..., dict[str, _Buckets]]:
        return cache(self._deal_categories)

    def _deal_categories(self, *dtypes: str) -> dict[str, _Buckets]:
        """Build a hash table for each inline column, hashing its categories as the matching type in ``dtypes``."""
        columns = self._inline_columns
        distinct_dtypes = sorted(set(dtypes))
        tables = {
            column.name: [
                {} for _ in range(math.ceil(column.size / _CATEGORIES_PER_BUCKET))
            ]
            for column in columns
        }
        hash_indices = dict(zip(tables, map(distinct_dtypes.index, dtypes)))
        hashes_col = array(
            *(F.hash(col("category").try_cast(dtype)) for dtype in distinct_dtypes)
        )
        entries_df = self.entries.frame.where(col("column_name").isin(list(tables)))
        rows = entries_df.select(
            -col("n_rows"), "code", "column_name", "category", hashes_col
        ).collect()
        for _, code, name, category, hashes in sorted(rows):
            tables[name][hashes[hash_indices[name]] % len(tables[name])][
                category
            ] = code
        return tables

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``codes`` array with one code per fitted column, using `UNSEEN_CODE` for values with no indicator."""
        encoded_df, codes = self._look_up(
            df, lambda: self.entries, "code", "int", lambda code: code
        )
        return encoded_df.select(
            *map(named, df.columns), array(*codes).cast("array<int>").alias("codes")
        )

    def with_weights(
        self, df: DataFrame, weights: np.ndarray
    ) -> tuple[DataFrame, list[Column]]:
        """Add ``weights[code]`` (zeros if unseen) per fitted column, and return the DataFrame and the new columns."""

        @cache
        def get_weighted_entries() -> SizedFrame:
            weight_lists = list_column(
                weights.ravel(), np.full(len(weights), weights.shape[1])
            )
            weights_df = df.sparkSession.createDataFrame(
                pa.table({"code": np.arange(len(weights)), "weights": weight_lists})
            )
            return materialize_with_stats(self.entries.frame.join(weights_df, "code"))

        padded = np.vstack([weights, np.zeros(weights.shape[1])])
        joined_df, weight_exprs = self._look_up(
            df,
            get_weighted_entries,
            "weights",
            "array<double>",
            lambda code: padded[code].tolist(),
        )
        names = [f"_weights{i}" for i in range(len(weight_exprs))]
        weight_cols = (expr.alias(name) for expr, name in zip(weight_exprs, names))
        return joined_df.select(*map(named, df.columns), *weight_cols), list(
            map(col, names)
        )

    def _look_up(
        self,
        df: DataFrame,
        get_entries: Callable[[], SizedFrame],
        field: str,
        field_type: str,
        code_to_field: Callable[[int], Any],
    ) -> tuple[DataFrame, list[Column]]:
        """Look up ``field`` for each fitted column's value. ``code_to_field`` maps a code to the same field value."""
        dtypes, lookup_exprs = dict(df.dtypes), []
        inline_tables = self._buckets(
            *(dtypes[column.name] for column in self._inline_columns)
        )
        for i, column in enumerate(self.columns):
            # Cast the categories to the column's type to avoid casting every row to a string.
            value = named(column.name)
            dtype = dtypes[column.name]
            defaults = collection_literal(
                [code_to_field(column.missing_code), code_to_field(UNSEEN_CODE)],
                f"array<{field_type}>",
            )
            if buckets := inline_tables.get(column.name):
                keys = collection_literal(
                    list(map(list, buckets)), "array<array<string>>"
                ).try_cast(f"array<array<{dtype}>>")
                field_values = [
                    list(map(code_to_field, [UNSEEN_CODE, *bucket.values()]))
                    for bucket in buckets
                ]
                bucket_index = (
                    pmod(F.hash(value), lit(len(buckets))) if len(buckets) > 1 else 0
                )
                position = array_position(get(keys, bucket_index), value).cast("int")
                lookup_expr = get(
                    get(
                        collection_literal(field_values, f"array<array<{field_type}>>"),
                        bucket_index,
                    ),
                    position,
                )
            else:
                join_key, result_col = f"_value{i}", f"_found{i}"
                column_entries = get_entries().where(col("column_name") == column.name)
                column_entries = column_entries.select(
                    col("category").try_cast(dtype).alias(join_key),
                    col(field).alias(result_col),
                )
                # One high-cardinality column must not force a shuffle join for the smaller ones.
                lookup_table = (
                    column_entries
                    if column_entries.fits_broadcast
                    else materialize_with_stats(column_entries.frame)
                )
                df = chained_lookup_join(
                    df.withColumn(join_key, value), lookup_table, join_key, "left"
                )
                lookup_expr = coalesce(result_col, defaults[1])
            lookup_exprs.append(nvl2(value, lookup_expr, defaults[0]))
        return df, lookup_exprs

    def save(self, path: str) -> dict[str, Any]:
        """Write the entries to ``path`` and return the model metadata for a manifest."""
        self.entries.frame.write.parquet(path)
        return {
            "columns": [asdict(column) for column in self.columns],
            "missing": self.missing,
            "size": [self.entries.rows, self.entries.bytes],
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        """Load a model written by `save`."""
        columns = tuple(CategoricalColumn(**column) for column in metadata["columns"])
        return cls(
            columns,
            SizedFrame(spark.read.parquet(path), *metadata["size"]),
            metadata["missing"],
        )
