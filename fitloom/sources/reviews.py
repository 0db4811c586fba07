"""Read review sentences, labelled ``+`` or ``-``, from inputs with varying column names and order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_join, col, get, lit, size, when

from fitloom.functions.targets import encode_label
from fitloom.functions.values import named, parse_whole_number, without_markers
from fitloom.plans.checkpoints import SizedFrame, materialize_with_stats
from fitloom.plans.partitioning import rebalance_scan
from fitloom.sources import deliveries
from fitloom.sources.tables import (
    Source,
    conform,
    open_source,
    require_columns,
    require_values,
)

REVIEW_TYPES = {"id": "bigint", "sentence": "string", "target": "string"}
BLIND_REVIEW_TYPES = {"id": "bigint", "sentence": "string"}
POSITIVE, NEGATIVE = "+", "-"


class _ColumnLookup(NamedTuple):
    """Candidate names for a column, and the zero-based index to fall back on if none matches."""

    names: Sequence[str]
    place: int


_COLUMNS = {
    "id": _ColumnLookup(["id"], 0),
    "sentence": _ColumnLookup(["sentence", "words"], 1),
    "target": _ColumnLookup(["label", "target"], 2),
}


def read_reviews(
    spark: SparkSession,
    source: Source,
    *,
    labelled: bool = True,
    strict: bool = False,
    levelled: bool = True,
) -> DataFrame:
    """Read reviews as ``id``, the raw ``sentence`` and, if labelled, ``target``.

    The text column is the first match among ``sentence``, ``words`` and the second column; the label is the first
    among ``label``, ``target`` and the third column. With ``strict``, input names must match the output names exactly.
    ``levelled`` rebalances rows across cores and can be disabled if the caller shuffles before any expensive work.
    """
    df = open_source(spark, source, multi_line=None)
    types = REVIEW_TYPES if labelled else BLIND_REVIEW_TYPES
    column_mapping = {
        name: name if strict else _find_column(df.columns, name) for name in types
    }
    require_columns(df, column_mapping.values())
    renamed_df = df.select(
        *(
            named(source_name).alias(name)
            for name, source_name in column_mapping.items()
        )
    )
    # Text costs far more to process than to shuffle, so even a few skewed splits are worth rebalancing.
    return require_values(
        conform(
            rebalance_scan(renamed_df, splits_per_core=2) if levelled else renamed_df,
            types,
        ),
        ["id"],
    )


def _find_column(columns: Sequence[str], canonical_name: str) -> str:
    candidates, fallback_index = _COLUMNS[canonical_name]
    reserved_names = {name for lookup in _COLUMNS.values() for name in lookup.names}
    fallback_names = [
        name
        for name in columns[fallback_index : fallback_index + 1]
        if name not in reserved_names
    ]
    return next(
        (name for name in (*candidates, *fallback_names) if name in columns),
        canonical_name,
    )


def _resolve_layouts(delivery_df: DataFrame) -> SizedFrame:
    indices = {
        f"{name}_at": deliveries.find_column_index(*lookup)
        for name, lookup in _COLUMNS.items()
    }
    return materialize_with_stats(
        deliveries.parse_headers(delivery_df).withColumns(indices)
    )


def _field(name: str) -> Column:
    return deliveries.field_at(col(f"{name}_at"))


def _validate_reviews(
    delivery_df: DataFrame, layouts: SizedFrame, columns: Sequence[Column | str]
) -> deliveries.ValidatedRecords:
    fields = {
        "id": parse_whole_number(_field("id")),
        "sentence": without_markers(_field("sentence")),
    }
    parsed_df = deliveries.records(delivery_df, layouts).withColumns(fields)
    return deliveries.validate_records(
        parsed_df, deliveries.default_rejection_rules("id"), columns
    )


def parse_labelled_delivery(delivery_df: DataFrame) -> deliveries.ValidatedRecords:
    """Parse records into ``id``, ``sentence`` and ``y`` (+1 or -1).

    A file without a label column is rejected as a whole and reported once, by its header record.
    """
    layouts = _resolve_layouts(delivery_df)
    has_label = col("target_at").isNotNull()
    y = encode_label(_field("target"), POSITIVE, -1).alias("y")
    validated = _validate_reviews(
        delivery_df, layouts.where(has_label), ["split", "id", "sentence", y]
    )
    unlabelled_files_df = layouts.frame.where(~has_label).select(
        "file_id",
        lit(0).alias("record_no"),
        lit("the whole file has no label column").alias("reason"),
        array_join("names", ",").alias("raw_text"),
    )
    return deliveries.ValidatedRecords(
        validated.records.unionByName(unlabelled_files_df, allowMissingColumns=True)
    )


def parse_unlabelled_delivery(delivery_df: DataFrame) -> deliveries.ValidatedRecords:
    """Parse records into ``id``, ``sentence`` and ``text_column``, the name of the sentence's source column."""
    text_column = get("names", col("sentence_at")).alias("text_column")
    return _validate_reviews(
        delivery_df, _resolve_layouts(delivery_df), ["id", text_column, "sentence"]
    )


def check_delivery(delivery_df: DataFrame) -> DataFrame:
    """Report whether each file's header would pass a strict read, and count its malformed records."""
    required_columns = when(
        col("split") == "test", lit(list(BLIND_REVIEW_TYPES))
    ).otherwise(lit(list(REVIEW_TYPES)))
    missing_columns = array_except(required_columns, "names")
    header_checks = {
        "accepted": size(missing_columns) == 0,
        "absent_columns": array_join(missing_columns, ","),
    }
    return deliveries.summarize_files(
        delivery_df, deliveries.parse_headers(delivery_df).withColumns(header_checks)
    ).drop("names")
