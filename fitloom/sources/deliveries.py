"""Parse and validate CSV deliveries landed as a table of raw records, where each file has its own header.

A delivery table has one row per record: ``file_id``, ``record_no`` (0 for the header), ``split`` and
``raw_text``. Headers are attached with a lookup join, so a large file's records never need to be grouped together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    lower,
    nullif,
    replace,
    size,
    substring,
    transform,
    when,
)

from fitloom.plans.checkpoints import SizedFrame
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import rebalance_scan, union_with_key
from fitloom.sources.csv_files import read_records, split_record
from fitloom.sources.tables import Source, conform, open_source

DELIVERY_TYPES = {
    "file_id": "bigint",
    "record_no": "bigint",
    "split": "string",
    "raw_text": "string",
}

TOO_MANY_FIELDS = "more fields than the header"

_IS_HEADER = "record_no = 0"


@dataclass(frozen=True)
class ValidatedRecords:
    """Parsed records with their validation results. Rejected records have a ``reason`` and keep their ``raw_text``."""

    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.records.where(col("reason").isNull()).drop("reason", "raw_text")

    @property
    def rejected(self) -> DataFrame:
        return self.records.where(col("reason").isNotNull()).select(
            "file_id", "record_no", "reason", "raw_text"
        )


def read_delivery(
    spark: SparkSession, source: Source, splits: Sequence[str] | None = None
) -> DataFrame:
    """Read a delivery table, optionally filtered to the given splits."""
    delivery_df = conform(open_source(spark, source), DELIVERY_TYPES)
    return rebalance_scan(
        delivery_df
        if splits is None
        else delivery_df.where(col("split").isin(list(splits)))
    )


def read_csv_delivery(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the CSV files (with headers) under each split's path as a delivery table, using file paths as ids."""
    records_df = union_with_key(
        "split", {split: read_records(spark, path) for split, path in paths.items()}
    )
    return records_df.withColumnRenamed("file", "file_id")


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def parse_headers(
    delivery_df: DataFrame, *, skip_spaces: bool = False, lower_case: bool = False
) -> DataFrame:
    """Parse each file's header into a row of ``file_id``, ``split`` and column ``names``."""
    text = lower("raw_text") if lower_case else col("raw_text")
    column_names = transform(split_record(text, skip_spaces), unquote)
    return delivery_df.where(_IS_HEADER).select(
        "file_id", "split", column_names.alias("names")
    )


def get_data_records(delivery_df: DataFrame) -> DataFrame:
    """Filter out headers and blank records."""
    return delivery_df.where(~expr(_IS_HEADER) & (col("raw_text") != ""))


def records(
    delivery_df: DataFrame, layouts: SizedFrame, *, skip_spaces: bool = False
) -> DataFrame:
    """Join data records to their file's layout, split them into ``fields`` and flag those with too many as ``overlong``.

    ``layouts`` holds the output of `parse_headers`, plus any additional columns computed once per file.
    """
    joined_df = lookup_join(
        get_data_records(delivery_df), layouts, ["file_id", "split"]
    )
    # Wrapping the split in a generator evaluates it once, no matter how many filters and columns reference it.
    fields = explode(array(split_record(col("raw_text"), skip_spaces)))
    return joined_df.withColumn("fields", fields).withColumn(
        "overlong", size("fields") > size("names")
    )


def find_column_index(candidates: Sequence[str], fallback: int | None = None) -> Column:
    """Return the zero-based header index of the first matching candidate, or ``fallback`` if it is within bounds."""
    indices = [
        nullif(array_position("names", name) - 1, lit(-1)) for name in candidates
    ]
    if fallback is not None:
        indices.append(when(size("names") > fallback, fallback))
    return coalesce(*indices).cast("int")


def field_at(place: Column) -> Column:
    """Return the unquoted field at index ``place``: '' if the record is too short, null if the header lacks the column."""
    return when(place.isNotNull(), coalesce(unquote(get("fields", place)), lit("")))


def with_column_indices(layouts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``places``, an array with each column's zero-based header index, or null where the column is missing."""
    positions = transform(
        lit(list(columns)), lambda name: array_position("names", name).cast("int")
    )
    return layouts_df.withColumn(
        "places", transform(positions, lambda place: when(place > 0, place - 1))
    )


def with_named_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the fields located by `with_column_indices` into named string columns."""
    extracted_df = records_df.withColumn(
        "_picked", explode(array(transform("places", field_at)))
    )
    return extracted_df.withColumns(
        {name: col("_picked")[index] for index, name in enumerate(columns)}
    ).drop("_picked")


def unpivot_fields(records_df: DataFrame) -> DataFrame:
    """Unpivot each record into one (``column_name``, ``field``) row per header column, skipping ``overlong`` records."""
    unpivoted_df = records_df.where(~col("overlong")).select(
        "file_id",
        "record_no",
        inline(arrays_zip("names", "fields")).alias("column_name", "field"),
    )
    return unpivoted_df.withColumn("field", coalesce(unquote(col("field")), lit("")))


def validate_records(
    parsed_df: DataFrame,
    rejection_rules: Mapping[str, Column],
    columns: Sequence[Column | str],
) -> ValidatedRecords:
    """Select ``columns`` and tag each record with the first rejection rule it matches, if any."""
    reason = coalesce(
        *(when(condition, name) for name, condition in rejection_rules.items())
    )
    raw_text = when(reason.isNotNull(), col("raw_text"))
    return ValidatedRecords(
        parsed_df.select(
            "file_id",
            "record_no",
            *columns,
            reason.alias("reason"),
            raw_text.alias("raw_text"),
        )
    )


def default_rejection_rules(*integer_columns: str) -> dict[str, Column]:
    """Build rules that reject records with too many fields or a null in a parsed integer column."""
    integer_rules = {
        f"{name} is not a whole number": col(name).isNull() for name in integer_columns
    }
    return {TOO_MANY_FIELDS: col("overlong"), **integer_rules}


def summarize_files(delivery_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return each file's layout with its total, blank, short and overlong record counts."""
    field_count = when(col("raw_text") != "", size(split_record(col("raw_text"))))
    field_counts_df = (
        delivery_df.where(~expr(_IS_HEADER))
        .groupBy("file_id", field_count.alias("width"))
        .count()
    )
    conditions = {
        "n_records": lit(True),
        "n_blank": col("width").isNull(),
        "n_short": col("width") < size("names"),
        "n_overlong": col("width") > size("names"),
    }
    counts = [
        coalesce(F.sum(when(condition, col("count"))), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        layouts_df.join(field_counts_df, "file_id", "left")
        .groupBy(*layouts_df.columns)
        .agg(*counts)
    )
