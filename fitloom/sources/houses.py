"""Read house sales: an id, any number of features and a price. Column names are lowercased on read."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from fitloom.functions.values import (
    named,
    parse_number,
    parse_whole_number,
    without_markers,
)
from fitloom.plans.checkpoints import materialize, materialize_with_stats
from fitloom.sources import deliveries
from fitloom.sources.tables import (
    Source,
    conform,
    infer_field_types,
    infer_types,
    is_csv,
    normalize_missing_values,
    open_source,
    require_columns,
    require_values,
)

PRICE_COLUMN = "saleprice"
LIVING_AREA_COLUMN = "grlivarea"
CODE_COLUMNS = ("mssubclass",)
"""Integer columns that hold categorical codes rather than quantities."""

HOUSE_TYPES = {
    "id": "bigint",
    "mssubclass": "bigint",
    "district": "string",
    "zoning": "string",
    "frontage": "double",
    "lot_size": "double",
    "lane_access": "string",
    "build_style": "string",
    "dwellings": "double",
    "finish_score": "double",
    "upkeep_score": "double",
    "built_year": "double",
    "refit_year": "double",
    "roof_kind": "string",
    "cladding": "string",
    "veneer": "string",
    "cellar_grade": "string",
    "cellar_area": "double",
    "heat_source": "string",
    "cooling": "string",
    "grlivarea": "double",
    "baths": "double",
    "bedrooms": "double",
    "kitchen_grade": "string",
    "garage_kind": "string",
    "garage_area": "double",
    "pool_area": "double",
    "pool_grade": "string",
    "sold_month": "double",
    "sold_year": "double",
    "deal_kind": "string",
    "saleprice": "double",
}


def feature_names(houses_df: DataFrame) -> list[str]:
    return [name for name in houses_df.columns if name not in ("id", PRICE_COLUMN)]


def get_numeric_columns(types: Mapping[str, str]) -> list[str]:
    """Return the names of the ``double`` columns, including the price."""
    return [name for name, dtype in types.items() if dtype == "double"]


def without_price(types: Mapping[str, str]) -> dict[str, str]:
    return {name: dtype for name, dtype in types.items() if name != PRICE_COLUMN}


def read_raw_houses(
    spark: SparkSession, source: Source, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read typed house rows, preserving missing-value markers. Unparseable numbers become null.

    Without ``types``, the source is treated as training data: it must have an id and a price, and its schema is
    inferred. A CSV column that is not in `HOUSE_TYPES` is then numeric if all its non-missing values are numbers.
    """
    df = open_source(spark, source)
    df = df.toDF(*(name.lower() for name in df.columns))
    if types is None:
        require_columns(df, ["id", PRICE_COLUMN])
        types = _infer_training_types(df, from_text=is_csv(spark, source))
    return require_values(conform(df, types), ["id"])


def read_houses(
    spark: SparkSession, source: Source, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read houses with `read_raw_houses` and normalize missing values to null."""
    return normalize_missing_values(read_raw_houses(spark, source, types))


def read_labelled_houses(train_df: DataFrame, source: Source) -> DataFrame:
    """Read additional labelled houses using the training schema."""
    return read_houses(train_df.sparkSession, source, dict(train_df.dtypes))


def read_unlabelled_houses(train_df: DataFrame, source: Source) -> DataFrame:
    """Read houses to score using the training schema without the price column."""
    return read_houses(
        train_df.sparkSession, source, without_price(dict(train_df.dtypes))
    )


def read_all_labelled_houses(
    spark: SparkSession, first_source: Source, *other_sources: Source
) -> DataFrame:
    """Read and union several sources of labelled houses using the schema of the first."""
    houses_df = read_raw_houses(spark, first_source)
    for source in other_sources:
        houses_df = houses_df.unionByName(
            read_raw_houses(spark, source, dict(houses_df.dtypes))
        )
    return normalize_missing_values(houses_df)


def _infer_training_types(df: DataFrame, from_text: bool) -> dict[str, str]:
    if from_text:
        source_types = HOUSE_TYPES | infer_types(
            df, [name for name in df.columns if name not in HOUSE_TYPES]
        )
        numeric_columns = {
            name for name in df.columns if source_types[name] != "string"
        }
    else:
        numeric_columns = {
            column.name
            for column in df.schema
            if isinstance(column.dataType, NumericType)
        }
    type_overrides = {
        "id": "bigint",
        PRICE_COLUMN: "double",
        **dict.fromkeys(CODE_COLUMNS, "bigint"),
    }
    return {
        name: type_overrides.get(
            name, "double" if name in numeric_columns else "string"
        )
        for name in df.columns
    }


def parse_house_delivery(
    delivery_df: DataFrame, types: Mapping[str, str]
) -> deliveries.ValidatedRecords:
    """Parse a delivery into the given types and validate its records.

    Missing-value markers, missing fields, missing columns and unparseable numbers become null.
    """
    layouts = materialize_with_stats(
        deliveries.with_column_indices(
            deliveries.parse_headers(delivery_df, lower_case=True), list(types)
        )
    )
    fields_df = deliveries.with_named_fields(
        deliveries.records(delivery_df, layouts), list(types)
    )
    parsers = {
        "string": without_markers,
        "bigint": parse_whole_number,
        "double": parse_number,
    }
    parsed_df = fields_df.withColumns(
        {name: parsers[dtype](named(name)) for name, dtype in types.items()}
    )
    return deliveries.validate_records(
        parsed_df,
        deliveries.default_rejection_rules("id"),
        ["split", *map(named, types)],
    )


class InferredHouses(NamedTuple):
    """A delivery's accepted records (``split`` and a typed ``house`` struct) and rejected records (with a reason)."""

    accepted: DataFrame
    rejected: DataFrame

    def houses(self, split: str) -> DataFrame:
        return self.accepted.where(col("split") == split).select("house.*")


def infer_houses(delivery_df: DataFrame) -> InferredHouses:
    """Parse a delivery with a schema inferred from its valid training records. Column names are case-insensitive.

    A record needs an integer id and, unless it is a test record, a non-negative price. A column is numeric if all
    its non-missing training values are numbers. Code columns are integers and the remaining columns are strings.
    """
    headers_df = materialize(deliveries.parse_headers(delivery_df, lower_case=True))
    train_columns_df = (
        headers_df.where(col("split") == "train").select(explode("names")).distinct()
    )
    features = sorted(
        {name for (name,) in train_columns_df.collect()} - {"id", PRICE_COLUMN}
    )
    columns = ["id", PRICE_COLUMN, *features]
    records_df = deliveries.records(
        delivery_df,
        materialize_with_stats(deliveries.with_column_indices(headers_df, columns)),
    )
    records_df = records_df.withColumn(
        "values", explode(array(transform("places", deliveries.field_at)))
    )

    def get_field(name: str) -> Column:
        return col("values")[columns.index(name)]

    has_valid_price = coalesce(parse_number(get_field(PRICE_COLUMN)) >= 0, lit(False))
    rejection_rules = {
        deliveries.TOO_MANY_FIELDS: col("overlong"),
        "id is not a whole number": parse_whole_number(get_field("id")).isNull(),
        "the price is negative or no number": (col("split") != "test")
        & ~has_valid_price,
    }
    validated = deliveries.ValidatedRecords(
        materialize(
            deliveries.validate_records(
                records_df, rejection_rules, ["split", "values"]
            ).records
        )
    )
    raw_features_df = validated.accepted.where(col("split") == "train").select(
        *(get_field(name).alias(name) for name in features)
    )
    is_string = {
        name: dtype == "string"
        for name, dtype in infer_types(raw_features_df, features).items()
    }
    parsers = {
        name: without_markers if is_string.get(name) else parse_number
        for name in columns
    }
    parsers |= dict.fromkeys({"id", *CODE_COLUMNS} & set(columns), parse_whole_number)
    house_struct = struct(
        *(parse(get_field(name)).alias(name) for name, parse in parsers.items())
    )
    return InferredHouses(
        materialize(validated.accepted.select("split", house_struct.alias("house"))),
        validated.rejected,
    )


def infer_delivery_schema(delivery_df: DataFrame) -> DataFrame:
    """Return the present and missing value counts, inferred type and role for each case-sensitive header name."""
    layouts = materialize_with_stats(deliveries.parse_headers(delivery_df))
    column_names_df = layouts.frame.select(
        explode("names").alias("column_name")
    ).distinct()
    inferred_df = infer_field_types(
        deliveries.unpivot_fields(deliveries.records(delivery_df, layouts))
    )
    empty_column_defaults = {"n_present": 0, "n_missing": 0, "inferred_type": "bigint"}
    name = lower("column_name")
    role = (
        when(name == "id", "id")
        .when(name == PRICE_COLUMN, "target")
        .when(
            name.isin(*CODE_COLUMNS) | (col("inferred_type") == "string"), "categorical"
        )
        .otherwise("numeric")
    )
    return (
        column_names_df.join(inferred_df, "column_name", "left")
        .fillna(empty_column_defaults)
        .withColumn("column_role", role)
    )


def count_cast_failures(delivery_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count values that are neither numbers nor missing-value markers per file and numeric column, omitting zero counts."""
    layouts = materialize_with_stats(
        deliveries.parse_headers(delivery_df, lower_case=True)
    )
    fields_df = deliveries.unpivot_fields(deliveries.records(delivery_df, layouts))
    non_missing_df = fields_df.where(
        col("column_name").isin(get_numeric_columns(types))
        & without_markers(col("field")).isNotNull()
    )
    invalid_value = when(parse_number(col("field")).isNull(), col("field"))
    # Pre-aggregate to collapse the valid values, because min_by on a string needs a sort-based aggregation.
    counts_df = non_missing_df.groupBy(
        "file_id", "column_name", invalid_value.alias("bad")
    ).agg(count("*").alias("fields"), F.min("record_no").alias("record_no"))
    is_invalid = col("bad").isNotNull()
    invalid_record_no = when(is_invalid, col("record_no"))
    summary_df = counts_df.groupBy("file_id", "column_name").agg(
        F.sum("fields").alias("n_present"),
        F.sum(when(is_invalid, col("fields"))).alias("n_bad"),
        F.min(invalid_record_no).alias("first_record_no"),
        min_by("bad", invalid_record_no).alias("first_bad_value"),
    )
    return summary_df.where(col("n_bad") > 0)
