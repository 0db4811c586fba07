"""Read income records: nine features per person and a label for whether their income is above 50K."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.values import parse_whole_number
from fitloom.plans.checkpoints import SizedFrame
from fitloom.sources import deliveries
from fitloom.sources.tables import (
    Source,
    conform,
    open_source,
    require_columns,
    require_values,
)

INCOME_TYPES = {
    "id": "bigint",
    "age": "bigint",
    "sector": "string",
    "edu": "string",
    "marriage": "string",
    "occupation": "string",
    "race": "string",
    "sex": "string",
    "hours": "bigint",
    "country": "string",
    "target": "string",
}
FEATURES = tuple(name for name in INCOME_TYPES if name not in ("id", "target"))
HIGH, LOW = ">50K", "<=50K"

_INTEGER_COLUMNS = tuple(
    name for name, dtype in INCOME_TYPES.items() if dtype == "bigint"
)


def read_income(
    spark: SparkSession,
    source: Source,
    required: Sequence[str] = FEATURES,
    *,
    labelled: bool = True
) -> DataFrame:
    """Read typed income rows, passing any extra columns through.

    Apart from stripping leading spaces, CSV values are read as is: ``?`` and ``NA`` are regular categories. The job
    fails if an id or a required numeric value is missing or not an integer.
    """
    df = open_source(spark, source, skip_spaces=True)
    required_columns = ["id", *required, *(["target"] if labelled else [])]
    require_columns(df, required_columns)
    typed_df = conform(
        df, {name: INCOME_TYPES.get(name, dtype) for name, dtype in df.dtypes}
    )
    return require_values(
        typed_df, [name for name in _INTEGER_COLUMNS if name in required_columns]
    )


def resolve_income_layouts(delivery_df: DataFrame) -> DataFrame:
    """Resolve the indices of the income columns in each delivered file."""
    return deliveries.with_column_indices(
        deliveries.parse_headers(delivery_df, skip_spaces=True), list(INCOME_TYPES)
    )


def parse_income_delivery(
    delivery_df: DataFrame, layouts: SizedFrame
) -> deliveries.ValidatedRecords:
    """Parse and validate the records of the files in ``layouts``. Strings are null only if the header lacks the column."""
    fields_df = deliveries.with_named_fields(
        deliveries.records(delivery_df, layouts, skip_spaces=True), list(INCOME_TYPES)
    )
    parsed_df = fields_df.withColumns(
        {name: parse_whole_number(col(name)) for name in _INTEGER_COLUMNS}
    )
    return deliveries.validate_records(
        parsed_df,
        deliveries.default_rejection_rules(*_INTEGER_COLUMNS),
        ["split", *INCOME_TYPES],
    )
