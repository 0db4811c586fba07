"""Load job inputs and conform them to the expected schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    raise_error,
    regexp_replace,
    when,
)

from fitloom.functions.values import (
    finite,
    named,
    parse_number,
    parse_whole_number,
    without_markers,
)
from fitloom.sources.csv_files import read_csv
from fitloom.sources.versions import Folder

Source = DataFrame | str
"""A DataFrame, ``table:NAME`` for a catalog table, or a path to Parquet files or CSV files with headers."""

CSV_SEPARATOR_SETTING = "spark.fitloom.csv.separator"
CSV_MULTI_LINE_SETTING = "spark.fitloom.csv.multiLine"

_TABLE_PREFIX = "table:"
_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2", ".csv.zst")


def is_csv(spark: SparkSession, source: Source) -> bool:
    """Check whether the source is CSV based on its extension or, for a directory, that of its first data file."""
    if (
        isinstance(source, DataFrame)
        or source.startswith(_TABLE_PREFIX)
        or source.endswith(".parquet")
    ):
        return False
    data_files = (
        name
        for name in Folder(spark, source).names()
        if not name.startswith(("_", "."))
    )
    return source.endswith(_CSV_SUFFIXES) or next(data_files, "").endswith(
        _CSV_SUFFIXES
    )


def open_source(
    spark: SparkSession,
    source: Source,
    *,
    skip_spaces: bool = False,
    multi_line: bool | None = False,
) -> DataFrame:
    """Load a source as a DataFrame. CSV fields are raw strings, and the session config can override ``multi_line``."""
    if isinstance(source, DataFrame):
        return source
    if source.startswith(_TABLE_PREFIX):
        return spark.table(source.removeprefix(_TABLE_PREFIX))
    if not is_csv(spark, source):
        return spark.read.parquet(source)
    separator = spark.conf.get(CSV_SEPARATOR_SETTING, ",")
    if multi_line_override := spark.conf.get(CSV_MULTI_LINE_SETTING, "").lower():
        multi_line = (
            None if multi_line_override == "detect" else multi_line_override == "true"
        )
    return read_csv(
        spark,
        source,
        separator=separator,
        skip_spaces=skip_spaces,
        multi_line=multi_line,
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing the missing columns, if there are any."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The input lacks the columns {missing_columns}; it has {df.columns}."
        )


def _parse_integer(text: Column) -> Column:
    """Parse any bigint, also accepting ``65.0``, since many tools write integer columns with nulls that way."""
    return parse_whole_number(regexp_replace(text, r"\.0*+ *+\z", ""), max_digits=19)


def conform(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``types`` and cast them. Values that cannot be cast become null."""
    require_columns(df, types)
    source_types = dict(df.dtypes)
    parsers = {"bigint": _parse_integer, "double": parse_number}

    def cast_column(name: str, target_type: str) -> Column:
        value = named(name)
        if source_types[name] == target_type:
            return value
        parse = parsers.get(target_type) if source_types[name] == "string" else None
        return (parse(value) if parse else value.try_cast(target_type)).alias(name)

    return df.select(
        *(cast_column(name, target_type) for name, target_type in types.items())
    )


def require_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add not-null checks to the given columns. A null raises an error when the column is evaluated."""
    return df.withColumns(
        {
            name: coalesce(named(name), raise_error(f"A row has no usable {name}."))
            for name in columns
        }
    )


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace missing-value markers and non-finite numbers such as NaN with null."""
    normalizers = {"string": without_markers, "double": finite, "float": finite}
    return df.withColumns(
        {
            name: normalizers[dtype](named(name))
            for name, dtype in df.dtypes
            if dtype in normalizers
        }
    )


def infer_field_types(fields_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column from rows of ``column_name`` and raw ``field`` text.

    A column is ``bigint`` if all its values are integers, ``double`` if all its non-missing values are
    numbers, and ``string`` otherwise.
    """
    value = col("value")
    inferred_type = (
        when(count(parse_whole_number(value)) == count("*"), "bigint")
        .when(count(parse_number(value)) == count(value), "double")
        .otherwise("string")
    )
    return (
        fields_df.select("column_name", without_markers(col("field")).alias("value"))
        .groupBy("column_name")
        .agg(
            count(value).alias("n_present"),
            count_if(value.isNull()).alias("n_missing"),
            inferred_type.alias("inferred_type"),
        )
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the types of the given string columns in a single pass."""
    if not columns:
        return {}
    inferred_df = infer_field_types(
        df.unpivot([], [named(name) for name in columns], "column_name", "field")
    )
    return dict.fromkeys(columns, "string") | {
        row.column_name: row.inferred_type for row in inferred_df.collect()
    }
