"""Column expressions for handling missing values and for parsing, formatting and rounding numbers."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substring_index,
    when,
)

# Strings that represent missing values in input files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict; ``F.lit`` would make a JVM call for every element."""
    return from_json(lit(json.dumps(value)), data_type)


def without_markers(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_whole_number(text: Column, max_digits: int = 18) -> Column:
    """Parse an optional sign and up to ``max_digits`` digits as a bigint; return null for anything else.

    Any 18-digit value fits in a bigint.
    """
    return when(
        text.rlike(rf"\A *+[+-]?[0-9]{{1,{max_digits}}} *+\z"), text.try_cast("bigint")
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double; return null for anything else.

    A bare cast would also accept ``1d``, ``0x1p3``, ``NaN`` and ``Infinity``.
    """
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def plain_number(number: Column) -> Column:
    """Format a number as its shortest string without scientific notation: ``65``, ``1.5``, ``0.00001``."""
    # Adding zero turns -0.0 into 0.0.
    text = (number + 0.0).cast("string")
    sign = when(number < 0, "-").otherwise("")
    digits = regexp_replace(text, r"\.?0*E.*|[-.]", "")
    decimal_pos = substring_index(text, "E", -1).try_cast("int") + 1
    unsigned = (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
    int_value = number.try_cast("int")
    return (
        when(number == int_value, int_value.cast("string"))
        .when(text.contains("E"), concat(sign, unsigned))
        .otherwise(text)
    )


def rounded_sort_key(number: Column, decimals: int) -> Column:
    """Return a sort key that is equal for numbers that round to the same value at ``decimals`` places."""
    return rint(number * 10.0**decimals)


def round_half_even(number: Column, decimals: int) -> Column:
    """Round to ``decimals`` places for reporting by scaling, rounding half to even and scaling back."""
    return rounded_sort_key(number, decimals) / 10.0**decimals
