"""Read and write CSV files with headers. Quotes are escaped by doubling, backslashes are literal and nothing is trimmed.

Spark can split a file across tasks only if it has no multiline fields. A multiline field produces a line with an odd
number of quotes, so a first pass over the raw lines, which are always splittable, detects the files that have one.
"""

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    left,
    lit,
    ltrim,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fitloom.functions.values import collection_literal, named
from fitloom.plans.checkpoints import SizedFrame, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.ranking import with_running_total

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreTrailingWhiteSpace": False,
}
# Corrupt record column: Spark stores the raw record here if its field count does not match the schema.
_RAW_RECORD_COLUMN = "_raw_record"
_FILE_PATH_COLUMN = "_metadata.file_path"


def split_record(
    text: Column, skip_spaces: bool = False, separator: str = ","
) -> Column:
    """Split a CSV record into fields, preserving their enclosing quotes."""
    # Possessive quantifiers prevent a regex stack overflow on long quoted fields.
    field_pattern = '("(?:[^"]++|"")*+"|[^{0}]*+){0}'.format(re.escape(separator))
    pattern = r"\G" + (" *+" if skip_spaces else "") + field_pattern
    return regexp_extract_all(concat(text, lit(separator)), lit(pattern), 1)


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    separator: str = ",",
    skip_spaces: bool = False,
    multi_line: bool | None = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header, with every field as a raw string. Empty and missing fields become ''.

    ``skip_spaces`` strips leading spaces from fields. ``multi_line`` allows line breaks in fields, which requires
    one task per file; None detects this per file. The line separator is auto-detected unless ``line_end`` is set.

    The read fails with the file name on a mismatched header, a record with more fields than its header, or a record
    truncated by a line break.
    """
    read_options = _CSV_OPTIONS | {
        "ignoreLeadingWhiteSpace": skip_spaces,
        "sep": separator,
        "lineSep": line_end,
    }
    column_names = spark.read.csv(
        path, multiLine=multi_line is not False, **read_options
    ).columns
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*column_names, _RAW_RECORD_COLUMN)
        ]
    )

    def read_files(use_multi_line: bool, file_filter: Column) -> DataFrame:
        validation_options = {
            "enforceSchema": False,
            "columnNameOfCorruptRecord": _RAW_RECORD_COLUMN,
        }
        df = spark.read.csv(
            path, schema, multiLine=use_multi_line, **read_options, **validation_options
        ).where(file_filter)
        # Spark checks the field count only if all columns are read, so reference them all to prevent column pruning.
        fields = array(*map(named, column_names))
        raw_record = _strip_leading_blank_lines(col(_RAW_RECORD_COLUMN))
        has_extra_fields = size(
            split_record(raw_record, skip_spaces, separator)
        ) > size(reverse(fields))
        is_truncated = lit(not multi_line) & _has_unclosed_quote(raw_record)
        error_reason = when(is_truncated, "an unclosed quote").when(
            has_extra_fields, "more fields than the header"
        )
        error_message = format_string(
            "A record in %s has %s: %s",
            _FILE_PATH_COLUMN,
            error_reason,
            left(raw_record, lit(200)),
        )
        return (
            df.where(
                when(error_reason.isNull(), True).otherwise(raise_error(error_message))
            )
            .drop(_RAW_RECORD_COLUMN)
            .na.fill("")
        )

    if multi_line is not None:
        return read_files(multi_line, lit(True))
    unclosed_lines_df = spark.read.text(path, lineSep=line_end).where(
        _has_unclosed_quote(col("value"))
    )
    multi_line_files = [
        file
        for (file,) in unclosed_lines_df.select(_FILE_PATH_COLUMN).distinct().collect()
    ]
    is_multi_line_file = array_contains(
        collection_literal(multi_line_files, "array<string>"), col(_FILE_PATH_COLUMN)
    )
    return (
        read_files(False, ~is_multi_line_file).union(
            read_files(True, is_multi_line_file)
        )
        if multi_line_files
        else read_files(False, lit(True))
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records of all CSV files under ``path``, where each file has its own header.

    Returns ``file``, ``record_no`` and ``raw_text``. Record numbers start at 0 for the header and are increasing but
    not consecutive. Blank lines are skipped. Every file is split across tasks, and multiline records are reassembled
    afterwards: each one starts and ends on a line with an odd number of quotes.
    """
    lines = _read_numbered_lines(spark, path)
    text = col("raw_text")
    has_unclosed_quote = col("is_open")
    records_df = lines.frame.where(~col("is_broken")).select("file", "record_no", text)
    if lines.totals["open_lines"]:
        running_total_df = with_running_total(
            lines.where(col("is_broken")),
            ["record_no"],
            has_unclosed_quote.cast("int"),
            "before",
            ["file"],
        )
        is_fragment = has_unclosed_quote | (col("before") % 2 == 1)
        grouped_fragments = running_total_df.where(is_fragment).groupBy(
            "file", floor(col("before") / 2).alias("number")
        )
        merged_text = array_join(
            sort_array(collect_list(struct("record_no", text)))["raw_text"], "\n"
        )
        records_df = records_df.union(
            running_total_df.where(~is_fragment).select(records_df.columns)
        )
        records_df = records_df.union(
            grouped_fragments.agg(F.min("record_no"), merged_text).drop("number")
        )
    return records_df.withColumn("raw_text", regexp_replace(text, r"\r\z", "")).where(
        text != ""
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> SizedFrame:
    """Read and number all lines, flagging unclosed quotes per line (``is_open``) and per file (``is_broken``)."""
    text = col("raw_text")
    line_id = col("place")
    file_window = Window.partitionBy("file")
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = lines_df.select(
        _FILE_PATH_COLUMN, "_metadata.file_block_start", "value"
    ).toDF("file", "offset", "raw_text")
    indexed_df = lines_df.withColumns(
        {"place": monotonically_increasing_id(), "is_open": _has_unclosed_quote(text)}
    )
    materialized = materialize_with_stats(indexed_df, open_lines=count_if("is_open"))
    # A file split's line count is less than twice its byte size, so numbering from twice its offset avoids collisions.
    splits_df = materialized.frame.groupBy("file", "offset").agg(
        (2 * col("offset") - F.min(line_id)).alias("shift"),
        F.min(when(~text.isin("", "\r"), line_id)).alias("first"),
        bool_or("is_open").alias("is_broken"),
    )
    shift = col("shift") - F.min(col("first") + col("shift")).over(file_window)
    splits_df = splits_df.withColumns(
        {"shift": shift, "is_broken": bool_or("is_broken").over(file_window)}
    )
    numbered_df = lookup_join(
        materialized.frame, materialize_with_stats(splits_df), ["file", "offset"]
    ).withColumn("record_no", line_id + col("shift"))
    return replace(
        materialized,
        frame=numbered_df.select("file", "record_no", text, "is_open", "is_broken"),
    )


def _has_unclosed_quote(text: Column) -> Column:
    return regexp_count(text, lit('"')) % 2 == 1


def _strip_leading_blank_lines(raw_record: Column) -> Column:
    """Strip the preceding blank lines that the CSV parser includes in a raw record."""
    return ltrim(raw_record, lit("\r\n"))


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls become empty fields.

    If the DataFrame is sorted, reading the part files in name order preserves the sort order.
    """
    writer = frame.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, emptyValue="", nullValue=""
    )
    writer.csv(path, lineSep="\n")
