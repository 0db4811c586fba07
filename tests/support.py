"""Test helpers for comparing results, reading tables and inspecting query plans."""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def _row_sort_key(row: Sequence[Any]) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence[Any]], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` over the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert_rows(df, expected.fetchall())


def read_rows(folder: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def read_csv_folder(path: str) -> pd.DataFrame:
    """Read CSV part files in filename order as raw strings, using pandas to stay independent of Spark's reader."""
    parts = sorted(Path(path).glob("*.csv"))
    return pd.concat(
        [pd.read_csv(part, dtype=str, na_filter=False) for part in parts],
        ignore_index=True,
    )


@contextmanager
def plan_nodes(spark: SparkSession, folder: Path) -> Iterator[set[str]]:
    """Capture the node names of all query plans executed within the context.

    The yielded set is populated on exit from a Spark event log written to ``folder``.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    node_names = set()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield node_names
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    node_names.update(re.findall(r'"nodeName":"(\w+)', (folder / "events").read_text()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
