"""Result type for batch jobs and helpers for publishing their output files."""

import json
import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.partitioning import run_concurrently
from fitloom.sources.csv_files import write_csv
from fitloom.sources.versions import Folder, Version, VersionStore

log = logging.getLogger(__name__)

Report = dict[str, Any]

_RUNS_DIR = "runs"
_REPORT_FILE = "report.json"


@dataclass(frozen=True)
class JobResult:
    """A job's result table, summary report, and output path if it writes files."""

    table: DataFrame
    report: Report = field(default_factory=dict)
    path: str | None = None

    def __post_init__(self) -> None:
        for name, value in self.report.items():
            log.info("%s: %s", name, json.dumps(value))


def collect_report_rows(summary: DataFrame) -> list[Report]:
    """Collect rows as dicts. The job's settings must bound the row count, e.g. one row per candidate value."""
    return [row.asDict() for row in summary.collect()]


@contextmanager
def staged(
    spark: SparkSession, output: str, names: Collection[str]
) -> Iterator[Version]:
    """Yield a staging run for the named directories, then move each to ``<output>/<name>`` once all are written.

    The run's ``report`` detail is written to ``<output>/report.json``. The old report is moved out first and the new
    one is moved in last, so a crash between moves leaves no report until the next run. Previous output is archived in
    this run's ``replaced`` directory under ``<output>/runs``. Raises ``FileExistsError`` if a target path exists but
    was not written by a previous run.
    """
    folder, runs, names = (
        Folder(spark, output),
        VersionStore(spark, f"{output}/{_RUNS_DIR}"),
        [*names, _REPORT_FILE],
    )
    managed_names = (
        previous_run.details["folders"] if (previous_run := runs.latest()) else []
    )
    if conflicts := [
        name for name in names if name not in managed_names and folder.has(name)
    ]:
        raise FileExistsError(
            f"{folder.path} already has {conflicts}, which no earlier run wrote."
        )
    with runs.publish() as run:
        run.details.update(folders=sorted({*managed_names, *names}), report={})
        yield run
        Folder(spark, run.path).write_json(_REPORT_FILE, run.details["report"])
    for name in filter(folder.has, reversed(names)):
        folder.make(f"{_RUNS_DIR}/{run.name}/replaced")
        folder.move(name, f"{_RUNS_DIR}/{run.name}/replaced/{name}")
    for name in names:
        folder.move(f"{_RUNS_DIR}/{run.name}/{name}", name)


def read_report(spark: SparkSession, output: str) -> Report:
    """Read the report of the run currently published in ``output``."""
    if (report := Folder(spark, output).read_json(_REPORT_FILE)) is None:
        raise FileNotFoundError(f"No run has been completed in {output}.")
    return report


def publish(
    output: str,
    report: Report,
    *,
    csv: Mapping[str, DataFrame] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> str:
    """Write each DataFrame as CSV or Parquet to ``<output>/<name>`` via `staged`, and return ``output``."""
    csv, tables = csv or {}, tables or {}
    spark = next(iter({**csv, **tables}.values())).sparkSession
    with staged(spark, output, [*csv, *tables]) as run:
        run_concurrently(
            spark,
            *(partial(write_csv, df, f"{run.path}/{name}") for name, df in csv.items()),
            *(
                partial(df.write.parquet, f"{run.path}/{name}")
                for name, df in tables.items()
            ),
        )
        run.details["report"] = report
    return output
