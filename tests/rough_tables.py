"""Copy test tables, injecting the dirty data and skew that jobs must handle. All injected values are synthetic."""

import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

_NON_NULLABLE_COLUMNS = {"id", "vec_id", "age", "hours", "saleprice"}
_EDGE_CASE_SENTENCES = [
    "",
    " \t\u3000 ",
    "NA",
    "ab",
    'say "so" , \\ then\r\nstop\rhere\n',
    "İSTANBUL ΟΔΟΣ cafe\u0301 😀😀 zero\u200bwidth no\xa0break",
    "İSTANBUL ΟΔΟΣ cafe\u0301 😀😀 zero\u200bwidth no\xa0break",
    "again " * 3000,
]


def _inject_edge_cases(
    table_name: str, rows: list[dict[str, Any]], rng: random.Random
) -> list[dict[str, Any]]:
    if table_name.endswith("_train"):
        # Share one dict per id so that duplicate rows stay identical after mutation.
        rows_by_id = {row["id"]: row for row in rows}
        rows = [rows_by_id[row["id"]] for row in rows]
    for row in rows:
        row.update(
            {
                column: None
                for column in row
                if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.03
            }
        )
    if table_name.startswith("review"):
        for row, sentence in zip(rows[3:], _EDGE_CASE_SENTENCES):
            row["sentence"] = sentence
    if table_name == "house_train":
        for row in rows:
            row.update(
                pool_area=rng.choice([None, float("nan")]),
                pool_grade="NA",
                dwellings=0.1,
                cooling="yes",
            )
    if table_name == "embeddings":
        vectors = [
            [],
            [1.0, 2.0],
            [float("nan")] * 64,
            [None] * 64,
            *[rows[-1]["embedding"] or [0.5] * 64] * 150,
        ]
        for row, vector in zip(rows, vectors):
            row["embedding"] = vector
    else:
        rows[1]["id"] = 2**62 + 1
    if table_name.endswith("_train"):
        rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, adding nulls, edge-case text, uninformative columns and invalid vectors.

    To simulate skew, one row is duplicated until it makes up a third of each training table.
    """
    rng = random.Random(7)
    for path in sorted(Path(source_dir).glob("*.parquet")):
        if path.stem.startswith(("income", "house", "review", "embeddings")):
            table = pq.read_table(path)
            if not path.stem.endswith("_csv"):
                table = pa.Table.from_pylist(
                    _inject_edge_cases(path.stem, table.to_pylist(), rng), table.schema
                )
            pq.write_table(table, target_dir / path.name)
