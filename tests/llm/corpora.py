"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.plans.partitioning import create_local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "a b c\x1cd \x00 é😀 ß\r\nİ",
    "x" * 70_000,
]
# Two words that collide under the fastest hash function.
HASH_COLLISION_PAIR = ("qåAdè", "\\G[ªIqb")
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "rest",
    "row",
    "size",
    "count",
    "copies",
    "label",
    "score",
    "key",
    "node",
    "root",
    "starts",
    "words",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"é{rng.randrange(10**6)}"
    return edited_words


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with doc_id, text and any ``extra_schema`` columns, plus columns with conflicting names."""
    df = create_local_frame(
        spark,
        list(rows),
        "doc_id bigint, text string" + (f", {extra_schema}" if extra_schema else ""),
    )
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
