"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.session import literal_table

# Column names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "document",
    "key",
    "keep",
    "copy",
    "copies",
    "hash",
    "n_lines",
    "n_dropped",
    "node",
    "kept",
    "score",
    "size",
    "weight",
    "rate",
    "data",
    "pool",
    "toxic",
    "shuffle_key",
    "rank",
    "place",
    "part",
    "window",
    "fingerprint",
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id` and `text` columns."""
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = (
        "an",
        "be",
        "ci",
        "dö",
        "el",
        "fa",
        "go",
        "hu",
        "ié",
        "ka",
        "lo",
        "mi",
        "ñu",
        "or",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` words replaced at random."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def reference_components(
    ids: list[int], edges: set[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the smallest id in its connected component."""
    neighbors = {node: set() for node in ids}
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    component_ids: dict[int, int] = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in ids}
