"""Synthetic text generators and shared test helpers."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import reference_components, make_df

SYLLABLES = "ka to mi ra su ne lo vi da pe ul an".split()


def words(rng: random.Random, n: int, syllables: list[str] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(rng, n, syllables))


def apply_random_edits(
    rng: random.Random, line: str, n_edits: int, alphabet: str = "aké𝄞 "
) -> str:
    """Apply up to `n_edits` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        inserted = rng.choice(["", rng.choice(alphabet)])
        line = line[:pos] + inserted + line[pos + rng.randint(0, 1) :]
    return line


def shingles(text: str | None, size: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "mine" whose names collide with an operator's output or temp columns."""
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def label_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {
        node: min(component)
        for component in reference_components(edges)
        for node in component
    }
    return {node: labels.get(node, node) for node in nodes}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
