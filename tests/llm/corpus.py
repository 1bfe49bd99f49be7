"""Synthetic test data and pure-Python reference implementations for the corpus operators."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import table

SPACED_WORD = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None, pattern: str = SPACED_WORD) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def ngrams(words: list[str], length: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``length`` words. Shorter non-empty input yields a single n-gram."""
    return [
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    ]


def random_words(
    seed: object, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 10))) for _ in range(count)]


def random_text(
    seed: object, count: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(seed, count, alphabet))


def replace_words(text: str, positions: Iterable[int], seed: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some with collision-prone names, a dotted name or a map type."""
    extra = {
        name: lit("mine") for name in (*names, "doc", "stored_doc", "count", "odd.name")
    }
    return df.withColumns(extra | {"tags": create_map(lit("a"), lit(1))})


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def component_labels(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        if (low := min(labels[a], labels[b])) != (high := max(labels[a], labels[b])):
            labels = [low if label == high else label for label in labels]
    return labels


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
