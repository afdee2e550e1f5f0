"""Helpers for building small synthetic tables in the corpus operator tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "found",
    "row_key",
    "cuts",
    "shard",
    "address",
    "entry",
    "size",
    "label",
    "bucket",
    "row",
    "key",
    "count",
    "start",
    "ids",
    "kind",
    "position",
    "payload",
    "is_query",
    "a.b",
    "_key_hash",
    "x",
    "vector",
    "component",
    "host",
    "path",
    "rule",
    "verdict",
    "target",
    "pair",
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, texts: dict | list, source: str = "src"
) -> DataFrame:
    """Build a DataFrame from an {id: text} dict or a list of (id, text) or (id, text, source)."""
    rows = texts.items() if isinstance(texts, dict) else texts
    document_rows = [
        (doc_id, text, "en", *(rest or [source]), None if text is None else len(text))
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(document_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghij", k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=repr)
