"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, processes the full output of the previous stage, and is
materialised as Parquet in the shared folder. All but the last return their input columns.
`sf_dir` contains the tables `documents`, `labels` and `benchmark`.

Every stage treats null text as empty, reads texts without truncation, passes extra columns through
regardless of their names, and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from cohortlens.llm.contamination import Decontaminator
from cohortlens.llm.frames import read_table
from cohortlens.llm.jobs import pack_documents, train_toxicity_model
from cohortlens.llm.near_duplicates import NearDuplicateDetector
from cohortlens.llm.secret_scan import SecretScanner
from cohortlens.workspace import materialise_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop rows that score 0.7 or more.

    Each row is scored on its own text. If there are no labels, all rows are kept.
    """
    return train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).remove(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster, and one row per duplicated ID.

    Rows with no words or a null ID never match another document and are kept.
    """
    return NearDuplicateDetector().remove(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an exact or lightly edited copy of a benchmark item."""
    return Decontaminator().remove(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials, and opaque tokens with few distinct owners. No rows are dropped.

    `n_chars` is adjusted by the change in text length, so a null count stays null.
    """
    length_offset = col("n_chars") - coalesce(length("text"), lit(0))
    adjusted_length = col("n_chars") + coalesce(length("text"), lit(0))
    redacted_df = SecretScanner().redact(docs.withColumn("n_chars", length_offset))
    return redacted_df.withColumn("n_chars", adjusted_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all documents, returning one row per chunk with its IDs and position."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the materialised chunks of the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir))
    return docs
