"""Batch and streaming readers for the school's Parquet tables, stored in a single directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import TABLE_SCHEMAS

MAX_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class TableReader:
    """Reads `<folder>/<name>.parquet`, which may be a single file or a directory of part files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding schema inference during planning."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and new part files in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        # A streaming source's literal path must be a directory; a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def submissions(self) -> DataFrame:
        return self.read("submissions")

    @property
    def enrolments(self) -> DataFrame:
        return self.read("enrolments")

    @property
    def catalog(self) -> DataFrame:
        return self.read("assessment_catalog")

    @property
    def course_runs(self) -> DataFrame:
        return self.read("course_runs")

    @property
    def score_changes(self) -> DataFrame:
        return self.read("score_changes")

    @property
    def archives(self) -> DataFrame:
        return self.read("archives")
