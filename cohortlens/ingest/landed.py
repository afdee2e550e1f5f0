"""Read the two report inputs, submissions and enrolments, from landed CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from cohortlens.schemas import (
    ENROLMENT_KEY,
    ENROLMENTS_SCHEMA,
    MARK_KEY,
    SUBMISSIONS_SCHEMA,
    select_fields,
)
from cohortlens.sinks.exports import export_parquet
from cohortlens.sinks.plain import PlainTable
from cohortlens.sources.csv_files import CsvFileSource
from cohortlens.sources.folders import Folder
from cohortlens.sources.tables import TableReader

# Source file name patterns for the two inputs.
SUBMISSION_PREFIX = "studentAssessment"
ENROLMENT_PREFIX = "studentInfo"
SUBMISSION_FILE_GLOB = f"{SUBMISSION_PREFIX}*.csv"
ENROLMENT_FILE_GLOB = f"{ENROLMENT_PREFIX}*.csv"

# Source files do not include the submission timestamp.
DELIVERED_SUBMISSION_SCHEMA = select_fields(
    SUBMISSIONS_SCHEMA, *MARK_KEY, "date_submitted", "is_banked", "score"
)

# The columns that the three standard reports read.
REPORT_SUBMISSION_SCHEMA = select_fields(SUBMISSIONS_SCHEMA, *MARK_KEY, "score")
REPORT_ENROLMENT_SCHEMA = select_fields(ENROLMENTS_SCHEMA, *ENROLMENT_KEY)


def get_submission_files(spark: SparkSession, folder: str) -> CsvFileSource:
    """Return a CSV source for the submission files in a landing directory."""
    return CsvFileSource(spark, folder, SUBMISSION_FILE_GLOB)


def get_enrolment_files(spark: SparkSession, folder: str) -> CsvFileSource:
    """Return a CSV source for the enrolment files in a landing directory."""
    return CsvFileSource(spark, folder, ENROLMENT_FILE_GLOB)


@dataclass(frozen=True)
class InputTables:
    """Reads submissions and enrolments from a directory's Parquet tables, falling back to CSV.

    The CSV files may be exports of those tables, so exponents, NaN and Infinity are accepted.
    """

    spark: SparkSession
    folder: str

    def submissions(self, schema: StructType = REPORT_SUBMISSION_SCHEMA) -> DataFrame:
        return self._read("submissions", SUBMISSION_FILE_GLOB, schema)

    def enrolments(self, schema: StructType = REPORT_ENROLMENT_SCHEMA) -> DataFrame:
        return self._read("enrolments", ENROLMENT_FILE_GLOB, schema)

    def _read(self, table_name: str, pattern: str, schema: StructType) -> DataFrame:
        if Folder(self.spark, self.folder).has(f"{table_name}.parquet"):
            return (
                TableReader(self.spark, self.folder)
                .read(table_name)
                .select(*schema.names)
            )
        source = CsvFileSource(self.spark, self.folder, pattern, strict=False)
        if not source.found:
            raise FileNotFoundError(
                f"{self.folder} has neither {table_name}.parquet nor {pattern}"
            )
        return source.table(schema)


def count_nulls_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per file and report input column, omitting columns that have none.

    If `null_values` equals `records`, the export probably dropped or renamed the column.
    """

    def count_nulls(source: CsvFileSource, schema: StructType) -> DataFrame:
        null_counts = (
            count_if(col(name).isNull()).alias(name) for name in schema.names
        )
        by_file = source.records(schema).groupBy("file_name")
        counts = by_file.agg(count("*").alias("records"), *null_counts)
        return counts.unpivot(
            ["file_name", "records"], schema.names, "column_name", "null_values"
        )

    submissions = count_nulls(
        get_submission_files(spark, folder), REPORT_SUBMISSION_SCHEMA
    )
    enrolments = count_nulls(
        get_enrolment_files(spark, folder), REPORT_ENROLMENT_SCHEMA
    )
    return submissions.unionByName(enrolments).filter(col("null_values") > 0)


def store_records(
    records: DataFrame, table: PlainTable, quarantine_path: str
) -> DataFrame:
    """Overwrite a typed table with `records` and copy the malformed ones to quarantine.

    The CSV is parsed only once: the table retains `raw_text` for malformed records only, and the
    quarantine is populated from the table. Returns the table without that column.
    """
    is_malformed = col("bad_fields") > 0
    table.replace(records.withColumn("raw_text", when(is_malformed, col("raw_text"))))
    stored = table.read()
    malformed_records = stored.filter(is_malformed).select(
        "file_name", "bad_fields", "raw_text"
    )
    export_parquet(malformed_records, quarantine_path)
    return stored.drop("raw_text")
