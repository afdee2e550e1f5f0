"""Job entry points for approximate aggregations and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.estimates import sampling, sketches
from cohortlens.schemas import ASSESSMENT_ID, STUDENT_ID
from cohortlens.sinks.stored import VersionedTable
from cohortlens.sources.tables import TableReader
from cohortlens.workspace import resolve_output_folder


def approx_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct student count and pass rate per module."""
    tables = TableReader(spark, data_dir)
    return sketches.module_pass_rates(tables.submissions, tables.enrolments)


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per assessment with a bounded rank error."""
    return sketches.estimate_score_percentiles(TableReader(spark, data_dir).submissions)


def approx_active_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and merge them to estimate active students per month and year."""
    daily_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_activity"
    )
    daily_table.replace(
        sketches.daily_activity(TableReader(spark, data_dir).submissions)
    )
    return sketches.active_students(daily_table.read())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter student and assessment IDs, such as shared accounts."""
    return sketches.find_heavy_hitters(
        TableReader(spark, data_dir).submissions, [STUDENT_ID, ASSESSMENT_ID]
    )


def moderation_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a reproducible sample of marks for second marking, stratified by assessment and band."""
    return sampling.sample_for_moderation(
        TableReader(spark, data_dir).submissions, seed
    )
