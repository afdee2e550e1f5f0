"""Data-quality jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.published import REPORT_PIPELINES
from cohortlens.quality import checks
from cohortlens.schemas import ENROLMENT_KEY, MARK_KEY
from cohortlens.sinks.exports import export_parquet
from cohortlens.sources.tables import TableReader
from cohortlens.workspace import resolve_output_folder


def score_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per assessment, the scores in each category and those each report excludes."""
    return checks.count_score_categories(TableReader(spark, data_dir).submissions)


def unmatched_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the submissions that match no enrolment in their assessment's cohort."""
    tables = TableReader(spark, data_dir)
    unmatched_df = checks.find_unmatched_submissions(
        tables.submissions, tables.enrolments, tables.catalog
    )
    path = (
        f"{resolve_output_folder(spark, output_dir)}/quarantine/unmatched_submissions"
    )
    return export_parquet(unmatched_df, path)


def duplicate_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate enrolments in a cohort and how much they inflate the published counts."""
    tables = TableReader(spark, data_dir)
    return checks.find_duplicate_enrolments(tables.submissions, tables.enrolments)


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, distinct and top-value counts for the six columns that the reports use."""
    tables = TableReader(spark, data_dir)
    submissions_profile = checks.profile_columns(
        tables.submissions, "submissions", [*MARK_KEY, "score"]
    )
    enrolments_profile = checks.profile_columns(
        tables.enrolments, "enrolments", ENROLMENT_KEY
    )
    return submissions_profile.unionByName(enrolments_profile)


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report rows that each load would drop, blank or reject. Nothing is written."""
    tables = TableReader(spark, data_dir)
    previews = (
        checks.preview_load(
            pipeline.report(tables.submissions, tables.enrolments), pipeline.table
        )
        for pipeline in REPORT_PIPELINES
    )
    return reduce(DataFrame.unionByName, previews)


def course_setup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check cohorts between the course list, the assessment catalog and the enrolments."""
    tables = TableReader(spark, data_dir)
    return checks.validate_course_setup(
        tables.course_runs, tables.catalog, tables.enrolments
    )
