"""Student-level analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import records
from cohortlens.sinks.exports import export_json
from cohortlens.sources.tables import TableReader
from cohortlens.students import grades, support
from cohortlens.workspace import resolve_output_folder


def own_cohort_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's mean score on their cohort's assessments and across all modules."""
    tables = TableReader(spark, data_dir)
    return grades.compute_cohort_and_overall_means(
        tables.submissions, tables.enrolments, tables.catalog
    )


def weighted_course_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted course grade for each enrolment, counting missing marks as zero."""
    tables = TableReader(spark, data_dir)
    marks = records.marks(tables.submissions)
    return grades.compute_course_grades(marks, tables.enrolments, tables.catalog)


def disputed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded passes and fails that conflict with the course grade, for exam board review."""
    tables = TableReader(spark, data_dir)
    marks = records.marks(tables.submissions)
    return grades.disputed_results(marks, tables.enrolments, tables.catalog)


def cohort_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by mean mark within each cohort, regardless of cohort size."""
    tables = TableReader(spark, data_dir)
    return grades.rank_students(tables.submissions, tables.enrolments, tables.catalog)


def standardised_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise marks so that they are comparable across assessments of different difficulty."""
    return grades.standardise_marks(TableReader(spark, data_dir).submissions)


def student_running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's cumulative and rolling mean score after every attempt."""
    return grades.compute_running_means(TableReader(spark, data_dir).submissions)


def student_transcripts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cohorts and marks as JSON Lines, one record per student, and return the exported rows."""
    tables = TableReader(spark, data_dir)
    transcripts = grades.build_transcripts(
        tables.submissions, tables.enrolments, tables.catalog
    )
    return export_json(
        transcripts, f"{resolve_output_folder(spark, output_dir)}/transcripts"
    )


def missing_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assessments that were due from enrolled students but never submitted."""
    tables = TableReader(spark, data_dir)
    return support.find_missing_submissions(
        tables.submissions, tables.enrolments, tables.catalog
    )


def at_risk_students(
    spark: SparkSession, data_dir: str, day: int = support.REVIEW_DAY
) -> DataFrame:
    """Find students still enrolled on the review day who have missed assessments or are failing."""
    tables = TableReader(spark, data_dir)
    return support.at_risk(tables.submissions, tables.enrolments, tables.catalog, day)
