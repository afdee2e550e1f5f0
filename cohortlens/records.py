"""Cleaned submission and enrolment views shared by many analyses.

Each view aggregates before joining, so map-side aggregation reduces duplicate rows and the skew
caused by shared accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cohortlens.functions import scores
from cohortlens.functions.numbers import normalize_negative_zero
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.schemas import (
    ASSESSMENT_ID,
    COHORT_KEY,
    ENROLMENT_KEY,
    MARK_KEY,
    STUDENT_ID,
)

ATTEMPT_COLUMNS = (*MARK_KEY, "submitted_at", "score")
ATTEMPT_ORDER = ("submitted_at", ASSESSMENT_ID, "score")


def filter_valid_scores(submissions: DataFrame) -> DataFrame:
    """Return submissions with an assessment ID and a score from 0 to 100, keeping duplicates."""
    return submissions.filter(all_not_null(ASSESSMENT_ID) & scores.in_range())


def filter_markable_submissions(submissions: DataFrame) -> DataFrame:
    """Return submissions with a valid score and non-null assessment and student IDs."""
    return filter_valid_scores(submissions).filter(all_not_null(STUDENT_ID))


def marks(submissions: DataFrame) -> DataFrame:
    """Return each student's highest valid score (0 to 100) per assessment as `mark`."""
    max_score = normalize_negative_zero(F.max("score"))
    return (
        filter_markable_submissions(submissions)
        .groupBy(*MARK_KEY)
        .agg(max_score.alias("mark"))
    )


def select_attempts(submissions: DataFrame) -> DataFrame:
    """Select `ATTEMPT_COLUMNS` from markable submissions with a timestamp, keeping duplicates."""
    return (
        filter_markable_submissions(submissions)
        .filter(all_not_null("submitted_at"))
        .withColumn("score", normalize_negative_zero(col("score")))
        .select(*ATTEMPT_COLUMNS)
    )


def get_cohort_memberships(enrolments: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per non-null student ID and cohort. Null codes form separate cohorts."""
    identified_df = enrolments.filter(all_not_null(STUDENT_ID))
    if aggregates:
        return identified_df.groupBy(*ENROLMENT_KEY).agg(*aggregates)
    return identified_df.select(*ENROLMENT_KEY).distinct()


def get_valid_enrolments(enrolments: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per student and cohort, excluding null student IDs and cohort codes."""
    return get_cohort_memberships(
        enrolments.filter(all_not_null(*COHORT_KEY)), *aggregates
    )


def leaving_day() -> Column:
    """Return an aggregate expression for the earliest withdrawal day in an enrolment's rows."""
    return F.min("date_unregistration").alias("leaving_day")


def with_start_date(df: DataFrame, course_runs: DataFrame) -> DataFrame:
    """Add the cohort's `starts_on` date, dropping rows whose cohort has no start date."""
    start_dates = course_runs.filter(all_not_null("starts_on")).select(
        *COHORT_KEY, "starts_on"
    )
    return skew_join(df, start_dates, COHORT_KEY)


def get_cohort_assessments(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Return catalog assessments whose cohort codes are both non-null."""
    return catalog.filter(all_not_null(*COHORT_KEY)).select(
        ASSESSMENT_ID, *COHORT_KEY, *extra_cols
    )


def get_cohort_marks(
    submissions: DataFrame, catalog: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join marks to their assessment's cohort, whether or not the student is enrolled in it."""
    return skew_join(
        marks(submissions), get_cohort_assessments(catalog, *extra_cols), ASSESSMENT_ID
    )


def is_weighted() -> Column:
    """Return a predicate for catalog rows that count towards the course grade."""
    return (col("weight") > 0) & (col("weight") <= 100)


def with_passed_flag(
    students: DataFrame, submissions: DataFrame, pass_mark: float = scores.PASS_MARK
) -> DataFrame:
    """Add a `passed` flag, true if the student has a passing submission in any module."""
    passed_students = (
        submissions.filter(all_not_null(STUDENT_ID) & scores.passes(pass_mark))
        .select(STUDENT_ID)
        .distinct()
        .withColumn("passed", lit(True))
    )
    return skew_join(students, passed_students, STUDENT_ID, "left").fillna(
        {"passed": False}
    )


def pass_counts(
    students: DataFrame, *keys: str, min_students: int = scores.MIN_COHORT_STUDENTS
) -> DataFrame:
    """Count `total_students` and `passed_students` for groups of at least `min_students`.

    Expects one row per student in each group.
    """
    return (
        students.groupBy(*keys)
        .agg(
            count("*").alias("total_students"),
            count_if("passed").alias("passed_students"),
        )
        .filter(col("total_students") >= min_students)
    )
