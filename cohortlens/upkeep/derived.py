"""Build tables derived from submissions and detect what a refresh would change in published data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.schemas import ASSESSMENT_ID, COHORT_KEY, ENROLMENT_KEY, MARK_KEY


def submission_facts(
    submissions: DataFrame, catalog: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Enrich every submission with its cohort, `days_late`, `is_valid` and `is_enrolled`."""
    assessments = catalog.select(
        ASSESSMENT_ID, *COHORT_KEY, "assessment_type", "due_day"
    )
    valid_enrolments = records.get_valid_enrolments(enrolments).withColumn(
        "is_enrolled", lit(True)
    )
    delay = col("date_submitted").cast("bigint") - col("due_day")
    enriched = skew_join(submissions, assessments, ASSESSMENT_ID, "left").withColumn(
        "days_late", when(delay < 0, 0).otherwise(delay)
    )
    return skew_join(enriched, valid_enrolments, ENROLMENT_KEY, "left").select(
        *MARK_KEY,
        "score",
        "submitted_at",
        *COHORT_KEY,
        "assessment_type",
        "days_late",
        scores.is_valid().alias("is_valid"),
        col("is_enrolled").isNotNull().alias("is_enrolled"),
    )


def get_latest_attempts(submissions: DataFrame) -> DataFrame:
    """Return the latest attempt per student and assessment, with attempt and row counts.

    Attempts are deduplicated by timestamp and score. Invalid scores are included, and null
    timestamps or scores sort first.
    """
    return (
        submissions.filter(all_not_null(*MARK_KEY))
        .groupBy(*records.ATTEMPT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*MARK_KEY)
        .agg(
            F.max(struct("submitted_at", "score")).alias("last"),
            count("*").alias("attempts"),
            F.sum("copies").alias("total_rows"),
        )
        .select(*MARK_KEY, "last.*", "attempts", "total_rows")
    )


def find_difficulty_changes(submissions: DataFrame, is_published: Column) -> DataFrame:
    """Return the difficulty ratings that a refresh would add, relabel or update.

    Old ratings use only `is_published` rows and new ratings use all rows. Both are computed in a
    single pass over the submissions.
    """
    old_score = when(is_published, col("score"))
    was_rated = count(old_score) >= scores.MIN_SUBMISSIONS
    ratings = (
        records.filter_valid_scores(submissions)
        .groupBy(ASSESSMENT_ID)
        .agg(
            when(was_rated, count(old_score)).alias("old_count"),
            count("*").alias("new_count"),
            when(was_rated, scores.difficulty_level(avg(old_score))).alias("old_level"),
            scores.difficulty_level(avg("score")).alias("new_level"),
        )
        .filter(col("new_count") >= scores.MIN_SUBMISSIONS)
    )
    change_type = (
        when(col("old_count").isNull(), "added")
        .when(col("old_level") != col("new_level"), "relabelled")
        .when(col("old_count") != col("new_count"), "updated")
    )
    return ratings.select(
        ASSESSMENT_ID,
        change_type.alias("change"),
        "old_count",
        "new_count",
        "old_level",
        "new_level",
    ).filter(col("change").isNotNull())
