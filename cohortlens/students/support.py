"""Identify students who need tutor support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.operators.ordered import SEQ_COL, with_ordered_windows
from cohortlens.operators.pairs import fan_out_join
from cohortlens.schemas import (
    ASSESSMENT_ID,
    COHORT_KEY,
    ENROLMENT_KEY,
    MARK_KEY,
    STUDENT_ID,
)
from cohortlens.workspace import materialise

REVIEW_DAY = 90
MIN_STREAK_LENGTH = 3


def find_missing_submissions(
    submissions: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find assessments that were due while a student was enrolled but that they never submitted."""
    valid_enrolments = records.get_valid_enrolments(enrolments, records.leaving_day())
    deadlines = records.get_cohort_assessments(
        catalog.filter(all_not_null("due_day")), "due_day"
    )
    expected = fan_out_join(
        valid_enrolments, deadlines, COHORT_KEY, STUDENT_ID, sized_by=enrolments
    ).filter(col("leaving_day").isNull() | (col("leaving_day") > col("due_day")))
    submitted = submissions.filter(all_not_null(*MARK_KEY)).select(*MARK_KEY).distinct()
    return expected.join(submitted, list(MARK_KEY), "left_anti").select(
        *ENROLMENT_KEY, ASSESSMENT_ID, "due_day"
    )


def at_risk(
    submissions: DataFrame,
    enrolments: DataFrame,
    catalog: DataFrame,
    day: int = REVIEW_DAY,
    min_missed: int = 2,
) -> DataFrame:
    """Find students still enrolled on `day` with missed assessments or a failing mean as of that day."""
    due_assessments = catalog.filter(col("due_day") <= day)
    due_counts = (
        records.get_cohort_assessments(due_assessments)
        .groupBy(*COHORT_KEY)
        .agg(count("*").alias("due"))
    )
    mark_stats = (
        records.get_cohort_marks(
            submissions.filter(col("date_submitted") <= day), due_assessments
        )
        .groupBy(*ENROLMENT_KEY)
        .agg(count("*").alias("marked"), avg("mark").alias("mean_mark"))
    )
    active_enrolments = records.get_valid_enrolments(
        enrolments, records.leaving_day()
    ).filter(col("leaving_day").isNull() | (col("leaving_day") > day))
    missed_count = col("due") - coalesce("marked", lit(0))
    has_missed_work = missed_count >= min_missed
    has_low_marks = col("mean_mark") < scores.PASS_MARK
    reason = (
        when(has_missed_work & has_low_marks, "both")
        .when(has_missed_work, "missed_work")
        .when(has_low_marks, "low_marks")
    )
    return (
        skew_join(
            active_enrolments.join(mark_stats, list(ENROLMENT_KEY), "left"),
            due_counts,
            COHORT_KEY,
        )
        .select(
            *ENROLMENT_KEY,
            "due",
            missed_count.alias("missed"),
            "mean_mark",
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def find_failing_streaks(
    attempts: DataFrame, min_length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Find each student's streaks of at least `min_length` consecutive failures, numbered in order.

    `attempts` must contain distinct rows of `records.ATTEMPT_COLUMNS`.
    """
    is_failing = col("score") < scores.PASS_MARK
    # Gaps and islands: failing attempts with the same cumulative pass count belong to one streak.
    with_pass_counts = with_ordered_windows(
        attempts,
        [STUDENT_ID],
        records.ATTEMPT_ORDER,
        running={"passes": (~is_failing).cast("int")},
    )
    streaks = materialise(
        with_pass_counts.filter(is_failing)
        .groupBy(STUDENT_ID, "passes")
        .agg(
            F.min("submitted_at").alias("started_at"),
            F.max("submitted_at").alias("ended_at"),
            count("*").alias("attempts"),
        )
        .filter(col("attempts") >= min_length)
    )
    return with_ordered_windows(streaks, [STUDENT_ID], ["passes"]).select(
        STUDENT_ID,
        col(SEQ_COL).cast("int").alias("streak_no"),
        "started_at",
        "ended_at",
        "attempts",
    )
