"""The three standard reports, as lazy transformations that do no I/O and run on any session.

Submissions are joined to enrolments on student ID only. A student's mean and pass status
therefore cover all their modules and are repeated in each of their cohorts. The published tables
have always been defined that way; `own_cohort_mean_scores` and `own_cohort_pass_rates` give the
per-cohort view.

Both inputs have many rows per student. The metrics are defined over submission-enrolment pairs,
but each input is aggregated before the join so those pairs are never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import published_percent, round_half_up
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.schemas import ASSESSMENT_ID, COHORT_KEY, ENROLMENT_KEY, STUDENT_ID


def score_totals(submissions: DataFrame) -> DataFrame:
    """Aggregate each student's scores above 0.

    Returns their sum (`score_sum`), count (`scored`) and count with an assessment ID (`assessed`).
    """
    return (
        submissions.filter(all_not_null(STUDENT_ID) & scores.is_included_in_mean())
        .groupBy(STUDENT_ID)
        .agg(
            F.sum("score").alias("score_sum"),
            count("*").alias("scored"),
            count(ASSESSMENT_ID).alias("assessed"),
        )
    )


def count_enrolment_rows(enrolments: DataFrame) -> DataFrame:
    """Count enrolment rows per non-null student ID and cohort as `copies`."""
    return records.get_cohort_memberships(enrolments, count("*").alias("copies"))


def compute_means_from_totals(
    totals: DataFrame, enrolment_counts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the mean-score report from the output of `score_totals` and `count_enrolment_rows`."""
    return skew_join(enrolment_counts, totals, STUDENT_ID).select(
        *ENROLMENT_KEY,
        (col("score_sum") / col("scored")).alias("mean_score"),
        (col("assessed") * col("copies")).alias("num_assessments"),
        *extra_cols,
    )


def mean_scores(submissions: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Return each student's unrounded mean of scores above 0, repeated for each of their cohorts.

    `num_assessments` counts submission-enrolment row pairs with a non-null assessment ID, so
    duplicate enrolments multiply it. Students with no qualifying score are excluded.
    """
    return compute_means_from_totals(
        score_totals(submissions), count_enrolment_rows(enrolments)
    )


def with_pass_rate(counts: DataFrame) -> DataFrame:
    """Add the published `pass_rate`, computed from `passed_students` and `total_students`."""
    rate = published_percent(col("passed_students"), col("total_students"))
    return counts.withColumn("pass_rate", rate)


def pass_rates(
    submissions: DataFrame,
    enrolments: DataFrame,
    pass_mark: float = scores.PASS_MARK,
    min_students: int = scores.MIN_COHORT_STUDENTS,
) -> DataFrame:
    """Return the distinct student count, passed student count and pass rate per cohort.

    A student passes if any submission reaches the pass mark; students with no submissions count as
    not passed. Cohorts smaller than `min_students` are excluded.
    """
    students = records.with_passed_flag(
        records.get_cohort_memberships(enrolments), submissions, pass_mark
    )
    return with_pass_rate(
        records.pass_counts(students, *COHORT_KEY, min_students=min_students)
    )


def compute_score_statistics(
    submissions: DataFrame,
    score_range: Sequence[float] = scores.SCORE_RANGE,
    min_submissions: int = scores.MIN_SUBMISSIONS,
) -> DataFrame:
    """Compute the unrounded `mean`, sample `deviation` and `num_submissions` per assessment.

    Assessments with fewer than `min_submissions` scores in `score_range` are excluded.
    """
    return (
        submissions.filter(scores.in_range(bounds=score_range))
        .groupBy(ASSESSMENT_ID)
        .agg(
            avg("score").alias("mean"),
            stddev_samp("score").alias("deviation"),
            count("*").alias("num_submissions"),
        )
        .filter(col("num_submissions") >= min_submissions)
    )


def assessment_difficulty(
    submissions: DataFrame,
    score_range: Sequence[float] = scores.SCORE_RANGE,
    min_submissions: int = scores.MIN_SUBMISSIONS,
    bounds: Sequence[float] = scores.DIFFICULTY_THRESHOLDS,
) -> DataFrame:
    """Return the score mean, standard deviation, count and difficulty level per assessment.

    All scores in `score_range` count, including duplicates and rows with a null student ID. The
    level is based on the unrounded mean, so 49.996 is shown as 50.0 but rated Hard.
    """
    return compute_score_statistics(submissions, score_range, min_submissions).select(
        ASSESSMENT_ID,
        round_half_up(col("mean")).alias("avg_score"),
        round_half_up(col("deviation")).alias("score_stddev"),
        "num_submissions",
        scores.difficulty_level(col("mean"), bounds).alias("difficulty_level"),
    )
