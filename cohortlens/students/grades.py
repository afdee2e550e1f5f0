"""Means, grades, ranks and transcripts of individual students."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import percent, has_variance, round_float_error
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.operators.ordered import (
    SEQ_COL,
    with_ordered_windows,
    compute_value_ranks,
)
from cohortlens.schemas import (
    ASSESSMENT_ID,
    COHORT_KEY,
    ENROLMENT_KEY,
    MARK_KEY,
    STUDENT_ID,
)
from cohortlens.workspace import materialise_as_parquet


def compute_cohort_and_overall_means(
    submissions: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each enrolment's mean on its cohort's assessments and the student's all-module mean.

    Both means use scores above 0 and at most 100, including duplicates.
    """
    valid_scores = submissions.filter(
        all_not_null(STUDENT_ID) & scores.in_range() & (col("score") > 0)
    )
    overall_means = valid_scores.groupBy(STUDENT_ID).agg(
        avg("score").alias("overall_mean"), count("*").alias("overall_count")
    )
    enrolment_means = (
        skew_join(valid_scores, records.get_cohort_assessments(catalog), ASSESSMENT_ID)
        .groupBy(*ENROLMENT_KEY)
        .agg(avg("score").alias("own_mean"), count("*").alias("own_count"))
    )
    enrolment_stats = records.get_valid_enrolments(enrolments).join(
        enrolment_means, list(ENROLMENT_KEY), "left"
    )
    return skew_join(
        enrolment_stats.fillna({"own_count": 0}), overall_means, STUDENT_ID
    )


def compute_course_grades(
    marks: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each enrolment's weighted `grade` over its cohort's graded assessments.

    Missing marks count as 0. Weights are summed per cohort and marks per enrolment, which avoids
    generating rows for missing submissions.
    """
    graded_assessments = records.get_cohort_assessments(
        catalog.filter(records.is_weighted()), "weight"
    )
    cohort_totals = graded_assessments.groupBy(*COHORT_KEY).agg(
        count("*").alias("graded"), F.sum("weight").alias("total_weight")
    )
    mark_totals = (
        skew_join(marks, graded_assessments, ASSESSMENT_ID)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            count("*").alias("marked"),
            F.sum(col("weight") * col("mark")).alias("points"),
        )
    )
    enrolment_stats = records.get_valid_enrolments(enrolments).join(
        mark_totals, list(ENROLMENT_KEY), "left"
    )
    grade = round_float_error(scores.clip_score(col("points") / col("total_weight")))
    return skew_join(
        enrolment_stats.fillna({"marked": 0, "points": 0.0}), cohort_totals, COHORT_KEY
    ).select(
        *ENROLMENT_KEY,
        "graded",
        "marked",
        grade.alias("grade"),
        scores.is_passing_grade(grade).alias("passed"),
    )


def disputed_results(
    marks: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return enrolments whose recorded result conflicts with their course grade, with a `finding`.

    Withdrawals are excluded because they imply nothing about the grade.
    """
    results = records.get_valid_enrolments(
        enrolments,
        scores.succeeded().alias("recorded_pass"),
        (count_if(col("final_result") == scores.FAILED_RESULT) > 0).alias(
            "recorded_fail"
        ),
    )
    recorded_pass = col("recorded_pass")
    recorded_fail = col("recorded_fail")
    finding = (
        when(recorded_pass & recorded_fail, "conflicting_results")
        .when(recorded_pass & ~col("passed"), "passed_below_mark")
        .when(recorded_fail & col("passed"), "failed_above_mark")
    )
    return (
        compute_course_grades(marks, enrolments, catalog)
        .join(results, list(ENROLMENT_KEY))
        .select(*ENROLMENT_KEY, "grade", finding.alias("finding"))
        .filter(all_not_null("finding"))
    )


def rank_students(
    submissions: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each enrolled student's `position` and `percentile` in their cohort by mean mark.

    Ties share a position and leave gaps, as with SQL `RANK`.
    """
    # Materialise because the mean is a join key: recomputing it could change the last
    # floating-point bit, and it would then fail to match its rank.
    means = materialise_as_parquet(
        records.get_cohort_marks(submissions, catalog)
        .groupBy(*ENROLMENT_KEY)
        .agg(avg("mark").alias("mean_mark"))
        .join(
            records.get_valid_enrolments(enrolments), list(ENROLMENT_KEY), "left_semi"
        )
    )
    ranked = skew_join(
        means,
        compute_value_ranks(means, COHORT_KEY, "mean_mark"),
        [*COHORT_KEY, "mean_mark"],
    )
    at_or_below = col("below") + col("equal")
    return ranked.select(
        *ENROLMENT_KEY,
        "mean_mark",
        (col("total") - at_or_below + 1).alias("position"),
        col("total").alias("ranked_students"),
        percent(at_or_below, col("total")).alias("percentile"),
    )


def standardise_marks(
    submissions: DataFrame, min_marks: int = scores.MIN_SUBMISSIONS
) -> DataFrame:
    """Convert each mark to a `t_score` and a mid-rank `percentile_rank` within its assessment.

    Both average 50, so marks on hard and easy assessments can be compared.
    """
    marks = materialise_as_parquet(records.marks(submissions))
    mark_stats = marks.groupBy(ASSESSMENT_ID).agg(
        avg("mark").alias("mean"),
        when(has_variance("mark"), stddev_samp("mark")).alias("deviation"),
    )
    ranks = compute_value_ranks(marks, [ASSESSMENT_ID], "mark")
    score_lookup = skew_join(
        ranks.filter(col("total") >= min_marks), mark_stats, ASSESSMENT_ID
    ).select(
        ASSESSMENT_ID,
        "mark",
        (50 + 10 * (col("mark") - col("mean")) / col("deviation")).alias("t_score"),
        percent(col("below") + col("equal") / 2, col("total")).alias("percentile_rank"),
    )
    return skew_join(marks, score_lookup, [ASSESSMENT_ID, "mark"]).select(
        *MARK_KEY, "mark", "t_score", "percentile_rank"
    )


def compute_running_means(submissions: DataFrame, window_size: int = 3) -> DataFrame:
    """Compute each student's cumulative mean and `window_size`-attempt rolling mean at every attempt."""
    raw_attempts = records.select_attempts(submissions)
    attempts = with_ordered_windows(
        raw_attempts.distinct(),
        [STUDENT_ID],
        records.ATTEMPT_ORDER,
        running={"score_sum": col("score")},
        nearby=lambda window: {
            "recent_mean": avg("score").over(window.rowsBetween(1 - window_size, 0))
        },
        reach=window_size - 1,
        sized_by=raw_attempts,
    )
    return attempts.select(
        STUDENT_ID,
        SEQ_COL,
        ASSESSMENT_ID,
        "submitted_at",
        "score",
        (col("score_sum") / col(SEQ_COL)).alias("running_mean"),
        "recent_mean",
    )


def build_transcripts(
    submissions: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per enrolled student with sorted arrays of their `cohorts` and `marks`.

    Entries are deduplicated before the arrays are built, so each holds at most one element per
    cohort or assessment regardless of how many rows the student has.
    """
    cohort = when(all_not_null(*COHORT_KEY), struct("code_presentation", "code_module"))
    cohorts = transform(
        sort_array(collect_set(cohort)),
        lambda element: struct(*(element[name].alias(name) for name in COHORT_KEY)),
    )
    students = (
        enrolments.filter(all_not_null(STUDENT_ID))
        .groupBy(STUDENT_ID)
        .agg(cohorts.alias("cohorts"))
    )
    modules = catalog.select(ASSESSMENT_ID, "code_module")
    mark_struct = struct(ASSESSMENT_ID, "code_module", "mark")
    marks = (
        skew_join(records.marks(submissions), modules, ASSESSMENT_ID, "left")
        .groupBy(STUDENT_ID)
        .agg(sort_array(collect_list(mark_struct)).alias("marks"))
    )
    return students.join(marks, STUDENT_ID, "left").withColumn(
        "marks", coalesce("marks", array())
    )
