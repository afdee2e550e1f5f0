"""Pass rate analyses that extend the standard report.

Unless stated otherwise, the standard report's rules apply: a student passes with at least one
passing score in any module, and groups too small to publish are suppressed. Rates are not rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    grouping,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import is_finite, percent, wilson_interval
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.operators.ordered import with_ordered_windows
from cohortlens.reports import standard
from cohortlens.schemas import (
    ASSESSMENT_ID,
    DEMOGRAPHIC_COLUMNS,
    COHORT_KEY,
    ENROLMENT_KEY,
    STUDENT_ID,
)
from cohortlens.workspace import materialise

PASS_MARKS = (30, 40, 50, 60, 70, 80)


def _pass_rate() -> Column:
    return percent(col("passed_students"), col("total_students"))


def _meets_min_cohort_size() -> Column:
    return col("total_students") >= scores.MIN_COHORT_STUDENTS


def _count_passes_by_cohort(submissions: DataFrame, enrolments: DataFrame) -> DataFrame:
    students = records.with_passed_flag(
        records.get_cohort_memberships(enrolments), submissions
    )
    return records.pass_counts(students, *COHORT_KEY)


def compare_pass_definitions(
    submissions: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count each cohort's students who passed in any module, in the cohort, and by recorded result."""
    passing_submissions = submissions.filter(all_not_null(STUDENT_ID) & scores.passes())
    in_cohort_passes = (
        skew_join(
            passing_submissions, records.get_cohort_assessments(catalog), ASSESSMENT_ID
        )
        .select(*ENROLMENT_KEY)
        .distinct()
        .withColumn("here", lit(True))
    )
    valid_enrolments = records.get_valid_enrolments(
        enrolments, scores.succeeded().alias("recorded")
    )
    return (
        records.with_passed_flag(
            valid_enrolments.join(in_cohort_passes, list(ENROLMENT_KEY), "left"),
            submissions,
        )
        .groupBy(*COHORT_KEY)
        .agg(
            count("*").alias("total_students"),
            count_if("passed").alias("passed_anywhere"),
            count("here").alias("passed_here"),
            count_if("recorded").alias("passed_recorded"),
        )
        .filter(_meets_min_cohort_size())
        .withColumn("own_pass_rate", percent(col("passed_here"), col("total_students")))
    )


def compute_pass_rates_by_threshold(
    submissions: DataFrame,
    enrolments: DataFrame,
    pass_marks: Sequence[int] = PASS_MARKS,
) -> DataFrame:
    """Compute each cohort's pass rate at each of `pass_marks`, using each student's best score."""
    best_scores = submissions.groupBy(STUDENT_ID).agg(F.max("score").alias("best"))
    counts_by_threshold = array(
        *(
            struct(
                lit(pass_mark).alias("pass_mark"),
                count_if(scores.passes(pass_mark, "best")).alias("passed_students"),
            )
            for pass_mark in pass_marks
        )
    )
    return (
        skew_join(
            records.get_cohort_memberships(enrolments), best_scores, STUDENT_ID, "left"
        )
        .groupBy(*COHORT_KEY)
        .agg(count("*").alias("total_students"), counts_by_threshold.alias("marks"))
        .filter(_meets_min_cohort_size())
        .select("*", inline("marks"))
        .select(*COHORT_KEY, "pass_mark", "total_students", "passed_students")
        .withColumn("pass_rate", _pass_rate())
    )


def rollup_pass_rates(submissions: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Roll up pass rates by cohort, module, presentation and overall, counting distinct students."""
    module_rolled_up, presentation_rolled_up = (
        grouping(name) == 1 for name in COHORT_KEY
    )
    level = (
        when(module_rolled_up & presentation_rolled_up, "all")
        .when(module_rolled_up, "presentation")
        .when(presentation_rolled_up, "module")
        .otherwise("cohort")
    )
    grouping_sets = [
        [STUDENT_ID, *cols] for cols in (COHORT_KEY, COHORT_KEY[:1], COHORT_KEY[1:], ())
    ]
    students = (
        records.with_passed_flag(
            records.get_cohort_memberships(enrolments), submissions
        )
        .groupingSets(grouping_sets, *ENROLMENT_KEY)
        .agg(level.alias("level"), F.max("passed").alias("passed"))
    )
    return records.pass_counts(students, "level", *COHORT_KEY).withColumn(
        "pass_rate", _pass_rate()
    )


def compute_pass_rate_trend(
    submissions: DataFrame,
    enrolments: DataFrame,
    course_runs: DataFrame,
    window_size: int = 3,
) -> DataFrame:
    """Return each course run's pass rate with the module's previous rate and a rolling pooled rate.

    The pooled rate covers the module's last `window_size` runs, including the current one.
    """

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - window_size, 0)
        passed, total = (
            F.sum(name).over(rolling_window)
            for name in ("passed_students", "total_students")
        )
        return {
            "previous_presentation": lag("code_presentation").over(window),
            "previous_rate": lag("pass_rate").over(window),
            "pooled_rate": percent(passed, total),
        }

    cohort_counts = records.with_start_date(
        _count_passes_by_cohort(submissions, enrolments), course_runs
    )
    return with_ordered_windows(
        cohort_counts.withColumn("pass_rate", _pass_rate()),
        ["code_module"],
        ["starts_on", "code_presentation"],
        nearby=build_trend_columns,
        reach=max(window_size - 1, 1),
        sized_by=course_runs,
    ).select(
        *COHORT_KEY,
        "starts_on",
        "pass_rate",
        "previous_presentation",
        "previous_rate",
        "pooled_rate",
    )


def compute_pass_rates_by_demographic(
    submissions: DataFrame,
    enrolments: DataFrame,
    attributes: Sequence[str] = DEMOGRAPHIC_COLUMNS,
) -> DataFrame:
    """Compute pass rates by module and demographic group, and their ratio to the best group's rate.

    A student with conflicting values for an attribute is counted under each value.
    """
    group_cols = ["code_module", "attribute"]
    valid_enrolments = enrolments.filter(all_not_null(STUDENT_ID, "code_module"))
    student_attributes = (
        records.with_passed_flag(
            valid_enrolments.select(STUDENT_ID, "code_module", *attributes), submissions
        )
        .unpivot(
            [STUDENT_ID, "code_module", "passed"],
            list(attributes),
            "attribute",
            "value",
        )
        .filter(all_not_null("value"))
        .distinct()
    )
    rates = materialise(
        records.pass_counts(student_attributes, *group_cols, "value").withColumn(
            "pass_rate", _pass_rate()
        )
    )
    best_rates = rates.groupBy(*group_cols).agg(F.max("pass_rate").alias("best"))
    ratio = try_divide("pass_rate", "best").alias("ratio_to_best")
    return skew_join(rates, best_rates, group_cols).select(
        *group_cols, "value", "total_students", "pass_rate", ratio
    )


def outliers(
    submissions: DataFrame, enrolments: DataFrame, z: float = 1.96
) -> DataFrame:
    """Classify each cohort as low or high if its Wilson interval excludes the overall pass rate."""
    cohort_counts = materialise(_count_passes_by_cohort(submissions, enrolments))
    overall_rate = cohort_counts.agg(
        percent(F.sum("passed_students"), F.sum("total_students"))
    ).scalar()
    lower, upper = wilson_interval(col("passed_students"), col("total_students"), z)
    verdict = (
        when(upper < overall_rate, "low")
        .when(lower > overall_rate, "high")
        .otherwise("typical")
    )
    return cohort_counts.select(
        *COHORT_KEY,
        "total_students",
        _pass_rate().alias("pass_rate"),
        lower.alias("lower_rate"),
        upper.alias("upper_rate"),
        verdict.alias("verdict"),
    )


def build_cohort_scorecard(
    submissions: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each cohort's pass rate, mean of student means and assessment counts by difficulty."""
    student_stats = (
        submissions.filter(all_not_null(STUDENT_ID) & scores.is_included_in_mean())
        .groupBy(STUDENT_ID)
        .agg(avg("score").alias("mean"), F.max(scores.passes()).alias("passed"))
    )
    cohort_stats = (
        skew_join(
            records.get_valid_enrolments(enrolments), student_stats, STUDENT_ID, "left"
        )
        .groupBy(*COHORT_KEY)
        .agg(
            count("*").alias("total_students"),
            percent(count_if("passed"), count("*")).alias("pass_rate"),
            avg(when(is_finite(col("mean")), col("mean"))).alias("mean_of_means"),
        )
        .filter(_meets_min_cohort_size())
    )
    level_by_column = {name.lower(): name for name in scores.DIFFICULTY_LEVELS}
    difficulty_counts = (
        standard.assessment_difficulty(submissions)
        .join(records.get_cohort_assessments(catalog), ASSESSMENT_ID)
        .groupBy(*COHORT_KEY)
        .agg(
            *(
                count_if(col("difficulty_level") == v).alias(k)
                for k, v in level_by_column.items()
            )
        )
    )
    return cohort_stats.join(difficulty_counts, list(COHORT_KEY), "left").fillna(
        0, list(level_by_column)
    )
