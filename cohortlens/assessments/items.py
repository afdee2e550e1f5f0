"""Classical item analysis: discrimination, reliability and inter-item correlation.

All metrics use marks and the cohorts defined in the catalog, regardless of enrolment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    least,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from cohortlens import records
from cohortlens.functions.numbers import FLOAT_TOLERANCE, correlation, has_variance
from cohortlens.operators.joins import skew_join
from cohortlens.operators.pairs import join_candidate_pairs
from cohortlens.schemas import ASSESSMENT_ID, COHORT_KEY, ENROLMENT_KEY
from cohortlens.session import bounded_tasks
from cohortlens.workspace import materialise_as_parquet

MIN_STUDENTS = 10
WEAK_ITEM_THRESHOLD = 0.2


def _compute_student_totals(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*ENROLMENT_KEY).agg(
        count("*").alias("marks"), F.sum("mark").alias("total")
    )


def discrimination(
    submissions: DataFrame, catalog: DataFrame, min_students: int = MIN_STUDENTS
) -> DataFrame:
    """Compute the item-rest correlation of each assessment.

    Marks are correlated with the same students' mean on the cohort's other assessments. An
    assessment flagged `weak` barely separates high and low performers and may be faulty.
    """
    marks = records.get_cohort_marks(submissions, catalog)
    rest_mean = (col("total") - col("mark")) / (col("marks") - 1)
    return (
        skew_join(
            marks,
            _compute_student_totals(marks).filter(col("marks") > 1),
            ENROLMENT_KEY,
        )
        .withColumn("rest_mean", rest_mean)
        .groupBy(ASSESSMENT_ID)
        .agg(
            count("*").alias("students"),
            correlation("mark", "rest_mean").alias("discrimination"),
        )
        .filter(col("students") >= min_students)
        .withColumn("weak", col("discrimination") < WEAK_ITEM_THRESHOLD)
    )


def compute_cronbach_alpha(
    submissions: DataFrame, catalog: DataFrame, min_students: int = MIN_STUDENTS
) -> DataFrame:
    """Compute Cronbach's alpha per cohort, using students with a mark on every marked assessment."""
    marks = materialise_as_parquet(records.get_cohort_marks(submissions, catalog))
    item_counts = marks.groupBy(*COHORT_KEY).agg(
        count_distinct(ASSESSMENT_ID).alias("num_items")
    )
    complete_cases = skew_join(
        _compute_student_totals(marks), item_counts, COHORT_KEY
    ).filter((col("marks") == col("num_items")) & (col("num_items") >= 2))
    # All items in a cohort cover the same students, so the total-score variance is the same for each.
    variances = (
        skew_join(marks, complete_cases, ENROLMENT_KEY)
        .groupBy(*COHORT_KEY, ASSESSMENT_ID)
        .agg(
            count("*").alias("students"),
            var_samp("mark").alias("of_item"),
            when(has_variance("total"), var_samp("total")).alias("of_totals"),
        )
        .filter(col("students") >= min_students)
    )
    k = count("*")
    alpha = k / (k - 1) * (1 - F.sum("of_item") / F.max("of_totals"))
    return variances.groupBy(*COHORT_KEY).agg(
        k.alias("num_items"), F.max("students").alias("students"), alpha.alias("alpha")
    )


def compute_pairwise_correlations(
    submissions: DataFrame, catalog: DataFrame, min_students: int = MIN_STUDENTS
) -> DataFrame:
    """Correlate each pair of a cohort's assessments with at least `min_students` students in common."""
    with bounded_tasks(submissions):
        marks = materialise_as_parquet(records.get_cohort_marks(submissions, catalog))
        return materialise_as_parquet(
            _compute_pairwise_correlations(marks, min_students)
        )


def _compute_pairwise_correlations(marks: DataFrame, min_students: int) -> DataFrame:
    pair_cols = ("first_assessment", "second_assessment")
    left = marks.withColumnsRenamed({ASSESSMENT_ID: pair_cols[0], "mark": "first_mark"})
    right = marks.withColumnsRenamed(
        {ASSESSMENT_ID: pair_cols[1], "mark": "second_mark"}
    )
    mark_cols = {"x": col("first_mark"), "y": col("second_mark")}
    moments = ("xx", "yy", "xy")
    student_count = col("students")

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        """Compute partial aggregates per pair: count, means, central co-moments, min and max.

        Central co-moments avoid the catastrophic cancellation of raw sums of squares.
        """
        return pairs.groupBy(*pair_cols).agg(
            count("*").alias("students"),
            *(avg(mark).alias(name) for name, mark in mark_cols.items()),
            *(
                (count("*") * covar_pop(*map(mark_cols.get, m))).alias(m)
                for m in moments
            ),
            *(F.min(mark).alias(f"low_{name}") for name, mark in mark_cols.items()),
            *(F.max(mark).alias(f"high_{name}") for name, mark in mark_cols.items()),
        )

    def merge_moment(moment: str) -> Column:
        # Each pair has at most two partial aggregates. The covariance of their means is a quarter
        # of the product of the differences between those means, or 0 if there is only one.
        weight = F.min(student_count) / F.sum(student_count) * F.max(student_count)
        return F.sum(moment) + 4 * covar_pop(*moment) * weight

    def weighted_mean(name: str) -> Column:
        return F.sum(student_count * col(name)) / F.sum(student_count)

    is_ordered_pair = col(pair_cols[0]) < col(pair_cols[1])
    both_have_variance = (
        least(*(F.max(f"high_{name}") - F.min(f"low_{name}") for name in mark_cols))
        > FLOAT_TOLERANCE
    )
    pearson = try_divide(
        merge_moment("xy"), sqrt(merge_moment("xx") * merge_moment("yy"))
    )
    return (
        join_candidate_pairs(
            left,
            right,
            COHORT_KEY,
            pair_cols,
            min_students,
            is_ordered_pair,
            aggregate_pairs,
            gather=True,
        )
        .groupBy(*pair_cols)
        .agg(
            F.sum(student_count).alias("students"),
            weighted_mean("x").alias("first_mean"),
            weighted_mean("y").alias("second_mean"),
            when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(student_count >= min_students)
    )
