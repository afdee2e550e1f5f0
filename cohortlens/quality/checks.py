"""Data-quality reports over the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.plans import loads
from cohortlens.reports.standard import score_totals
from cohortlens.schemas import (
    ASSESSMENT_ID,
    COHORT_KEY,
    ENROLMENT_KEY,
    MARK_KEY,
    STUDENT_ID,
)
from cohortlens.sinks.warehouse import TableSpec

# A cohort's weights should add up to about 100.
TOTAL_WEIGHT_RANGE = (99, 101)


def count_score_categories(submissions: DataFrame) -> DataFrame:
    """Count, per assessment, the rows in each score category and those each report excludes."""
    score = col("score")
    categories = {
        "null_scores": score.isNull(),
        "negative_scores": score < 0,
        "zero_scores": score == 0,
        "failing_scores": (score > 0) & (score < scores.PASS_MARK),
        "passing_scores": scores.passes() & scores.in_range(),
        "over_range_scores": score > scores.SCORE_RANGE[1],
        "dropped_from_means": ~scores.is_included_in_mean(),
        "dropped_from_difficulty": ~scores.is_valid(),
    }
    return submissions.groupBy(ASSESSMENT_ID).agg(
        count("*").alias("total_rows"),
        *(count_if(condition).alias(name) for name, condition in categories.items()),
    )


def find_unmatched_submissions(
    submissions: DataFrame, enrolments: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return submissions with no enrolment in their assessment's cohort, with the `reason`."""
    assessment_cohorts = catalog.select(
        ASSESSMENT_ID, *COHORT_KEY, lit(True).alias("is_listed")
    )
    cohort_submissions = skew_join(
        submissions.select(*MARK_KEY, "submitted_at"),
        assessment_cohorts,
        ASSESSMENT_ID,
        "left",
    )
    # Most rows match, so filter them out before the join that classifies the rest.
    unmatched_df = skew_join(
        cohort_submissions,
        records.get_valid_enrolments(enrolments),
        ENROLMENT_KEY,
        "left_anti",
    )
    known_students = (
        enrolments.select(STUDENT_ID).distinct().withColumn("is_known", lit(True))
    )
    reason = (
        when(col(STUDENT_ID).isNull(), "no_student")
        .when(col(ASSESSMENT_ID).isNull(), "no_assessment")
        .when(col("is_known").isNull(), "unknown_student")
        .when(col("is_listed").isNull(), "unknown_assessment")
        .otherwise("not_enrolled")
    )
    return skew_join(unmatched_df, known_students, STUDENT_ID, "left").select(
        *MARK_KEY, "submitted_at", reason.alias("reason")
    )


def find_duplicate_enrolments(
    submissions: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Return duplicate enrolments and how much they inflate the published `num_assessments`.

    `copies` counts all rows, `versions` the distinct rows and `results` the distinct final results.
    """
    duplicates = (
        enrolments.filter(all_not_null(STUDENT_ID))
        .groupBy(*enrolments.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            count_distinct("final_result").alias("results"),
        )
        .filter(col("copies") > 1)
    )
    overcount = (col("copies") - 1) * coalesce("assessed", lit(0))
    return skew_join(duplicates, score_totals(submissions), STUDENT_ID, "left").select(
        *ENROLMENT_KEY,
        "copies",
        "versions",
        "results",
        overcount.alias("inflated_count"),
    )


def profile_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's null count, exact distinct count and most frequent value's count.

    The table is scanned once for all columns.
    """
    grouping_col = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        grouping_col.alias("_column"), count("*").alias("_rows")
    )

    def build_column_stats(name: str) -> Column:
        row_count = when(col("_column") == name, col("_rows"))
        non_null_count = when(col(name).isNotNull(), row_count)
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            coalesce(F.sum(row_count), lit(0)).alias("total_rows"),
            coalesce(F.sum(when(col(name).isNull(), row_count)), lit(0)).alias(
                "null_count"
            ),
            count(non_null_count).alias("distinct_count"),
            coalesce(F.max(non_null_count), lit(0)).alias("top_count"),
        )

    return value_counts.agg(
        array(*map(build_column_stats, columns)).alias("profile")
    ).select(inline("profile"))


def preview_load(report: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the report rows a load would drop, store with empty strings or reject as too long."""
    text_fields = [field for field in spec.fields if field.is_text]
    has_null = reduce(or_, (col(field.name).isNull() for field in text_fields))
    exceeds_max_length = reduce(or_, map(loads.misfits, text_fields))
    is_complete = loads.has_required_fields(spec)
    text_df = report.select(*loads.to_text_columns(spec), has_null.alias("has_null"))
    return text_df.agg(
        lit(spec.name).alias("table_name"),
        count("*").alias("staged_rows"),
        count_if(~is_complete).alias("dropped_rows"),
        count_if(is_complete & col("has_null")).alias("blanked_rows"),
        count_if(is_complete & exceeds_max_length).alias("overlong_rows"),
    )


def validate_course_setup(
    course_runs: DataFrame, catalog: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Return every cohort in any of the three tables, with its first failed check as `problem`."""
    valid_weight = when(col("weight").between(0, 100), col("weight"))
    cohort_sources = (
        course_runs.select(*COHORT_KEY, lit(True).alias("offered")),
        records.get_cohort_assessments(catalog, "weight").withColumn(
            "weight", valid_weight
        ),
        enrolments.filter(all_not_null(*COHORT_KEY)).select(*ENROLMENT_KEY).distinct(),
    )
    cohorts = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            cohort_sources,
        )
        .groupBy(*COHORT_KEY)
        .agg(
            (count("offered") > 0).alias("on_offer"),
            count(ASSESSMENT_ID).alias("assessments"),
            coalesce(F.sum("weight"), lit(0.0)).alias("total_weight"),
            count(STUDENT_ID).alias("students"),
        )
    )
    total_weight = col("total_weight")
    problem = (
        when(~col("on_offer"), "not_on_offer")
        .when(col("assessments") == 0, "no_assessments")
        .when(col("students") == 0, "no_students")
        .when(
            (total_weight != 0)
            & ~F.round(total_weight, 9).between(*TOTAL_WEIGHT_RANGE),
            "bad_weights",
        )
        .otherwise("ok")
    )
    return cohorts.withColumn("problem", problem)
