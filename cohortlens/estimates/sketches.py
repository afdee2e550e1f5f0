"""Approximate aggregations using mergeable sketches of bounded size.

Distinct counts use theta sketches. Unlike HyperLogLog, their estimates depend only on the set of
input values, not on row order or duplicates, and they are exact for small sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    format_string,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import percent
from cohortlens.operators.joins import all_not_null
from cohortlens.schemas import ASSESSMENT_ID, STUDENT_ID

# 2**14 hashes: at most 128 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# Limits the relative rank error to 0.1%.
PERCENTILE_ACCURACY = 1000
HEAVY_HITTER_MIN_SHARE = 0.002

_MERGE_GROUPS = 1024


def _approx_count_distinct(values: Column) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(values, SKETCH_BITS))


def module_pass_rates(submissions: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Estimate the distinct student count, passed student count and pass rate per module."""
    students = enrolments.filter(all_not_null(STUDENT_ID)).select(
        STUDENT_ID, "code_module"
    )
    total_count = _approx_count_distinct(col(STUDENT_ID))
    passed_count = least(
        _approx_count_distinct(when(col("passed"), col(STUDENT_ID))), total_count
    )
    return (
        records.with_passed_flag(students, submissions)
        .groupBy("code_module")
        .agg(total_count.alias("total_students"), passed_count.alias("passed_students"))
        .withColumn("pass_rate", percent(col("passed_students"), col("total_students")))
    )


def estimate_score_percentiles(
    submissions: DataFrame, min_rows: int = scores.MIN_SUBMISSIONS
) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per assessment, without interpolation."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentiles = percentile_approx(
        "score", list(probabilities.values()), PERCENTILE_ACCURACY
    )
    return (
        records.filter_valid_scores(submissions)
        .groupBy(ASSESSMENT_ID)
        .agg(
            count("*").alias("num_submissions"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
        .filter(col("num_submissions") >= min_rows)
    )


def daily_activity(submissions: DataFrame) -> DataFrame:
    """Aggregate submissions per day into a row count and a theta sketch of student IDs."""
    return (
        submissions.filter(all_not_null(STUDENT_ID, "submitted_at"))
        .groupBy(col("submitted_at").cast("date").alias("day"))
        .agg(
            count("*").alias("total_rows"),
            theta_sketch_agg(STUDENT_ID, SKETCH_BITS).alias("sketch"),
        )
    )


def active_students(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per month, per year and overall from `daily_activity` sketches."""
    year = format_string("%04d", F.year("day"))
    month = format_string("%s-%02d", year, F.month("day"))
    periods = create_map(lit("month"), month, lit("year"), year, lit("all"), lit("all"))
    student_count = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return (
        daily_sketches.select(
            explode(periods).alias("level", "period"), "total_rows", "sketch"
        )
        .groupBy("level", "period")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            student_count.alias("active_students"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the values of the ID `columns` that account for at least `min_share` of all rows.

    Runs in a single pass and shuffles only sketches, not input rows. Every value at or above
    `min_share` is reported, and none below half of it. The error in each count is less than
    `min_share / 4` of the total row count.
    """
    # A frequent-items sketch that tracks m values has a maximum error of 3.5 / m of the row count.
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share) + 1

    def call_sql_function(name: str, *args: Column | int) -> Column:
        return call_function(name, *map(lit, args))

    # Merge the per-task sketches in two stages so that no single task has to merge them all.
    partial_sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("_rows"),
        *(
            call_sql_function(
                "approx_top_k_accumulate", col(name), max_items_tracked
            ).alias(name)
            for name in columns
        ),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged_sketches = partial_sketches.groupBy(lit(True)).agg(
        F.sum("_rows").alias("_rows"),
        *(
            call_sql_function(
                "approx_top_k_combine", col(name), max_items_tracked
            ).alias(name)
            for name in columns
        ),
    )
    top_k_estimates = (
        call_sql_function("approx_top_k_estimate", col(name), top_k).alias(name)
        for name in columns
    )
    return (
        merged_sketches.select("_rows", *top_k_estimates)
        .unpivot("_rows", list(columns), "column_name", "top")
        .select("_rows", "column_name", inline("top"))
        .filter(
            all_not_null("item") & (col("count") >= 0.75 * min_share * col("_rows"))
        )
        .drop("_rows")
        .toDF("column_name", "key_value", "estimated_rows")
    )
