"""Score distributions per assessment, score drift, late submissions and resubmissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_if,
    floor,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import percent
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.operators.ordered import (
    SEQ_COL,
    with_ordered_windows,
    compute_value_ranks,
)
from cohortlens.reports import standard
from cohortlens.schemas import ASSESSMENT_ID, COHORT_KEY, MARK_KEY

HISTOGRAM_BIN_WIDTH = 10


def compute_box_plot_stats(
    submissions: DataFrame, min_rows: int = scores.MIN_SUBMISSIONS
) -> DataFrame:
    """Compute the exact min, max, interpolated quartiles and Tukey outlier count per assessment.

    Statistics are derived from counts per distinct score, which avoids collecting all of an
    assessment's rows in one task.
    """
    ranks = compute_value_ranks(
        records.filter_valid_scores(submissions), [ASSESSMENT_ID], "score"
    )
    ranks = ranks.filter(col("total") >= min_rows)

    def score_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, col("score")))

    def quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower = score_at(floor(position))
        upper = score_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    box_stats = ranks.groupBy(ASSESSMENT_ID).agg(
        F.max("total").alias("num_submissions"),
        F.min("score").alias("min_score"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        F.max("score").alias("max_score"),
    )
    whisker = 1.5 * (col("q3") - col("q1"))
    is_outlier = ~col("score").between(col("q1") - whisker, col("q3") + whisker)
    return (
        skew_join(
            ranks.select(ASSESSMENT_ID, "score", "equal"), box_stats, ASSESSMENT_ID
        )
        .groupBy(*box_stats.columns)
        .agg(F.sum(when(is_outlier, col("equal")).otherwise(0)).alias("outliers"))
    )


def compute_score_histograms(
    submissions: DataFrame, min_rows: int = scores.MIN_SUBMISSIONS
) -> DataFrame:
    """Count each assessment's submissions per ten-point bin, including empty bins.

    The last bin also includes scores of 100.
    """
    min_score, max_score = scores.SCORE_RANGE
    bin_starts = range(min_score, max_score, HISTOGRAM_BIN_WIDTH)
    total = count("*")
    cum_counts = [*(count_if(col("score") < start) for start in bin_starts), total]
    bins = (
        struct(
            lit(start).alias("band_start"),
            (cum_count - prev_cum_count).alias("num_submissions"),
            percent(cum_count, total).alias("cumulative_percent"),
        )
        for start, prev_cum_count, cum_count in zip(
            bin_starts, cum_counts, cum_counts[1:]
        )
    )
    return (
        records.filter_valid_scores(submissions)
        .groupBy(ASSESSMENT_ID)
        .agg(total.alias("total"), array(*bins).alias("bands"))
        .filter(col("total") >= min_rows)
        .select(ASSESSMENT_ID, inline("bands"))
    )


def summarize_late_submissions(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare late and on-time submissions per module and assessment type.

    Returns the count and mean score of each, plus the mean days late. Banked scores are excluded
    because they are carried over from an earlier course run and do not reflect lateness.
    """
    # Pre-aggregate by day so the join sees one row per day, even for the largest assessment.
    daily_totals = (
        records.filter_valid_scores(submissions)
        .filter(all_not_null("date_submitted") & ~col("is_banked").eqNullSafe(1))
        .groupBy(ASSESSMENT_ID, "date_submitted")
        .agg(count("*").alias("rows"), F.sum("score").alias("score_sum"))
    )
    days_late = col("date_submitted").cast("bigint") - col("due_day")
    is_late = days_late > 0
    row_count = col("rows")
    score_sum = col("score_sum")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    on_time_count = sum_if(row_count, ~is_late)
    late_count = sum_if(row_count, is_late)
    return (
        skew_join(daily_totals, catalog.filter(all_not_null("due_day")), ASSESSMENT_ID)
        .groupBy("code_module", "assessment_type")
        .agg(
            on_time_count.alias("on_time"),
            late_count.alias("late"),
            try_divide(sum_if(score_sum, ~is_late), on_time_count).alias(
                "on_time_mean"
            ),
            try_divide(sum_if(score_sum, is_late), late_count).alias("late_mean"),
            try_divide(
                sum_if(days_late.cast("double") * row_count, is_late), late_count
            ).alias("mean_days_late"),
        )
    )


def summarize_resubmissions(submissions: DataFrame) -> DataFrame:
    """Compare the first and last scores of students with multiple attempts, per assessment.

    `improved` counts students whose last score is higher than their first. `rescued` counts
    students who failed the first attempt and passed the last.
    """
    attempt = struct("submitted_at", "score")
    first_score = col("first.score")
    last_score = col("last.score")
    return (
        records.select_attempts(submissions)
        .groupBy(*MARK_KEY)
        .agg(F.min(attempt).alias("first"), F.max(attempt).alias("last"))
        .filter(col("first") != col("last"))
        .groupBy(ASSESSMENT_ID)
        .agg(
            count("*").alias("resubmitters"),
            avg(first_score).alias("first_mean"),
            avg(last_score).alias("last_mean"),
            count_if(last_score > first_score).alias("improved"),
            count_if(
                (first_score < scores.PASS_MARK) & (last_score >= scores.PASS_MARK)
            ).alias("rescued"),
        )
    )


def compute_score_drift(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each rated assessment with its most recent earlier counterpart in the same module.

    Assessments are matched across presentations by type and `slot`, their position by due date
    among the cohort's assessments of that type.
    """
    partition_cols = (*COHORT_KEY, "assessment_type")
    assessments = catalog.filter(all_not_null(*partition_cols)).select(
        ASSESSMENT_ID, *partition_cols, "due_day"
    )
    slots = with_ordered_windows(
        assessments, partition_cols, [asc_nulls_last("due_day"), ASSESSMENT_ID]
    )
    mean_scores = slots.join(
        standard.compute_score_statistics(submissions), ASSESSMENT_ID
    ).select(
        ASSESSMENT_ID,
        *partition_cols,
        col(SEQ_COL).cast("int").alias("slot"),
        col("mean").alias("mean_score"),
    )
    # A slot has at most one assessment per presentation of its module, so a plain window is safe.
    slot_window = Window.partitionBy("code_module", "assessment_type", "slot")
    ordered_window = slot_window.orderBy("code_presentation")
    level = scores.difficulty_level(col("mean_score"))
    previous_level = scores.difficulty_level(col("previous_mean"))
    return (
        mean_scores.select(
            ASSESSMENT_ID,
            "slot",
            "mean_score",
            lag(ASSESSMENT_ID).over(ordered_window).alias("previous_assessment"),
            lag("mean_score").over(ordered_window).alias("previous_mean"),
        )
        .filter(all_not_null("previous_assessment"))
        .withColumn("level_changed", level != previous_level)
    )
