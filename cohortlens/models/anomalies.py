"""Detect students with anomalous scores or timing. Results are leads to review, not evidence.

| Signal        | What it measures                                            | Possible cause   |
| ------------- | ----------------------------------------------------------- | ---------------- |
| `repetition`  | log of distinct attempts per assessment                     | a shared account |
| `score_swing` | standard deviation of the student's mark z-scores           | multiple authors |
| `exam_gap`    | mean coursework z-score minus mean exam z-score             | outside help     |
| `odd_timing`  | deviation from the peers' mean submission day               | leaked material  |
| `twin_share`  | above-chance rate of matching a peer's score minutes apart  | copying          |

Mark z-scores are computed per assessment.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sequence,
    sign,
    sqrt,
    stddev_samp,
    struct,
    timestamp_diff,
    when,
)

from cohortlens import records
from cohortlens.functions.numbers import FLOAT_TOLERANCE
from cohortlens.models.exam_forecast import COURSEWORK, EXAM
from cohortlens.models.standardising import build_z_score_columns
from cohortlens.operators.joins import skew_join
from cohortlens.operators.ordered import (
    SEQ_COL,
    detect_hot_groups,
    with_ordered_windows,
)
from cohortlens.schemas import ASSESSMENT_ID, MARK_KEY, STUDENT_ID
from cohortlens.session import bounded_tasks
from cohortlens.workspace import materialise_as_parquet

SIGNALS = ("repetition", "score_swing", "exam_gap", "odd_timing", "twin_share")
MATCH_WINDOW_MINUTES = 10

# Smoothing prior: rates and means are shrunk as if each student had this many extra typical marks.
_PRIOR_MARKS = 3
# Clip each submission's timing z-score to this magnitude so one outlier cannot look like a pattern.
_MAX_DELAY = 3


def rank_students(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank every student with a mark by `oddness`, including the `main_signal` and all `SIGNALS`.

    `oddness` is the anomaly score: the L2 norm of the student's positive signal z-scores.
    """
    with bounded_tasks(submissions):
        signals = materialise_as_parquet(
            _compute_student_signals(_build_peer_comparison(submissions, catalog))
        )
    positive_z_scores = {
        name: greatest(z, lit(0.0))
        for name, z in build_z_score_columns(signals, SIGNALS).items()
    }
    anomaly_score = F.round(
        sqrt(reduce(add, (z * z for z in positive_z_scores.values()))), 6
    )
    signal_structs = (
        struct(z.alias("z"), lit(name).alias("name"))
        for name, z in positive_z_scores.items()
    )
    scored = signals.withColumns(
        {
            "oddness": anomaly_score,
            "main_signal": when(anomaly_score > 0, greatest(*signal_structs)["name"]),
            "everyone": lit(True),
        }
    )
    return with_ordered_windows(
        scored, ["everyone"], [desc("oddness"), STUDENT_ID]
    ).select(
        col(SEQ_COL).alias("rank"),
        STUDENT_ID,
        "oddness",
        "main_signal",
        "marks",
        *SIGNALS,
    )


def _build_peer_comparison(submissions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each mark with its peer statistics, `twin` match score and `assessment_type`.

    Everything is computed per assessment, so normal-sized assessments are shuffled only once. Hot
    assessments, which are too large for one task, are aggregated and the results joined back.
    """
    markable = records.filter_markable_submissions(submissions)
    assessment_types = catalog.select(ASSESSMENT_ID, "assessment_type")

    def compare_with_windows(df: DataFrame) -> DataFrame:
        return _add_peer_stats(_aggregate_attempts(df.repartition(ASSESSMENT_ID))).join(
            assessment_types, ASSESSMENT_ID, "left"
        )

    is_hot = detect_hot_groups(markable, [ASSESSMENT_ID])
    if is_hot is None:
        return compare_with_windows(markable)
    hot_marks = materialise_as_parquet(_aggregate_attempts(markable.filter(is_hot)))
    stat_exprs = (expr.alias(name) for name, expr in _peer_stat_columns().items())
    peer_stats = (
        hot_marks.groupBy(ASSESSMENT_ID)
        .agg(*stat_exprs)
        .join(assessment_types.filter(is_hot), ASSESSMENT_ID, "left")
    )
    with_match_scores = skew_join(
        hot_marks,
        _find_matching_submissions(hot_marks),
        [ASSESSMENT_ID, "slot", "mark"],
        "left",
    )
    return compare_with_windows(markable.filter(~is_hot)).unionByName(
        skew_join(with_match_scores, peer_stats, ASSESSMENT_ID)
    )


def _aggregate_attempts(submissions: DataFrame) -> DataFrame:
    # Ignore dates of banked scores: they carry over from an earlier run and don't reflect timing.
    submission_day = when(~col("is_banked").eqNullSafe(1), col("date_submitted"))
    return (
        submissions.groupBy(*records.ATTEMPT_COLUMNS)
        .agg(F.min(submission_day).alias("day"))
        .groupBy(*MARK_KEY)
        .agg(
            count("*").alias("attempts"),
            F.max(struct("score", "submitted_at")).alias("best"),
            F.min("day").alias("day"),
        )
        .select(
            *MARK_KEY,
            "attempts",
            "day",
            col("best.score").alias("mark"),
            _submission_time_bucket().alias("slot"),
        )
    )


def _peer_stat_columns(
    over: Callable[[Column], Column] = lambda agg: agg,
) -> dict[str, Column]:
    """Return per-assessment aggregate expressions. Pass `over` to evaluate them over a window."""

    def stddev_or_null(name: str) -> Column:
        return when(
            over(F.max(name)) - over(F.min(name)) > FLOAT_TOLERANCE,
            over(stddev_samp(name)),
        )

    return {
        "peer_mark": over(avg("mark")),
        "mark_spread": stddev_or_null("mark"),
        "peer_day": over(avg("day")),
        "day_spread": stddev_or_null("day"),
    }


def _add_peer_stats(marks: DataFrame) -> DataFrame:
    """Add peer statistics and `twin` using windows, for assessments that fit in one task."""
    assessment_window = Window.partitionBy(ASSESSMENT_ID)
    same_mark_window = Window.partitionBy(ASSESSMENT_ID, "mark")
    peer_windows = {
        "everyone": assessment_window,
        "nearby": assessment_window.orderBy("slot").rangeBetween(-1, 1),
        "same": same_mark_window,
        "same_nearby": same_mark_window.orderBy("slot").rangeBetween(-1, 1),
    }
    peer_counts = {
        name: count("slot").over(window) - 1 for name, window in peer_windows.items()
    }
    return (
        marks.withColumns(
            {
                **_peer_stat_columns(lambda agg: agg.over(assessment_window)),
                **peer_counts,
            }
        )
        .withColumn("twin", when(col("slot").isNotNull(), _twin()))
        .drop(*peer_counts)
    )


def _compute_student_signals(marks: DataFrame) -> DataFrame:
    mark_z = (col("mark") - col("peer_mark")) / col("mark_spread")
    delay_z = (col("day") - col("peer_day")) / col("day_spread")
    clipped_delay_z = when(
        F.abs(delay_z) > _MAX_DELAY, sign(delay_z) * _MAX_DELAY
    ).otherwise(delay_z)
    assessment_type = col("assessment_type")
    shrinkage = count("*") / (count("*") + _PRIOR_MARKS)
    exam_gap = avg(when(assessment_type.isin(*COURSEWORK), mark_z)) - avg(
        when(assessment_type == EXAM, mark_z)
    )
    return marks.groupBy(STUDENT_ID).agg(
        count("*").alias("marks"),
        log1p((avg("attempts") - 1) * shrinkage).alias("repetition"),
        (stddev_samp(mark_z) * shrinkage).alias("score_swing"),
        exam_gap.alias("exam_gap"),
        (F.abs(avg(clipped_delay_z)) * shrinkage).alias("odd_timing"),
        (coalesce(F.sum("twin"), lit(0.0)) / count("*") * shrinkage).alias(
            "twin_share"
        ),
    )


def _submission_time_bucket() -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return floor(
        timestamp_diff("MINUTE", epoch, col("best.submitted_at")) / MATCH_WINDOW_MINUTES
    )


def _twin() -> Column:
    """Return the match score: a 0/1 match indicator minus the probability of a chance match.

    A match is a peer with the same mark in the same or an adjacent time bucket. Chance matches are
    common in busy buckets, so a match scores lower there, but always above zero.
    """
    match_probability = 1 - F.pow(
        1 - col("same") / (col("everyone") + 1), col("nearby")
    )
    return (col("same_nearby") > 0).cast("double") - match_probability


def _find_matching_submissions(marks: DataFrame) -> DataFrame:
    """Compute `twin` per time bucket and mark for hot assessments, without a pairwise join."""
    bucket_counts = materialise_as_parquet(
        marks.filter(col("slot").isNotNull())
        .groupBy(ASSESSMENT_ID, "slot", "mark")
        .count()
    )
    exploded_counts = bucket_counts.withColumn(
        "slot", explode(sequence(col("slot") - 1, col("slot") + 1))
    )
    peer_count_specs = {
        "same_nearby": (exploded_counts, [ASSESSMENT_ID, "slot", "mark"]),
        "nearby": (exploded_counts, [ASSESSMENT_ID, "slot"]),
        "same": (bucket_counts, [ASSESSMENT_ID, "mark"]),
        "everyone": (bucket_counts, [ASSESSMENT_ID]),
    }
    joined = bucket_counts
    for name, (source, keys) in peer_count_specs.items():
        joined = skew_join(
            joined, source.groupBy(*keys).agg((F.sum("count") - 1).alias(name)), keys
        )
    return joined.select(ASSESSMENT_ID, "slot", "mark", _twin().alias("twin"))
