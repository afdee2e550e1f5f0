"""Stratified sampling of marks for moderation (second marking)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, lit, xxhash64

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import band
from cohortlens.operators.ordered import SEQ_COL, with_ordered_windows
from cohortlens.schemas import ASSESSMENT_ID, MARK_KEY, STUDENT_ID

GRADE_BOUNDS = (scores.PASS_MARK, 70)
GRADE_BANDS = ("fail", "pass", "top")


def _grade_band(column: str) -> Column:
    return band(col(column), GRADE_BOUNDS, GRADE_BANDS)


def sample_for_moderation(
    submissions: DataFrame,
    seed: int = 42,
    sampling_interval: int = 10,
    min_per_stratum: int = 2,
) -> DataFrame:
    """Draw a sample of marks stratified by assessment and grade band.

    Each stratum contributes one in every `sampling_interval` marks, rounded up, and at least
    `min_per_stratum` where available. Marks are ranked by a seeded hash of their key, so all marks
    in a stratum are equally likely to be selected and the sample does not depend on row order,
    duplicates or partitioning.
    """
    marks = records.marks(submissions).withColumns(
        {"band": _grade_band("mark"), "draw": xxhash64(lit(seed), *MARK_KEY)}
    )
    ranked_marks = with_ordered_windows(
        marks,
        [ASSESSMENT_ID, "band"],
        ["draw", STUDENT_ID],
        overall={"stratum_size": lit(1)},
        sized_by=records.filter_markable_submissions(submissions).withColumn(
            "band", _grade_band("score")
        ),
    )
    sample_size = greatest(
        ceil(col("stratum_size") / sampling_interval), lit(min_per_stratum)
    )
    return ranked_marks.filter(col(SEQ_COL) <= sample_size).select(
        *MARK_KEY, "mark", "band", "stratum_size"
    )
