"""The school's business rules for scores.

The three standard reports treat the same score differently, so there is no single cleaning filter:

| Score                | counts in means | passes | valid for difficulty |
| -------------------- | --------------- | ------ | -------------------- |
| null or negative     | no              | no     | no                   |
| 0                    | no              | no     | yes                  |
| above 0, below 40    | yes             | no     | yes                  |
| 40 to 100            | yes             | yes    | yes                  |
| above 100, or NaN    | yes             | yes    | no                   |
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, greatest, isnan, least, lit

from cohortlens.functions.numbers import band, round_float_error

# Thresholds and labels of the published reports.
PASS_MARK = 40
SCORE_RANGE = (0, 100)
MIN_COHORT_STUDENTS = 6
MIN_SUBMISSIONS = 10
DIFFICULTY_THRESHOLDS = (50, 70)
DIFFICULTY_LEVELS = ("Hard", "Medium", "Easy")

# Values of final_result.
SUCCESSFUL_RESULTS = ("Pass", "Distinction")
FAILED_RESULT = "Fail"
UNSUCCESSFUL_RESULTS = (FAILED_RESULT, "Withdrawn")


def _matches_or_is_nan(score: Column, predicate: Column) -> Column:
    # Spark orders NaN above every number, but Parquet statistics exclude NaN. A bare predicate
    # would be pushed down to the reader, which would then skip row groups that contain NaN.
    return score.isNotNull() & (predicate | isnan(score))


def is_included_in_mean(column: str = "score") -> Column:
    """Check whether a score is included in mean scores: above 0, with no upper bound."""
    return _matches_or_is_nan(col(column), col(column) > 0)


def passes(pass_mark: float | Column = PASS_MARK, column: str = "score") -> Column:
    """Check whether a score reaches the pass mark, with no upper bound."""
    return _matches_or_is_nan(col(column), col(column) >= pass_mark)


def is_passing_grade(grade: Column) -> Column:
    """Check whether a computed grade reaches the pass mark, ignoring floating-point error."""
    return round_float_error(grade) >= PASS_MARK


def in_range(column: str = "score", bounds: Sequence[float] = SCORE_RANGE) -> Column:
    """Check whether a value is within `bounds`, inclusive. Null gives null and NaN gives false."""
    return col(column).between(*bounds)


def is_valid(column: str = "score") -> Column:
    """Null-safe version of `in_range` that returns false for null."""
    return coalesce(in_range(column), lit(False))


def clip_score(value: Column) -> Column:
    """Clip a non-null computed value to the valid score range."""
    min_score, max_score = (lit(float(bound)) for bound in SCORE_RANGE)
    return least(greatest(value, min_score), max_score)


def difficulty_level(
    mean: Column, bounds: Sequence[float] = DIFFICULTY_THRESHOLDS
) -> Column:
    """Classify an unrounded mean score as Hard, Medium or Easy."""
    return band(mean, bounds, DIFFICULTY_LEVELS)


def succeeded() -> Column:
    """Aggregate: whether any enrolment row in the group records a pass or a distinction."""
    return count_if(col("final_result").isin(*SUCCESSFUL_RESULTS)) > 0


def fell_short() -> Column:
    """Aggregate: whether any enrolment row in the group records a fail or a withdrawal."""
    return count_if(col("final_result").isin(*UNSUCCESSFUL_RESULTS)) > 0
