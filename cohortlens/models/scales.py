"""Additive models that express a result as a student effect plus an assessment effect.

Raw means suffer from selection bias, because strong and weak students choose different modules.
Fitting both sets of effects jointly corrects for this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.operators.effects import (
    EFFECT_COLUMNS,
    ModelType,
    fit_effects,
    logistic,
)
from cohortlens.operators.joins import skew_join
from cohortlens.operators.pairs import fan_out_join
from cohortlens.schemas import ASSESSMENT_ID, COHORT_KEY, MARK_KEY, STUDENT_ID
from cohortlens.session import bounded_tasks, spread
from cohortlens.workspace import materialise_as_parquet


def _center_marks(marks: DataFrame) -> tuple[float, DataFrame]:
    """Return the mean mark (the score range's midpoint if empty) and the mean-centred marks."""
    mean = marks.agg(coalesce(avg("mark"), lit(sum(scores.SCORE_RANGE) / 2))).first()[0]
    return mean, marks.select(*MARK_KEY, (col("mark") - mean).alias("target"))


def estimate_adjusted_difficulty(
    submissions: DataFrame, penalty: float = 5, tolerance: float = 0.02
) -> DataFrame:
    """Return each assessment's `raw_mean` and `adjusted_mean`, an average student's expected mark.

    The L2 `penalty` shrinks the effects of students and assessments with few marks towards zero.
    """
    with bounded_tasks(submissions):
        marks = materialise_as_parquet(records.marks(submissions))
    mean, centered_marks = _center_marks(marks)
    effects = fit_effects(centered_marks, ModelType.LINEAR, penalty, tolerance)
    raw_means = marks.groupBy(ASSESSMENT_ID).agg(avg("mark").alias("raw_mean"))
    return effects.assessments.join(raw_means, ASSESSMENT_ID).select(
        ASSESSMENT_ID,
        col("observations").alias("students"),
        "raw_mean",
        (mean + col(EFFECT_COLUMNS[ASSESSMENT_ID])).alias("adjusted_mean"),
    )


def estimate_student_ability(
    submissions: DataFrame, tolerance: float = 0.004
) -> DataFrame:
    """Estimate each student's `pass_chance` on an average assessment using the Rasch model.

    A standard normal prior on abilities and difficulties keeps estimates finite for students who
    always pass.
    """
    passed = scores.passes(column="mark").cast("double").alias("target")
    with bounded_tasks(submissions):
        outcomes = materialise_as_parquet(
            records.marks(submissions).select(*MARK_KEY, passed)
        )
    return fit_effects(outcomes, ModelType.LOGISTIC, 1, tolerance).students.select(
        STUDENT_ID,
        col("observations").alias("marks"),
        col("target_sum").cast("bigint").alias("passes"),
        logistic(col(EFFECT_COLUMNS[STUDENT_ID])).alias("pass_chance"),
    )


def estimate_missing_marks(
    submissions: DataFrame,
    enrolments: DataFrame,
    catalog: DataFrame,
    is_held_out: Column,
    penalty: float = 2,
    tolerance: float = 0.2,
) -> DataFrame:
    """Impute an `estimate` for each enrolled student's missing marks from the observed marks.

    Held-out marks are excluded from the fit and returned with both an `estimate` and their `actual`
    value, so accuracy can be evaluated. Students and assessments with no training data are treated
    as average. Each estimate is within about `tolerance` of the exact solution.
    """
    with bounded_tasks(submissions):
        marks = materialise_as_parquet(records.marks(submissions))
    mean, centered_marks = _center_marks(marks.filter(~is_held_out))
    effects = fit_effects(centered_marks, ModelType.LINEAR, penalty, tolerance / 2)
    student_effects = effects.students.select(STUDENT_ID, EFFECT_COLUMNS[STUDENT_ID])
    assessment_effects = effects.assessments.select(
        ASSESSMENT_ID, EFFECT_COLUMNS[ASSESSMENT_ID]
    )
    students = skew_join(
        records.get_valid_enrolments(enrolments), student_effects, STUDENT_ID, "left"
    )
    assessments = records.get_cohort_assessments(catalog).join(
        assessment_effects, ASSESSMENT_ID, "left"
    )
    estimate = scores.clip_score(
        mean + col(EFFECT_COLUMNS[STUDENT_ID]) + col(EFFECT_COLUMNS[ASSESSMENT_ID])
    )
    with bounded_tasks(marks):
        expected_submissions = spread(
            fan_out_join(
                students, assessments, COHORT_KEY, STUDENT_ID, sized_by=enrolments
            ),
            *MARK_KEY,
        )
        observed_marks = spread(marks, *MARK_KEY)
    return (
        expected_submissions.join(observed_marks, list(MARK_KEY), "left")
        .fillna(0.0, list(EFFECT_COLUMNS.values()))
        .filter(col("mark").isNull() | is_held_out)
        .select(
            STUDENT_ID,
            ASSESSMENT_ID,
            col("mark").alias("actual"),
            estimate.alias("estimate"),
        )
    )
