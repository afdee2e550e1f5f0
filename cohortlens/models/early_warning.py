"""Predict early in a course run which students will fail or withdraw, using past cohort outcomes.

The model uses behavioural features only. Demographic attributes (gender, region, age, education
and disability) are excluded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    try_divide,
    when,
)

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.models.saving import build_fallback_model, save_and_reload
from cohortlens.operators.joins import skew_join
from cohortlens.schemas import ASSESSMENT_ID, COHORT_KEY, ENROLMENT_KEY, MARK_KEY
from cohortlens.students.support import REVIEW_DAY

SIGNALS = (
    "has_left",
    "has_marks",
    "missed_share",
    "failed_share",
    "late_share",
    "mean_mark",
    "lowest_mark",
    "last_mark",
    "points_share",
    "earlier_tries",
    "credits",
)


def build_enrolment_signals(
    submissions: DataFrame,
    enrolments: DataFrame,
    catalog: DataFrame,
    cutoff_day: int = REVIEW_DAY,
) -> DataFrame:
    """Return one row per enrolment with its `label` and the `SIGNALS` as of `cutoff_day`.

    The label is 1 for a fail or withdrawal, 0 for a pass and null if there is no result. No data
    from after `cutoff_day` leaks into the other columns.
    """
    label = when(scores.fell_short(), 1).when(scores.succeeded(), 0)
    valid_enrolments = records.get_valid_enrolments(
        enrolments,
        label.alias("label"),
        (count_if(col("date_unregistration") <= cutoff_day) > 0).alias("has_left"),
        F.max("num_of_prev_attempts").alias("earlier_tries"),
        F.max("studied_credits").alias("credits"),
    )
    is_due = col("due_day") <= cutoff_day
    weight = when(is_due & records.is_weighted(), col("weight"))
    assessments = records.get_cohort_assessments(catalog, "due_day", "weight")
    due_totals = assessments.groupBy(*COHORT_KEY).agg(
        count_if(is_due).alias("due"), F.sum(weight).alias("due_weight")
    )
    early_marks = (
        records.filter_markable_submissions(submissions)
        .filter(col("date_submitted") <= cutoff_day)
        .groupBy(*MARK_KEY)
        .agg(F.max("score").alias("mark"), F.min("date_submitted").alias("first_day"))
    )
    progress = (
        skew_join(early_marks, assessments, ASSESSMENT_ID)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            count_if(is_due).alias("done"),
            avg((col("mark") < scores.PASS_MARK).cast("double")).alias("failed_share"),
            avg((col("first_day") > col("due_day")).cast("double")).alias("late_share"),
            avg("mark").alias("mean_mark"),
            F.min("mark").alias("lowest_mark"),
            # Break same-day ties by taking the highest mark.
            max_by("mark", col("first_day") + col("mark") / 1000).alias("last_mark"),
            F.sum(weight * col("mark")).alias("points"),
        )
    )
    joined = skew_join(
        valid_enrolments.join(progress, list(ENROLMENT_KEY), "left"),
        due_totals,
        COHORT_KEY,
        "left",
    )
    features = joined.withColumns(
        {
            "has_marks": col("mean_mark").isNotNull(),
            "missed_share": 1 - try_divide(coalesce("done", lit(0)), col("due")),
            "points_share": try_divide("points", "due_weight"),
        }
    )
    signal_columns = (
        coalesce(col(name).cast("double"), lit(0.0)).alias(name) for name in SIGNALS
    )
    return features.select(*ENROLMENT_KEY, "label", *signal_columns)


def train(signals: DataFrame, model_path: str) -> PipelineModel:
    """Fit a logistic regression to the labelled rows, save it, and return the saved copy.

    If there are no labelled rows, fall back to a model that always predicts 0.5.
    """
    labelled = signals.filter(col("label").isNotNull())
    if labelled.isEmpty():
        return save_and_reload(build_fallback_model("0.5D AS prediction"), model_path)
    # With so few features, IRLS converges in far fewer iterations than gradient descent.
    stages = [
        VectorAssembler(inputCols=list(SIGNALS), outputCol="features"),
        GeneralizedLinearRegression(family="binomial", regParam=0.002, tol=0.01),
    ]
    return save_and_reload(Pipeline(stages=stages).fit(labelled), model_path)


def predict(model: PipelineModel, signals: DataFrame) -> DataFrame:
    """Return each enrolment's `label` and predicted `risk` of failing or withdrawing."""
    return model.transform(signals).select(
        *ENROLMENT_KEY, "label", col("prediction").alias("risk")
    )
