"""Forecast exam marks from each student's coursework in the same cohort."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, when

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.models.saving import build_fallback_model, save_and_reload
from cohortlens.operators.joins import skew_join
from cohortlens.schemas import ASSESSMENT_ID, ENROLMENT_KEY, MARK_KEY
from cohortlens.session import bounded_tasks
from cohortlens.workspace import materialise_as_parquet

EXAM = "exam"
COURSEWORK = ("tutor", "quiz")

FEATURE_COLUMNS = (
    "mean_mark",
    "lead",
    "lowest_mark",
    "highest_mark",
    "log_marks",
    "exam_shift",
)

# Smoothing prior: with this many other students, an exam's own shift and the prior weigh equally.
_PRIOR_STUDENTS = 4


def build_exam_features(
    submissions: DataFrame, catalog: DataFrame, is_test: Column
) -> DataFrame:
    """Return `actual`, `is_test` and `FEATURE_COLUMNS` per exam mark of a student with coursework.

    `lead` is the student's mean coursework margin over their peers. `exam_shift` is a smoothed
    leave-one-out mean of exam mark minus coursework mean over this exam's training students. To
    avoid target leakage, no feature depends on the row's own exam mark or on any in the test set.
    """
    with bounded_tasks(submissions):
        marks = materialise_as_parquet(
            records.get_cohort_marks(submissions, catalog, "assessment_type")
        )
        exam_marks = materialise_as_parquet(
            _join_exams_with_coursework(marks).withColumn("is_test", is_test)
        )
    train_indicator = (~col("is_test")).cast("int")
    gain = when(col("is_test"), 0.0).otherwise(col("actual") - col("mean_mark"))
    exam_totals = exam_marks.groupBy(ASSESSMENT_ID).agg(
        F.sum(gain).alias("gains"), F.sum(train_indicator).alias("sitters")
    )
    exam_shift = (col("gains") - gain) / (
        col("sitters") - train_indicator + _PRIOR_STUDENTS
    )
    return (
        skew_join(exam_marks, exam_totals, ASSESSMENT_ID)
        .withColumn("exam_shift", exam_shift)
        .select(*MARK_KEY, "actual", "is_test", *FEATURE_COLUMNS)
    )


def _join_exams_with_coursework(marks: DataFrame) -> DataFrame:
    """Join each exam mark, as `actual`, to the student's coursework statistics in that cohort."""
    coursework = marks.filter(col("assessment_type").isin(*COURSEWORK))
    peer_means = coursework.groupBy(ASSESSMENT_ID).agg(avg("mark").alias("peer_mean"))
    coursework_stats = (
        skew_join(coursework, peer_means, ASSESSMENT_ID)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            avg("mark").alias("mean_mark"),
            avg(col("mark") - col("peer_mean")).alias("lead"),
            F.min("mark").alias("lowest_mark"),
            F.max("mark").alias("highest_mark"),
            log(count("*")).alias("log_marks"),
        )
    )
    exams = marks.filter(col("assessment_type") == EXAM).withColumnRenamed(
        "mark", "actual"
    )
    return skew_join(exams, coursework_stats, ENROLMENT_KEY)


def train(features: DataFrame, model_path: str) -> PipelineModel:
    """Fit a ridge regression to the training rows, save it, and return the saved copy.

    If there are no training rows, fall back to predicting each student's coursework mean.
    """
    training = features.filter(~col("is_test"))
    if training.isEmpty():
        return save_and_reload(
            build_fallback_model("mean_mark AS prediction"), model_path
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        LinearRegression(labelCol="actual", regParam=0.1, solver="normal"),
    ]
    return save_and_reload(Pipeline(stages=stages).fit(training), model_path)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the `forecast` and `actual` value of each exam mark."""
    forecast = scores.clip_score(col("prediction")).alias("forecast")
    return model.transform(features).select(*MARK_KEY, "actual", "is_test", forecast)
