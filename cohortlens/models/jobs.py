"""Model training jobs. Jobs that save a model write it to `<output_dir>/model`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from cohortlens import records
from cohortlens.models import anomalies, early_warning, exam_forecast, profiles, scales
from cohortlens.schemas import ASSESSMENT_ID, STUDENT_ID
from cohortlens.sources.tables import TableReader
from cohortlens.workspace import materialise_as_parquet, resolve_output_folder


def ability_adjusted_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate assessment difficulty, controlling for student ability."""
    return scales.estimate_adjusted_difficulty(TableReader(spark, data_dir).submissions)


def student_ability_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate student ability on a common scale, controlling for assessment difficulty."""
    return scales.estimate_student_ability(TableReader(spark, data_dir).submissions)


def missing_mark_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate marks for missing submissions and for a 10% holdout of the actual marks."""
    tables = TableReader(spark, data_dir)
    is_held_out = pmod(STUDENT_ID, lit(10)) == pmod(ASSESSMENT_ID, lit(10))
    return scales.estimate_missing_marks(
        tables.submissions, tables.enrolments, tables.catalog, is_held_out
    )


def early_failure_warning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: str = "2024-01-01",
) -> DataFrame:
    """Train a failure and withdrawal risk model on earlier cohorts and score the later ones."""
    tables = TableReader(spark, data_dir)
    signals = early_warning.build_enrolment_signals(
        tables.submissions, tables.enrolments, tables.catalog
    )
    dated_signals = materialise_as_parquet(
        records.with_start_date(signals, tables.course_runs)
    )
    is_training = col("starts_on") < lit(score_from).cast("date")
    model = early_warning.train(
        dated_signals.filter(is_training),
        f"{resolve_output_folder(spark, output_dir)}/model",
    )
    return early_warning.predict(model, dated_signals.filter(~is_training))


def exam_score_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast exam marks from coursework, holding out 20% of students as a test set."""
    tables = TableReader(spark, data_dir)
    is_test = col(STUDENT_ID) % 5 == 0
    features = materialise_as_parquet(
        exam_forecast.build_exam_features(tables.submissions, tables.catalog, is_test)
    )
    model = exam_forecast.train(
        features, f"{resolve_output_folder(spark, output_dir)}/model"
    )
    return exam_forecast.predict(model, features)


def student_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment students into five profiles by mean mark, consistency and number of marks."""
    return profiles.cluster_students(TableReader(spark, data_dir).submissions)


def unusual_score_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students by anomaly score to flag possible account sharing or copying for review."""
    tables = TableReader(spark, data_dir)
    return anomalies.rank_students(tables.submissions, tables.catalog)
