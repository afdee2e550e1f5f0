"""Job entry points for assessment analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.assessments import distributions, items
from cohortlens.sources.tables import TableReader


def score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics per assessment, including very large assessments."""
    return distributions.compute_box_plot_stats(
        TableReader(spark, data_dir).submissions
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a score histogram per assessment with ten-point bins, including empty bins."""
    return distributions.compute_score_histograms(
        TableReader(spark, data_dir).submissions
    )


def late_submission_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late submission counts and scores per module and assessment type."""
    tables = TableReader(spark, data_dir)
    return distributions.summarize_late_submissions(tables.submissions, tables.catalog)


def resubmission_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the score change between students' first and last attempts per assessment."""
    return distributions.summarize_resubmissions(
        TableReader(spark, data_dir).submissions
    )


def difficulty_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each assessment with its counterpart in the module's previous presentation."""
    tables = TableReader(spark, data_dir)
    return distributions.compute_score_drift(tables.submissions, tables.catalog)


def assessment_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item discrimination per assessment to identify potentially faulty ones."""
    tables = TableReader(spark, data_dir)
    return items.discrimination(tables.submissions, tables.catalog)


def cohort_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the internal consistency (Cronbach's alpha) of each cohort's assessments."""
    tables = TableReader(spark, data_dir)
    return items.compute_cronbach_alpha(tables.submissions, tables.catalog)


def assessment_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate a cohort's assessments to see which are redundant and which predict the exam."""
    tables = TableReader(spark, data_dir)
    return items.compute_pairwise_correlations(tables.submissions, tables.catalog)
