"""Job entry points for cohort and module analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.cohorts import paths, rates
from cohortlens.sources.tables import TableReader


def own_cohort_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard pass count with in-cohort passes and recorded results."""
    tables = TableReader(spark, data_dir)
    return rates.compare_pass_definitions(
        tables.submissions, tables.enrolments, tables.catalog
    )


def pass_mark_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's pass rate at a range of pass marks."""
    tables = TableReader(spark, data_dir)
    return rates.compute_pass_rates_by_threshold(tables.submissions, tables.enrolments)


def pass_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pass rates by cohort, module, presentation and overall, counting distinct students."""
    tables = TableReader(spark, data_dir)
    return rates.rollup_pass_rates(tables.submissions, tables.enrolments)


def pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each module's pass rate across presentations."""
    tables = TableReader(spark, data_dir)
    return rates.compute_pass_rate_trend(
        tables.submissions, tables.enrolments, tables.course_runs
    )


def pass_rate_gaps_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by module and demographic group, suppressing groups too small to publish."""
    tables = TableReader(spark, data_dir)
    return rates.compute_pass_rates_by_demographic(
        tables.submissions, tables.enrolments
    )


def outlier_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cohorts whose pass rate differs significantly from the overall rate, given their size."""
    tables = TableReader(spark, data_dir)
    return rates.outliers(tables.submissions, tables.enrolments)


def cohort_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three standard reports into one dashboard row per cohort."""
    tables = TableReader(spark, data_dir)
    return rates.build_cohort_scorecard(
        tables.submissions, tables.enrolments, tables.catalog
    )


def withdrawal_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each module's weekly retention curve, accounting for different course run lengths."""
    tables = TableReader(spark, data_dir)
    return paths.compute_retention_curves(tables.enrolments, tables.course_runs)


def retake_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize second-attempt outcomes per module for students who did not pass the first time."""
    tables = TableReader(spark, data_dir)
    return paths.summarize_retakes(tables.enrolments, tables.course_runs)


def module_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which modules students take next and their success rate in those modules."""
    tables = TableReader(spark, data_dir)
    return paths.compute_module_progression(tables.enrolments, tables.course_runs)


def linked_module_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group modules with comparable grades into connected components linked by shared students."""
    tables = TableReader(spark, data_dir)
    return paths.find_connected_modules(tables.submissions, tables.catalog)
