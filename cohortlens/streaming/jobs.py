"""Streaming jobs that process all available input, then stop and return the stored result.

A rerun with the same `output_dir` reads only files that have arrived since the previous run. To
run a stream indefinitely, call its function in `reports` or `feeds` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import TableReader
from cohortlens.streaming import feeds, reports
from cohortlens.workspace import resolve_output_folder


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest zip archives as they arrive, processing each archive once."""
    archives = TableReader(spark, data_dir).stream("archives")
    manifest = feeds.start_archive_landing(
        archives, resolve_output_folder(spark, output_dir)
    ).finish()
    return manifest.drop("member_path")


def stream_mean_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mean-score report from the submissions stream."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return reports.mean_scores(
        tables.stream("submissions"), tables.enrolments, folder
    ).finish()


def stream_pass_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update cohort pass rates from the submissions stream, counting each student once."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return reports.pass_rates(
        tables.stream("submissions"), tables.enrolments, folder
    ).finish()


def stream_assessment_difficulty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update assessment difficulty ratings from the submissions stream."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return reports.assessment_difficulty(tables.stream("submissions"), folder).finish()


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor daily volume, invalid scores and mean score per assessment type."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return reports.daily_volume(
        tables.stream("submissions"), tables.catalog, folder
    ).finish()


def stream_clean_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate submissions into a clean table, and quarantine invalid rows."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return feeds.start_submission_cleaning(
        tables.stream("submissions"), folder
    ).finish()


def stream_score_changes_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert score changes into the corrections table, handling duplicate and out-of-order events."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return feeds.start_correction_upserts(
        tables.stream("score_changes"), folder
    ).finish()


def stream_change_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match corrections to the submissions they apply to, reading both as streams."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    streams = tables.stream("submissions"), tables.stream("score_changes")
    return feeds.start_change_matching(*streams, folder).finish()


def stream_failing_streaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a student fails three consecutive attempts, updating alerts as late rows arrive."""
    tables = TableReader(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return feeds.start_streak_alerts(tables.stream("submissions"), folder).finish()
