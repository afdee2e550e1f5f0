"""Jobs that build and update stored tables under `output_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlens import records
from cohortlens.operators.joins import all_not_null
from cohortlens.reports import standard
from cohortlens.schemas import COHORT_KEY, MARK_KEY
from cohortlens.session import bounded_tasks
from cohortlens.sinks.by_presentation import PresentationPartitionedTable
from cohortlens.sinks.exports import export_parquet
from cohortlens.sinks.stored import KeyedTable
from cohortlens.sources.tables import TableReader
from cohortlens.upkeep import corrections, derived
from cohortlens.upkeep.incremental import IncrementalMeanScores
from cohortlens.upkeep.retention import StudentRecords
from cohortlens.workspace import resolve_output_folder

# Default timestamp for the last build of the stored reports.
LAST_BUILD_TIMESTAMP = "2024-01-01 00:00:00"


def build_submission_facts_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all submissions with cohort, lateness and validity, partitioned by presentation."""
    tables = TableReader(spark, data_dir)
    facts_df = derived.submission_facts(
        tables.submissions, tables.catalog, tables.enrolments
    )
    path = f"{resolve_output_folder(spark, output_dir)}/submission_facts"
    table = PresentationPartitionedTable(spark, path, facts_df.schema)
    with bounded_tasks(tables.submissions):
        table.replace(facts_df)
    return table.read()


def get_latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions, keeping the latest attempt per student and assessment."""
    return derived.get_latest_attempts(TableReader(spark, data_dir).submissions)


def merge_score_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the marks table, merge in the correction feed and quarantine invalid changes."""
    tables = TableReader(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    marks_table = corrections.MarksTable(
        KeyedTable(spark, f"{output_path}/marks", MARK_KEY)
    )
    marks_table.start(tables.submissions)
    export_parquet(
        corrections.get_rejected_changes(tables.score_changes),
        f"{output_path}/quarantine/score_changes",
    )
    marks_table.merge(tables.score_changes)
    return marks_table.read()


def build_score_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity interval of each corrected score from the correction feed."""
    return corrections.build_score_history(TableReader(spark, data_dir).score_changes)


def get_marks_as_of(
    spark: SparkSession, data_dir: str, as_of: str = LAST_BUILD_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of all marks, for appeals and restated reports."""
    tables = TableReader(spark, data_dir)
    marks_df = records.marks(
        tables.submissions.filter(col("submitted_at") <= _timestamp_lit(as_of))
    )
    changes_df = tables.score_changes.filter(col("changed_at") <= _timestamp_lit(as_of))
    return corrections.apply_corrections(marks_df, changes_df)


def correction_grade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the course grades that merging the correction feed would change or overturn."""
    tables = TableReader(spark, data_dir)
    return corrections.compute_grade_impact(
        tables.submissions, tables.score_changes, tables.enrolments, tables.catalog
    )


def update_mean_scores_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_at: str = LAST_BUILD_TIMESTAMP,
) -> DataFrame:
    """Write mean scores for submissions before `split_at`, then apply the rest incrementally."""
    tables = TableReader(spark, data_dir)
    report = IncrementalMeanScores(spark, resolve_output_folder(spark, output_dir))
    is_earlier = _submitted_before(split_at)
    report.apply(1, tables.submissions.filter(is_earlier), tables.enrolments)
    is_later = ~is_earlier | col("submitted_at").isNull()
    report.apply(2, tables.submissions.filter(is_later), tables.enrolments)
    return report.read()


def refresh_presentation_pass_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    presentation: str = "2023J",
    last_built: str = LAST_BUILD_TIMESTAMP,
) -> DataFrame:
    """Write pass rates as of the last build, then overwrite only one presentation's partition."""
    tables = TableReader(spark, data_dir)
    enrolments_df = tables.enrolments.filter(all_not_null(*COHORT_KEY))
    initial_df = standard.pass_rates(
        tables.submissions.filter(_submitted_before(last_built)), enrolments_df
    )
    initial_df = initial_df.withColumn("refreshed", lit(False))
    table = PresentationPartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/pass_rates",
        initial_df.schema,
    )
    table.replace(initial_df)
    # The presentation filter is pushed down to the enrolments scan, so only matching rows are read.
    refreshed_df = standard.pass_rates(tables.submissions, enrolments_df).withColumn(
        "refreshed", lit(True)
    )
    table.replace_presentation(presentation, refreshed_df)
    return table.read()


def diff_difficulty_refresh(
    spark: SparkSession, data_dir: str, last_built: str = LAST_BUILD_TIMESTAMP
) -> DataFrame:
    """Return the changes a refresh would make to the last build of the difficulty table."""
    submissions_df = TableReader(spark, data_dir).submissions
    return derived.find_difficulty_changes(
        submissions_df, _submitted_before(last_built)
    )


def purge_expired_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2023-01-01 00:00:00",
) -> DataFrame:
    """Write the student tables, purge students inactive since `cutoff` and count remaining rows.

    A table that already exists in `output_dir` is purged without being reloaded from the source.
    """
    tables = TableReader(spark, data_dir)
    student_records = StudentRecords(spark, resolve_output_folder(spark, output_dir))
    for name, table in student_records.tables.items():
        if table.schema() is None:
            table.replace(tables.read(name))
    student_records.purge(tables.course_runs, _timestamp_lit(cutoff))
    return student_records.row_counts()


def _timestamp_lit(timestamp: str) -> Column:
    return lit(timestamp).cast("timestamp_ntz")


def _submitted_before(timestamp: str) -> Column:
    return col("submitted_at") < _timestamp_lit(timestamp)
