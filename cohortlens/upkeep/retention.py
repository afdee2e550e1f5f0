"""Purge students whose records are all older than the retention period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cohortlens import records
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.schemas import ENROLMENT_KEY, STUDENT_ID
from cohortlens.sinks.plain import PlainTable

# Maps each table containing student IDs to its column name in the row counts.
ROW_COUNT_COLUMNS = {
    "submissions": "submission_rows",
    "enrolments": "enrolment_rows",
    "score_changes": "change_rows",
}


class StudentRecords:
    """The tables containing student IDs, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = {
            name: PlainTable(spark, folder, name) for name in ROW_COUNT_COLUMNS
        }
        self._due = PlainTable(spark, folder, "due_for_erasure")

    def expired(self, course_runs_df: DataFrame, cutoff: Column) -> DataFrame:
        """Return the IDs of students whose latest activity is before `cutoff`.

        Activity covers submissions, mark changes and cohort starts. Undated students never expire.
        """
        submissions_df, enrolments_df, changes_df = (
            table.read() for table in self.tables.values()
        )
        starts_df = records.with_start_date(
            enrolments_df.select(*ENROLMENT_KEY), course_runs_df
        )
        activity_df = (
            submissions_df.select(STUDENT_ID, col("submitted_at").alias("at"))
            .union(changes_df.select(STUDENT_ID, "changed_at"))
            .union(starts_df.select(STUDENT_ID, col("starts_on").cast("timestamp_ntz")))
        )
        latest_df = (
            activity_df.filter(all_not_null(STUDENT_ID))
            .groupBy(STUDENT_ID)
            .agg(F.max("at").alias("at"))
        )
        return latest_df.filter(col("at") < cutoff).select(STUDENT_ID)

    def purge(self, course_runs_df: DataFrame, cutoff: Column) -> None:
        """Delete all rows of expired students from each table, including its previous version.

        The expired IDs are persisted first, because an interrupted purge may have deleted the dates
        used to identify them. A restart resumes from that list, which is cleared on completion.
        """
        expired_df = self.expired(course_runs_df, cutoff)
        if self._due.schema() is not None:
            expired_df = expired_df.union(self._due.read()).distinct()
        self._due.replace(expired_df)
        if self._due.read().isEmpty():
            return
        for table in self.tables.values():
            df = table.read()
            retained_df = skew_join(df, self._due.read(), STUDENT_ID, "left_anti")
            table.replace(retained_df.select(*df.columns))
            table.forget_earlier_rows()
        self._due.replace(self._due.read().limit(0))
        self._due.forget_earlier_rows()

    def row_counts(self) -> DataFrame:
        """Count rows per student in each table. Rows with a null student ID form one group."""
        tagged_dfs = (
            table.read().select(STUDENT_ID, lit(name).alias("table"))
            for name, table in self.tables.items()
        )
        count_exprs = (
            count_if(col("table") == name).alias(column)
            for name, column in ROW_COUNT_COLUMNS.items()
        )
        return reduce(DataFrame.union, tagged_dfs).groupBy(STUDENT_ID).agg(*count_exprs)
