"""Reports updated incrementally from the submissions stream. Enrolments and catalog are static."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.reports import standard
from cohortlens.schemas import ASSESSMENT_ID, COHORT_KEY, ENROLMENT_KEY, STUDENT_ID
from cohortlens.sinks.stored import KeyedTable, VersionedTable
from cohortlens.streaming.running import (
    StreamHandle,
    start_foreach_batch,
    start_upsert_stream,
)
from cohortlens.streaming.seen import SeenRowStore
from cohortlens.workspace import materialise_as_parquet


def mean_scores(
    submissions: DataFrame,
    enrolments: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamHandle:
    """Maintain the mean-score report, writing only changed rows. State is three numbers per student.

    Enrolments are joined outside the stateful query so that Spark can plan each batch by its size:
    small batches are broadcast, and large ones have their hot keys split.
    """
    enrolment_counts = materialise_as_parquet(standard.count_enrolment_rows(enrolments))
    totals = standard.score_totals(submissions)
    table = KeyedTable(enrolments.sparkSession, f"{folder}/mean_scores", ENROLMENT_KEY)
    table.create(standard.compute_means_from_totals(totals, enrolment_counts).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            standard.compute_means_from_totals(
                materialise_as_parquet(batch_df), enrolment_counts
            ),
            batch_id,
        )

    return StreamHandle(
        start_foreach_batch(totals, write_batch, table, folder, interval, "update"),
        table.read,
    )


def assessment_difficulty(
    submissions: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Maintain the difficulty report. State holds the running statistical moments per assessment."""
    table = KeyedTable(
        submissions.sparkSession, f"{folder}/assessment_difficulty", [ASSESSMENT_ID]
    )
    return start_upsert_stream(
        standard.assessment_difficulty(submissions), table, folder, interval
    )


def pass_rates(
    submissions: DataFrame,
    enrolments: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamHandle:
    """Maintain the pass-rate report. Cohorts start at 0, and only a student's first pass counts."""
    memberships = materialise_as_parquet(records.get_cohort_memberships(enrolments))
    passes = submissions.filter(all_not_null(STUDENT_ID) & scores.passes()).select(
        STUDENT_ID
    )
    passed_students = SeenRowStore(passes, f"{folder}/passed_students")
    table = VersionedTable(enrolments.sparkSession, f"{folder}/pass_rates")
    if table.last_commit() is None:
        initial_counts = records.pass_counts(
            memberships.withColumn("passed", lit(False)), *COHORT_KEY
        )
        table.replace(standard.with_pass_rate(initial_counts))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        newly_passed = skew_join(
            memberships, passed_students.add(batch_df, batch_id), STUDENT_ID
        ).withColumn("passed_students", lit(1))
        counts = (
            table.read()
            .unionByName(newly_passed, allowMissingColumns=True)
            .groupBy(*COHORT_KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("total_students", "passed_students")
                )
            )
            .filter(all_not_null("total_students"))
        )
        table.replace(standard.with_pass_rate(counts), batch_id)

    return StreamHandle(
        start_foreach_batch(passes, write_batch, table, folder, interval), table.read
    )


def daily_volume(
    submissions: DataFrame, catalog: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Maintain row counts, invalid score counts and mean score per day and assessment type.

    Late rows count towards their submission date. The only state is the stored totals, a few rows
    per day, into which each batch is merged.
    """
    group_cols = ("submitted_on", "assessment_type")
    sum_cols = ("total_rows", "invalid_rows", "score_sum")
    table = VersionedTable(catalog.sparkSession, f"{folder}/daily_volume")

    def aggregate_daily(df: DataFrame) -> DataFrame:
        # Pre-aggregate so that even the busiest assessment has only one row per day in the join.
        per_assessment = (
            df.filter(all_not_null("submitted_at"))
            .groupBy(
                col("submitted_at").cast("date").alias("submitted_on"), ASSESSMENT_ID
            )
            .agg(
                count("*").alias("total_rows"),
                count_if(~scores.is_valid()).alias("invalid_rows"),
                F.sum(when(scores.in_range(), col("score"))).alias("score_sum"),
            )
        )
        return skew_join(per_assessment, catalog, ASSESSMENT_ID, "left").select(
            *group_cols, *sum_cols
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            table.read().unionByName(aggregate_daily(batch_df)).groupBy(*group_cols)
        )
        table.replace(
            totals.agg(*(F.sum(name).alias(name) for name in sum_cols)), batch_id
        )

    def read_report() -> DataFrame:
        mean = try_divide("score_sum", col("total_rows") - col("invalid_rows"))
        return table.read().withColumn("mean_score", mean).drop("score_sum")

    stream = submissions.select(ASSESSMENT_ID, "submitted_at", "score")
    table.create(aggregate_daily(stream).schema)
    return StreamHandle(
        start_foreach_batch(stream, write_batch, table, folder, interval), read_report
    )
