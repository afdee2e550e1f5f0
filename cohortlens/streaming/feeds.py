"""Streams that ingest, clean and join records as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.schemas import ASSESSMENT_ID, MARK_KEY, STUDENT_ID
from cohortlens.sinks.landing import MANIFEST_SCHEMA, land_csv_members
from cohortlens.sinks.stored import KeyedTable, VersionedTable
from cohortlens.streaming.running import (
    StreamHandle,
    start_foreach_batch,
    start_upsert_stream,
)
from cohortlens.streaming.seen import (
    SeenRowStore,
    id_bucket,
    month_number,
    collect_months,
)
from cohortlens.students.support import MIN_STREAK_LENGTH, find_failing_streaks
from cohortlens.upkeep import corrections
from cohortlens.workspace import materialise_as_parquet

# The match window between a change and its attempts can span the whole of February (28 days).
_MATCH_MONTHS = corrections.MATCH_DAYS // 28 + 1
_ALERT_SCHEMA = (
    "id_student bigint, streak_no int, started_at timestamp_ntz, ended_at timestamp_ntz,"
    " attempts bigint"
)


def start_archive_landing(
    archives: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Extract incoming archives to `<folder>/landing`. The stream's result is the file manifest.

    A late-arriving older export never overwrites a newer one. Corrupt archives are recorded in
    the `<folder>/damaged` table.
    """
    manifest = KeyedTable(archives.sparkSession, f"{folder}/manifest", ["file_name"])
    manifest.create(StructType.fromDDL(MANIFEST_SCHEMA))
    damaged = VersionedTable(archives.sparkSession, f"{folder}/damaged")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing = land_csv_members(
            batch_df, f"{folder}/landing", landed=manifest.read()
        )
        damaged.append(landing.damaged, batch_id)
        manifest.upsert(landing.files, batch_id)

    return StreamHandle(
        start_foreach_batch(archives, write_batch, manifest, folder, interval),
        manifest.read,
    )


def start_submission_cleaning(
    submissions: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Append deduplicated valid attempts to `<folder>/clean` and invalid rows to `quarantine`."""
    reason = (
        when(col(STUDENT_ID).isNull(), "no_student")
        .when(col(ASSESSMENT_ID).isNull(), "no_assessment")
        .when(col("submitted_at").isNull(), "no_time")
        .when(col("score").isNull(), "no_score")
        .when(~scores.in_range(), "score_out_of_range")
    )
    quarantine = VersionedTable(submissions.sparkSession, f"{folder}/quarantine")
    clean = SeenRowStore(
        records.select_attempts(submissions), f"{folder}/clean", _month_partition()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(
            batch_df.withColumn("reason", reason).filter(all_not_null("reason")),
            batch_id,
        )
        clean.add(records.select_attempts(batch_df), batch_id)

    return StreamHandle(
        start_foreach_batch(submissions, write_batch, clean.table, folder, interval),
        clean.read,
    )


def start_correction_upserts(
    changes: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Upsert the latest corrected score for each mark, deleting it if the latest change is a void.

    Voids are retained in streaming state, so an older change that arrives later has no effect.
    """
    latest = corrections.get_latest_changes(changes).select(
        *MARK_KEY, "score", "change_id", "changed_at"
    )
    table = KeyedTable(changes.sparkSession, f"{folder}/corrections", MARK_KEY)
    return start_upsert_stream(
        latest, table, folder, interval, delete=col("score").isNull()
    )


def start_change_matching(
    submissions: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Join score changes to their attempts, regardless of arrival order, and append the matches.

    Each match is emitted exactly once, in the batch where its second side arrives.
    """
    attempts = records.select_attempts(submissions)
    feed = changes.filter(all_not_null(*MARK_KEY)).select(
        "change_id", *MARK_KEY, "changed_at", "new_score"
    )
    seen_attempts = SeenRowStore(attempts, f"{folder}/attempts", _month_partition())
    seen_changes = SeenRowStore(
        feed, f"{folder}/changes", _month_partition("changed_at")
    )
    matches = VersionedTable(changes.sparkSession, f"{folder}/matches")
    empty_inputs = seen_changes.read().limit(0), seen_attempts.read().limit(0)
    matches.create(corrections.join_changes_to_attempts(*empty_inputs).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_change = col("change_id").isNotNull()
        new_attempts = seen_attempts.add(batch_df.filter(~is_change), batch_id)
        new_changes = seen_changes.add(batch_df.filter(is_change), batch_id)
        candidates = seen_attempts.read(
            collect_months(new_changes, "changed_at", before=_MATCH_MONTHS)
        )
        new_matches = _match_changes_to_attempts(new_changes, candidates)
        # The first batch has no earlier changes to match against.
        if batch_id > 0:
            prior_changes = seen_changes.read(
                collect_months(new_attempts, "submitted_at", after=_MATCH_MONTHS),
                before=batch_id,
            )
            new_matches = new_matches.unionByName(
                _match_changes_to_attempts(prior_changes, new_attempts)
            )
        matches.append(new_matches, batch_id)

    combined = attempts.unionByName(feed, allowMissingColumns=True)
    return StreamHandle(
        start_foreach_batch(combined, write_batch, matches, folder, interval),
        matches.read,
    )


def start_streak_alerts(
    submissions: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Maintain a table of students' failing streaks, updating it as late rows arrive.

    A late row can extend, split or remove a streak, so streaks are recomputed from the full history
    of each student in the batch. The history is bucketed by student, so a small batch scans little
    of it. Per-student streaming state would send all of a shared account's rows to one task.
    """
    stream = records.select_attempts(submissions)
    seen_attempts = SeenRowStore(stream, f"{folder}/attempts", id_bucket(STUDENT_ID))
    alerts = KeyedTable(
        submissions.sparkSession, f"{folder}/alerts", [STUDENT_ID, "streak_no"]
    )
    alerts.create(StructType.fromDDL(_ALERT_SCHEMA))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        active_ids = materialise_as_parquet(
            seen_attempts.add(batch_df, batch_id).select(STUDENT_ID).distinct()
        )
        history = materialise_as_parquet(
            skew_join(
                seen_attempts.read(seen_attempts.shelves_of(active_ids)),
                active_ids,
                STUDENT_ID,
                "left_semi",
            )
        )
        # Failure counts never decrease, so students below the threshold have never had an alert.
        candidate_ids = materialise_as_parquet(
            history.filter(col("score") < scores.PASS_MARK)
            .groupBy(STUDENT_ID)
            .count()
            .filter(col("count") >= MIN_STREAK_LENGTH)
            .select(STUDENT_ID)
        )
        candidate_history = materialise_as_parquet(
            skew_join(history, candidate_ids, STUDENT_ID, "left_semi")
        )
        existing_keys = skew_join(
            alerts.read().select(*alerts.keys), candidate_ids, STUDENT_ID, "left_semi"
        )
        updates = find_failing_streaks(candidate_history).join(
            existing_keys, alerts.keys, "full"
        )
        alerts.upsert(updates, batch_id, delete=col("attempts").isNull())

    return StreamHandle(
        start_foreach_batch(stream, write_batch, alerts, folder, interval), alerts.read
    )


def _match_changes_to_attempts(changes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Join changes to attempts, materialising the few candidates first as inputs are read twice."""
    candidates = materialise_as_parquet(
        corrections.filter_candidate_attempts(changes, attempts)
    )
    return corrections.join_changes_to_attempts(changes, candidates)


def _month_partition(timestamp_col: str = "submitted_at") -> Column:
    return month_number(col(timestamp_col))
