"""Process the change feed of mark corrections, which may have duplicate or out-of-order events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lead,
    lit,
    make_dt_interval,
    sequence,
    struct,
    unix_date,
    when,
)

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import FLOAT_TOLERANCE
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.operators.ordered import with_ordered_windows
from cohortlens.operators.pairs import fan_out_join
from cohortlens.schemas import ENROLMENT_KEY, MARK_KEY, STUDENT_ID
from cohortlens.sinks.stored import KeyedTable
from cohortlens.students.grades import compute_course_grades
from cohortlens.workspace import materialise_as_parquet

CHANGE_ORDER = ("changed_at", "change_id")
MATCH_DAYS = 30

_BUCKET_DAYS = 10
_MATCH_JOIN_KEY = (*MARK_KEY, "bucket")


def rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    change_type = col("change_type")
    return (
        when(~all_not_null(*MARK_KEY), "missing_id")
        .when(~change_type.isin("set", "void"), "unknown_type")
        .when((change_type == "set") & ~scores.is_valid("new_score"), "invalid_score")
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return valid changes with their resulting `score`, which is null for a void."""
    score = when(col("change_type") == "set", col("new_score"))
    return changes.filter(rejection_reason().isNull()).select(
        *MARK_KEY, *CHANGE_ORDER, score.alias("score")
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return deduplicated invalid changes with the reason in `rejected_because`."""
    changes_with_reason = changes.withColumn("rejected_because", rejection_reason())
    return changes_with_reason.filter(col("rejected_because").isNotNull()).distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per mark, by timestamp and then ID. Supports streaming."""
    latest = F.max(struct(*CHANGE_ORDER, "score")).alias("last")
    return (
        filter_valid_changes(changes)
        .groupBy(*MARK_KEY)
        .agg(latest)
        .select(*MARK_KEY, "last.*")
    )


def build_score_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of corrected scores, each with a `version` and validity period.

    `valid_to` is the timestamp of the next change to that mark, or null for the current score.
    """
    valid_changes = filter_valid_changes(changes)
    is_set = col("score").isNotNull()
    periods = with_ordered_windows(
        valid_changes.distinct(),
        MARK_KEY,
        CHANGE_ORDER,
        running={"version": is_set.cast("int")},
        nearby=lambda window: {"valid_to": lead("changed_at").over(window)},
        sized_by=valid_changes,
    )
    return periods.filter(is_set).select(
        "change_id",
        *MARK_KEY,
        "score",
        col("version").cast("int").alias("version"),
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def join_changes_to_attempts(changes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Join each change to that mark's attempts in the preceding `MATCH_DAYS`, bounds inclusive.

    The join key includes a time bucket, so a change is compared only with attempts close in time.
    A skewed key with many changes and attempts in one bucket is tiled across multiple tasks.
    """
    bucketed_attempts = _bucket_attempts(attempts)
    return (
        fan_out_join(
            bucketed_attempts,
            _explode_change_buckets(changes),
            _MATCH_JOIN_KEY,
            "submitted_at",
        )
        .filter(col("submitted_at").between(_match_window_start(), col("changed_at")))
        .select(
            "change_id",
            *MARK_KEY,
            "submitted_at",
            col("score").alias("old_score"),
            "new_score",
        )
    )


def filter_candidate_attempts(changes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return attempts that share a mark key and time bucket with a change. No others can match."""
    change_keys = _explode_change_buckets(changes).select(*_MATCH_JOIN_KEY).distinct()
    candidates = skew_join(
        _bucket_attempts(attempts), change_keys, _MATCH_JOIN_KEY, "left_semi"
    )
    return candidates.select(*attempts.columns)


def _match_window_start() -> Column:
    return col("changed_at") - make_dt_interval(lit(MATCH_DAYS))


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / _BUCKET_DAYS)


def _bucket_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn("bucket", _time_bucket(col("submitted_at")))


def _explode_change_buckets(changes: DataFrame) -> DataFrame:
    buckets = sequence(
        _time_bucket(_match_window_start()), _time_bucket(col("changed_at"))
    )
    return changes.withColumn("bucket", explode(buckets))


def apply_corrections(marks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current marks after `changes`, with the `change_id` that set each, if any."""
    mark = when(col("change_id").isNull(), col("mark")).otherwise(col("score"))
    return (
        marks.join(get_latest_changes(changes), list(MARK_KEY), "full")
        .select(*MARK_KEY, mark.alias("mark"), "change_id")
        .filter(all_not_null("mark"))
    )


def compute_grade_impact(
    submissions: DataFrame,
    changes: DataFrame,
    enrolments: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return the course grades changed by corrections, with the pass/fail impact in `outcome`.

    Only students with a correction are graded, so the cost scales with the size of the feed.
    """
    affected_students = materialise_as_parquet(
        filter_valid_changes(changes).select(STUDENT_ID).distinct()
    )
    marks = materialise_as_parquet(
        records.marks(
            skew_join(submissions, affected_students, STUDENT_ID, "left_semi")
        )
    )
    affected_enrolments = skew_join(
        enrolments, affected_students, STUDENT_ID, "left_semi"
    )
    old_grades, new_grades = (
        compute_course_grades(snapshot, affected_enrolments, catalog).select(
            *ENROLMENT_KEY, col("grade").alias(name)
        )
        for name, snapshot in (
            ("old_grade", marks),
            ("new_grade", apply_corrections(marks, changes)),
        )
    )
    was_passing, is_passing = (
        scores.is_passing_grade(col(name)) for name in ("old_grade", "new_grade")
    )
    outcome = (
        when(was_passing == is_passing, "same")
        .when(is_passing, "now_passes")
        .otherwise("now_fails")
    )
    return (
        old_grades.join(new_grades, list(ENROLMENT_KEY))
        .filter(F.abs(col("new_grade") - col("old_grade")) > 2 * FLOAT_TOLERANCE)
        .withColumn("outcome", outcome)
    )


class MarksTable:
    """A persisted table of marks that corrections are merged into.

    A voided mark is kept as a tombstone with a null score, so that an older, late-arriving
    correction cannot restore it.
    """

    def __init__(self, table: KeyedTable):
        self._table = table

    def start(self, submissions: DataFrame) -> None:
        """Initialise the table with the uncorrected marks, overwriting any existing data."""
        self._table.replace(
            records.marks(submissions).select(
                *MARK_KEY,
                lit(None).cast("timestamp_ntz").alias("changed_at"),
                lit(None).cast("bigint").alias("change_id"),
                col("mark").alias("score"),
            )
        )

    def merge(self, changes: DataFrame) -> None:
        """Atomically upsert the changes that are newer than the last one applied to each mark."""
        applied = (
            self._table.read()
            .filter(col("change_id").isNotNull())
            .select(*MARK_KEY, struct(*CHANGE_ORDER).alias("applied"))
        )
        is_newer = col("applied").isNull() | (struct(*CHANGE_ORDER) > col("applied"))
        incoming = get_latest_changes(changes).join(applied, list(MARK_KEY), "left")
        self._table.upsert(incoming.filter(is_newer).drop("applied"))

    def read(self) -> DataFrame:
        """Return the current non-voided marks, with the `change_id` that set each, if any."""
        current_marks = self._table.read().filter(col("score").isNotNull())
        return current_marks.select(*MARK_KEY, "score", "change_id")
