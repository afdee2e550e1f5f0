"""Tests that streaming matches batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortlens.registry import get_package_jobs, get_reference_sql
from cohortlens.schemas import TABLE_SCHEMAS
from cohortlens.sinks.stored import KeyedTable, VersionedTable
from cohortlens.sources.tables import TableReader
from cohortlens.streaming import feeds, jobs, reports
from tests import by_hand, school
from tests.compare import assert_matches_sql, assert_rows_equal, load_into_duckdb

STREAMED_TABLES = ("submissions", "score_changes", "archives")


class IncrementalFileSource:
    """A source directory whose streamed tables are appended to one Parquet file at a time."""

    def __init__(self, folder: Path, static_tables: dict):
        self.folder = str(folder)
        for name in TABLE_SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
        self._files = 0
        self.add(
            **{
                name: [] if name in STREAMED_TABLES else static_tables.get(name, [])
                for name in TABLE_SCHEMAS
            }
        )

    def add(self, **tables) -> None:
        self._files += 1
        for name, rows in tables.items():
            path = f"{self.folder}/{name}.parquet/part-{self._files}.parquet"
            pq.write_table(school.make_arrow_table(name, rows), path)


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.rglob("commits"):
        last_commit = max(
            (path for path in commits_dir.iterdir() if path.name.isdigit()),
            key=lambda p: int(p.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in get_package_jobs("streaming").items()
        if get_reference_sql(job)
    ],
)
def test_restart_catches_up_and_batch_replay_is_idempotent(spark, tmp_path, name):
    job = getattr(jobs, name)
    tables = school.generate_edge_case_tables()
    source = IncrementalFileSource(tmp_path / "data", tables)
    output_dir = tmp_path / "output"
    random.Random(2).shuffle(tables["score_changes"])
    for batch_index in range(3):
        source.add(
            **{table: tables[table][batch_index::3] for table in STREAMED_TABLES[:2]}
        )
        assert_matches_sql(
            job(spark, source.folder, str(output_dir)),
            get_reference_sql(job),
            source.folder,
        )
        if batch_index == 1:
            delete_last_commits(output_dir)


def test_partially_failed_batch_completes_after_restart(spark, monkeypatch, tmp_path):
    tables = school.generate_edge_case_tables()
    source = IncrementalFileSource(tmp_path / "data", tables)
    output_dir = str(tmp_path / "output")
    source.add(submissions=tables["submissions"])
    expect_failure = pytest.raises(StreamingQueryException, match="ZeroDivision")
    with monkeypatch.context() as patch, expect_failure:
        patch.setattr(KeyedTable, "upsert", lambda *args, **kwargs: 1 / 0)
        jobs.stream_failing_streaks(spark, source.folder, output_dir)
    result = jobs.stream_failing_streaks(spark, source.folder, output_dir)
    assert_matches_sql(
        result, get_reference_sql(jobs.stream_failing_streaks), source.folder
    )


def collect_stage_metrics(spark, action) -> dict[str, int]:
    """Run `action` and return the total input and shuffle write record counts of its stages."""
    context = spark.sparkContext._jsc.sc()

    def get_stages_by_id() -> dict:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iter = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(150)
            .iterator()
        )
        stages = [stage_iter.next() for _ in iter(stage_iter.hasNext, False)]
        return {stage.stageId(): stage for stage in stages}

    last_stage_id = max(get_stages_by_id())
    action()
    new_stages = [
        stage
        for stage_id, stage in get_stages_by_id().items()
        if stage_id > last_stage_id
    ]
    return {
        "read": sum(stage.inputRecords() for stage in new_stages),
        "shuffled": sum(stage.shuffleWriteRecords() for stage in new_stages),
    }


@pytest.mark.parametrize("stream", ["streaks", "means"])
def test_single_student_batch_does_not_reprocess_full_history(
    spark, configure, tmp_path, stream
):
    configure(
        {
            "parquet.page.row.count.limit": 500,
            "spark.sql.autoBroadcastJoinThreshold": "20k",
        }
    )

    def make_attempts(students, days) -> list[dict]:
        fields = ("id_student", "id_assessment", "score", "submitted_at")
        timestamps = (datetime(2024, 1, 1) + timedelta(days=day) for day in days)
        return [
            dict(zip(fields, (s, 1, 10.0, ts))) for ts in timestamps for s in students
        ]

    enrolments = [
        {"id_student": student, "code_module": "A"} for student in range(20_000)
    ]
    source = IncrementalFileSource(tmp_path / "data", {"enrolments": enrolments})
    source.add(submissions=make_attempts(range(20_000), range(2)))
    tables = TableReader(spark, source.folder)
    output_dir = str(tmp_path / "output")
    if stream == "streaks":
        active_stream = feeds.start_streak_alerts(
            tables.stream("submissions"), output_dir, "1 second"
        )
    else:
        active_stream = reports.mean_scores(
            tables.stream("submissions"), tables.enrolments, output_dir, "1 second"
        )

    def process_next_batch() -> None:
        source.add(submissions=make_attempts([7], [2]))
        active_stream.query.processAllAvailable()

    try:
        active_stream.query.processAllAvailable()
        metrics = collect_stage_metrics(spark, process_next_batch)
    finally:
        active_stream.query.stop()
    assert metrics["shuffled"] < 100
    if stream == "streaks":
        assert metrics["read"] < 8000 and active_stream.read().first().attempts == 3
    else:
        assert (
            active_stream.read().filter("id_student = 7").first().num_assessments == 3
        )


def make_submission(day: int, student: int | None, score: float | None = 50.0) -> dict:
    """Build a synthetic submission row."""
    submitted_at = datetime(2024, 1, 1) + timedelta(days=day)
    return {
        "id_assessment": 1,
        "id_student": student,
        "score": score,
        "submitted_at": submitted_at,
    }


def make_score_change(day: int, student: int | None, change_id: int) -> dict:
    """Build a synthetic score change row of type `void`."""
    changed_at = datetime(2024, 1, 1) + timedelta(days=day)
    join_key = {"id_assessment": 1, "id_student": student}
    return {
        **join_key,
        "change_id": change_id,
        "change_type": "void",
        "changed_at": changed_at,
    }


def test_change_matching_scans_stored_attempts_once_and_not_on_restart(spark, tmp_path):
    source = IncrementalFileSource(tmp_path / "data", {})
    output_dir = str(tmp_path / "output")
    source.add(
        submissions=[make_submission(0, student) for student in range(5000)],
        score_changes=[make_score_change(3, 7, change_id=1)],
    )
    submission_count = TableReader(spark, source.folder).submissions.count()

    def run_change_matching() -> None:
        assert (
            jobs.stream_change_matching(spark, source.folder, output_dir).count() == 1
        )

    # The batch is read once for each of the two tables it is written to.
    assert (
        collect_stage_metrics(spark, run_change_matching)["read"]
        < 3.1 * submission_count
    )
    assert collect_stage_metrics(spark, run_change_matching)["read"] < 10


def test_changes_match_once_in_any_arrival_order_with_nulls_and_duplicates(
    spark, tmp_path
):
    source = IncrementalFileSource(tmp_path / "data", {})
    output_dir = str(tmp_path / "output")
    invalid = [
        make_submission(0, None),
        make_submission(0, 1, None),
        make_submission(0, 1, float("nan")),
    ]
    attempts = [
        make_submission(0, 1),
        make_submission(-1, 1),
        make_submission(0, 3),
        *invalid,
    ] * 2
    changes = [
        make_score_change(30, 1, 10),
        make_score_change(5, 2, 20),
        make_score_change(5, None, 90),
    ] * 2
    for batch_attempts, batch_changes, expected in [
        (attempts, changes, [10]),
        ([], [], [10]),
        ([*attempts, make_submission(5, 2), make_submission(6, 2)], [], [10, 20]),
        (
            [make_submission(1, 3)],
            [*changes, make_score_change(9, 3, 30)],
            [10, 20, 30, 30],
        ),
    ]:
        source.add(submissions=batch_attempts, score_changes=batch_changes)
        result = jobs.stream_change_matching(spark, source.folder, output_dir)
        assert sorted(row.change_id for row in result.collect()) == expected
    assert_matches_sql(
        result, get_reference_sql(jobs.stream_change_matching), source.folder
    )


def test_late_rows_extend_split_and_remove_a_streak(spark, tmp_path):
    def make_attempts(score, *days):
        return [
            {
                "id_assessment": 1,
                "id_student": 1,
                "score": score,
                "submitted_at": datetime(2024, 1, day),
            }
            for day in days
        ]

    def make_streak(number, start_day, end_day, length):
        return (
            1,
            number,
            datetime(2024, 1, start_day),
            datetime(2024, 1, end_day),
            length,
        )

    source = IncrementalFileSource(tmp_path / "data", {})
    for rows, expected in [
        (make_attempts(10, 8, 10, 12), [make_streak(1, 8, 12, 3)]),
        (make_attempts(10, 2, 4, 6, 8), [make_streak(1, 2, 12, 6)]),
        (make_attempts(90, 7), [make_streak(1, 2, 6, 3), make_streak(2, 8, 12, 3)]),
        (make_attempts(90, 3), [make_streak(1, 8, 12, 3)]),
    ]:
        source.add(submissions=rows)
        assert_rows_equal(
            jobs.stream_failing_streaks(spark, source.folder, str(tmp_path / "out")),
            expected,
        )


def test_every_rejected_row_is_quarantined_with_a_reason(spark, odd_school, tmp_path):
    feeds.start_submission_cleaning(
        TableReader(spark, odd_school).stream("submissions"), str(tmp_path)
    ).finish()
    quarantine = VersionedTable(spark, str(tmp_path / "quarantine")).read()
    rejected_sql = """FROM submissions
    WHERE id_assessment IS NULL OR id_student IS NULL OR submitted_at IS NULL
       OR score IS NULL OR score NOT BETWEEN 0 AND 100"""
    with load_into_duckdb(odd_school) as connection:
        rejected = connection.sql(rejected_sql).fetchall()
    assert_rows_equal(quarantine.drop("reason"), rejected)
    assert quarantine.select("reason").distinct().count() == 5


def test_late_arriving_older_export_does_not_overwrite_newer_export(spark, tmp_path):
    archives = school.generate_edge_case_archives()
    source = IncrementalFileSource(tmp_path / "data", {})
    output_dir = tmp_path / "output"
    for archive_count in (2, 5, 7):
        source.add(
            archives=[
                a
                for a in archives[:archive_count]
                if a not in by_hand.read_archives(source.folder)
            ]
        )
        expected = by_hand.landed(archives[:archive_count])
        assert_rows_equal(
            jobs.stream_archive_ingest(spark, source.folder, str(output_dir)),
            [
                (name, m.archive, len(m.content), m.sha256)
                for name, m in expected.items()
            ],
        )
        contents = {name: member.content for name, member in expected.items()}
        assert by_hand.read_folder_contents(output_dir / "landing") == contents
        delete_last_commits(output_dir)
    corrupt_archives = (
        VersionedTable(spark, str(output_dir / "damaged")).read().select("archive_name")
    )
    assert_rows_equal(
        corrupt_archives, [(name,) for name in by_hand.extract_archives(archives)[1]]
    )
