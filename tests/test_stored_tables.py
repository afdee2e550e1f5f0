"""Tests for stored tables and the jobs that update them in place."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, lit

from cohortlens import workspace
from cohortlens.sinks import stored
from cohortlens.sinks.by_presentation import PresentationPartitionedTable
from cohortlens.sinks.plain import PlainTable
from cohortlens.sinks.stored import KeyedTable, VersionedTable
from cohortlens.sources.tables import TableReader
from cohortlens.upkeep import corrections, jobs
from cohortlens.upkeep.incremental import IncrementalMeanScores
from tests import school, worked_example
from tests.compare import assert_rows_equal


def test_append_is_idempotent_per_batch_id_across_writers(spark, tmp_path):
    for batch_id in (0, 0, 1, 0, 1):
        VersionedTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert_rows_equal(VersionedTable(spark, str(tmp_path)).read(), [(0,), (1,)])


def test_writer_deletes_only_its_own_superseded_files(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    [other_writer_dir] = tmp_path.glob("data-*")
    table = VersionedTable(spark, str(tmp_path))
    for size in range(stored.RETAINED_COMMITS + 2):
        table.replace(spark.range(size))
    assert len(list(tmp_path.glob("data-*"))) == stored.RETAINED_COMMITS + 1
    assert f"file:{other_writer_dir}" in table.unused_locations()


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(stored, "MAX_LAYERS", 3)
    rng, expected = random.Random(1), {}
    for batch_id in range(9):
        keys = [None, *(rng.sample(range(8), 3) if batch_id else range(3000))]
        changes = {key: rng.choice([None, batch_id, batch_id, -1]) for key in keys}
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        table = KeyedTable(spark, str(tmp_path), ["key"])
        changes_df = spark.createDataFrame(
            changes.items(), "key int, value int"
        ).coalesce(1)
        table.upsert(changes_df, batch_id, delete=col("value") == -1)
        assert len(table.locations()) <= stored.MAX_LAYERS
        assert_rows_equal(table.read(), expected.items())


def test_presentation_read_and_overwrite_touch_only_target_partition(spark, tmp_path):
    codes = ["2023J", "2023j", "2023", "", None, " a/b=%", "x" * 300]
    df = spark.createDataFrame(
        [(code, 0) for code in codes], "code_presentation string, run int"
    )
    table = PresentationPartitionedTable(spark, str(tmp_path), df.schema)
    table.replace(df)
    for code in codes:
        assert_rows_equal(table.read_presentation(code), [(code, 0)])
    input_file = table.read_presentation("2023").select(input_file_name()).first()[0]
    assert "presentation=2023/" in input_file

    files_before = set(tmp_path.rglob("*.parquet"))
    table.replace_presentation("2023J", df.withColumn("run", lit(1)))
    table.replace_presentation("2023", df.limit(0))
    assert_rows_equal(
        table.read(),
        [("2023J", 1), *((code, 0) for code in codes[1:] if code != "2023")],
    )
    rewritten = {
        path.parent.name for path in files_before - set(tmp_path.rglob("*.parquet"))
    }
    assert rewritten == {"presentation=2023J", "presentation=2023"}


def test_every_change_is_either_valid_or_quarantined(spark, odd_school, tmp_path):
    jobs.merge_score_changes(spark, odd_school, str(tmp_path))
    changes = TableReader(spark, odd_school).score_changes
    rejected = spark.read.parquet(str(tmp_path / "quarantine/score_changes"))
    ids = [
        df.select("change_id")
        for df in (changes, corrections.filter_valid_changes(changes), rejected)
    ]
    assert_rows_equal(ids[1].distinct().union(ids[2]), ids[0].distinct().collect())
    reasons = rejected.select("rejected_because").distinct()
    assert_rows_equal(reasons, [("missing_id",), ("unknown_type",), ("invalid_score",)])


def test_incremental_means_write_only_students_in_batch(spark, tmp_path):
    enrolments = spark.range(50).selectExpr(
        "id AS id_student",
        "'AAA' AS code_module",
        "CAST(NULL AS string) AS code_presentation",
    )
    submissions = spark.range(50).selectExpr(
        "id AS id_student", "1L AS id_assessment", "60D AS score"
    )
    means = IncrementalMeanScores(spark, str(tmp_path))
    means.apply(1, submissions, enrolments)
    means.apply(
        2,
        submissions.filter("id_student = 7").withColumn("score", lit(80.0)),
        enrolments,
    )
    layers = VersionedTable(spark, str(tmp_path / "mean_scores")).locations()
    assert [spark.read.parquet(layer).count() for layer in layers] == [50, 1]
    unchanged_rows = [
        (student, "AAA", None, 60.0, 1, 1) for student in range(50) if student != 7
    ]
    assert_rows_equal(means.read(), [*unchanged_rows, (7, "AAA", None, 70.0, 2, 2)])


def test_incremental_means_skip_applied_batches_and_include_new_enrolments(
    spark, tmp_path
):
    def apply_batch(batch_id, submissions, enrolments):
        return IncrementalMeanScores(spark, str(tmp_path)).apply(
            batch_id,
            school.make_dataframe(spark, "submissions", submissions),
            school.make_dataframe(spark, "enrolments", enrolments),
        )

    first, *rest = worked_example.SUBMISSIONS
    assert apply_batch(1, rest, worked_example.ENROLMENTS[:2])
    with pytest.raises(ValueError, match="Batch 2 must be applied"):
        apply_batch(3, [first], worked_example.ENROLMENTS)
    assert apply_batch(2, [first], worked_example.ENROLMENTS)
    assert not apply_batch(2, [first], worked_example.ENROLMENTS)
    expected = [
        (*row, 2 if row[0] == first["id_student"] else 1)
        for row in worked_example.EXPECTED_MEAN_SCORES
    ]
    assert_rows_equal(IncrementalMeanScores(spark, str(tmp_path)).read(), expected)


def test_rerun_of_interrupted_purge_removes_expired_students_from_all_files(
    spark, monkeypatch, tmp_path
):
    expired = datetime(2022, 12, 31, 23, 59)
    cutoff = datetime(2023, 1, 1)
    submissions = [
        (1, expired),
        (1, None),
        (2, expired),
        (2, cutoff),
        (3, None),
        (None, expired),
    ]
    tables = {
        "submissions": [
            {"id_student": student, "submitted_at": ts} for student, ts in submissions
        ],
        "enrolments": [{"id_student": student} for student in (1, 2, 2)],
    }
    data_dir = school.write(tables, tmp_path)
    output_dir = tmp_path / "stored"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PlainTable, "forget_earlier_rows", lambda table: 1 / 0)
        jobs.purge_expired_students(spark, data_dir, str(output_dir))
    expected = [(2, 2, 2, 0), (3, 1, 0, 0), (None, 1, 0, 0)]
    assert_rows_equal(
        jobs.purge_expired_students(spark, data_dir, str(output_dir)), expected
    )
    files = output_dir.rglob("*.parquet")
    assert {
        s for file in files for s in pq.read_table(file)["id_student"].to_pylist()
    } == {2, 3, None}


def test_short_lived_tables_context_deletes_only_its_own_tables_on_exit(spark):
    retained_df = workspace.materialise_as_parquet(spark.range(3))
    with workspace.short_lived_tables():
        temp_files = workspace.materialise_as_parquet(spark.range(3)).inputFiles()
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
    assert retained_df.count() == 3


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
