"""Test how intermediate writes and shuffles scale: more rows must add tasks, not enlarge them."""

from __future__ import annotations

import random
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from cohortlens.assessments.jobs import assessment_pair_correlation
from cohortlens.models import jobs as models
from cohortlens.operators.ordered import HOT_GROUP_ROWS_SETTING
from cohortlens.privacy.jobs import research_release
from cohortlens.session import TASK_ROWS_SETTING, bounded_tasks, get_shuffle_partitions
from cohortlens.upkeep.jobs import build_submission_facts_table
from tests import school
from tests.compare import assert_rows_equal
from tests.test_streaming import collect_stage_metrics

ROWS_PER_TASK = 1000


@dataclass(frozen=True)
class WriteStats:
    plan: str
    types: dict[str, str]
    file_rows: list[int]


@pytest.fixture
def writes(monkeypatch) -> list[WriteStats]:
    """Record stats for every Parquet write during the test, including intermediate tables."""
    write_stats = []

    def wrap_write(original_write):
        def write_and_record(writer, path, *args, **kwargs):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            original_write(writer, path, *args, **kwargs)
            files = Path(path.removeprefix("file:")).rglob("*.parquet")
            file_rows = [pq.read_metadata(file).num_rows for file in files]
            write_stats.append(WriteStats(plan, dict(writer._df.dtypes), file_rows))

        return write_and_record

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
        )
    return write_stats


@pytest.fixture
def large_school(configure, tmp_path) -> str:
    """Write enough submissions for four tasks and configure a single shuffle partition."""
    configure(
        {
            TASK_ROWS_SETTING: ROWS_PER_TASK,
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Students and marks are synthetic.
    rng = random.Random(3)
    cohorts = [
        {"code_module": f"M{index}", "code_presentation": "2024J"}
        for index in range(20)
    ]
    tables = {
        "assessment_catalog": [
            {
                **cohorts[a // 5],
                "id_assessment": a,
                "assessment_type": "tutor" if a % 5 else "exam",
            }
            for a in range(100)
        ],
        "enrolments": [{**cohorts[s // 40], "id_student": s} for s in range(800)],
        "submissions": [
            {
                "id_student": s,
                "id_assessment": s // 40 * 5 + offset,
                "score": float(rng.randrange(30, 70, 4)),
                "date_submitted": rng.randrange(9),
                "submitted_at": datetime(2024, 1, 1)
                + timedelta(minutes=rng.randrange(200)),
            }
            for s in range(800)
            for offset in range(5)
        ],
    }
    return school.write(tables, tmp_path)


def assert_task_rows_bounded(writes: list[WriteStats]) -> None:
    assert (
        0
        < max(row_count for write in writes for row_count in write.file_rows)
        <= 2 * ROWS_PER_TASK
    )


def test_bounded_tasks_scales_partitions_and_restores_config_on_error(spark, configure):
    configure({TASK_ROWS_SETTING: 10})
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), bounded_tasks(spark.range(995)):
        assert get_shuffle_partitions(spark) == 100
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_score_patterns_shuffle_each_input_by_assessment_once(
    spark, large_school, writes
):
    models.unusual_score_patterns(spark, large_school)
    # One shuffle for the submissions and one for the catalog.
    assert (
        sum(w.plan.count("Exchange hashpartitioning(id_assessment") for w in writes)
        == 2
    )


def test_score_patterns_are_unchanged_when_hot_assessments_are_split(
    spark, configure, odd_school
):
    expected = models.unusual_score_patterns(spark, odd_school).collect()
    configure({HOT_GROUP_ROWS_SETTING: 4})
    assert_rows_equal(models.unusual_score_patterns(spark, odd_school), expected)


def test_exam_forecast_bounds_rows_per_task(spark, large_school, writes):
    assert models.exam_score_forecast(spark, large_school).count() == 800
    assert_task_rows_bounded(writes)


def test_pseudonyms_are_written_only_to_release_tables(spark, large_school, writes):
    assert research_release(spark, large_school, key="made up").count() == 800
    pseudonym_row_counts = [
        sum(write.file_rows) for write in writes if "pseudonym" in write.types
    ]
    assert [row_count for row_count in pseudonym_row_counts if row_count] == [800, 4000]
    assert_task_rows_bounded(writes)


def test_solver_does_not_write_iteration_history(spark, large_school, writes):
    assert models.missing_mark_estimates(spark, large_school).count() == 400
    assert not any(
        "array" in dtype for write in writes for dtype in write.types.values()
    )
    assert_task_rows_bounded(writes)


def test_pair_correlation_rebalances_by_cohort_and_bounds_rows_per_task(
    spark, large_school, writes
):
    result_df = assessment_pair_correlation(spark, large_school)
    assert_rows_equal(result_df.select("students"), [(40,)] * 200)
    assert "REBALANCE_PARTITIONS_BY_COL" in writes[-1].plan
    assert_task_rows_bounded(writes)


def test_marks_are_shuffled_once_for_aggregation_and_once_for_pairing(
    spark, configure, large_school
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    submission_count = spark.read.parquet(f"{large_school}/submissions.parquet").count()
    metrics = collect_stage_metrics(
        spark, lambda: assessment_pair_correlation(spark, large_school)
    )
    assert metrics["shuffled"] < 2.3 * submission_count


def test_fact_table_build_bounds_rows_per_task(spark, large_school, writes):
    assert (
        build_submission_facts_table(spark, large_school).filter("is_enrolled").count()
        == 4000
    )
    assert_task_rows_bounded(writes)


def test_difficulty_fit_bounds_rows_per_task(spark, large_school, writes):
    assert models.ability_adjusted_difficulty(spark, large_school).count() == 100
    assert_task_rows_bounded(writes)


def test_ability_fit_bounds_rows_per_task(spark, large_school, writes):
    result_df = models.student_ability_scale(spark, large_school)
    assert result_df.count() == 800 and result_df.rdd.getNumPartitions() >= 4
    assert_task_rows_bounded(writes)
