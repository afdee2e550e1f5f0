"""Test that approximate aggregates and samples stay within their error bounds of exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length, lit

from cohortlens.estimates import jobs, sampling, sketches
from cohortlens.sources.tables import TableReader
from tests import school
from tests.compare import assert_rows_equal, load_into_duckdb

MARKS_SQL = """
SELECT id_assessment, id_student, max(score) FROM submissions
WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["sf0.1", "odd"])
def data_dir(request, shared_tables, odd_school) -> str:
    return odd_school if request.param == "odd" else shared_tables(request.param)


def run_exact_query(folder: str, sql: str) -> list[tuple]:
    with load_into_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def is_within_tolerance(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_pass_rates_are_within_tolerance(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """SELECT code_module, count(DISTINCT id_student),
                  count(DISTINCT id_student) FILTER (score >= 40)
        FROM enrolments LEFT JOIN submissions USING (id_student)
        WHERE id_student IS NOT NULL GROUP BY 1""",
    )
    estimates_by_module = {
        row[0]: row[1:] for row in jobs.approx_pass_rates(spark, data_dir).collect()
    }
    assert len(estimates_by_module) == len(exact_counts)
    for module, exact_total, exact_passed in exact_counts:
        approx_total, approx_passed, pass_rate = estimates_by_module[module]
        assert is_within_tolerance(approx_total, exact_total) and is_within_tolerance(
            approx_passed, exact_passed
        )
        assert (approx_passed == 0) == (
            exact_passed == 0
        ) and approx_passed <= approx_total
        assert pass_rate == pytest.approx(100 * approx_passed / approx_total)


def test_approx_percentiles_are_observed_scores_within_one_percent_rank_error(
    spark, data_dir
):
    scores_by_assessment = dict(
        run_exact_query(
            data_dir,
            """SELECT id_assessment, list(score) FROM submissions
            WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL
            GROUP BY 1 HAVING count(*) >= 10""",
        )
    )
    result_rows = jobs.approx_score_percentiles(spark, data_dir).collect()
    assert len(result_rows) == len(scores_by_assessment)
    for assessment_id, count, *estimates in result_rows:
        scores = scores_by_assessment[assessment_id]
        assert count == len(scores) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in scores
            assert (
                sum(score < estimate for score in scores)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(score <= estimate for score in scores)
                >= (quantile - 0.01) * count - 1
            )


def test_approx_active_students_are_within_tolerance(spark, data_dir):
    activity_rows = run_exact_query(
        data_dir,
        """SELECT unnest(['month', 'year', 'all']) AS level,
                  unnest([strftime(submitted_at, '%Y-%m'), strftime(submitted_at, '%Y'), 'all']),
                  id_student
        FROM submissions WHERE id_student IS NOT NULL AND submitted_at IS NOT NULL""",
    )
    students_by_period = defaultdict(list)
    for level, period, student_id in activity_rows:
        students_by_period[level, period].append(student_id)
    result_rows = jobs.approx_active_students(spark, data_dir).collect()
    assert len(result_rows) == len(students_by_period)
    for level, period, total_rows, approx_active in result_rows:
        assert total_rows == len(students_by_period[level, period])
        assert is_within_tolerance(
            approx_active, len(set(students_by_period[level, period]))
        )


def test_daily_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    timestamp = lit("2024-02-29 23:59:59").cast("timestamp_ntz")
    submissions_df = spark.range(200_000).select(
        col("id").alias("id_student"), timestamp.alias("submitted_at")
    )
    estimates = set()
    for input_df in (
        submissions_df.coalesce(1),
        submissions_df.union(submissions_df.filter("id_student % 3 = 0")).repartition(
            5
        ),
    ):
        daily_df = sketches.daily_activity(input_df)
        assert (
            daily_df.select(length("sketch")).first()[0] < 8.1 * 2**sketches.SKETCH_BITS
        )
        estimates |= {
            row.active_students for row in sketches.active_students(daily_df).collect()
        }
    [estimate] = estimates
    assert is_within_tolerance(estimate, 200_000)


def test_approx_heavy_keys_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    rows = run_exact_query(
        data_dir, "SELECT id_student, id_assessment FROM submissions"
    )
    exact_counts = Counter(
        (column, key)
        for row in rows
        for column, key in zip(("id_student", "id_assessment"), row)
        if key is not None
    )
    result_rows = jobs.approx_heavy_keys(spark, data_dir).collect()
    estimates = {(column, key): estimate for column, key, estimate in result_rows}
    assert len(estimates) == len(result_rows)
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * len(rows)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.001 * len(rows) >= abs(estimate - exact_counts[key])
        )


def test_sample_draws_quota_uniformly_from_each_stratum(spark, data_dir):
    strata = defaultdict(dict)
    for assessment_id, student_id, mark in run_exact_query(data_dir, MARKS_SQL):
        strata[assessment_id, "fail" if mark < 40 else "pass" if mark < 70 else "top"][
            student_id
        ] = mark
    samples_by_stratum = defaultdict(list)
    for assessment_id, student_id, mark, band, stratum_size in jobs.moderation_sample(
        spark, data_dir
    ).collect():
        assert (mark, stratum_size) == (
            strata[assessment_id, band][student_id],
            len(strata[assessment_id, band]),
        )
        samples_by_stratum[assessment_id, band].append(student_id)
    for stratum, marks in strata.items():
        sampled_ids = samples_by_stratum[stratum]
        quota = min(len(marks), max(2, math.ceil(len(marks) / 10)))
        assert len(sampled_ids) == len(set(sampled_ids)) == quota
        if len(sampled_ids) >= 500:
            median_id = sorted(marks)[len(marks) // 2]
            assert (
                0.4
                <= sum(student_id < median_id for student_id in sampled_ids)
                / len(sampled_ids)
                <= 0.6
            )


def test_sample_depends_on_seed_but_not_partitioning_or_duplicates(
    spark, odd_school, request
):
    submissions_df = TableReader(spark, odd_school).submissions
    sample = sampling.sample_for_moderation(submissions_df).collect()
    assert set(sampling.sample_for_moderation(submissions_df, seed=1).collect()) != set(
        sample
    )
    request.getfixturevalue("everything_hot")
    assert_rows_equal(
        sampling.sample_for_moderation(
            submissions_df.union(submissions_df).repartition(3)
        ),
        sample,
    )


@pytest.mark.parametrize(
    "job", [jobs.approx_pass_rates, jobs.approx_active_students, jobs.approx_heavy_keys]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert_rows_equal(job(spark, school.write({}, tmp_path)), [])
