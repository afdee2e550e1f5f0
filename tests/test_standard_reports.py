"""Worked-example, rounding and property-based tests for the three standard reports."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortlens.functions.numbers import band, published_percent, round_half_up
from cohortlens.reports import jobs, standard
from cohortlens.sources.views import run_sql
from tests import school, worked_example
from tests.compare import assert_rows_equal

REPORTS = [
    (jobs.mean_scores_report, worked_example.EXPECTED_MEAN_SCORES),
    (jobs.pass_rates_report, worked_example.EXPECTED_PASS_RATES),
    (jobs.assessment_difficulty_report, worked_example.EXPECTED_DIFFICULTY),
]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("report, expected", REPORTS)
def test_reports_match_worked_example_exactly(
    spark, configure, tmp_path, report, expected, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = report(spark, school.write(worked_example.TABLES, tmp_path)).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("report, expected", REPORTS)
def test_csv_inputs_give_the_same_reports(spark, tmp_path, report, expected):
    for name, text in worked_example.SOURCE_FILES.items():
        (tmp_path / name).write_text(text, newline="")
    assert_rows_equal(report(spark, str(tmp_path)), expected)


def test_missing_input_raises_file_not_found(spark, tmp_path):
    (tmp_path / "studentInfo.csv").write_text(
        worked_example.SOURCE_FILES["studentInfo.csv"]
    )
    with pytest.raises(FileNotFoundError, match="submissions.parquet"):
        jobs.pass_rates(spark, str(tmp_path))


def test_empty_report_overwrites_previous_export(spark, tmp_path):
    output_dir = str(tmp_path / "new" / "folder")
    jobs.pass_rates_report(
        spark, school.write(worked_example.TABLES, tmp_path), output_dir
    )
    assert_rows_equal(
        jobs.pass_rates_report(spark, school.write({}, tmp_path), output_dir), []
    )
    [part_file] = (tmp_path / "new/folder/pass_rates").glob("*.csv")
    header = "code_module,code_presentation,total_students,passed_students,pass_rate\n"
    assert part_file.read_text() == header


def test_nan_score_counts_as_pass_despite_parquet_statistics(spark, tmp_path):
    submissions = [
        {"id_student": 1, "score": math.nan},
        {"id_student": 2, "score": -1.0},
    ]
    data_dir = school.write(
        {**worked_example.TABLES, "submissions": submissions}, tmp_path
    )
    assert (
        jobs.pass_rates(spark, data_dir).agg(F.sum("passed_students")).first()[0] == 1
    )
    assert jobs.mean_scores(spark, data_dir).count() == 2


def test_percentages_are_rounded_half_up_to_fourteen_decimals(spark):
    counts = [
        (part, whole)
        for whole in (*range(1, 60), 2**31 - 1)
        for part in range(min(whole, 60))
    ]
    df = spark.createDataFrame(counts, "part bigint, whole bigint")
    for part, whole, rate in df.select(
        "*", published_percent(df.part, df.whole)
    ).collect():
        assert (
            rate == math.floor(Fraction(part * 10**16, whole) + Fraction(1, 2)) / 10**14
        )


def test_ties_round_half_up_despite_floating_point_error(spark):
    values = [1.025, 1.0249999999999997, 1.0249999, -1.025, 2.675]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    rounded = [row[0] for row in df.select(round_half_up(df.x)).collect()]
    assert rounded == [1.03, 1.03, 1.02, -1.03, 2.68]


def test_band_requires_ascending_bounds(spark):
    with pytest.raises(ValueError, match="rising"):
        band(lit(1), (70, 50), ("a", "b", "c"))


def test_run_sql_replaces_view_with_same_name(spark):
    query = "SELECT count(*) FROM `my table` WHERE id >= :lowest"
    for size in (3, 5):
        assert_rows_equal(
            run_sql(spark, query, {"my table": spark.range(size)}, {"lowest": 1}),
            [(size - 1,)],
        )


students = st.sampled_from([None, *range(8)])
submission_rows = st.fixed_dictionaries(
    {
        "id_assessment": st.sampled_from([None, 1]),
        "id_student": students,
        "score": st.sampled_from([*school.EDGE_CASE_SCORES, 0.1, 55.3]),
    }
)
enrolment_rows = st.fixed_dictionaries(
    {"id_student": students, "code_module": st.sampled_from([None, "", "A"])}
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(submission_rows, min_size=15), st.lists(enrolment_rows, min_size=15))
def test_reports_match_brute_force_reference(spark, submissions, enrolments):
    matches = defaultdict(list)
    enrolled = defaultdict(set)
    passed = defaultdict(set)
    for enrolment in enrolments:
        student, module = enrolment["id_student"], enrolment["code_module"]
        if student is None:
            continue
        enrolled[module].add(student)
        for submission in submissions:
            if (
                submission["id_student"] != student
                or submission["score"] is None
                or submission["score"] <= 0
            ):
                continue
            matches[student, module].append(submission)
            if not submission["score"] < 40:
                passed[module].add(student)
    expected_means = [
        (
            *key,
            None,
            sum(row["score"] for row in rows) / len(rows),
            sum(row["id_assessment"] or 0 for row in rows),
        )
        for key, rows in matches.items()
    ]
    expected_rates = [
        (
            module,
            None,
            len(group),
            len(passed[module]),
            100 * len(passed[module]) / len(group),
        )
        for module, group in enrolled.items()
        if len(group) >= 3
    ]
    inputs = (
        school.make_dataframe(spark, "submissions", submissions),
        school.make_dataframe(spark, "enrolments", enrolments),
    )
    assert_rows_equal(standard.mean_scores(*inputs), expected_means)
    assert_rows_equal(standard.pass_rates(*inputs, min_students=3), expected_rates)
