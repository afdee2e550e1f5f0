"""Tests for the physical query plans of the main jobs."""

from __future__ import annotations

import re

import pytest

from cohortlens.registry import get_all_jobs


def get_query_plan(spark, job_name: str, folder: str, capsys) -> str:
    result = get_all_jobs()[job_name](spark, folder)
    capsys.readouterr()
    result.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name, scans",
    [
        (
            "mean_scores",
            [
                "id_assessment,id_student,score",
                "id_student,code_module,code_presentation",
            ],
        ),
        (
            "pass_rates",
            ["id_student,score", "id_student,code_module,code_presentation"],
        ),
        ("assessment_difficulty", ["id_assessment,score"]),
    ],
)
def test_standard_reports_scan_each_input_once_with_column_pruning(
    spark, odd_school, capsys, name, scans
):
    plan = get_query_plan(spark, name, odd_school, capsys)
    actual_scans = [
        re.sub(r":\w+", "", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(actual_scans) == sorted(scans)
    assert re.search(r"PushedFilters: \[.*IsNotNull\(score\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "mean_scores",
        "pass_rates",
        "assessment_difficulty",
        "outlier_cohorts",
        "score_quartiles",
        "assessment_pair_correlation",
        "missing_submissions",
        "student_running_means",
    ],
)
def test_jobs_avoid_python_udfs_cross_joins_and_global_windows(
    spark, odd_school, capsys, name
):
    plan = get_query_plan(spark, name, odd_school, capsys)
    operator_tree = plan.partition("\n\n")[0]
    assert not re.search(r"Python|InArrow|InPandas|Cartesian|NestedLoop", operator_tree)
    assert "SinglePartition" not in plan.partition("===== Subqueries")[0]


def test_retake_outcomes_applies_window_group_limit_before_shuffle(
    spark, odd_school, capsys
):
    assert re.search(
        r"row_number\(\), 2, Partial",
        get_query_plan(spark, "retake_outcomes", odd_school, capsys),
    )
