"""Test each analysis job on small synthetic inputs with hand-calculated boundary cases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import nan, sqrt

import pytest

from cohortlens.registry import get_all_jobs, get_package_jobs
from tests import school
from tests.compare import assert_rows_equal

T1, T2, T3 = (datetime(2024, 1, day) for day in (1, 2, 3))
CASES = {}


def case(
    job_name: str, input_rows: list[tuple[str, dict]], expected: list[tuple]
) -> None:
    tables = {}
    for table, row in input_rows:
        tables.setdefault(table, []).append(row)
    CASES[job_name] = tables, expected


def scored(assessment_id, student_id, *scores, at=None, day=None, banked=None) -> list:
    row = {"id_assessment": assessment_id, "id_student": student_id, "submitted_at": at}
    row |= {"date_submitted": day, "is_banked": banked}
    return [
        ("submissions", {**row, "score": None if s is None else float(s)})
        for s in scores
    ]


def marked(assessment_id, scores, first_student_id=0) -> list:
    """Build one submission per score, assigning consecutive student IDs."""
    student_scores = enumerate(scores, first_student_id)
    return [
        row
        for student_id, score in student_scores
        for row in scored(assessment_id, student_id, score)
    ]


def make_enrolments(
    student_ids, module="A", run="1", result=None, left=None, **demographics
) -> list:
    row = {"code_module": module, "code_presentation": run, "final_result": result}
    row |= {"date_unregistration": left, **demographics}
    return [
        ("enrolments", {**row, "id_student": student_id}) for student_id in student_ids
    ]


def make_assessments(
    *ids, module="A", run="1", weight=None, due=None, kind=None
) -> list:
    row = {
        "code_module": module,
        "code_presentation": run,
        "weight": weight,
        "due_day": due,
    }
    return [
        ("assessment_catalog", {**row, "id_assessment": i, "assessment_type": kind})
        for i in ids
    ]


def offered(module="A", run="1", starts=None, days=None) -> list:
    row = {"code_module": module, "code_presentation": run}
    return [("course_runs", {**row, "starts_on": starts, "length_days": days})]


def make_score_changes(change_id, assessment_id, student_id, new_score) -> list:
    row = {
        "change_id": change_id,
        "id_assessment": assessment_id,
        "id_student": student_id,
    }
    change_type = "void" if new_score is None else "set"
    return [
        (
            "score_changes",
            {
                **row,
                "change_type": change_type,
                "new_score": new_score,
                "changed_at": T1,
            },
        )
    ]


# Students.

case(
    "own_cohort_mean_scores",
    scored(1, 1, 40, 40, 0, 100.5)
    + scored(2, 1, 100)
    + scored(None, 1, 60)
    + make_assessments(1)
    + make_enrolments([1, 1, 2])
    + make_enrolments([1], "B")
    + make_enrolments([1], None),
    [(1, "A", "1", 40.0, 2, 60.0, 4), (1, "B", "1", None, 0, 60.0, 4)],
)

# With these weights, floating-point error makes scores of 40 total slightly less than 40.
WEIGHTED_GRADE_ROWS = (
    make_assessments(1, weight=16.1)
    + make_assessments(2, weight=48.2)
    + make_assessments(3, weight=35.7)
    + make_assessments(4, weight=0.0)
    + scored(1, 1, 40)
    + scored(2, 1, 40)
    + scored(3, 1, 40)
    + scored(2, 2, 100, 10)
    + scored(4, 3, 100)
    + scored(1, 4, 40)
    + scored(2, 4, 40)
    + scored(3, 4, 39.5)
    + make_enrolments([1, 3, 4], result="Pass")
    + make_enrolments([2, 3], result="Fail")
)
case(
    "weighted_course_grades",
    WEIGHTED_GRADE_ROWS,
    [
        (1, "A", "1", 3, 3, 40.0, True),
        (2, "A", "1", 3, 1, 48.2, True),
        (3, "A", "1", 3, 0, 0.0, False),
        (4, "A", "1", 3, 3, 39.8215, False),
    ],
)
case(
    "disputed_results",
    WEIGHTED_GRADE_ROWS,
    [
        (2, "A", "1", 48.2, "failed_above_mark"),
        (3, "A", "1", 0.0, "conflicting_results"),
        (4, "A", "1", 39.8215, "passed_below_mark"),
    ],
)
case(
    "correction_grade_impact",
    WEIGHTED_GRADE_ROWS
    + make_score_changes(1, 3, 4, 40.0)
    + make_score_changes(2, 1, 1, None)
    + make_score_changes(3, 2, 2, 100.0),
    [
        (1, "A", "1", 40.0, 33.56, "now_fails"),
        (4, "A", "1", 39.8215, 40.0, "now_passes"),
    ],
)
case(
    "cohort_rankings",
    make_assessments(1, 2)
    + marked(1, [99, 80, 70, 50])
    + scored(2, 2, 90)
    + make_enrolments([1, 2, 3, 4]),
    [
        (1, "A", "1", 80.0, 1, 3, 100.0),
        (2, "A", "1", 80.0, 1, 3, 100.0),
        (3, "A", "1", 50.0, 3, 3, 100 / 3),
    ],
)
case(
    "standardised_scores",
    marked(1, [40] * 5 + [60] * 5) + marked(2, range(9)) + marked(3, [70] * 10),
    [(1, s, 40.0, 50 - 3 * sqrt(10), 25.0) for s in range(5)]
    + [(1, s, 60.0, 50 + 3 * sqrt(10), 75.0) for s in range(5, 10)]
    + [(3, s, 70.0, None, 50.0) for s in range(10)],
)
case(
    "student_running_means",
    scored(2, 1, 10, 10, at=T1)
    + scored(1, 1, 20, at=T1)
    + scored(1, 1, 60, nan, at=T2)
    + scored(1, 1, 100, at=T3)
    + scored(1, 1, 5),
    [
        (1, 1, 1, T1, 20.0, 20.0, 20.0),
        (1, 2, 2, T1, 10.0, 15.0, 15.0),
        (1, 3, 1, T2, 60.0, 30.0, 30.0),
        (1, 4, 1, T3, 100.0, 47.5, 170 / 3),
    ],
)
case(
    "missing_submissions",
    make_assessments(1, due=10)
    + make_assessments(2, due=20)
    + make_assessments(3)
    + scored(1, 1, None)
    + make_enrolments([1, 3])
    + make_enrolments([2], left=20)
    + make_enrolments([3], left=21),
    [
        (1, "A", "1", 2, 20),
        (2, "A", "1", 1, 10),
        (3, "A", "1", 1, 10),
        (3, "A", "1", 2, 20),
    ],
)
case(
    "at_risk_students",
    make_assessments(1, due=10)
    + make_assessments(2, due=90)
    + make_assessments(3, due=91)
    + make_assessments(4, 5, 6, module="B", due=1)
    + make_enrolments([1, 2, 3])
    + make_enrolments([4], left=90)
    + make_enrolments([5], "B", left=91)
    + scored(1, 2, 39.5, day=90)
    + scored(2, 2, 100, day=91)
    + scored(1, 3, 40, day=1)
    + scored(4, 5, 10, day=1),
    [
        (1, "A", "1", 2, 2, None, "missed_work"),
        (2, "A", "1", 2, 1, 39.5, "low_marks"),
        (5, "B", "1", 3, 2, 10.0, "both"),
    ],
)
case(
    "student_transcripts",
    make_enrolments([1], "B")
    + make_enrolments([1], run="2")
    + make_enrolments([1, 1])
    + make_enrolments([1, 2], None)
    + make_assessments(2)
    + scored(2, 1, 50, 70)
    + scored(9, 1, 0)
    + scored(2, 3, 50),
    [
        (1, [("A", "1"), ("B", "1"), ("A", "2")], [(2, "A", 70.0), (9, None, 0.0)]),
        (2, [], []),
    ],
)

# Cohorts.

case(
    "retake_outcomes",
    offered(starts=date(2021, 1, 1))
    + offered(run="2", starts=date(2021, 1, 11))
    + offered(run="3", starts=date(2021, 2, 1))
    + make_enrolments([1, 3, 4, 5], result="Fail")
    + make_enrolments([2], result="Withdrawn")
    + make_enrolments([4], result="Pass")
    + make_enrolments([1], run="2", result="Pass")
    + make_enrolments([2], run="2", result="Fail")
    + make_enrolments([2, 5], run="3", result="Distinction"),
    [("A", 4, 3, 2, 17.0)],
)
case(
    "own_cohort_pass_rates",
    make_enrolments(range(1, 7))
    + make_enrolments(range(1, 6), "B")
    + make_enrolments([4], result="Pass")
    + make_assessments(1)
    + make_assessments(2, module="B")
    + scored(1, 1, 40)
    + scored(2, 2, nan)
    + scored(1, 3, 39.5),
    [("A", "1", 6, 2, 1, 1, 100 / 6)],
)
case(
    "pass_mark_sensitivity",
    make_enrolments(range(6), None)
    + make_enrolments(range(5), "B")
    + marked(1, [40, nan, 29.5, 80, None]),
    [(None, "1", pass_mark, 6, 3, 50.0) for pass_mark in (30, 40)]
    + [(None, "1", pass_mark, 6, 2, 100 / 3) for pass_mark in (50, 60, 70, 80)],
)
case(
    "pass_rate_rollup",
    make_enrolments(range(1, 7))
    + make_enrolments(range(5, 10), run="2")
    + make_enrolments([10], None, "2")
    + scored(1, 1, 40)
    + scored(1, 9, 101),
    [
        ("cohort", "A", "1", 6, 1, 100 / 6),
        ("module", "A", None, 9, 2, 200 / 9),
        ("presentation", None, "1", 6, 1, 100 / 6),
        ("presentation", None, "2", 6, 1, 100 / 6),
        ("all", None, None, 10, 2, 20.0),
    ],
)
case(
    "pass_rate_trend",
    [
        row
        for run, (cohort_size, pass_count) in enumerate(
            [(6, 6), (6, 3), (5, 5), (6, 0), (6, 3)], 1
        )
        for row in offered(run=str(run), starts=date(2020 + run, 1, 1))
        + make_enrolments(range(10 * run, 10 * run + cohort_size), run=str(run))
        + marked(1, [40] * pass_count, 10 * run)
    ],
    [
        ("A", "1", date(2021, 1, 1), 100.0, None, None, 100.0),
        ("A", "2", date(2022, 1, 1), 50.0, "1", 100.0, 75.0),
        ("A", "4", date(2024, 1, 1), 0.0, "2", 50.0, 50.0),
        ("A", "5", date(2025, 1, 1), 50.0, "4", 0.0, 100 / 3),
    ],
)
case(
    "pass_rate_gaps_by_background",
    make_enrolments(range(6), gender="F")
    + make_enrolments(range(3, 9), gender="M")
    + make_enrolments(range(10, 15), gender="X")
    + make_enrolments(range(10, 16), disability="N")
    + marked(1, [40] * 6, 3),
    [
        ("A", "gender", "F", 6, 50.0, 0.5),
        ("A", "gender", "M", 6, 100.0, 1.0),
        ("A", "disability", "N", 6, 0.0, None),
    ],
)
WILSON_MARGIN = 100 * 1.96 * sqrt(1.5 + 1.96**2 / 4) / (6 + 1.96**2)
case(
    "outlier_cohorts",
    make_enrolments(range(20))
    + make_enrolments(range(20, 40), None)
    + make_enrolments(range(17, 23), "C")
    + make_enrolments(range(5), "D")
    + marked(1, [40] * 20),
    [
        ("A", "1", 20, 100.0, 2000 / 23.8416, 100.0, "high"),
        (None, "1", 20, 0.0, 0.0, 384.16 / 23.8416, "low"),
        ("C", "1", 6, 50.0, 50 - WILSON_MARGIN, 50 + WILSON_MARGIN, "typical"),
    ],
)
case(
    "withdrawal_survival",
    offered(days=70)
    + [row for day in (-5, 6, 7, 70, 71) for row in make_enrolments([day], left=day)],
    [("A", 0, 5, 2, 0.6), ("A", 1, 3, 1, 0.4), ("A", 10, 2, 1, 0.2)],
)
case(
    "module_progression",
    offered(starts=date(2021, 1, 1))
    + offered("B", starts=date(2021, 3, 31))
    + offered("C", starts=date(2021, 4, 1))
    + offered("D", starts=date(2021, 4, 1))
    + make_enrolments(range(6))
    + make_enrolments(range(6), "B")
    + make_enrolments(range(6), "C")
    + make_enrolments(range(3), "C", result="Pass")
    + make_enrolments(range(5), "D"),
    [("A", "C", 6, 3, 50.0)],
)
case(
    "cohort_scorecard",
    make_enrolments(range(6))
    + make_enrolments(range(5), "B")
    + make_assessments(1, 2, 3, 4)
    + scored(1, 99, *[49.5] * 10)
    + scored(2, 99, *[50] * 10)
    + scored(3, 99, *[70] * 10)
    + scored(4, 99, *[90] * 9)
    + scored(9, 1, 40, 0)
    + scored(9, 2, nan)
    + scored(9, 3, 20, 30),
    [("A", "1", 6, 100 / 3, 32.5, 1, 1, 1)],
)
case(
    "linked_module_groups",
    [
        row
        for i, module in enumerate("ABCD", 1)
        for row in make_assessments(i, module=module, weight=10.0)
    ]
    + make_assessments(5, module="E", weight=0.0)
    + marked(1, [0] * 10)
    + marked(5, [50] * 10)
    + marked(2, [50] * 20)
    + marked(3, [50] * 19, 10)
    + marked(4, [50] * 9, 20),
    [
        ("A", 1, "A", 3),
        ("B", 2, "A", 3),
        ("C", 1, "A", 3),
        ("D", 0, "D", 1),
        ("E", 0, "E", 1),
    ],
)

# Assessments.

case(
    "score_quartiles",
    scored(1, None, 0, 40, 42, 44, 46, 48, 50, 52, 54, 65, nan, 101)
    + scored(2, 1, *range(9)),
    [(1, 10, 0.0, 42.5, 47.0, 51.5, 65.0, 1)],
)
case(
    "score_histogram",
    scored(1, 1, 0, 9.5, 10, 10, 50, 50, 50, 90, 100, 100, -1)
    + scored(2, 1, *range(9)),
    [(1, 0, 2, 20.0), (1, 10, 2, 40.0), (1, 50, 3, 70.0), (1, 90, 3, 100.0)]
    + [(1, bin_start, 0, 40.0) for bin_start in (20, 30, 40)]
    + [(1, bin_start, 0, 70.0) for bin_start in (60, 70, 80)],
)
TEN_STUDENTS = range(10)
PAIRED_ASSESSMENT_ROWS = (
    make_assessments(1, 2, 9)
    + marked(1, [*TEN_STUDENTS, 77])
    + marked(2, [2 * s for s in TEN_STUDENTS])
    + make_assessments(3, 4, module="B")
    + marked(3, TEN_STUDENTS)
    + marked(4, [100 - s for s in TEN_STUDENTS])
    + make_assessments(5, 6, module="C")
    + marked(5, range(9))
    + marked(6, range(9))
    + make_assessments(7, 8, module="D")
    + marked(7, TEN_STUDENTS)
    + marked(8, [50] * 10)
)
case(
    "assessment_discrimination",
    PAIRED_ASSESSMENT_ROWS,
    [(a, 10, 1.0, False) for a in (1, 2)]
    + [(a, 10, -1.0, True) for a in (3, 4)]
    + [(a, 10, None, None) for a in (7, 8)],
)
case(
    "cohort_reliability",
    PAIRED_ASSESSMENT_ROWS,
    [("A", "1", 2, 10, 8 / 9), ("B", "1", 2, 10, None), ("D", "1", 2, 10, 0.0)],
)
case(
    "assessment_pair_correlation",
    PAIRED_ASSESSMENT_ROWS,
    [
        (1, 2, 10, 4.5, 9.0, 1.0),
        (3, 4, 10, 4.5, 95.5, -1.0),
        (7, 8, 10, 4.5, 50.0, None),
    ],
)
case(
    "late_submission_effect",
    make_assessments(1, module=None, due=10, kind="quiz")
    + make_assessments(2, due=10, kind="tutor")
    + make_assessments(3)
    + scored(1, 1, 60, day=10)
    + scored(1, 1, 30, day=11)
    + scored(1, 2, 50, day=13, banked=0)
    + scored(1, 3, 99, day=20, banked=1)
    + scored(1, 4, 99)
    + scored(2, 1, 0, day=-1)
    + scored(3, 1, 99, day=5),
    [(None, "quiz", 1, 2, 60.0, 40.0, 2.0), ("A", "tutor", 1, 0, 0.0, None, None)],
)
case(
    "resubmission_gain",
    scored(1, 1, 39.5, at=T1)
    + scored(1, 1, 40, at=T2)
    + scored(1, 2, 70, 50, at=T1)
    + scored(1, 3, 20, 20, at=T1)
    + scored(1, 4, 40, at=T1)
    + scored(1, 4, 10, at=T2),
    [(1, 3, 129.5 / 3, 40.0, 2, 1)],
)
case(
    "difficulty_drift",
    make_assessments(2, due=5, kind="quiz")
    + make_assessments(1, kind="quiz")
    + make_assessments(3, run="2", due=5, kind="quiz")
    + make_assessments(6, 5, run="3", due=5, kind="quiz")
    + marked(2, [49.5] * 10)
    + marked(1, [70] * 10)
    + marked(3, [10] * 9)
    + marked(5, [50] * 10)
    + marked(6, [100] * 10),
    [(5, 1, 50.0, 2, 49.5, True), (6, 2, 100.0, 1, 70.0, False)],
)

# Data quality.

case(
    "score_rule_audit",
    scored(1, 1, None, -1, 0, 39.5, 40, 100, 100.5, nan) + scored(None, None, 50),
    [(1, 8, 1, 1, 1, 1, 2, 2, 3, 4), (None, 1, 0, 0, 0, 0, 1, 0, 0, 0)],
)
case(
    "unmatched_submissions",
    make_enrolments([1, 1])
    + make_enrolments([2], "a")
    + make_enrolments([3], None)
    + make_assessments(1)
    + make_assessments(2, module=None)
    + scored(None, None, 1)
    + scored(None, 7, 1)
    + scored(9, 7, 1, 1)
    + scored(9, 1, 1, at=T1)
    + scored(1, 2, 1)
    + scored(2, 3, 1)
    + scored(1, 1, None),
    [
        (None, None, None, "no_student"),
        (None, 7, None, "no_assessment"),
        *[(9, 7, None, "unknown_student")] * 2,
        (9, 1, T1, "unknown_assessment"),
        (1, 2, None, "not_enrolled"),
        (2, 3, None, "not_enrolled"),
    ],
)
case(
    "duplicate_enrolments",
    make_enrolments([1, 1], None, result="Pass")
    + make_enrolments([1], None)
    + make_enrolments([1, 2, 2, None, None])
    + scored(1, 1, 50, nan, 0)
    + scored(None, 1, 50),
    [(1, None, "1", 3, 2, 1, 4), (2, "A", "1", 2, 1, 0, 0)],
)
case(
    "input_column_profile",
    scored(1, 1, 0.0)
    + scored(1, 2, -0.0)
    + scored(1, None, nan)
    + scored(2, None, nan)
    + scored(None, None, nan)
    + make_enrolments([1], "", None)
    + make_enrolments([1], "a", None)
    + make_enrolments([2], "A", None),
    [
        ("submissions", "id_assessment", 5, 1, 2, 3),
        ("submissions", "id_student", 5, 3, 2, 1),
        ("submissions", "score", 5, 0, 2, 3),
        ("enrolments", "id_student", 3, 0, 2, 2),
        ("enrolments", "code_module", 3, 0, 3, 1),
        ("enrolments", "code_presentation", 3, 3, 0, 0),
    ],
)
case(
    "load_dry_run",
    make_enrolments(range(6), "")
    + make_enrolments(range(6), "ELEVENCHARS", None)
    + make_enrolments(range(5), "TENLETTERS")
    + scored(None, 1, *[50] * 10)
    + scored(1, 2, *[0] * 10),
    [
        ("student_mean_scores", 3, 0, 1, 1),
        ("module_pass_rates", 2, 1, 1, 1),
        ("assessment_difficulty", 2, 1, 0, 0),
    ],
)
case(
    "course_setup_check",
    [row for module in "ABCDE" for row in offered(module)]
    + [row for module in "ABDEa" for row in make_enrolments([1, 1], module)]
    + make_assessments(1, weight=33.0)
    + make_assessments(2, weight=66.0)
    + make_assessments(3, weight=nan)
    + make_assessments(4, weight=101.0)
    + make_assessments(5, module="C", weight=100.0)
    + make_assessments(6, module="D", weight=98.5)
    + make_assessments(7, module="E"),
    [
        ("A", "1", True, 4, 99.0, 1, "ok"),
        ("B", "1", True, 0, 0.0, 1, "no_assessments"),
        ("C", "1", True, 1, 100.0, 0, "no_students"),
        ("D", "1", True, 1, 98.5, 1, "bad_weights"),
        ("E", "1", True, 1, 0.0, 1, "ok"),
        ("a", "1", False, 0, 0.0, 1, "not_on_offer"),
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each case's output rows, running the jobs concurrently to save time."""
    jobs = get_all_jobs()
    input_dirs = {
        name: school.write(tables, tmp_path_factory.mktemp("case"))
        for name, (tables, _) in CASES.items()
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda job, input_dir: job(spark, input_dir).collect(),
                jobs[name],
                input_dir,
            )
            for name, input_dir in input_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), CASES[name][1])


def test_every_analysis_job_has_test_case():
    packages = ("students", "cohorts", "assessments", "quality")
    assert {name for package in packages for name in get_package_jobs(package)} <= set(
        CASES
    )
