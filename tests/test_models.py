"""Models against dense solutions on small inputs, and by their accuracy on held-out rows."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import coalesce, col, lit, when

from cohortlens.models import early_warning, exam_forecast, jobs
from cohortlens.operators import effects as solver
from cohortlens.operators.effects import ModelType, fit_effects
from cohortlens.registry import get_package_jobs
from cohortlens.sources.tables import TableReader
from tests import school
from tests.compare import assert_rows_equal, load_into_duckdb

MARKS_SQL = """
SELECT id_assessment, id_student, max(score) AS mark FROM submissions
WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL GROUP BY ALL
"""
ENROLMENTS_SQL = """
SELECT DISTINCT id_student, code_module, code_presentation FROM enrolments
WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
"""


def table(folder: str, sql: str) -> pd.DataFrame:
    with load_into_duckdb(folder) as connection:
        return connection.sql(
            f"WITH marks AS ({MARKS_SQL}), enrolled AS ({ENROLMENTS_SQL}) {sql}"
        ).df()


def build_design_matrix(
    marks: pd.DataFrame, first: str, second: str
) -> tuple[np.ndarray, list]:
    """One column per value of `first`, then one per value of `second`; and the former's values."""
    blocks = [pd.get_dummies(marks[name], dtype=float) for name in (first, second)]
    return np.hstack(blocks), list(blocks[0].columns)


def solve_ridge(matrix: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        matrix.T @ matrix + penalty * np.eye(matrix.shape[1]), matrix.T @ target
    )


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def test_adjusted_means_are_those_of_the_exact_ridge_solution(spark, odd_school):
    marks = table(odd_school, "FROM marks")
    matrix, assessments = build_design_matrix(marks, "id_assessment", "id_student")
    mean = marks["mark"].mean()
    effects = dict(
        zip(assessments, solve_ridge(matrix, marks["mark"].to_numpy() - mean, 5))
    )
    groups = marks.groupby("id_assessment")["mark"]
    found = jobs.ability_adjusted_difficulty(spark, odd_school).collect()
    assert_rows_equal(
        [row[:3] for row in found], [(a, len(g), float(g.mean())) for a, g in groups]
    )
    for row in found:
        assert row.adjusted_mean == pytest.approx(
            mean + effects[row.id_assessment], rel=1e-4
        )


def test_pass_chances_are_those_of_the_exact_rasch_solution(spark, odd_school):
    marks = table(odd_school, "SELECT *, (mark >= 40)::INT AS passed FROM marks")
    matrix, students = build_design_matrix(marks, "id_student", "id_assessment")
    effects = np.zeros(matrix.shape[1])
    for _ in range(20):
        chance = 1 / (1 + np.exp(-matrix @ effects))
        curvature = matrix.T * (chance * (1 - chance)) @ matrix + np.eye(len(effects))
        effects += np.linalg.solve(
            curvature, matrix.T @ (marks["passed"].to_numpy() - chance) - effects
        )
    chances = dict(zip(students, 1 / (1 + np.exp(-effects))))
    groups = marks.groupby("id_student")["passed"]
    found = jobs.student_ability_scale(spark, odd_school).collect()
    assert_rows_equal(
        [row[:3] for row in found], [(s, len(g), int(g.sum())) for s, g in groups]
    )
    for row in found:
        assert row.pass_chance == pytest.approx(chances[row.id_student], rel=1e-3)


def test_effects_settle_where_everyone_took_everything(spark):
    rng = random.Random(4)
    rows = [
        (a, s, 20 + a - s / 4 + rng.gauss(0, 5)) for a in range(15) for s in range(40)
    ]
    observed = pd.DataFrame(rows, columns=["id_assessment", "id_student", "target"])
    matrix, assessments = build_design_matrix(observed, "id_assessment", "id_student")
    expected = dict(
        zip(assessments, solve_ridge(matrix, observed["target"].to_numpy(), 2))
    )
    effects = fit_effects(
        spark.createDataFrame(observed), ModelType.LINEAR, penalty=2, tolerance=0.05
    )
    for row in effects.assessments.collect():
        assert row.assessment_effect == pytest.approx(
            expected[row.id_assessment], abs=0.05
        )


def test_observations_stay_in_their_blocks_when_effects_are_not_broadcast(
    spark, configure, everything_hot, monkeypatch
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 2}
    )
    rows = [
        (a, s, float((a + s) % 3 > 0))
        for a in range(6)
        for s in range(8)
        if a < 3 or s == 0
    ]
    observed = pd.DataFrame(rows, columns=["id_assessment", "id_student", "target"])
    step, plans = solver._newton_step, []

    def recorded(*arguments):
        moved = step(*arguments)
        plans.append(moved._jdf.queryExecution().executedPlan().toString())
        return moved

    monkeypatch.setattr(solver, "_newton_step", recorded)
    found = fit_effects(
        spark.createDataFrame(observed), ModelType.LOGISTIC, penalty=4, tolerance=0.02
    )
    matrix, students = build_design_matrix(observed, "id_student", "id_assessment")
    exact = np.zeros(matrix.shape[1])
    for _ in range(200):
        exact += (
            matrix.T
            @ (observed["target"].to_numpy() - 1 / (1 + np.exp(-matrix @ exact)))
            - 4 * exact
        ) / 10
    fitted = {row.id_student: row.student_effect for row in found.students.collect()}
    assert fitted == pytest.approx(dict(zip(students, exact)), abs=0.02)
    # Above the cached blocks, the one exchange is that of the partial sums.
    assert plans[-1].partition("InMemoryTableScan")[0].count("Exchange") == 1


def test_mark_estimates_are_those_of_the_exact_fit(spark, odd_school):
    marks = table(odd_school, "FROM marks WHERE (id_student - id_assessment) % 10 <> 0")
    matrix, _ = build_design_matrix(marks, "id_student", "id_assessment")
    mean = marks["mark"].mean()
    names = [
        (side, key)
        for side in ("id_student", "id_assessment")
        for key in sorted(set(marks[side]))
    ]
    exact = dict(zip(names, solve_ridge(matrix, marks["mark"].to_numpy() - mean, 2)))
    for row in jobs.missing_mark_estimates(spark, odd_school).collect():
        own = (
            exact.get((side, row[side]), 0) for side in ("id_student", "id_assessment")
        )
        assert row.estimate == pytest.approx(min(max(mean + sum(own), 0), 100), abs=0.2)


def test_mark_estimates_beat_the_assessment_mean_on_held_out_marks(
    spark, shared_tables
):
    folder = shared_tables("sf0.01")
    found = jobs.missing_mark_estimates(spark, folder).toPandas().dropna()
    training = table(folder, "FROM marks WHERE id_student % 10 <> id_assessment % 10")
    means = training.groupby("id_assessment")["mark"].mean()
    baseline = found["id_assessment"].map(means).fillna(training["mark"].mean())
    assert len(found) >= 1000
    assert rmse(found["estimate"] - found["actual"]) <= 0.88 * rmse(
        baseline - found["actual"]
    )


def test_mark_estimates_cover_the_gaps_and_ignore_held_out_marks(
    spark, odd_school, tmp_path
):
    found = jobs.missing_mark_estimates(spark, odd_school).collect()
    gaps = table(
        odd_school,
        """SELECT id_student, id_assessment, mark FROM enrolled
        JOIN assessment_catalog USING (code_module, code_presentation)
        LEFT JOIN marks USING (id_student, id_assessment)
        WHERE mark IS NULL OR (id_student - id_assessment) % 10 = 0""",
    )
    expected = [
        (s, a, None if math.isnan(mark) else mark)
        for s, a, mark in gaps.itertuples(index=False)
    ]
    assert_rows_equal([row[:3] for row in found], expected)
    assert all(0 <= row.estimate <= 100 for row in found)

    tables = school.generate_edge_case_tables()
    held_out = {
        (row.id_student, row.id_assessment) for row in found if row.actual is not None
    }
    for row in tables["submissions"]:
        if (row["id_student"], row["id_assessment"]) in held_out:
            row["score"] = 1.0
    again = jobs.missing_mark_estimates(spark, school.write(tables, tmp_path)).drop(
        "actual"
    )
    assert_rows_equal(again, [(*row[:2], row.estimate) for row in found])


def test_the_warning_separates_later_cohorts_and_is_calibrated(
    spark, shared_tables, tmp_path
):
    risks = jobs.early_failure_warning(spark, shared_tables("sf0.01"), str(tmp_path))
    found = risks.toPandas().dropna()
    failed = found["label"] == 1
    wins = found["risk"].rank()[failed].sum() - failed.sum() * (failed.sum() + 1) / 2
    assert len(found) >= 1000
    assert wins / (failed.sum() * (~failed).sum()) >= 0.8
    assert abs(found["risk"].mean() - failed.mean()) <= 0.08
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_the_warning_scores_every_later_enrolment(spark, odd_school):
    found = jobs.early_failure_warning(spark, odd_school).collect()
    later = table(
        odd_school,
        """SELECT id_student, code_module, code_presentation,
               max(CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1
                        WHEN final_result IN ('Pass', 'Distinction') THEN 0 ELSE -1 END)
        FROM enrolments JOIN course_runs USING (code_module, code_presentation)
        WHERE starts_on >= DATE '2024-01-01' AND id_student IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (*key, None if label < 0 else label)
        for *key, label in later.itertuples(index=False)
    ]
    assert_rows_equal([row[:4] for row in found], expected)
    assert all(0 <= row.risk <= 1 for row in found)


@pytest.mark.parametrize("students", [1, 12])
def test_predictions_hold_up_when_all_past_students_ended_alike(
    spark, tmp_path, students
):
    runs = {"2023J": date(2023, 10, 1), "2024J": date(2024, 10, 1)}
    cohorts = [{"code_module": "A", "code_presentation": code} for code in runs]
    tables = {
        "course_runs": [
            {**c, "starts_on": runs[c["code_presentation"]]} for c in cohorts
        ],
        "assessment_catalog": [
            {**cohorts[0], "id_assessment": number, "assessment_type": kind}
            for number, kind in enumerate(("quiz", "exam"))
        ],
        "enrolments": [
            {**cohort, "id_student": student, "final_result": "Pass"}
            for cohort in cohorts
            for student in range(students)
        ],
        "submissions": [
            {
                "id_assessment": number,
                "id_student": student,
                "score": 60.0,
                "date_submitted": 1,
            }
            for number in range(2)
            for student in range(students + 1)
        ],
    }
    folder = school.write(tables, tmp_path)
    risks = [row.risk for row in jobs.early_failure_warning(spark, folder).collect()]
    assert len(risks) == students and all(0 <= risk < 0.1 for risk in risks)
    forecasts = jobs.exam_score_forecast(spark, folder).select("forecast")
    assert_rows_equal(forecasts, [(60.0,)] * (students + 1))


def test_nothing_after_the_review_day_reaches_the_warning_signals(spark, odd_school):
    tables = TableReader(spark, odd_school)
    known = tables.submissions.where("date_submitted <= 90")
    left = when(col("date_unregistration") <= 90, col("date_unregistration"))
    open_places = tables.enrolments.withColumns(
        {"date_unregistration": left, "final_result": lit("")}
    )
    then = early_warning.build_enrolment_signals(known, open_places, tables.catalog)
    now = early_warning.build_enrolment_signals(
        tables.submissions, tables.enrolments, tables.catalog
    )
    assert_rows_equal(then.drop("label"), now.drop("label").collect())


def test_exam_forecasts_beat_the_mean_on_test_students(spark, shared_tables):
    found = jobs.exam_score_forecast(spark, shared_tables("sf0.1")).toPandas()
    test = found[found["is_test"]]
    training = found[~found["is_test"]]
    assert len(test) >= 500
    baseline = rmse(training["actual"].mean() - test["actual"])
    assert rmse(test["forecast"] - test["actual"]) <= 0.9 * baseline


def test_exam_forecasts_cover_all_sitters_and_ignore_test_marks(spark, odd_school):
    found = jobs.exam_score_forecast(spark, odd_school).collect()
    sitters = table(
        odd_school,
        """, work AS (FROM marks JOIN assessment_catalog USING (id_assessment))
        SELECT id_assessment, id_student, mark, id_student % 5 = 0 FROM work
        SEMI JOIN (FROM work WHERE assessment_type IN ('tutor', 'quiz'))
            USING (id_student, code_module, code_presentation)
        WHERE assessment_type = 'exam'""",
    )
    assert_rows_equal([row[:4] for row in found], sitters.itertuples(index=False))
    assert all(0 <= row.forecast <= 100 for row in found)

    tables = TableReader(spark, odd_school)
    is_test = col("id_student") % 5 == 0
    is_exam = col("id_assessment").isin(sitters["id_assessment"].unique().tolist())
    halved = when(is_test & is_exam & (col("score") <= 100), col("score") / 2)
    altered = tables.submissions.withColumn("score", coalesce(halved, "score"))
    before, after = (
        exam_forecast.build_exam_features(submissions, tables.catalog, is_test).drop(
            "actual"
        )
        for submissions in (tables.submissions, altered)
    )
    assert_rows_equal(after, before.collect())


def test_profiles_are_tight_and_each_student_is_nearest_their_own(spark, shared_tables):
    folder = shared_tables("sf0.01")
    found = jobs.student_profiles(spark, folder).toPandas()
    traits = table(
        folder,
        """SELECT id_student, count(*), avg(mark), stddev_pop(mark)
        FROM marks GROUP BY 1 HAVING count(*) >= 3""",
    )
    assert_rows_equal(
        found.drop(columns="profile").itertuples(index=False),
        traits.itertuples(index=False),
    )
    points = found[["marks", "mean_mark", "spread"]]
    points = (points - points.mean()) / points.std(ddof=0)
    centres = points.groupby(found["profile"]).mean()
    assert (
        list(centres.index) == [0, 1, 2, 3, 4]
        and centres["mean_mark"].is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assert (
        distances[found.index, found["profile"]].sum()
        <= 0.5 * (points**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == found["profile"]).mean() >= 0.95


def test_identical_students_share_one_profile(spark, tmp_path):
    rows = [
        {"id_assessment": a, "id_student": s, "score": 50.0}
        for a in range(3)
        for s in range(9)
    ]
    found = jobs.student_profiles(spark, school.write({"submissions": rows}, tmp_path))
    assert_rows_equal(found, [(student, 3, 50.0, 0.0, 0) for student in range(9)])


def test_planted_suspects_rank_first_for_the_right_reason(
    spark, everything_hot, tmp_path
):
    # All students here, suspects included, are made up.
    rng = random.Random(6)
    catalog = [
        {"id_assessment": a, "assessment_type": "exam" if a >= 8 else "tutor"}
        for a in range(10)
    ]

    def work(student, assessment, score, early=0):
        day = 20 * assessment + rng.randint(0, 6) - early
        moment = datetime(2024, 1, 1) + timedelta(
            days=day, seconds=rng.randrange(86_400)
        )
        fields = (
            "id_student",
            "id_assessment",
            "score",
            "date_submitted",
            "submitted_at",
        )
        return dict(
            zip(fields, (student, assessment, float(round(score)), day, moment))
        )

    levels = {student: rng.uniform(40, 75) for student in range(200)}
    rows = [
        work(s, a, level + rng.gauss(0, 4))
        for s, level in levels.items()
        for a in range(10)
    ]
    rows += [work(1000, a, rng.uniform(50, 60)) for a in range(10) for _ in range(30)]
    rows += [work(1001, a, 60, early=15) for a in range(10)]
    rows += [work(1002, a, 40 if a >= 8 else 70) for a in range(10)]
    rows += [work(1003, a, 20 + 75 * (a % 2)) for a in range(10)]
    rows += [{**row, "id_student": 1004} for row in rows if row["id_student"] == 0]
    rows += [{"id_student": 5}, {"id_assessment": 1, "score": math.nan}]
    folder = school.write(
        {"submissions": rows, "assessment_catalog": catalog}, tmp_path
    )
    ranked = sorted(jobs.unusual_score_patterns(spark, folder).collect())
    assert [row.rank for row in ranked] == list(range(1, 206))
    assert {row.id_student: row.main_signal for row in ranked[:6]} == {
        1000: "repetition",
        1001: "odd_timing",
        1002: "exam_gap",
        1003: "score_swing",
        1004: "twin_share",
        0: "twin_share",
    }


def test_copiers_are_found_across_slot_borders_and_in_busy_slots(spark, tmp_path):
    # All students here are made up. Everyone hands in within five hours, about ten to a slot.
    rng, rows = random.Random(8), []
    for assessment in range(10):
        work = [(s, rng.randint(20, 99), rng.randrange(300)) for s in range(300)]
        for first, minutes in ((1000, (9, 10)), (1002, (155, 155))):
            score = rng.randint(20, 99)
            work += [(first + n, score, minute) for n, minute in enumerate(minutes)]
        day = datetime(2024, 1, 1 + assessment)
        fields = ("id_assessment", "id_student", "score", "submitted_at")
        rows += [
            dict(
                zip(
                    fields,
                    (
                        assessment,
                        student,
                        float(score),
                        day + timedelta(minutes=minute),
                    ),
                )
            )
            for student, score, minute in work
        ]
    ranked = sorted(
        jobs.unusual_score_patterns(
            spark, school.write({"submissions": rows}, tmp_path)
        ).collect()
    )
    assert {(row.id_student, row.main_signal) for row in ranked[:4]} == {
        (student, "twin_share") for student in range(1000, 1004)
    }


@pytest.mark.parametrize("name", get_package_jobs("models"))
def test_empty_tables_give_no_rows(spark, tmp_path, name):
    assert_rows_equal(getattr(jobs, name)(spark, school.write({}, tmp_path)), [])
