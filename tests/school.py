"""Synthetic school dataset for tests, covering the edge cases that the table schemas allow."""

from __future__ import annotations

import io
import math
import random
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.schemas import TABLE_SCHEMAS

Rows = Sequence[Mapping]

SKEWED_STUDENT_ID = 5_000_000_000
_SPECIAL_FLOAT_VALUES = (None, math.nan, math.inf, -math.inf, -0.0)
EDGE_CASE_SCORES = (*_SPECIAL_FLOAT_VALUES, 0.0, -3.0, 39.75, 40.0, 100.0, 100.5, 110.0)

_MODULE_CODES = ("ALG10", "BIO20", "alg10", " ALG10", 'é,"\n', "")
_PRESENTATION_START_DATES = {
    "2022J": date(2022, 10, 3),
    "2023J": date(2023, 10, 2),
    "2024B": date(2024, 2, 5),
}


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with the named table's schema. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write(tables: Mapping[str, Rows], folder: Path) -> str:
    """Write all tables to `folder` as Parquet with small row groups. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        arrow_table = make_arrow_table(table_name, tables.get(table_name, []))
        pq.write_table(
            arrow_table, folder / f"{table_name}.parquet", row_group_size=500
        )
    return str(folder)


def make_zip(
    members: Iterable[tuple[str, bytes | str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive from (path, content) pairs. Duplicate paths are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for path, content in members:
            archive.writestr(path, content)
    return buffer.getvalue()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables with nulls, duplicates, orphan keys, ties and skew.

    One student accounts for about a third of the submissions.
    """
    rng = random.Random(seed)
    course_runs = [
        {
            "code_module": module,
            "code_presentation": presentation,
            "starts_on": (
                None if (module, presentation) == ("", "2022J") else start_date
            ),
            "length_days": rng.choice([230, 240, 60, 60, None, 0]),
        }
        for module in _MODULE_CODES
        for presentation, start_date in _PRESENTATION_START_DATES.items()
    ]
    catalog = _generate_catalog(rng, course_runs)
    enrolments = _generate_enrolments(rng, course_runs)
    submissions = _generate_submissions(rng, catalog, enrolments)
    return {
        "course_runs": course_runs[:-1],
        "assessment_catalog": catalog,
        "enrolments": enrolments,
        "submissions": submissions,
        "score_changes": _generate_score_changes(rng, submissions),
        "archives": generate_edge_case_archives(),
    }


def _inject_nulls(
    rng: random.Random, row: dict, null_rate: float, keep: Sequence[str] = ()
) -> dict:
    return {
        k: None if k not in keep and rng.random() < null_rate else v
        for k, v in row.items()
    }


def _generate_catalog(rng: random.Random, course_runs: Rows) -> list[dict]:
    titles = [
        "",
        " a ",
        'say "hi"',
        "a,b",
        "a\nb",
        "a\r\nb\r",
        "\\",
        "#1",
        "NULL",
        "漢" * 9000,
        "\t",
    ]
    assessment_types = ("tutor", "tutor", "quiz", "exam")
    return [
        _inject_nulls(
            rng,
            {
                "id_assessment": 4_000_000_000 + 10 * run_index + assessment_index,
                "code_module": run["code_module"],
                "code_presentation": run["code_presentation"],
                "assessment_type": assessment_type,
                "due_day": rng.choice([30, 60, 90, 90, 91, 200]),
                "weight": rng.choice([25.0] * 12 + [0.0, 24.5, 101.0, -1.0, math.nan]),
                "title": rng.choice(titles),
            },
            0.03,
            keep=["id_assessment"],
        )
        for run_index, run in enumerate(course_runs[1:])
        for assessment_index, assessment_type in enumerate(assessment_types)
    ]


def _generate_enrolments(rng: random.Random, course_runs: Rows) -> list[dict]:
    student_runs = [(SKEWED_STUDENT_ID, run) for run in course_runs for _ in range(3)]
    for student_id in range(-5, 150):
        candidate_runs = (
            course_runs[:6]
            if student_id < 80
            else course_runs[3:12] if student_id < 135 else course_runs
        )
        student_runs += [
            (student_id, run) for run in rng.sample(candidate_runs, rng.randint(1, 4))
        ]
    student_runs += [
        (student_id, {**course_runs[0], "code_module": None}) for student_id in range(9)
    ]
    student_runs += [
        (student_id, {**course_runs[0], "code_presentation": None})
        for student_id in range(9)
    ]
    student_runs += [
        (student_id, {**course_runs[0], "code_presentation": ""})
        for student_id in range(8)
    ]
    student_runs += rng.sample(student_runs, 30)
    rows = [
        {
            "id_student": student_id,
            "code_module": run["code_module"],
            "code_presentation": run["code_presentation"],
            "gender": rng.choice(["F", "M", ""]),
            "home_region": rng.choice(["North", "Hills, East"]),
            "highest_education": rng.choice(["Degree", "School"]),
            "age_band": "25-39",
            "disability": rng.choice("NNY"),
            "num_of_prev_attempts": rng.randint(0, 1),
            "studied_credits": rng.choice([30, 60]),
            "date_registration": rng.randint(-60, 5),
            "date_unregistration": rng.choice(
                [None] * 12 + [-4, 0, 30, 60, 90, 91, 230, 400]
            ),
            "final_result": rng.choice(
                ["Pass", "Distinction", "Fail", "Withdrawn", "pass"]
            ),
        }
        for student_id, run in student_runs
    ]
    rows = [_inject_nulls(rng, row, 0.02) for row in rows]
    return rows + rng.sample(rows, 25)


def _generate_submissions(
    rng: random.Random, catalog: Rows, enrolments: Rows
) -> list[dict]:
    def make_submission(student_id: int | None, assessment: Mapping) -> dict:
        submitted_day = (assessment.get("due_day") or 100) + rng.choice(
            [-9, -2, 0, 0, 1, 6]
        )
        start_date = _PRESENTATION_START_DATES.get(
            assessment.get("code_presentation"), date(2023, 12, 1)
        )
        mean_score = 25 + (student_id or 0) % 7 * 10
        score = min(max(round(rng.gauss(mean_score, 14) * 4) / 4, 0.0), 100.0)
        if (assessment["id_assessment"] or 0) % 100 == 31:
            score = 55.0
        row = {
            "id_assessment": assessment["id_assessment"],
            "id_student": student_id,
            "date_submitted": submitted_day,
            "is_banked": int(rng.random() < 0.05),
            "score": rng.choice(EDGE_CASE_SCORES) if rng.random() < 0.04 else score,
            "submitted_at": datetime(start_date.year, start_date.month, start_date.day)
            + timedelta(days=submitted_day),
        }
        return _inject_nulls(rng, row, 0.01)

    def get_cohort_key(row: Mapping) -> tuple:
        return row["code_module"], row["code_presentation"]

    rows = [
        make_submission(enrolment["id_student"], assessment)
        for enrolment in enrolments
        for assessment in catalog
        if get_cohort_key(assessment) == get_cohort_key(enrolment)
        and (enrolment["id_student"] or 0) % 11 != 10
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3]))
    ]
    rows += [
        make_submission(rng.randint(140, 170), rng.choice(catalog)) for _ in range(60)
    ]
    rows += [
        make_submission(student_id, {"id_assessment": rng.choice([None, 7])})
        for student_id in range(40)
    ]
    rows += [
        make_submission(SKEWED_STUDENT_ID, rng.choice(catalog))
        for _ in range(len(rows) // 2)
    ]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows


def _generate_score_changes(rng: random.Random, submissions: Rows) -> list[dict]:
    targets = [row for row in submissions if row["submitted_at"]][:120]
    new_scores = [55.5, 71.0] * 6 + [*EDGE_CASE_SCORES]
    changes = []
    for change_id in rng.sample(range(1000), 400):
        target = rng.choice(targets[:3] if change_id % 3 == 0 else targets)
        change_type = rng.choice(["set"] * 6 + ["void", "void", "SET", ""])
        delay = timedelta(
            days=rng.choice([-1, 0, 0, 3, 30, 30]), seconds=rng.choice([0, 0, 1])
        )
        changes.append(
            {
                "change_id": change_id,
                "id_assessment": rng.choice([target["id_assessment"]] * 20 + [None, 8]),
                "id_student": target["id_student"],
                "change_type": change_type,
                "new_score": None if change_type == "void" else rng.choice(new_scores),
                "changed_at": target["submitted_at"] + delay,
            }
        )
    return changes + rng.sample(changes, 40)


def generate_edge_case_archives() -> list[dict]:
    """Generate archives with name collisions, unrelated members, malformed CSV and corruption."""
    submission_lines = "".join(
        f"7,{student_id},3,0,{30 + 4 * student_id}.5\n" for student_id in range(12)
    )
    enrolment_lines = "".join(
        f'{student_id},ALG10,2023J,"Hills, East",60,Pass\n' for student_id in range(8)
    )
    submission_header = "id_assessment,id_student,date_submitted,is_banked,score\n"
    enrolment_header = "id_student,code_module,code_presentation,home_region,studied_credits,final_result\n"
    edge_case_submissions_csv = (
        '\ufeff\r\n"score",note,id_student,"id_assessment"\r\n'
        '"55","a, ""b""",1,7\r\n\r\n?,,2,7\r\n"55,5",x,x123,7\r\n 5,,+3,7.0\r\n1e3,,NaN,""\r\n'
        "-0,,9223372036854775808,-7\r\n60\r\n1,,2,3,4,5\r\n,,,\r\n#1,,1,1\r\n"
        f"{'9' * 400},,{'0' * 30}5,7\r\n"
        '"score",note,id_student,"id_assessment"\r\n007.50,,3,7'
    )
    edge_case_enrolments_csv = (
        'final_result,code_module,id_student,code_presentation,studied_credits\n"", ALG10 ,1,é漢,\n'
        'Pass,"""Q""",2,"2023,J",3000000000\nNULL,a\\b,3,#,6O\n'
    )
    zip_to_truncate = make_zip(
        [("studentAssessment_cut.csv", submission_header + submission_lines)]
    )
    zip_to_corrupt = make_zip(
        [("good.csv", "a\n1\n"), ("bad.txt", "z" * 64)], zipfile.ZIP_STORED
    )
    content_by_name = {
        "drop-0901.zip": make_zip(
            [
                ("export/", b""),
                ("a/studentAssessment.csv", submission_header + "1,1,1,0,1\n"),
                ("b/studentAssessment.csv", submission_header + "2,2,2,0,2\n"),
                ("b/studentAssessment.csv", submission_header + submission_lines),
                ("données 1/studentInfo a+b%20é[1].csv", edge_case_enrolments_csv),
                ("../rooms.csv", "room\nR1\n"),
                ("meta/._studentInfo.csv", b"\x00\xff\xfe"),
                ("Rooms.csv", "room\nR2\n"),
                ("studentInfo_OLD.CSV", enrolment_header),
                ("studentInfo.csv.bak", enrolment_header),
                ("studentInfo_empty.csv", b""),
                ("studentAssessment_header.csv", submission_header),
                ("notes.txt", "made up"),
            ]
        ),
        "drop-0701.zip": make_zip(
            [
                ("z/studentAssessment.csv", submission_header + "9,9,9,0,9\n"),
                ("studentInfo.csv", enrolment_header + enrolment_lines),
                ("studentAssessment_2.csv", edge_case_submissions_csv),
                ("rooms.csv", "room\nR0\n"),
            ]
        ),
        "drop-0702.zip": make_zip([("rooms.csv", "room\nR9\n"), ("late.csv", "a\n")]),
        "drop-0703.zip": make_zip([("folder/", b"")]),
        "drop-0910.zip": zip_to_truncate[: len(zip_to_truncate) // 2],
        "drop-0911.zip": zip_to_corrupt.replace(b"z" * 64, b"z" * 63 + b"y"),
        "drop-0912.zip": b"",
    }
    early_archives = ("drop-0901.zip", "drop-0701.zip", "drop-0910.zip")
    return [
        {
            "archive_name": name,
            "received_at": (
                datetime(2025, 7, 31)
                if name in early_archives
                else datetime(2025, 8, 1)
            ),
            "content": content,
        }
        for name, content in content_by_name.items()
    ]
