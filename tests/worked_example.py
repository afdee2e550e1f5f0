"""Small synthetic student dataset with hand-calculated expected output for the three reports."""

_STUDENTS_BY_PRESENTATION = {
    ("AAA", "2013J"): [1, 2, 2, 3, 4, 5, 6],
    ("BBB", "2014B"): [1, 7, 8, 9, 10, None],
    ("CCC", "2014J"): [11, 12, 13, 14, 15, 16],
    (None, "2014J"): [21, 22, 23, 24, 25, 26],
}
_SCORES_BY_ASSESSMENT_STUDENT = {
    (100, 1): [80, 60],
    (100, 2): [40],
    (100, 3): [39, 0],
    (100, 4): [0],
    (101, 5): [None, -5],
    (101, 21): [110],
    (101, None): [90],
    (None, 7): [60],
    (None, 99): [60] * 9,
    (200, 99): [0] + [50] * 9,
    (201, 99): [50] * 10 + [None, -1, 101],
    (202, 99): [40] * 5 + [100] * 5,
    (203, 99): [90] * 9 + [101],
    (204, 99): [49] + [50] * 249,
    (205, 99): [2] + [1] * 39,
}

ENROLMENTS = [
    {"id_student": student_id, "code_module": module, "code_presentation": presentation}
    for (module, presentation), student_ids in _STUDENTS_BY_PRESENTATION.items()
    for student_id in student_ids
]
SUBMISSIONS = [
    {"id_assessment": assessment_id, "id_student": student_id, "score": score}
    for (assessment_id, student_id), scores in _SCORES_BY_ASSESSMENT_STUDENT.items()
    for score in scores
]
TABLES = {"submissions": SUBMISSIONS, "enrolments": ENROLMENTS}

EXPECTED_MEAN_SCORES = [
    (1, "AAA", "2013J", 70.0, 2),
    (1, "BBB", "2014B", 70.0, 2),
    (2, "AAA", "2013J", 40.0, 2),
    (3, "AAA", "2013J", 39.0, 1),
    (7, "BBB", "2014B", 60.0, 0),
    (21, None, "2014J", 110.0, 1),
]
EXPECTED_PASS_RATES = [
    ("AAA", "2013J", 6, 2, 33.33333333333333),
    ("CCC", "2014J", 6, 0, 0.0),
    (None, "2014J", 6, 1, 16.66666666666667),
]
EXPECTED_DIFFICULTY = [
    (None, 60.0, 0.0, 10, "Medium"),
    (200, 45.0, 15.81, 10, "Hard"),
    (201, 50.0, 0.0, 10, "Medium"),
    (202, 70.0, 31.62, 10, "Easy"),
    (204, 50.0, 0.06, 250, "Hard"),
    (205, 1.03, 0.16, 40, "Hard"),
]
EXPECTED_AUDIT = [
    ("student_mean_scores", 6, 389.0),
    ("module_pass_rates", 2, 33.33333333333333),
    ("assessment_difficulty", 5, 216.03),
]


def to_source_csv(rows: list[dict], columns: list[str]) -> str:
    """Serialise rows in the source CSV format, with quoted fields and `?` for missing columns."""
    lines = [columns, *([row.get(column, "?") for column in columns] for row in rows)]
    return "".join(
        ",".join(f'"{"" if v is None else v}"' for v in line) + "\r\n" for line in lines
    )


SOURCE_FILES = {
    "studentAssessment.csv": to_source_csv(
        SUBMISSIONS, ["score", "note", "id_student", "id_assessment"]
    ),
    "studentInfo.csv": to_source_csv(
        ENROLMENTS, ["code_presentation", "id_student", "code_module"]
    ),
}
