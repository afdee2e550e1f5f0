"""Schemas and key columns for the school's tables.

A *cohort* is one run of a module. A *submission* is one piece of submitted work. Neither
submissions nor enrolments have a primary key: all columns are nullable and rows may be duplicated.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STUDENT_ID = "id_student"
ASSESSMENT_ID = "id_assessment"
COHORT_KEY = ("code_module", "code_presentation")
ENROLMENT_KEY = (STUDENT_ID, *COHORT_KEY)
MARK_KEY = (ASSESSMENT_ID, STUDENT_ID)
DEMOGRAPHIC_COLUMNS = (
    "gender",
    "home_region",
    "highest_education",
    "age_band",
    "disability",
)

SUBMISSIONS_SCHEMA = StructType(
    [
        StructField("id_assessment", LongType()),
        StructField("id_student", LongType()),
        StructField("date_submitted", IntegerType()),
        StructField("is_banked", IntegerType()),
        StructField("score", DoubleType()),
        StructField("submitted_at", TimestampNTZType()),
    ]
)

ENROLMENTS_SCHEMA = StructType(
    [
        StructField("id_student", LongType()),
        *(
            StructField(name, StringType())
            for name in (*COHORT_KEY, *DEMOGRAPHIC_COLUMNS)
        ),
        StructField("num_of_prev_attempts", IntegerType()),
        StructField("studied_credits", IntegerType()),
        StructField("date_registration", IntegerType()),
        StructField("date_unregistration", IntegerType()),
        StructField("final_result", StringType()),
    ]
)

ASSESSMENT_CATALOG_SCHEMA = StructType(
    [
        StructField("id_assessment", LongType()),
        StructField("code_module", StringType()),
        StructField("code_presentation", StringType()),
        StructField("assessment_type", StringType()),
        StructField("due_day", IntegerType()),
        StructField("weight", DoubleType()),
        StructField("title", StringType()),
    ]
)

COURSE_RUNS_SCHEMA = StructType(
    [
        StructField("code_module", StringType()),
        StructField("code_presentation", StringType()),
        StructField("starts_on", DateType()),
        StructField("length_days", IntegerType()),
        StructField("title", StringType()),
    ]
)

SCORE_CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("id_assessment", LongType()),
        StructField("id_student", LongType()),
        StructField("change_type", StringType()),
        StructField("new_score", DoubleType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("reason", StringType()),
    ]
)

ARCHIVES_SCHEMA = StructType(
    [
        StructField("archive_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

TABLE_SCHEMAS = {
    "submissions": SUBMISSIONS_SCHEMA,
    "enrolments": ENROLMENTS_SCHEMA,
    "assessment_catalog": ASSESSMENT_CATALOG_SCHEMA,
    "course_runs": COURSE_RUNS_SCHEMA,
    "score_changes": SCORE_CHANGES_SCHEMA,
    "archives": ARCHIVES_SCHEMA,
}


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])
