"""Specs for the three published tables and the reports that populate them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from cohortlens.reports import standard
from cohortlens.sinks.warehouse import Field, TableSpec

# Names, columns and constraints of the warehouse tables that downstream users query.
MAX_CODE_LENGTH = 10

STUDENT_MEAN_SCORES_SPEC = TableSpec(
    "student_mean_scores",
    (
        Field("id_student", LongType(), required=True),
        Field("code_module", StringType(), max_length=MAX_CODE_LENGTH),
        Field("code_presentation", StringType(), max_length=MAX_CODE_LENGTH),
        Field("mean_score", DoubleType(), required=True),
        Field("num_assessments", IntegerType()),
    ),
)

MODULE_PASS_RATES_SPEC = TableSpec(
    "module_pass_rates",
    (
        Field("code_module", StringType(), required=True, max_length=MAX_CODE_LENGTH),
        Field("code_presentation", StringType(), max_length=MAX_CODE_LENGTH),
        Field("total_students", IntegerType()),
        Field("passed_students", IntegerType()),
        Field("pass_rate", DoubleType(), required=True),
    ),
)

ASSESSMENT_DIFFICULTY_SPEC = TableSpec(
    "assessment_difficulty",
    (
        Field("id_assessment", LongType(), required=True),
        Field("avg_score", DoubleType(), required=True),
        Field("score_stddev", DoubleType(), optional=True),
        Field("num_submissions", IntegerType()),
        Field("difficulty_level", StringType(), max_length=MAX_CODE_LENGTH),
    ),
)

# Database variant of the mean scores table, with unbounded code lengths and 64-bit counts.
WIDE_MEAN_SCORES_SPEC = TableSpec(
    STUDENT_MEAN_SCORES_SPEC.name,
    (
        Field("id_student", LongType(), required=True),
        Field("code_module", StringType()),
        Field("code_presentation", StringType()),
        Field("mean_score", DoubleType(), required=True),
        Field("num_assessments", LongType()),
    ),
)

# Raw submission scores, for users who query them in a database.
SUBMISSION_SCORES_SPEC = TableSpec(
    "submission_scores",
    (
        Field("id_assessment", LongType(), optional=True),
        Field("id_student", LongType(), optional=True),
        Field("score", DoubleType(), optional=True),
    ),
)


@dataclass(frozen=True)
class ReportPipeline:
    """A `report` over submissions and enrolments, its target `table` and its primary `measure`.

    `needs` lists the inputs that the report actually reads.
    """

    name: str
    table: TableSpec
    report: Callable[[DataFrame, DataFrame], DataFrame]
    measure: str
    needs: tuple[str, ...] = ("submissions", "enrolments")

    @property
    def file(self) -> str:
        """The relative path of the report's single-file export."""
        return f"{self.name}/{self.name}_data.csv"


MEAN_SCORES_PIPELINE = ReportPipeline(
    "mean_scores", STUDENT_MEAN_SCORES_SPEC, standard.mean_scores, "mean_score"
)
PASS_RATES_PIPELINE = ReportPipeline(
    "pass_rates", MODULE_PASS_RATES_SPEC, standard.pass_rates, "pass_rate"
)
DIFFICULTY_PIPELINE = ReportPipeline(
    "assessment_difficulty",
    ASSESSMENT_DIFFICULTY_SPEC,
    lambda submissions, _: standard.assessment_difficulty(submissions),
    "avg_score",
    needs=("submissions",),
)
REPORT_PIPELINES = (MEAN_SCORES_PIPELINE, PASS_RATES_PIPELINE, DIFFICULTY_PIPELINE)
