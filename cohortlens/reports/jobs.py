"""Jobs for the standard reports, user-supplied SQL and drill-downs into published metrics.

The report jobs take either the Parquet tables or a folder of delivered CSV files as `data_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, grouping, when

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import published_percent, round_half_up
from cohortlens.ingest.landed import InputTables
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.reports import standard
from cohortlens.schemas import (
    ASSESSMENT_ID,
    COHORT_KEY,
    ENROLMENT_KEY,
    ENROLMENTS_SCHEMA,
    MARK_KEY,
    STUDENT_ID,
    SUBMISSIONS_SCHEMA,
)
from cohortlens.sinks.exports import export_csv
from cohortlens.sources.quoted_csv import read_exported_csv
from cohortlens.sources.tables import TableReader
from cohortlens.sources.views import run_sql
from cohortlens.workspace import resolve_output_folder

# Pre-aggregate both sides by student to avoid row explosion in the many-to-many join.
SCORES_BY_RESULT_SQL = """
WITH work AS (
    SELECT id_student, count(*) AS scored, sum(score) AS score_sum
    FROM assessments
    WHERE score BETWEEN 0 AND 100
    GROUP BY id_student
), places AS (
    SELECT id_student, code_presentation, final_result, count(*) AS copies
    FROM students
    GROUP BY id_student, code_presentation, final_result
)
SELECT code_presentation, final_result,
       sum(scored * copies) AS pairs,
       count(*) AS students,
       sum(score_sum * copies) / sum(scored * copies) AS mean_score
FROM places JOIN work USING (id_student)
GROUP BY code_presentation, final_result
"""

FAILING_ASSESSMENTS_SQL = """
SELECT id_assessment, count_if(score < :pass_mark) AS failing, count(*) AS valid
FROM submissions
WHERE score BETWEEN 0 AND 100
GROUP BY id_assessment
HAVING failing > 0
"""


def mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's mean score, repeated for each cohort they are enrolled in."""
    inputs = InputTables(spark, data_dir)
    return standard.mean_scores(inputs.submissions(), inputs.enrolments())


def pass_rates(
    spark: SparkSession, data_dir: str, pass_mark: float = scores.PASS_MARK
) -> DataFrame:
    """Return the enrolled and passed student counts and the pass rate per cohort."""
    inputs = InputTables(spark, data_dir)
    return standard.pass_rates(inputs.submissions(), inputs.enrolments(), pass_mark)


def assessment_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score mean, standard deviation, count and difficulty level per assessment."""
    return standard.assessment_difficulty(InputTables(spark, data_dir).submissions())


def mean_scores_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the mean scores as CSV and return the exported rows."""
    return _export_and_read(mean_scores(spark, data_dir), output_dir, "mean_scores")


def pass_rates_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the pass rates as CSV and return the exported rows."""
    return _export_and_read(pass_rates(spark, data_dir), output_dir, "pass_rates")


def assessment_difficulty_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the difficulty ratings as CSV and return the exported rows."""
    return _export_and_read(
        assessment_difficulty(spark, data_dir), output_dir, "assessment_difficulty"
    )


def _export_and_read(report: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    path = f"{resolve_output_folder(report.sparkSession, output_dir)}/{name}"
    export_csv(report, path)
    return read_exported_csv(report.sparkSession, path, report.schema)


def sql_over_named_tables(
    spark: SparkSession,
    data_dir: str,
    query: str = SCORES_BY_RESULT_SQL,
    submissions_as: str = "assessments",
    enrolments_as: str = "students",
) -> DataFrame:
    """Run SQL over the two inputs; by default, mean scores by presentation and final result."""
    inputs = InputTables(spark, data_dir)
    tables = {
        submissions_as: inputs.submissions(SUBMISSIONS_SCHEMA),
        enrolments_as: inputs.enrolments(ENROLMENTS_SCHEMA),
    }
    return run_sql(spark, query, tables)


def failing_scores_by_sql(
    spark: SparkSession, data_dir: str, pass_mark: float = scores.PASS_MARK
) -> DataFrame:
    """Count failing scores per assessment, using SQL with the pass mark as a bound parameter."""
    tables = {"submissions": TableReader(spark, data_dir).submissions}
    return run_sql(spark, FAILING_ASSESSMENTS_SQL, tables, {"pass_mark": pass_mark})


def pass_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's margin above or below the pass mark."""
    margin = col("score") - scores.PASS_MARK
    return TableReader(spark, data_dir).submissions.select(
        *MARK_KEY, "score", margin.alias("margin")
    )


def scores_behind_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions whose scores are included in the mean scores."""
    return (
        TableReader(spark, data_dir)
        .submissions.filter(scores.is_included_in_mean())
        .select(*MARK_KEY, "score")
    )


def scores_behind_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions whose scores are included in the difficulty ratings."""
    return (
        TableReader(spark, data_dir)
        .submissions.filter(scores.in_range())
        .select(*MARK_KEY, "score")
    )


def student_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's mean score, including students with no enrolment."""
    totals = standard.score_totals(TableReader(spark, data_dir).submissions)
    return totals.select(
        STUDENT_ID, (col("score_sum") / col("scored")).alias("mean_score")
    )


def student_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scores in each student's mean, and how many of them have an assessment ID."""
    totals = standard.score_totals(TableReader(spark, data_dir).submissions)
    return totals.select(STUDENT_ID, "scored", "assessed")


def enrolment_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submission-enrolment row pairs that contribute to each mean score."""
    tables = TableReader(spark, data_dir)
    joined_df = skew_join(
        standard.count_enrolment_rows(tables.enrolments),
        standard.score_totals(tables.submissions),
        STUDENT_ID,
    )
    pair_count = col("scored") * col("copies")
    return joined_df.select(
        *ENROLMENT_KEY, "scored", "copies", pair_count.alias("pairs")
    )


def enrolment_best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort membership with the student's highest score above 0, or null if none."""
    tables = TableReader(spark, data_dir)
    best_scores = (
        tables.submissions.filter(scores.is_included_in_mean())
        .groupBy(STUDENT_ID)
        .agg(F.max("score").alias("best_score"))
    )
    return skew_join(
        records.get_cohort_memberships(tables.enrolments),
        best_scores,
        STUDENT_ID,
        "left",
    )


def enrolment_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolment rows at enrolment, cohort and module level, including null-key groups."""
    grouping_sets = [ENROLMENT_KEY, COHORT_KEY, COHORT_KEY[:1]]
    level = (
        when(grouping(STUDENT_ID) == 0, "enrolment")
        .when(grouping("code_presentation") == 0, "cohort")
        .otherwise("module")
    )
    return (
        TableReader(spark, data_dir)
        .enrolments.groupingSets([list(keys) for keys in grouping_sets], *ENROLMENT_KEY)
        .agg(level.alias("level"), count("*").alias("total_rows"))
    )


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct student count per cohort, with no minimum cohort size."""
    student_count = count_distinct(STUDENT_ID).alias("total_students")
    return (
        TableReader(spark, data_dir).enrolments.groupBy(*COHORT_KEY).agg(student_count)
    )


def reportable_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohorts with enough distinct students to report a pass rate."""
    sizes = cohort_sizes(spark, data_dir)
    return sizes.filter(col("total_students") >= scores.MIN_COHORT_STUDENTS)


def assessment_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submission rows per assessment, with a grand total row flagged by `is_total`."""
    return (
        TableReader(spark, data_dir)
        .submissions.rollup(ASSESSMENT_ID)
        .agg(
            (grouping(ASSESSMENT_ID) == 1).alias("is_total"),
            count("*").alias("total_rows"),
        )
    )


def rateable_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessments with enough valid scores for a difficulty rating."""
    statistics = standard.compute_score_statistics(
        TableReader(spark, data_dir).submissions
    )
    return statistics.select(ASSESSMENT_ID, "num_submissions")


def assessment_passers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct students per assessment, and how many of them have a passing score."""
    return (
        TableReader(spark, data_dir)
        .submissions.filter(all_not_null(STUDENT_ID))
        .groupBy(*MARK_KEY)
        .agg((count_if(scores.passes()) > 0).alias("passed"))
        .transform(records.pass_counts, ASSESSMENT_ID, min_students=1)
    )


def assessment_pass_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of students who passed each assessment, at warehouse precision."""
    pass_rate = published_percent(col("passed_students"), col("total_students"))
    return assessment_passers(spark, data_dir).select(
        ASSESSMENT_ID, pass_rate.alias("pass_rate")
    )


def assessment_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded sample standard deviation of each assessment's valid scores."""
    return _compute_all_score_statistics(spark, data_dir).select(
        ASSESSMENT_ID, "deviation", "num_submissions"
    )


def assessment_rounded_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessment's mean score, unrounded and rounded to the published two decimals."""
    rounded_mean = round_half_up(col("mean")).alias("avg_score")
    return _compute_all_score_statistics(spark, data_dir).select(
        ASSESSMENT_ID, "mean", rounded_mean
    )


def provisional_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessment's difficulty level, even if it has too few scores to publish."""
    level = scores.difficulty_level(col("mean")).alias("difficulty_level")
    return _compute_all_score_statistics(spark, data_dir).select(
        ASSESSMENT_ID, "mean", level
    )


def _compute_all_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard.compute_score_statistics(
        TableReader(spark, data_dir).submissions, min_submissions=1
    )
