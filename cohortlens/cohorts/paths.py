"""Student pathways: retention, retakes, module progression and connected modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lit,
    product,
    row_number,
    unix_date,
    when,
)

from cohortlens import records
from cohortlens.functions import scores
from cohortlens.functions.numbers import percent
from cohortlens.operators.components import find_connected_components
from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.operators.pairs import join_candidate_pairs
from cohortlens.schemas import ASSESSMENT_ID, COHORT_KEY, STUDENT_ID
from cohortlens.workspace import materialise_as_parquet

MODULE = "code_module"


def compute_retention_curves(
    enrolments: DataFrame, course_runs: DataFrame
) -> DataFrame:
    """Compute the Kaplan-Meier retention estimate per module for each week with withdrawals.

    Students who do not withdraw are censored at the end of their course run, so runs of different
    lengths can be pooled.
    """
    run_lengths = course_runs.filter(col("length_days") > 0).select(
        *COHORT_KEY, "length_days"
    )
    valid_enrolments = skew_join(
        records.get_valid_enrolments(enrolments, records.leaving_day()),
        run_lengths,
        COHORT_KEY,
    )
    withdrew = col("leaving_day") <= col("length_days")
    last_day = when(withdrew, greatest("leaving_day", lit(0))).otherwise(
        col("length_days")
    )
    weekly_counts = valid_enrolments.groupBy(
        MODULE, floor(last_day / 7).cast("int").alias("week")
    ).agg(count("*").alias("ended"), count_if(withdrew).alias("withdrew"))
    # A module has at most one row per week of its longest run, so plain windows are safe.
    module_window = Window.partitionBy(MODULE)
    survival_rate = 1 - col("withdrew") / col("at_risk")
    return (
        weekly_counts.withColumn(
            "at_risk", F.sum("ended").over(module_window.orderBy(desc("week")))
        )
        .filter(col("withdrew") > 0)
        .withColumn(
            "retained", product(survival_rate).over(module_window.orderBy("week"))
        )
        .select(MODULE, "week", "at_risk", "withdrew", "retained")
    )


def summarize_retakes(enrolments: DataFrame, course_runs: DataFrame) -> DataFrame:
    """Count unsuccessful first attempts, retakes and successful retakes per module."""
    valid_enrolments = records.get_valid_enrolments(
        enrolments,
        scores.succeeded().alias("succeeded"),
        scores.fell_short().alias("fell_short"),
    )
    attempt_window = Window.partitionBy(STUDENT_ID, MODULE).orderBy(
        "starts_on", "code_presentation"
    )
    is_first = col("try") == 1
    is_second = col("try") == 2
    second_start = F.max(when(is_second, col("starts_on")))
    # Spark pushes the row_number limit below the shuffle, so no group is shuffled in full.
    student_outcomes = (
        records.with_start_date(valid_enrolments, course_runs)
        .withColumn("try", row_number().over(attempt_window))
        .filter(col("try") <= 2)
        .groupBy(STUDENT_ID, MODULE)
        .agg(
            F.max(is_first & col("fell_short") & ~col("succeeded")).alias(
                "failed_first"
            ),
            F.max(is_second & col("succeeded")).alias("passed_second"),
            datediff(second_start, F.min("starts_on")).alias("wait"),
        )
    )
    return (
        student_outcomes.filter("failed_first")
        .groupBy(MODULE)
        .agg(
            count("*").alias("unsuccessful"),
            count("wait").alias("retook"),
            count_if("passed_second").alias("succeeded"),
            avg("wait").alias("mean_wait_days"),
        )
    )


def compute_module_progression(
    enrolments: DataFrame,
    course_runs: DataFrame,
    min_gap_days: int = 90,
    min_students: int = scores.MIN_COHORT_STUDENTS,
) -> DataFrame:
    """Compute the student count and success rate for each module-to-module transition.

    A student's next modules are all those that share their earliest start date at least
    `min_gap_days` after the source module started.
    """
    valid_enrolments = records.get_valid_enrolments(
        enrolments, scores.succeeded().alias("succeeded")
    )
    student_modules = materialise_as_parquet(
        records.with_start_date(valid_enrolments, course_runs)
        .groupBy(STUDENT_ID, unix_date("starts_on").alias("day"), MODULE)
        .agg(F.max("succeeded").alias("succeeded"))
    )
    # A student has at most one row per calendar day here, so a plain window is safe.
    lookahead_window = (
        Window.partitionBy(STUDENT_ID)
        .orderBy(desc("day"))
        .rangeBetween(Window.unboundedPreceding, -min_gap_days)
    )
    start_days = (
        student_modules.select(STUDENT_ID, "day")
        .distinct()
        .withColumn("next_day", F.min("day").over(lookahead_window))
    )
    sources = materialise_as_parquet(
        skew_join(
            student_modules,
            start_days.filter(all_not_null("next_day")),
            [STUDENT_ID, "day"],
        )
        .select(
            STUDENT_ID, col("next_day").alias("day"), col(MODULE).alias("from_module")
        )
        .distinct()
    )
    transition_cols = ("from_module", "to_module")
    targets = student_modules.withColumnRenamed(MODULE, transition_cols[1])

    def count_transitions(pairs: DataFrame) -> DataFrame:
        return (
            pairs.groupBy(*transition_cols, STUDENT_ID)
            .agg(F.max("succeeded").alias("succeeded"))
            .groupBy(*transition_cols)
            .agg(count("*").alias("students"), count_if("succeeded").alias("succeeded"))
        )

    return (
        join_candidate_pairs(
            sources,
            targets,
            ["day"],
            transition_cols,
            min_students,
            tally=count_transitions,
        )
        .groupBy(*transition_cols)
        .agg(F.sum("students").alias("students"), F.sum("succeeded").alias("succeeded"))
        .filter(col("students") >= min_students)
        .withColumn("success_rate", percent(col("succeeded"), col("students")))
    )


def find_connected_modules(
    submissions: DataFrame, catalog: DataFrame, min_shared_students: int = 10
) -> DataFrame:
    """Return each module's degree (`links`) and connected component in the shared-student graph.

    Two modules are linked if at least `min_shared_students` students have graded work in both,
    which makes their grades comparable. Each component is identified by its smallest module code.
    """
    module_assessments = catalog.filter(all_not_null(MODULE))
    graded_assessments = module_assessments.filter(records.is_weighted()).select(
        ASSESSMENT_ID, MODULE
    )
    graded_submissions = skew_join(
        records.filter_markable_submissions(submissions),
        graded_assessments,
        ASSESSMENT_ID,
    )
    student_modules = materialise_as_parquet(
        graded_submissions.select(STUDENT_ID, MODULE).distinct()
    )
    edge_cols = ("first", "second")
    left, right = (
        student_modules.withColumnRenamed(MODULE, name) for name in edge_cols
    )
    is_ordered_pair = col("first") < col("second")
    edges = materialise_as_parquet(
        join_candidate_pairs(
            left,
            right,
            [],
            edge_cols,
            min_shared_students,
            is_ordered_pair,
            lambda df: df.groupBy(*edge_cols).count(),
        )
        .groupBy(*edge_cols)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_shared_students)
    )
    endpoints = edges.select(explode(array(*edge_cols)).alias(MODULE))
    degrees = endpoints.groupBy(MODULE).agg(count("*").alias("links"))
    components = find_connected_components(edges, *edge_cols).toDF(
        MODULE, "group_module"
    )
    component_sizes = components.groupBy("group_module").agg(
        (count("*") + 1).alias("group_size")
    )
    module_components = (
        module_assessments.select(MODULE)
        .distinct()
        .join(degrees, MODULE, "left")
        .join(components, MODULE, "left")
        .withColumn("group_module", coalesce("group_module", MODULE))
    )
    return (
        skew_join(module_components, component_sizes, "group_module", "left")
        .fillna({"links": 0, "group_size": 1})
        .select(MODULE, "links", "group_module", "group_size")
    )
