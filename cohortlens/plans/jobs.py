"""Jobs that stage and publish the reports.

CSV is staged under `<output_dir>/staging` and tables are stored under `<output_dir>/warehouse`.
If a load fails validation or an input is missing, the job logs it and returns the table unchanged.

Database jobs connect to `url`, falling back to the `spark.cohortlens.jdbcUrl` setting. In local
mode, an embedded database is used if neither is set.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cohortlens.functions.csv_text import empty_to_null
from cohortlens.functions.numbers import is_finite
from cohortlens.plans import loads, published, refresh
from cohortlens.plans.journal import Journal
from cohortlens.plans.published import (
    REPORT_PIPELINES,
    DIFFICULTY_PIPELINE,
    MEAN_SCORES_PIPELINE,
    PASS_RATES_PIPELINE,
    ReportPipeline,
)
from cohortlens.reports import standard
from cohortlens.schemas import ASSESSMENT_ID, ASSESSMENT_CATALOG_SCHEMA, select_fields
from cohortlens.sinks.exports import export_csv
from cohortlens.sinks.jdbc import JdbcWarehouse, embedded_warehouse
from cohortlens.sinks.single_file import LINE_END, export_csv_file
from cohortlens.sinks.warehouse import (
    CatalogWarehouse,
    FolderWarehouse,
    TableSpec,
    Warehouse,
)
from cohortlens.sources.csv_files import read_csv_with_inferred_schema
from cohortlens.sources.quoted_csv import read_exported_csv, read_staged_csv
from cohortlens.sources.tables import TableReader
from cohortlens.workspace import materialise_as_parquet, resolve_output_folder

log = logging.getLogger(__name__)

JDBC_URL_SETTING = "spark.cohortlens.jdbcUrl"


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three warehouse tables from the zip archives and return their audit."""
    output_root = resolve_output_folder(spark, output_dir)
    archives = TableReader(spark, data_dir).archives
    warehouse = _get_folder_warehouse(spark, output_root)
    try:
        return refresh.refresh(
            archives, f"{output_root}/landing", f"{output_root}/staging", warehouse
        ).audit
    except refresh.MissingInput as error:
        log.error("%s", error)
    for pipeline in REPORT_PIPELINES:
        warehouse.create(pipeline.table)
    return refresh.audit(warehouse)


def warehouse_plain_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pass_marks: Sequence[float] = (60, 50, 40),
) -> DataFrame:
    """Publish the pass rates at each pass mark in turn, then read them as plain Parquet."""
    tables = TableReader(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    for pass_mark in pass_marks:
        report = standard.pass_rates(tables.submissions, tables.enrolments, pass_mark)
        _run_load_and_read(
            partial(loads.publish, report),
            PASS_RATES_PIPELINE.table,
            _get_folder_warehouse(spark, output_root),
            times=1,
        )
    return spark.read.parquet(
        _get_folder_warehouse(spark, output_root).address(
            PASS_RATES_PIPELINE.table.name
        )
    )


def warehouse_row_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all three reports from the source tables and return the stored row counts."""
    output_root = resolve_output_folder(spark, output_dir)
    return _publish_all_reports(
        spark, data_dir, output_root, _get_folder_warehouse(spark, output_root)
    )


def catalog_row_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish all three reports as catalog tables and query their row counts by table name."""
    output_root = resolve_output_folder(spark, output_dir)
    warehouse = CatalogWarehouse(
        spark, f"{output_root}/warehouse", database or f"cohortlens_{uuid.uuid4().hex}"
    )
    return _publish_all_reports(spark, data_dir, output_root, warehouse)


def mean_scores_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, times: int = 2
) -> DataFrame:
    """Stage the mean scores and load `student_mean_scores` idempotently."""
    return _stage_and_load(
        _report(spark, data_dir, MEAN_SCORES_PIPELINE),
        MEAN_SCORES_PIPELINE,
        output_dir,
        times,
    )


def pass_rates_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, times: int = 2
) -> DataFrame:
    """Stage the pass rates and load `module_pass_rates` idempotently."""
    return _stage_and_load(
        _report(spark, data_dir, PASS_RATES_PIPELINE),
        PASS_RATES_PIPELINE,
        output_dir,
        times,
    )


def assessment_difficulty_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, times: int = 2
) -> DataFrame:
    """Stage the difficulty ratings and load `assessment_difficulty` idempotently."""
    return _stage_and_load(
        _report(spark, data_dir, DIFFICULTY_PIPELINE),
        DIFFICULTY_PIPELINE,
        output_dir,
        times,
    )


def difficulty_load_custom_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_range: Sequence[float] = (1, 110),
    min_submissions: int = 1,
    bounds: Sequence[float] = (45, 65),
) -> DataFrame:
    """Load the difficulty table with custom limits, keeping assessments too small for a stddev."""
    submissions = TableReader(spark, data_dir).submissions
    report = standard.assessment_difficulty(
        submissions, score_range, min_submissions, bounds
    )
    return _stage_and_load(report, DIFFICULTY_PIPELINE, output_dir, times=1)


def publish_mean_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `student_mean_scores` directly, without CSV staging."""
    return _publish_report(spark, data_dir, output_dir, MEAN_SCORES_PIPELINE)


def publish_pass_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `module_pass_rates` directly, without CSV staging."""
    return _publish_report(spark, data_dir, output_dir, PASS_RATES_PIPELINE)


def publish_difficulty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `assessment_difficulty` directly, without CSV staging."""
    return _publish_report(spark, data_dir, output_dir, DIFFICULTY_PIPELINE)


def warehouse_database_round_trip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    times: int = 2,
) -> DataFrame:
    """Publish the mean scores to a database in one transaction and read them back.

    NaN and infinite means are filtered out because not every database supports them.
    """
    warehouse = _get_jdbc_warehouse(spark, url, properties)
    report = _report(spark, data_dir, MEAN_SCORES_PIPELINE).filter(
        is_finite(col("mean_score"))
    )
    spec = published.WIDE_MEAN_SCORES_SPEC
    text_df = materialise_as_parquet(report).select(*loads.to_text_columns(spec))
    for _ in range(times):
        loads.load_text(text_df, spec, warehouse)
    return warehouse.read(spec)


def database_publish_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish all three reports to a database and return row counts computed by the database."""
    output_root = resolve_output_folder(spark, output_dir)
    return _publish_all_reports(
        spark, data_dir, output_root, _get_jdbc_warehouse(spark, url, properties)
    )


def database_range_scan(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy all scores to a database, then compute difficulty from a range-partitioned read."""
    warehouse = _get_jdbc_warehouse(spark, url, properties)
    spec = published.SUBMISSION_SCORES_SPEC
    warehouse.create(spec)
    warehouse.replace(spec, TableReader(spark, data_dir).submissions)
    return standard.assessment_difficulty(warehouse.read(spec))


def report_single_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each report as a single file, `<output_dir>/<name>/<name>_data.csv`, and read it back.

    `count_sum` is the total of each report's count column: pairs, students or scores.
    """
    output_root = resolve_output_folder(spark, output_dir)
    summaries = []
    for pipeline, count_col in zip(
        REPORT_PIPELINES, ("num_assessments", "total_students", "num_submissions")
    ):
        report = _report(spark, data_dir, pipeline)
        path = f"{output_root}/{pipeline.file}"
        export_csv_file(report, path)
        summaries.append(
            read_exported_csv(spark, path, report.schema, LINE_END).agg(
                lit(pipeline.file).alias("path"),
                count("*").alias("records"),
                coalesce(F.sum(count_col), lit(0)).alias("count_sum"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def catalog_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full catalog, including multiline titles, as one CSV file and read it back."""
    path = f"{resolve_output_folder(spark, output_dir)}/assessment_catalog.csv"
    export_csv_file(TableReader(spark, data_dir).catalog, path)
    return read_exported_csv(spark, path, ASSESSMENT_CATALOG_SCHEMA, LINE_END)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog, including free-text titles, as CSV and read it back."""
    schema = select_fields(
        ASSESSMENT_CATALOG_SCHEMA,
        ASSESSMENT_ID,
        "code_module",
        "due_day",
        "weight",
        "title",
    )
    path = _stage_report(
        TableReader(spark, data_dir).catalog.select(*schema.names),
        "catalog",
        output_dir,
    )
    numeric_cols = (ASSESSMENT_ID, "due_day", "weight")
    return read_staged_csv(spark, path, schema.names).withColumns(
        {
            name: empty_to_null(col(name)).cast(schema[name].dataType)
            for name in numeric_cols
        }
    )


def staged_cohort_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the codes and counts in the staged pass rates as the raw strings a load receives."""
    spec = PASS_RATES_PIPELINE.table
    return _stage_and_read_text(
        spark, data_dir, output_dir, PASS_RATES_PIPELINE
    ).select(*spec.names[:-1])


def loadable_cohort_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the staged cohorts that have every field required by `module_pass_rates`."""
    spec = PASS_RATES_PIPELINE.table
    text_df = _stage_and_read_text(spark, data_dir, output_dir, PASS_RATES_PIPELINE)
    return text_df.filter(loads.has_required_fields(spec)).select(*spec.names[:-1])


def typed_mean_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the staged mean scores and cast them to the target schema, ready to load."""
    text_df = _stage_and_read_text(spark, data_dir, output_dir, MEAN_SCORES_PIPELINE)
    return loads.validate_and_cast(text_df, published.WIDE_MEAN_SCORES_SPEC)


def staged_spreads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each assessment's staged stddev as a number, or null if it has only one score."""
    spec = DIFFICULTY_PIPELINE.table
    report = standard.assessment_difficulty(
        TableReader(spark, data_dir).submissions, min_submissions=1
    )
    text_df = read_staged_csv(
        spark, _stage_report(report, spec.name, output_dir), spec.names
    )
    return loads.validate_and_cast(text_df, spec).select(
        ASSESSMENT_ID, "score_stddev", "num_submissions"
    )


def staged_difficulty_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the difficulty ratings and read them back with schema inference."""
    path = _stage_report(
        _report(spark, data_dir, DIFFICULTY_PIPELINE),
        DIFFICULTY_PIPELINE.table.name,
        output_dir,
    )
    return read_csv_with_inferred_schema(spark, path)


def _report(spark: SparkSession, data_dir: str, pipeline: ReportPipeline) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return pipeline.report(tables.submissions, tables.enrolments)


def _get_jdbc_warehouse(
    spark: SparkSession, url: str | None, properties: Mapping[str, str] | None
) -> JdbcWarehouse:
    url = url or spark.conf.get(JDBC_URL_SETTING, None)
    return JdbcWarehouse(spark, url, properties) if url else embedded_warehouse(spark)


def _get_folder_warehouse(spark: SparkSession, output_root: str) -> FolderWarehouse:
    return FolderWarehouse(spark, f"{output_root}/warehouse")


def _stage_report(report: DataFrame, name: str, output_dir: str | None) -> str:
    path = f"{resolve_output_folder(report.sparkSession, output_dir)}/staging/{name}"
    export_csv(report, path)
    return path


def _stage_and_read_text(
    spark: SparkSession, data_dir: str, output_dir: str | None, pipeline: ReportPipeline
) -> DataFrame:
    path = _stage_report(
        _report(spark, data_dir, pipeline), pipeline.table.name, output_dir
    )
    return read_staged_csv(spark, path, pipeline.table.names)


def _stage_and_load(
    report: DataFrame, pipeline: ReportPipeline, output_dir: str | None, times: int
) -> DataFrame:
    spark = report.sparkSession
    output_root = resolve_output_folder(spark, output_dir)
    load_fn = partial(
        loads.load_staged,
        spark,
        _stage_report(report, pipeline.table.name, output_root),
    )
    return _run_load_and_read(
        load_fn, pipeline.table, _get_folder_warehouse(spark, output_root), times
    )


def _publish_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, pipeline: ReportPipeline
) -> DataFrame:
    warehouse = _get_folder_warehouse(spark, resolve_output_folder(spark, output_dir))
    load_fn = partial(loads.publish, _report(spark, data_dir, pipeline))
    return _run_load_and_read(load_fn, pipeline.table, warehouse, times=1)


def _run_load_and_read(
    load_fn: Callable[[TableSpec, Warehouse], None],
    spec: TableSpec,
    warehouse: Warehouse,
    times: int,
) -> DataFrame:
    try:
        for _ in range(times):
            load_fn(spec, warehouse)
    except loads.LoadValidationError as error:
        log.error("%s", error)
    return warehouse.read(spec)


def _publish_all_reports(
    spark: SparkSession, data_dir: str, output_root: str, warehouse: Warehouse
) -> DataFrame:
    tables = TableReader(spark, data_dir)
    staging_dir = f"{output_root}/staging"
    journal = Journal(spark, f"{staging_dir}/runs/{uuid.uuid4().hex}")
    refresh.publish_reports(
        tables.submissions, tables.enrolments, staging_dir, warehouse, journal
    )
    return refresh.row_counts(
        warehouse, [pipeline.table.name for pipeline in REPORT_PIPELINES]
    )
