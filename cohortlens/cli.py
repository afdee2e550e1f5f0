"""Command-line interface: `refresh` runs the pipeline, `audit` counts rows, `run` runs one job."""

from __future__ import annotations

import argparse
import ast
import inspect
import json
import logging
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cohortlens import registry
from cohortlens.plans.published import REPORT_PIPELINES
from cohortlens.plans.refresh import MissingInput, refresh, row_counts
from cohortlens.session import build_session
from cohortlens.sinks.jdbc import JdbcWarehouse
from cohortlens.sinks.stored import TableNotFoundError
from cohortlens.sinks.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse
from cohortlens.sources.archives import find_archives

RETRY_DELAY_SECONDS = 300


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="show every job").set_defaults(
        command=_list_command
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of tables"
    )
    run_parser.add_argument("job", choices=registry.get_all_jobs(), metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    run_parser.add_argument(
        "--save", help="new Parquet folder for the result; else 20 rows are shown"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as output_dir=/reports or pass_mark=50",
    )
    run_parser.set_defaults(command=_run_command)

    refresh_parser = subparsers.add_parser(
        "refresh", help="go from zipped drops to the warehouse tables"
    )
    refresh_parser.add_argument(
        "--archives", required=True, help="a zip file, or a folder with zip files"
    )
    refresh_parser.add_argument(
        "--landing", required=True, help="folder for the landed CSV files"
    )
    refresh_parser.add_argument(
        "--staging", required=True, help="folder for staged reports and run records"
    )
    _add_warehouse_options(refresh_parser)
    refresh_parser.add_argument(
        "--single-files", action="store_true", help="stage each report as one file"
    )
    refresh_parser.add_argument(
        "--resume", metavar="RUN_ID", help="carry on a run that was stopped"
    )
    refresh_parser.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before a failed task is tried again (default %(default)s)",
    )
    refresh_parser.set_defaults(command=_refresh_command)

    audit_parser = subparsers.add_parser(
        "audit", help="count the rows of published tables where they are"
    )
    _add_warehouse_options(audit_parser)
    published_tables = [pipeline.table.name for pipeline in REPORT_PIPELINES]
    audit_parser.add_argument(
        "tables", nargs="*", default=published_tables, help="default: the three reports"
    )
    audit_parser.set_defaults(command=_audit_command)
    return parser


def _add_warehouse_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="folder of the tables, or a JDBC URL"
    )
    command.add_argument(
        "--database", help="catalog database that names the folder's tables"
    )
    command.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user and password"
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _list_command(options: argparse.Namespace) -> int:
    for package in registry.PACKAGES:
        print(package)
        for name, job in registry.get_package_jobs(package).items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_command(options: argparse.Namespace) -> int:
    job = registry.get_all_jobs()[options.job]
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for name, raw_value in options.set:
        if name not in parameters:
            raise SystemExit(
                f"{options.job} takes {', '.join(parameters) or 'no parameters'}"
            )
        is_string = parameters[name].annotation in ("str", "str | None")
        job_kwargs[name] = raw_value if is_string else ast.literal_eval(raw_value)
    result = job(build_session(), options.data, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)
    return 0


def _refresh_command(options: argparse.Namespace) -> int:
    spark = build_session()
    run_id = options.resume or uuid.uuid4().hex
    print(f"Run {run_id}", flush=True)
    archives = find_archives(spark, options.archives)
    warehouse = _create_warehouse(spark, options)
    errors = []
    try:
        result = refresh(
            archives,
            options.landing,
            options.staging,
            warehouse,
            run_id,
            options.retry_delay,
            single_files=options.single_files,
        )
    except MissingInput as exc:
        result, errors = exc.outcome, [str(exc)]
    result.audit.show(truncate=False)
    errors += result.refused.values()
    for error in errors:
        print(error)
    return 1 if errors else 0


def _audit_command(options: argparse.Namespace) -> int:
    try:
        counts = row_counts(_create_warehouse(build_session(), options), options.tables)
    except TableNotFoundError as exc:
        print(exc)
        return 1
    counts.show(len(options.tables), truncate=False)
    return 0


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.warehouse.startswith("jdbc:"):
        properties_path = options.jdbc_properties
        return JdbcWarehouse(
            spark,
            options.warehouse,
            json.loads(properties_path.read_text()) if properties_path else {},
        )
    if options.database:
        return CatalogWarehouse(spark, options.warehouse, options.database)
    return FolderWarehouse(spark, options.warehouse)
