"""Discovery of the library's jobs and their reference SQL.

A *job* is a public function in a package's `jobs` module. It takes a session and a data folder
and returns a DataFrame. If a job has an equivalent DuckDB query, that query is stored in the
package's `sql` folder under the job's name, and the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "ingest",
    "reports",
    "plans",
    "quality",
    "upkeep",
    "privacy",
    "students",
    "cohorts",
    "assessments",
    "estimates",
    "models",
    "streaming",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs keyed by name, in definition order."""
    module = import_module(f"cohortlens.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to `job`, or None if there is none.

    The query expects views named after the input tables.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
