"""Check each job against its reference SQL, if any, on shared, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens.operators.ordered import HOT_GROUP_ROWS_SETTING
from cohortlens.registry import get_all_jobs, get_reference_sql
from tests import school
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}

# Force small tables through the large-scale code paths: skew handling and shuffle joins.
LARGE_SCALE_CONF = {
    HOT_GROUP_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd-as-if-huge", "empty"])
def comparisons(request, spark, shared_tables, odd_school, tmp_path_factory):
    """Compare the selected jobs on one dataset, concurrently for speed; return futures by name."""
    settings = LARGE_SCALE_CONF if request.param == "odd-as-if-huge" else {}
    if request.param == "empty":
        folder = school.write({}, tmp_path_factory.mktemp("empty"))
    else:
        folder = odd_school if settings else shared_tables(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name: str) -> None:
        assert_matches_sql(
            JOBS_WITH_SQL[name](spark, folder),
            get_reference_sql(JOBS_WITH_SQL[name]),
            folder,
        )

    for key, value in settings.items():
        spark.conf.set(key, value)
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(compare, name)
            for name in JOBS_WITH_SQL
            if name in selected
        }
    for key in settings:
        spark.conf.unset(key)
    return futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
