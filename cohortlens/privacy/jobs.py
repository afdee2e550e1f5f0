"""Jobs that export records to `output_dir` for external release."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortlens.privacy.release import Release
from cohortlens.sources.tables import TableReader
from cohortlens.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
RELEASE_SECRET_SETTING = "spark.cohortlens.releaseSecret"
DEMO_SECRET = "release-2025"


def research_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Export pseudonymised enrolments and scores, with rare demographics suppressed.

    The secret is `key` or the `spark.cohortlens.releaseSecret` setting. The fallback is a public
    demo key, for trial runs only: anyone with the key can brute-force the student IDs.
    """
    key = spark.conf.get(RELEASE_SECRET_SETTING, DEMO_SECRET) if key is None else key
    if key == DEMO_SECRET:
        log.warning(
            "This release is made with the trial key and must not be handed out"
        )
    tables = TableReader(spark, data_dir)
    release = Release(spark, resolve_output_folder(spark, output_dir))
    release.publish(tables.enrolments, tables.submissions, key)
    return release.summary()
