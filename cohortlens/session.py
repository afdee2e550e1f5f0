"""Spark session setup and tuning for these jobs. Every job also runs on any other session."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FILE_BLOCK_SETTING = "spark.cohortlens.fileBlockBytes"
DEFAULT_FILE_BLOCK_BYTES = 128 * 2**20
TASK_ROWS_SETTING = "spark.cohortlens.taskRows"
DEFAULT_TASK_ROWS = 500_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Approximate size of a row of IDs and marks in a compressed shuffle file.
_SHUFFLED_ROW_BYTES = 16

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("cohortlens").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily size partitions so each task gets about `spark.cohortlens.taskRows` of `rows`.

    Spark sizes tasks by compressed bytes, but narrow rows take ten times that space in a sort or
    hash table. This scales the task count with the row count to keep task size bounded. `rows` is
    counted, so it should be materialised. Byte sizes already set on the session are preserved, and
    all settings are restored on exit.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_tasks = math.ceil(rows.count() / rows_per_task)
    original_partitions = get_shuffle_partitions(spark)
    bytes_per_task = rows_per_task * _SHUFFLED_ROW_BYTES
    partition_settings = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(bytes_per_task),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            4 * bytes_per_task
        ),
    }
    with defaults_set(spark, partition_settings):
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, max(num_tasks, original_partitions))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame whose rows are expensive to process.

    The explicit partition count stops Spark from coalescing the small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def get_file_block_bytes(spark: SparkSession) -> int:
    """Return the number of bytes of a large file that each task reads or writes."""
    return int(spark.conf.get(FILE_BLOCK_SETTING, str(DEFAULT_FILE_BLOCK_BYTES)))
