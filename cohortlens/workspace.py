"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results go there, not to executors' disks, so that they outlive a lost executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.folders import Folder, Subfolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_folders: ContextVar[list[Subfolder] | None] = ContextVar(
    "short_lived", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with no separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's shared checkpoint folder. Must be configured outside local mode."""
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cohortlens-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/job-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path under the shared folder for intermediate files."""
    subfolder = Folder(spark, get_shared_folder(spark)).new_subfolder()
    if (tracked_folders := _temp_folders.get()) is not None:
        tracked_folders.append(subfolder)
    return subfolder.location


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialise`, but write Parquet for accurate size statistics and column pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the temporary tables and scratch files this thread wrote in the block.

    Intended for work that repeats indefinitely, such as streaming micro-batches.
    """
    tracked_folders: list[Subfolder] = []
    token = _temp_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for subfolder in tracked_folders:
            subfolder.discard()
