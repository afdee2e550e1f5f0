"""Writers for the landing folder, a flat folder with the latest delivered version of each CSV file.

Each file is copied by a single task, unless it is larger than `spark.cohortlens.fileBlockBytes` and
uncompressed at the source, in which case it is copied in parallel by byte range.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct

from cohortlens.functions.paths import LANDED_SUFFIX, base_name, sanitize_path
from cohortlens.operators.joins import skew_join
from cohortlens.session import get_file_block_bytes, spread
from cohortlens.sinks.assembly import assemble_files
from cohortlens.sinks.exports import export_csv
from cohortlens.sources.archives import (
    MEMBER_KEY,
    SPLIT_COLUMNS,
    in_ranges,
    inspect_archives,
    map_members,
)
from cohortlens.sources.folders import Folder
from cohortlens.sources.trees import find_files
from cohortlens.tasks import files, zips
from cohortlens.tasks.batches import map_files
from cohortlens.workspace import materialise_as_parquet

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "file_name string, archive_name string, member_path string, size_bytes bigint, sha256 string"
# Archive names start with the export date, so the maximum origin identifies the latest export.
ORIGIN_COLUMNS = MEMBER_KEY


@dataclass(frozen=True)
class LandingResult:
    """The written `files` (see `MANIFEST_SCHEMA`) and the corrupt archives skipped (`damaged`)."""

    files: DataFrame
    damaged: DataFrame

    def report_damage(self, path: str) -> None:
        """Export the list of corrupt archives and log a warning if there are any."""
        export_csv(self.damaged, path)
        if count := self.damaged.count():
            log.warning("%d damaged archive(s) were not landed; see %s", count, path)


def deduplicate_by_file_name(members: DataFrame) -> DataFrame:
    """Return the latest archive member, by `ORIGIN_COLUMNS`, for each landing `file_name`."""
    return (
        members.filter(col("landing_name").isNotNull())
        .groupBy(col("landing_name").alias("file_name"))
        .agg(F.max(struct(*ORIGIN_COLUMNS, *SPLIT_COLUMNS)).alias("origin"))
        .select("file_name", "origin.*")
    )


def land_csv_members(
    archives: DataFrame,
    folder: str,
    landed: DataFrame | None = None,
    exclude_prefix: str | None = None,
    all_checksums: bool = True,
) -> LandingResult:
    """Extract the CSV members of `archives`, unchanged, into `folder` under their base names.

    Files with the same name are overwritten and nothing is deleted. If the previous manifest is
    passed as `landed`, a file is overwritten only by a member with a later origin. Corrupt archives
    are skipped, but a failed copy fails the job. Files whose names start with `exclude_prefix` are
    also skipped. If `all_checksums` is false, files copied by byte range are not read back to
    compute their `sha256`, a step that cannot be parallelised within a file.
    """
    contents = inspect_archives(archives)
    selected_members = deduplicate_by_file_name(contents.members)
    if exclude_prefix:
        selected_members = selected_members.filter(
            ~col("file_name").startswith(exclude_prefix)
        )
    if landed is not None:
        existing_origins = landed.select(
            "file_name", struct(*ORIGIN_COLUMNS).alias("held")
        )
        is_newer = col("held").isNull() | (struct(*ORIGIN_COLUMNS) > col("held"))
        selected_members = materialise_as_parquet(
            selected_members.join(existing_origins, "file_name", "left")
            .filter(is_newer)
            .drop("held")
        )
    return LandingResult(
        _copy_members(selected_members, folder, all_checksums), contents.damaged
    )


def extract_archive_tree(
    archives: DataFrame, root: str, subfolder: Column
) -> LandingResult:
    """Extract each archive into its `subfolder` of `root`, preserving the folder structure.

    `subfolder` is an expression over `archives`. Member paths are sanitised to prevent traversal
    outside it; if sanitised paths collide, the last member is used. Existing files are overwritten
    and nothing is deleted.
    """
    contents = inspect_archives(archives)
    destinations = archives.select(
        "archive_name", sanitize_path(subfolder).alias("subfolder")
    )
    path = sanitize_path(col("member_path"))
    selected_members = (
        skew_join(contents.members.filter(path != ""), destinations, "archive_name")
        .groupBy(sanitize_path(concat_ws("/", "subfolder", path)).alias("file_name"))
        .agg(
            F.max(struct("archive_name", "entry", "member_path", *SPLIT_COLUMNS)).alias(
                "origin"
            )
        )
        .select("file_name", "origin.*")
    )
    return LandingResult(_copy_members(selected_members, root), contents.damaged)


def land_csv_tree(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Recursively copy the CSV files in `root`, unchanged, into `folder` under their base names.

    If base names collide, only the file whose path sorts last is copied and flagged as `landed`.
    Returns one row per file found, with its `path`, `size_bytes` and `sha256`.
    """
    path = col("path")
    is_large = col("length") > get_file_block_bytes(spark)
    source_files = find_files(spark, root, LANDED_SUFFIX).withColumn(
        "file_name", base_name(path)
    )
    max_paths = source_files.groupBy("file_name").agg(F.max(path).alias("best"))
    flagged_files = skew_join(source_files, max_paths, "file_name").withColumn(
        "landed", path == col("best")
    )
    tasks = flagged_files.filter(~(is_large & col("landed"))).select(
        "location", "path", "landed"
    )
    target = Folder(spark, folder).create()
    with target.drafts() as prefix:
        copy_fn = partial(files.land_found, target.location, prefix)
        schema = "path string, size_bytes bigint, sha256 string, landed boolean"
        manifest = materialise_as_parquet(map_files(spread(tasks), copy_fn, schema))
    if source_files.filter(is_large).isEmpty():
        return manifest
    large_files = materialise_as_parquet(
        flagged_files.filter(is_large & col("landed")).withColumn("start", lit(0))
    )
    return manifest.unionByName(
        _copy_byte_ranges(large_files, folder).select(*manifest.columns)
    )


def _copy_members(
    members: DataFrame, folder: str, all_checksums: bool = True
) -> DataFrame:
    target = Folder(members.sparkSession, folder).create()
    flagged_members = members.withColumn("in_ranges", in_ranges(members.sparkSession))
    with target.drafts() as prefix:
        copy_fn = partial(zips.copy_members, target.location, prefix)
        copy_results = materialise_as_parquet(
            map_members(
                flagged_members,
                copy_fn,
                f"{MANIFEST_SCHEMA}, location string, start bigint",
            )
        )
    needs_range_copy = col("start").isNotNull()
    manifest = copy_results.filter(~needs_range_copy).drop("location", "start")
    large_files = (
        copy_results.filter(needs_range_copy)
        .drop("sha256")
        .withColumnRenamed("size_bytes", "length")
    )
    if large_files.isEmpty():
        return manifest
    return manifest.unionByName(
        _copy_byte_ranges(large_files, folder, all_checksums).select(*manifest.columns)
    )


def _copy_byte_ranges(
    sources: DataFrame, folder: str, checksums: bool = True
) -> DataFrame:
    """Copy `length` bytes from `start` in `location` to each `file_name`; add size and checksum."""
    byte_ranges = sources.withColumn("offset", lit(0).cast("bigint"))
    return sources.join(assemble_files(byte_ranges, folder, checksums), "file_name")


def compute_file_checksums(file_names: DataFrame, folder: str) -> DataFrame:
    """Compute `size_bytes` and `sha256` from the current content of each `file_name` in `folder`."""
    location = Folder(file_names.sparkSession, folder).location
    return map_files(
        file_names.select("file_name"),
        partial(files.read_digest, location),
        "file_name string, size_bytes bigint, sha256 string",
    )
