"""Read zip archives into DataFrames, in parallel on the executors.

An *archives* DataFrame has a unique `archive_name` and either the zip's bytes in `content` or a
file `location`, as returned by `find_archives`. Inline bytes are written to a file by the first
task to read them, so only names are shuffled. Files are opened in place and may be any size.

One task parses an archive's central directory into an offset index used by all later stages.
Entries are grouped into *splits* (the `share` column): contiguous runs of similar uncompressed
size. A compressed member must be read by one task; a large uncompressed one is read in byte ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from zipfile import ZIP_STORED

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    explode,
    format_string,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from cohortlens.functions.paths import landing_name
from cohortlens.session import get_file_block_bytes, spread
from cohortlens.sources.folders import Folder
from cohortlens.sources.trees import find_files
from cohortlens.tasks import zips
from cohortlens.tasks.batches import map_files
from cohortlens.workspace import materialise_as_parquet, new_scratch_path

SPLIT_BYTES_SETTING = "spark.cohortlens.archiveShareBytes"
DEFAULT_SPLIT_BYTES = 32 * 2**20
BLOCKS_PER_BATCH = 32

# The columns that identify a member, and those a task needs to open it.
MEMBER_KEY = ("archive_name", "member_path")
SPLIT_COLUMNS = ("location", "share", "extent")

_LINE_BLOCK_SCHEMA = "archive_name string, member_path string, header string, block int, lines array<string>"


def find_archives(spark: SparkSession, root: str) -> DataFrame:
    """List the zip files under `root`, named by relative path. `root` may also be a single file."""
    return find_files(spark, root, ".zip").withColumnRenamed("path", "archive_name")


@dataclass(frozen=True)
class ArchiveContents:
    """The result of inspecting a set of archives.

    `members` has `MEMBER_KEY`, `SPLIT_COLUMNS`, the `entry` index, `size_bytes`, `sha256` and
    `landing_name` for each file in a valid archive. `damaged` has `archive_name` and an error
    message in `damage` for each archive that cannot be read in full.
    """

    members: DataFrame
    damaged: DataFrame


def inspect_archives(
    archives_df: DataFrame, checksums: bool = False
) -> ArchiveContents:
    """Scan each archive once, recording member names, sizes and, optionally, `checksums`."""
    spark = archives_df.sparkSession
    split_bytes = int(spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES)))
    if "content" in archives_df.columns:
        files_df = archives_df.select("archive_name", "content")
        scratch_dir = Folder(spark, new_scratch_path(spark)).create()
        list_entries = partial(zips.store_and_list, scratch_dir.location)
    else:
        files_df = spread(archives_df.select("archive_name", "location"))
        list_entries = zips.list_entries
    list_entries = partial(list_entries, share_bytes=split_bytes, checksums=checksums)
    entries_df = materialise_as_parquet(
        map_files(files_df, list_entries, zips.ENTRY_SCHEMA)
    )
    needs_validation = col("size_bytes").isNull() & col("damage").isNull()
    if entries_df.filter(needs_validation).isEmpty():
        return _build_archive_contents(entries_df, in_shares=False)
    validated_df = _validate_splits(entries_df.filter(needs_validation), checksums)
    return _build_archive_contents(
        entries_df.filter(~needs_validation).unionByName(validated_df)
    )


def in_ranges(spark: SparkSession) -> Column:
    """Return a predicate for uncompressed members large enough to split across tasks."""
    method, compressed_size, size = (
        col("extent")[name] for name in ("method", "packed", "size")
    )
    return (
        (method == ZIP_STORED)
        & (compressed_size == size)
        & (size > get_file_block_bytes(spark))
    )


def map_members(
    members_df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    batch_size: int = 1000,
) -> DataFrame:
    """Apply `func` to each archive split, passing its members sorted by byte offset.

    `members_df` must have `MEMBER_KEY` and `SPLIT_COLUMNS`; other columns are passed through.
    """
    archive_cols = ("archive_name", "location")
    member_cols = [
        name for name in members_df.columns if name not in (*archive_cols, "extent")
    ]
    sorted_members = sort_array(collect_list(struct("extent", *member_cols))).alias(
        "members"
    )
    splits_df = (
        spread(members_df, *archive_cols, "share")
        .groupBy(*archive_cols, "share")
        .agg(sorted_members)
    )
    return map_files(splits_df.drop("share"), func, schema, batch_size)


def read_member_bytes(archives_df: DataFrame) -> DataFrame:
    """Read the `bytes` of every member of the valid archives, in `block`s of at most a megabyte."""
    members_df = inspect_archives(archives_df).members.select(
        *MEMBER_KEY, *SPLIT_COLUMNS
    )
    schema = "archive_name string, member_path string, block int, bytes binary"
    return map_members(members_df, zips.read_byte_blocks, schema, BLOCKS_PER_BATCH)


def read_line_blocks(members_df: DataFrame) -> DataFrame:
    """Read each member's `header` and data `lines`, in blocks distributed across partitions.

    Blank lines are skipped. A header-only member yields one empty block.
    """
    selected_df = members_df.select(*MEMBER_KEY, *SPLIT_COLUMNS)
    blocks_df = map_members(
        selected_df, zips.read_line_blocks, _LINE_BLOCK_SCHEMA, BLOCKS_PER_BATCH
    )
    return spread(blocks_df, *MEMBER_KEY, "block")


def _validate_splits(entries_df: DataFrame, checksums: bool) -> DataFrame:
    # Unlike a CRC, a SHA-256 digest cannot be combined from per-range results.
    use_ranges = lit(False) if checksums else in_ranges(entries_df.sparkSession)
    check_entries = partial(zips.check_entries, checksums=checksums)
    unsplit_df = map_members(
        entries_df.filter(~use_ranges), check_entries, zips.ENTRY_SCHEMA
    )
    return materialise_as_parquet(
        unsplit_df.unionByName(_validate_byte_ranges(entries_df.filter(use_ranges)))
    )


def _validate_byte_ranges(entries_df: DataFrame) -> DataFrame:
    block_bytes = get_file_block_bytes(entries_df.sparkSession)
    join_keys = ["archive_name", "entry"]
    size = col("extent.size")
    offsets = explode(sequence(lit(0), size - 1, lit(block_bytes)))
    ranges_df = spread(
        entries_df.select(*join_keys, "location", "extent", offsets.alias("skip"))
    )
    schema = "archive_name string, entry int, part bigint"
    crc_df = (
        map_files(ranges_df, partial(zips.crc_of_range, block_bytes), schema)
        .groupBy(*join_keys)
        .agg(bit_xor("part").alias("crc"))
    )
    crc_matches = col("crc").eqNullSafe(col("extent.crc"))
    error = when(
        ~crc_matches, format_string("BadZipFile: Entry %d is corrupt", "entry")
    )
    return (
        entries_df.join(crc_df, join_keys)
        .withColumns({"size_bytes": size, "damage": error})
        .drop("crc")
    )


def _build_archive_contents(
    validated_df: DataFrame, in_shares: bool = True
) -> ArchiveContents:
    corrupt_df = (
        validated_df.filter(col("damage").isNotNull())
        .groupBy("archive_name")
        .agg(F.min("damage").alias("damage"))
    )
    members_df = validated_df.filter(col("member_path").isNotNull()).drop("damage")
    if in_shares:
        members_df = members_df.join(corrupt_df, "archive_name", "left_anti")
    return ArchiveContents(
        members_df.withColumn("landing_name", landing_name(col("member_path"))),
        corrupt_df,
    )
