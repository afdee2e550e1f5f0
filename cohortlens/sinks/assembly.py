"""Parallel assembly of large files from byte ranges of other files.

Each file is split into blocks of `spark.cohortlens.fileBlockBytes`. On a mounted disk, tasks write
their blocks concurrently to one hidden staging file. On a store with zero-copy concatenation, such
as HDFS, each task writes a part file and the store concatenates them. Other stores allow only one
writer per file, so the file is written as a single block. The staging file is renamed once it is
complete, and no file content passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)

from cohortlens.session import get_file_block_bytes, spread
from cohortlens.sources.folders import Folder
from cohortlens.tasks import blocks
from cohortlens.tasks.batches import map_files
from cohortlens.workspace import materialise_as_parquet

_UNBOUNDED_BLOCK_BYTES = 2**61


def assemble_files(
    byte_ranges: DataFrame, folder: str, checksums: bool = True
) -> DataFrame:
    """Write or overwrite files in `folder` and return their `file_name`, `size_bytes` and `sha256`.

    Each row of `byte_ranges` copies `length` bytes from position `start` in `location` to `offset`
    in `file_name`. The ranges must cover the whole output file. `byte_ranges` is read several
    times, so it should be materialised. Hashing a file cannot be parallelised, so with `checksums`
    each file is read back by a single task.
    """
    spark = byte_ranges.sparkSession
    target = Folder(spark, folder).create()
    supports_parallel_writes = target.mounted_at or target.joins_files()
    block_bytes = (
        get_file_block_bytes(spark)
        if supports_parallel_writes
        else _UNBOUNDED_BLOCK_BYTES
    )
    with target.drafts() as prefix:
        staging_ranges = byte_ranges.withColumn(
            "draft", concat(lit(prefix), sha2("file_name", 256))
        )
        files_df = staging_ranges.groupBy("draft", "file_name").agg(
            F.sum("length").alias("size")
        )
        blocks_df = _split_into_blocks(staging_ranges, block_bytes)
        if target.mounted_at:
            _run_file_tasks(
                files_df.select("draft"), partial(blocks.open_draft, target.location)
            )
            _run_file_tasks(
                spread(blocks_df), partial(blocks.write_into_draft, target.location)
            )
        else:
            _write_and_concat_blocks(target, files_df, blocks_df, block_bytes)
        commit_file = partial(blocks.finish, target.location, checksums)
        schema = "file_name string, size_bytes bigint, sha256 string"
        return materialise_as_parquet(
            map_files(spread(files_df) if checksums else files_df, commit_file, schema)
        )


def _split_into_blocks(byte_ranges: DataFrame, block_bytes: int) -> DataFrame:
    """Split byte ranges at block boundaries into sorted `pieces` per `draft` and block `offset`."""
    offset = col("offset")
    block_start = col("block")
    end = offset + col("length")
    last_byte = greatest(offset, end - 1)
    block_offsets = sequence(offset - offset % block_bytes, last_byte, lit(block_bytes))
    clipped_offset = greatest(offset, block_start)
    clipped_range = struct(
        clipped_offset.alias("offset"),
        "location",
        (col("start") + clipped_offset - offset).alias("start"),
        (least(end, block_start + block_bytes) - clipped_offset).alias("length"),
    )
    return (
        byte_ranges.withColumn("block", explode(block_offsets))
        .groupBy("draft", "block")
        .agg(sort_array(collect_list(clipped_range)).alias("pieces"))
        .withColumnRenamed("block", "offset")
    )


def _write_and_concat_blocks(
    target: Folder, files_df: DataFrame, blocks_df: DataFrame, block_bytes: int
) -> None:
    # Single-block files need no concatenation, so they are written directly to the staging file.
    multipart_files = files_df.filter(col("size") > block_bytes).select("draft", "size")
    part_name = concat_ws(".", "draft", when(col("size").isNotNull(), col("offset")))
    parts_df = blocks_df.join(multipart_files, "draft", "left").select(
        "draft", part_name.alias("part"), "pieces"
    )
    _run_file_tasks(spread(parts_df), partial(blocks.write_part, target.location))
    for staging_name, size in multipart_files.toLocalIterator():
        target.join_files(
            staging_name,
            [f"{staging_name}.{offset}" for offset in range(0, size, block_bytes)],
        )


def _run_file_tasks(tasks: DataFrame, task_fn: Callable[..., Iterable[tuple]]) -> None:
    map_files(tasks, task_fn, "draft string").write.save(format="noop", mode="append")
