"""Split files into byte ranges so that multiple tasks can read one file in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    substring_index,
    when,
)

from cohortlens.session import get_file_block_bytes, spread

# File extensions that Hadoop treats as compressed.
_COMPRESSED_EXTENSIONS = (
    "gz",
    "gzip",
    "bz2",
    "deflate",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)
COMPRESSED_FILES_GLOB = f"*.{{{','.join(_COMPRESSED_EXTENSIONS)}}}"


def is_compressed(path_col: str) -> Column:
    """Return a predicate for compressed files, which are treated as non-splittable."""
    return substring_index(path_col, ".", -1).isin(*_COMPRESSED_EXTENSIONS)


def in_ranges(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per byte range (`start` to `end`) and repartition the result.

    `files_df` must have `location` and `size`. A compressed file is one range with a null `end`.
    """
    block_bytes = get_file_block_bytes(files_df.sparkSession)
    size = col("size")
    is_unsplittable = is_compressed("location")
    max_offset = when(is_unsplittable | (size == 0), 0).otherwise(size - 1)
    ranges_df = files_df.withColumn(
        "start", explode(sequence(lit(0), max_offset, lit(block_bytes)))
    )
    return spread(
        ranges_df.withColumn(
            "end", when(~is_unsplittable, least(col("start") + block_bytes, size))
        )
    )
