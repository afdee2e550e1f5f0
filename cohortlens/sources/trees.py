"""Distributed file listing for a directory tree.

Spark's built-in listing skips empty files and names that start with `_` or `.`, any of which may
appear in a delivery, so this module lists the tree in Spark tasks. Each task walks a small subtree
completely; for a large one it returns the remaining folders, which are redistributed in the next
round. On a mounted disk, listing is paginated so a folder may hold any number of files. Beyond the
first page, the slow step of looking up file sizes is distributed across all tasks.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, substring, when

from cohortlens.functions.paths import base_name
from cohortlens.session import get_shuffle_partitions, spread
from cohortlens.sources.folders import Folder
from cohortlens.tasks import files
from cohortlens.tasks.batches import map_files
from cohortlens.workspace import materialise_as_parquet

LISTING_PAGE_SIZE = 5000
# Small enough to list sequentially, even when each folder needs a request to a remote store.
MAX_WALKED_SUBFOLDERS = 64

_ENTRY_SCHEMA = "location string, length bigint, is_folder boolean"


def find_files(
    spark: SparkSession, root: str, suffix: str, page_entries: int = LISTING_PAGE_SIZE
) -> DataFrame:
    """Return `location`, `length` and relative `path` for each file under `root` ending in `suffix`.

    `root` may also be a single file. Files are never opened. Raises if a folder cannot be listed.
    """
    root_location = Folder(spark, root).location
    location = col("location")
    is_folder = col("is_folder")
    is_unsized = ~is_folder & col("length").isNull()
    walk = partial(files.walk, suffix, page_entries, MAX_WALKED_SUBFOLDERS)
    folders = spark.range(1, numPartitions=1).select(
        lit(root_location).alias("location")
    )
    listings = []
    while True:
        entries = materialise_as_parquet(
            map_files(folders, walk, _ENTRY_SCHEMA, page_entries)
        )
        n_folders, n_unsized = entries.agg(
            *map(count_if, (is_folder, is_unsized))
        ).first()
        listings.append(entries.filter(~is_folder & ~is_unsized))
        if n_unsized:
            unsized = spread(entries.filter(is_unsized).select(location), "location")
            listings.append(
                materialise_as_parquet(
                    map_files(unsized, files.measure, _ENTRY_SCHEMA, page_entries)
                )
            )
        if not n_folders:
            break
        folders = entries.filter(is_folder).select(location)
        folders = folders.repartition(min(n_folders, get_shuffle_partitions(spark)))
    relative_path = substring(location, len(root_location.rstrip("/")) + 2, 2**31 - 1)
    path = when(location == root_location, base_name(location)).otherwise(relative_path)
    return reduce(DataFrame.unionByName, listings).select(
        "location", "length", path.alias("path")
    )
