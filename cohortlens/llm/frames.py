"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, posexplode

from cohortlens.operators.joins import skew_join

BROADCAST_ROWS_SETTING = "spark.cohortlens.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a batch size.

    With Spark's 64 MB default, each worker holds several copies of a batch off-heap. The setting is
    not restored, because Spark only reads it when the caller triggers an action.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def is_held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the holdout fold of `n_folds`. False for null ids."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(1)


def get_quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns of `df` in order, backtick-quoted to handle special characters."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def sum_vectors(df: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum the arrays in `column` element-wise, collecting only the result to the driver.

    No array may be longer than `size`.
    """
    entries_df = df.select(posexplode(column).alias("place", "entry")).filter(
        col("entry") != 0
    )
    indices, sums = (
        c.to_numpy() for c in entries_df.groupBy("place").sum("entry").toArrow().columns
    )
    total = np.zeros(size, sums.dtype)
    total[indices] = sums
    return total


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value using cloudpickle, including the classes it uses from this package."""
    return spark.sparkContext.broadcast(_CloudPickleWrapper(value))


class _CloudPickleWrapper:
    """Unpickles to the wrapped value. A plain broadcast needs executors to import its classes."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def join_with_auto_broadcast(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join a wide `df` to a narrow, materialised `lookup_df`, avoiding a shuffle where possible.

    `lookup_df` is counted unless `table_rows` is given, and broadcast only if its size is within
    `spark.cohortlens.broadcastRows`. Otherwise, a skew join shuffles both sides and splits hot keys.
    """
    if (lookup_df.count() if table_rows is None else table_rows) <= broadcast_rows(
        df.sparkSession
    ):
        return df.join(broadcast(lookup_df), join_keys, how)
    return skew_join(df, lookup_df, join_keys, how)
