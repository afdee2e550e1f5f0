"""Skew-tolerant running totals and sliding windows over groups of any size.

A window processes each group in one task, so a shared account or a huge cohort would create a
straggler. Here small groups use a plain window. Hot groups are range-partitioned into chunks, each
chunk is windowed in its own task, and the totals of preceding chunks are added as offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cohortlens.operators.joins import null_safe_join
from cohortlens.session import get_shuffle_partitions
from cohortlens.workspace import materialise_as_parquet, materialise

HOT_GROUP_ROWS_SETTING = "spark.cohortlens.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

SEQ_COL = "seq"

_CHUNK_COL = "_chunk"
_BLOCK_COL = "_block"

SlidingWindowExprs = Callable[[WindowSpec], Mapping[str, Column]]


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def with_ordered_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
    nearby: SlidingWindowExprs | None = None,
    reach: int = 1,
    sized_by: DataFrame | None = None,
    merge_hot: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add `seq`, the 1-based row number within each group of `keys`, sorted by `order_by`.

    `order_by` must have no ties within a group, except between exact duplicates. Additional output
    columns are specified by name:

    - `running`: the cumulative sum of a non-null expression, including the current row.
    - `overall`: the sum of a non-null expression over the whole group.
    - `nearby`: given the ordered window, returns window expressions such as `lag` or a moving
      average that span at most `reach` preceding or following rows.

    Detecting hot groups takes one pass. If `df` is expensive to compute, set `sized_by` to a
    cheaper DataFrame with the same keys and at least as many rows per group.

    Duplicates of a row stay in one task. If there may be many, `merge_hot` should aggregate them.
    It is applied only to hot groups, so all other rows are still shuffled only once.
    """
    running = {SEQ_COL: lit(1).cast("bigint"), **(running or {})}
    overall = overall or {}

    def apply_plain_windows(groups_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        ordered_window = group_window.orderBy(*order_by)
        return groups_df.withColumns(
            {
                **{
                    name: F.sum(expr).over(_cumulative_window(ordered_window))
                    for name, expr in running.items()
                },
                **{
                    name: F.sum(expr).over(group_window)
                    for name, expr in overall.items()
                },
                **(nearby(ordered_window) if nearby else {}),
            }
        )

    is_hot = detect_hot_groups(df if sized_by is None else sized_by, keys)
    if is_hot is None:
        return apply_plain_windows(df)
    hot_rows = merge_hot(df.filter(is_hot)) if merge_hot else df.filter(is_hot)
    hot_result = _with_chunked_totals(hot_rows, keys, order_by, running, overall)
    if nearby:
        hot_result = _with_blocked_sliding_windows(hot_result, keys, nearby, reach)
    return apply_plain_windows(df.filter(~is_hot)).unionByName(hot_result)


def _cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for groups too large for one task, or None if none is. Scans `df` once."""
    # Any group cut off by this limit holds less than a quarter of an average partition.
    max_hot_groups = 4 * get_shuffle_partitions(df.sparkSession)
    hot_groups = (
        df.groupBy(xxhash64(*keys).alias("group"))
        .count()
        .filter(col("count") > get_hot_group_threshold(df.sparkSession))
        .orderBy(desc("count"))
        .take(max_hot_groups)
    )
    return (
        xxhash64(*keys).isin([row.group for row in hot_groups]) if hot_groups else None
    )


def _with_chunked_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
) -> DataFrame:
    # Range bounds come from a random sample, so materialise to give both reads the same chunks.
    chunks = materialise(
        df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by
        ).withColumn(_CHUNK_COL, spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_CHUNK_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per hot group and chunk, so at most five per shuffle partition.
    chunk_offsets = (
        chunks.groupBy(*keys, _CHUNK_COL)
        .agg(
            *(F.sum(expr).alias(name) for name, expr in {**running, **overall}.items())
        )
        .select(
            *keys,
            _CHUNK_COL,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in running
            ),
            *(F.sum(name).over(group_window).alias(name) for name in overall),
        )
    )
    chunk_window = _cumulative_window(
        Window.partitionBy(*keys, _CHUNK_COL).orderBy(*order_by)
    )
    return (
        null_safe_join(chunks, broadcast(chunk_offsets), [*keys, _CHUNK_COL])
        .withColumns(
            {
                name: col(name) + F.sum(expr).over(chunk_window)
                for name, expr in running.items()
            }
        )
        .drop(_CHUNK_COL)
    )


def _with_blocked_sliding_windows(
    df: DataFrame, keys: Sequence[str], nearby: SlidingWindowExprs, reach: int
) -> DataFrame:
    """Apply `nearby` to blocks of consecutive rows, padded with `reach` rows of overlap per side."""
    block_size = max(get_hot_group_threshold(df.sparkSession), reach)

    def block_id(offset: int) -> Column:
        return floor((col(SEQ_COL) + offset) / block_size)

    return (
        df.withColumn(_BLOCK_COL, explode(sequence(block_id(-reach), block_id(reach))))
        .withColumns(
            dict(nearby(Window.partitionBy(*keys, _BLOCK_COL).orderBy(SEQ_COL)))
        )
        .filter(col(_BLOCK_COL) == block_id(0))
        .drop(_BLOCK_COL)
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with `equal`, `below` and `total` row counts.

    `df` is read once and aggregated before sorting, so neither a large group nor a very frequent
    value ends up in a single task.
    """
    counts = materialise_as_parquet(
        df.groupBy(*keys, value_col).agg(count("*").alias("equal"))
    )
    equal_count = col("equal")
    ranked = with_ordered_windows(
        counts,
        keys,
        [value_col],
        running={"up_to": equal_count},
        overall={"total": equal_count},
    )
    return ranked.select(
        *keys, value_col, "equal", (col("up_to") - equal_count).alias("below"), "total"
    )
