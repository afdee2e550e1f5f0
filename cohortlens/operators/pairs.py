"""Many-to-many joins whose output is far larger than their inputs.

Spark balances a join by input size, so it would assign a high fan-out key to a single task. These
joins salt skewed keys to distribute them across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from cohortlens.operators.joins import all_not_null, skew_join
from cohortlens.operators.ordered import get_hot_group_threshold
from cohortlens.schemas import STUDENT_ID
from cohortlens.session import get_shuffle_partitions, spread
from cohortlens.workspace import materialise_as_parquet, materialise

_SALT_COL = "_tile"
_NUM_SALTS_COL = "_tiles"
_PAIR_COUNT_COL = "_pairs"
_ROW_COUNT_COL = "_rows"
_ITEMS_COL = "_items"
_FIRST_COL = "_first"
# Several unsplit groups can hash to one partition, so cap each at this fraction of the average size.
_WHOLE_GROUP_FRACTION = 0.25


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_item_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Inner join `left` and `right` with high fan-out, e.g. a cohort's students and assessments.

    `left_item_col` identifies the left rows within a key. If `left` is expensive to compute, pass
    as `sized_by` a cheaper DataFrame with the same keys and at least as many rows per key.
    """
    skewed_groups = materialise(
        _find_skewed_groups(left if sized_by is None else sized_by, right, keys)
    )
    if skewed_groups.isEmpty():
        return skew_join(left, right, keys)
    return _salted_join(left, right, keys, left_item_col, skewed_groups)


def join_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    item_cols: tuple[str, str],
    min_students: int,
    pair_filter: Column | None = None,
    tally: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    gather: bool = False,
) -> DataFrame:
    """Join `left` and `right` on student and `group_cols`, pruning pairs that cannot be frequent.

    Pair generation is cheap for typical students but grows quadratically for a shared account.
    A pair with minimum support `n` must occur for a student outside the `n - 1` heaviest, so pairs
    are never enumerated for those hot students: they are only matched against the candidate pairs
    from the remaining students.

    `item_cols` names each side's item column, and each side must be unique by student, `group_cols`
    and item. Only rows matching `pair_filter` are returned. The result includes all rows of every
    item pair with at least `min_students`; the caller applies that threshold. Both sides are read
    more than once and should be materialised.

    `tally` aggregates rows by item pair. It runs separately on regular and hot students, so raw
    pairs are generated once and never materialised; the caller merges the partial aggregates.
    With `gather`, students are first co-located by `group_cols`, provided that `right` is `left`
    with renamed columns. This helps when each item belongs to one group, as an assessment does to
    a cohort.
    """
    keys = [STUDENT_ID, *group_cols]
    pair_filter = lit(True) if pair_filter is None else pair_filter
    gather = gather and bool(group_cols) and _is_self_join(left, right, keys)
    sides_to_count = [left, right]
    if gather:
        large_groups = materialise_as_parquet(
            _find_large_groups(left, group_cols, item_cols[0])
        )
        # A student cannot have more items than their group, so most can skip the skew check.
        hot_groups = large_groups.filter(
            col(_PAIR_COUNT_COL) > get_hot_group_threshold(left.sparkSession)
        )
        sides_to_count = [
            skew_join(side, hot_groups, group_cols, "left_semi")
            for side in sides_to_count
        ]
    skewed_groups = materialise(_find_skewed_groups(*sides_to_count, keys))
    hot_students = (
        skewed_groups.groupBy(STUDENT_ID)
        .agg(F.sum(_PAIR_COUNT_COL).alias(_PAIR_COUNT_COL))
        .orderBy(desc(_PAIR_COUNT_COL), STUDENT_ID)
        .take(max(min_students - 1, 1))
    )
    if not hot_students:
        if gather:
            return tally(
                _colocated_join(
                    left, right, group_cols, item_cols[0], large_groups
                ).filter(pair_filter)
            )
        return tally(left.join(right, keys).filter(pair_filter))

    is_hot = col(STUDENT_ID).isin(
        [row[STUDENT_ID] for row in hot_students[: min_students - 1]]
    )
    regular_sides = left.filter(~is_hot), right.filter(~is_hot)
    if gather and skewed_groups.filter(~is_hot).isEmpty():
        regular_pairs = _colocated_join(
            *regular_sides, group_cols, item_cols[0], large_groups
        )
    else:
        regular_pairs = _salted_join(*regular_sides, keys, item_cols[0], skewed_groups)
    regular_pairs = materialise_as_parquet(tally(regular_pairs.filter(pair_filter)))
    candidates = skew_join(
        regular_pairs.select(*item_cols).distinct(), left.filter(is_hot), item_cols[0]
    )
    return regular_pairs.unionByName(
        tally(candidates.join(right.filter(is_hot), [*keys, item_cols[1]]))
    )


def _find_skewed_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the groups with too many pairs for one task, and the number of salts for each."""
    threshold = get_hot_group_threshold(left.sparkSession)
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).unionByName(
        right.select(*keys, lit(False).alias("is_left"))
    )
    left_count = count_if("is_left")
    pair_count = left_count * count_if(~col("is_left"))
    num_salts = least(
        ceil(pair_count / threshold),
        left_count,
        lit(get_shuffle_partitions(left.sparkSession)),
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(
            pair_count.alias(_PAIR_COUNT_COL),
            num_salts.cast("int").alias(_NUM_SALTS_COL),
        )
        .filter(col(_PAIR_COUNT_COL) > threshold)
    )


def _is_self_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the two sides differ only in the names of their non-key columns."""
    key_positions_match = all(
        left.columns.index(key) == right.columns.index(key) for key in keys
    )
    return key_positions_match and left.toDF(*left.columns).sameSemantics(
        right.toDF(*right.columns)
    )


def _find_large_groups(
    df: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return the groups with too many rows or possible item pairs for one task."""
    spark = df.sparkSession
    item_count = count_distinct(item_col)
    group_sizes = materialise_as_parquet(
        df.groupBy(*group_cols).agg(
            count("*").alias(_ROW_COUNT_COL),
            (item_count * item_count).alias(_PAIR_COUNT_COL),
        )
    )
    avg_partition_rows = group_sizes.select(
        F.sum(_ROW_COUNT_COL) / get_shuffle_partitions(spark)
    ).scalar()
    is_hot = greatest(_ROW_COUNT_COL, _PAIR_COUNT_COL) > get_hot_group_threshold(spark)
    return group_sizes.filter(
        is_hot | (col(_ROW_COUNT_COL) > _WHOLE_GROUP_FRACTION * avg_partition_rows)
    )


def _colocated_join(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    left_item_col: str,
    large_groups: DataFrame,
) -> DataFrame:
    """Self-join on student and `group_cols`. Requires identical rows and no skewed join keys.

    Students in a group share item pairs, so co-locating them keeps the aggregation state small.
    Regular groups are partitioned directly by group. Rows in `large_groups` are first collected
    into an array per student, so Spark can split the group at any student boundary. Arrays with
    the same minimum item are co-located, so no task has to aggregate all of a large group's pairs.
    """
    keys = [STUDENT_ID, *group_cols]
    left_cols, right_cols = (
        [name for name in side.columns if name not in keys] for side in (left, right)
    )

    def collect_items(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(collect_list(struct(*left_cols)).alias(_ITEMS_COL))

    valid_rows = left.filter(all_not_null(*keys))
    regular_group_rows = spread(
        skew_join(valid_rows, large_groups, group_cols, "left_anti"), *group_cols
    )
    large_group_rows = skew_join(
        valid_rows, large_groups, group_cols, "left_semi"
    ).repartition(*keys)
    rebalanced_items = (
        collect_items(large_group_rows)
        .withColumn(_FIRST_COL, array_min(col(_ITEMS_COL)[left_item_col]))
        .hint("rebalance", *group_cols, _FIRST_COL)
        .drop(_FIRST_COL)
    )
    return (
        collect_items(regular_group_rows)
        .unionByName(rebalanced_items)
        .select(*keys, inline(_ITEMS_COL), _ITEMS_COL)
        .select(*keys, *left_cols, inline(_ITEMS_COL).alias(*right_cols))
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_item_col: str,
    skewed_groups: DataFrame,
) -> DataFrame:
    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            skew_join(side, skewed_groups.drop(_PAIR_COUNT_COL), keys, "left")
            .fillna({_NUM_SALTS_COL: 1})
            .withColumn(_SALT_COL, salt)
            .drop(_NUM_SALTS_COL)
            # Fix the partition count: AQE would coalesce by input size rather than output size.
            .repartition(get_shuffle_partitions(side.sparkSession), *keys, _SALT_COL)
        )

    hashed_salt = pmod(F.hash(left_item_col), col(_NUM_SALTS_COL))
    all_salts = explode(sequence(lit(0), col(_NUM_SALTS_COL) - 1))
    return (
        add_salt(left, hashed_salt)
        .join(add_salt(right, all_salts), [*keys, _SALT_COL])
        .drop(_SALT_COL)
    )
