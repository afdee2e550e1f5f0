"""Join helpers for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return `name`, with underscores appended as needed to avoid any column name in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return `left.join(right, keys, how)`, planned so that Spark can split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Aggregating on the join key
    just before or after the join silently disables this. Joining on the keys plus their hash
    matches the same rows but gives the join its own partitioning. A side that Spark measures as
    small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*(col(key).cast(right.schema[key].dataType) for key in keys))
    hash_col = unique_column_name("_key_hash", left, right)
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match, as in `groupBy`."""
    right_key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (col(key).eqNullSafe(col(name)) for key, name in right_key_aliases.items()),
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))
