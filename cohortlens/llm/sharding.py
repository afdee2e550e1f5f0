"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), in pure Spark SQL.

Each row has a hash address, and a shard contains the rows whose addresses share a bit prefix. Only
buckets over the byte limit are split on the next bit, so all other shards keep their rows and ids
as the corpus grows. A shard id is its prefix with a leading 1 bit.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from cohortlens.llm.frames import (
    join_with_auto_broadcast,
    get_quoted_columns,
    text_or_empty,
)
from cohortlens.operators.joins import unique_column_name
from cohortlens.workspace import materialise_as_parquet

SHARD_BYTES = 64 * 2**20
ADDRESS_BITS = 62
# The high bits come from the key hash. The rest come from the text hash and matter only when the
# rows for a single key exceed the shard size limit.
KEY_BITS = 40
BITS_PER_PASS = 12


def build_shard_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Return the non-empty shards: `shard`, `depth`, `prefix`, `n_rows`, `n_bytes` and `oversized`.

    Row size is the UTF-8 byte length of `text`, or zero if it is null. Null is a valid key.
    A single text, or rows with identical key and text, cannot be split: if they exceed `max_bytes`
    they get a dedicated shard marked `oversized`. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = materialise_as_parquet(
        documents.select(
            _shard_address(key).alias("address"),
            octet_length(text_or_empty()).alias("n_bytes"),
        )
    )
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    # Each pass computes bucket sizes for a range of depths; one pass is almost always enough.
    min_depth = 0
    max_depth = min(math.ceil(math.log2(total_bytes / max_bytes + 1)) + 3, ADDRESS_BITS)
    shard_dfs = []
    while True:
        buckets = materialise_as_parquet(
            _compute_bucket_stats(pending, min_depth, max_depth, max_bytes)
        )
        terminal_buckets = buckets.filter("settled")
        children = terminal_buckets.select(
            explode(array(col("shard") * 2, col("shard") * 2 + 1)).alias("shard")
        )
        shard_dfs.append(terminal_buckets.join(children, "shard", "left_anti"))
        to_split = buckets.filter(~col("settled") & (col("depth") == max_depth)).select(
            "shard"
        )
        if to_split.isEmpty():
            break
        bucketed_df = pending.withColumn(
            "shard", _bucket_id(col("address"), lit(max_depth))
        )
        pending = materialise_as_parquet(
            join_with_auto_broadcast(bucketed_df, to_split, "shard", "left_semi").drop(
                "shard"
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, ADDRESS_BITS)
    return materialise_as_parquet(
        reduce(DataFrame.unionByName, shard_dfs).select(
            "shard",
            "depth",
            substring(F.bin("shard"), 2, ADDRESS_BITS).alias("prefix"),
            "n_rows",
            "n_bytes",
            (col("n_bytes") > max_bytes).alias("oversized"),
        )
    )


def assign_shards(
    documents: DataFrame, directory: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add a `shard` column, replacing any existing column of that name.

    The shard is null for rows added after the directory was built that hash to an empty bucket.
    """
    df = documents.drop("shard")
    # Index the directory by the prefix at the minimum depth; each entry maps to a few shards.
    min_depth, n_shards = directory.agg(F.min("depth"), count("*")).first()
    entry_col, address_col, candidates_col = (
        unique_column_name(name, df) for name in ("entry", "address", "choices")
    )
    index_df = directory.groupBy(
        _shift_right(col("shard"), col("depth") - (min_depth or 0)).alias(entry_col)
    ).agg(collect_list(struct("shard", "depth")).alias(candidates_col))
    addressed_df = df.withColumn(address_col, _shard_address(key)).withColumn(
        entry_col, _bucket_id(col(address_col), lit(min_depth or 0))
    )
    matches = F.filter(
        candidates_col, lambda x: x.shard == _bucket_id(col(address_col), x.depth)
    )
    return join_with_auto_broadcast(
        addressed_df, index_df, entry_col, "left", n_shards
    ).select(*get_quoted_columns(df), get(matches, 0).shard.alias("shard"))


def write_shards(
    documents: DataFrame, folder: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Write `<folder>/shards/shard=N` and `<folder>/directory`, then read back and return both.

    Neither path may already exist. See `build_shard_directory` and `assign_shards` for edge cases.
    """
    spark = documents.sparkSession
    directory = build_shard_directory(documents, max_bytes, key)
    sharded = assign_shards(documents, directory, key)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        f"{folder}/shards"
    )
    directory.write.parquet(f"{folder}/directory")
    schema = StructType(sharded.schema.fields[:-1]).add("shard", LongType())
    return (
        spark.read.schema(schema).parquet(f"{folder}/shards"),
        spark.read.schema(directory.schema).parquet(f"{folder}/directory"),
    )


def _shard_address(key: str) -> Column:
    text_bits = ADDRESS_BITS - KEY_BITS
    key_hash = shiftrightunsigned(xxhash64(key), 64 - KEY_BITS)
    text_hash = shiftrightunsigned(xxhash64(text_or_empty()), 64 - text_bits)
    return shiftleft(key_hash, text_bits) + text_hash


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def _bucket_id(address: Column, depth: Column) -> Column:
    """Return the id of the bucket that contains `address` at the given depth."""
    return _shift_right(address + lit(1 << ADDRESS_BITS), ADDRESS_BITS - depth)


def _compute_bucket_stats(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Compute bucket sizes at each depth. A `settled` bucket fits the limit or cannot be split."""
    leaf_buckets = df.groupBy(_bucket_id(col("address"), lit(max_depth))).agg(
        count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    is_terminal = (F.sum("n_bytes") <= max_bytes) | (
        F.min("lowest") == F.max("highest")
    )
    return (
        leaf_buckets.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy("depth", _bucket_id(col("lowest"), col("depth")).alias("shard"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
            is_terminal.alias("settled"),
        )
    )
