"""Tests for sharding against a reference that splits hash buckets one bit at a time."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64

from cohortlens.llm.frames import BROADCAST_ROWS_SETTING
from cohortlens.llm.jobs import document_shards
from cohortlens.llm.sharding import assign_shards, build_shard_directory, write_shards
from tests.llm.rows import documents, collect_sorted, with_conflicting_columns


def reference_shard_sizes(
    rows: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, int]:
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len(rows) == 1:
        return {prefix: total_bytes} if rows else {}
    child_buckets = (
        [row for row in rows if row[0][len(prefix)] == bit] for bit in "01"
    )
    return {
        p: n
        for bit, bucket in zip("01", child_buckets)
        for p, n in reference_shard_sizes(bucket, max_bytes, prefix + bit).items()
    }


def test_only_oversized_buckets_are_split(spark, corpus_dir, tmp_path):
    hash_bits_col = lpad(F.bin(xxhash64("doc_id")), 64, "0")
    rows = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", hash_bits_col, octet_length("text")
    )
    rows = {doc_id: (hash_bits, size) for doc_id, hash_bits, size in rows.collect()}
    sharded_rows = document_shards(spark, corpus_dir, 60_000, str(tmp_path)).collect()
    assert {
        row.prefix: row.shard_bytes for row in sharded_rows
    } == reference_shard_sizes(list(rows.values()), 60_000)
    assert sorted(row.doc_id for row in sharded_rows) == sorted(rows)
    assert all(rows[row.doc_id][0].startswith(row.prefix) for row in sharded_rows)
    assert (
        len(list(tmp_path.glob("shards/shard=*")))
        == len({row.shard for row in sharded_rows})
        > 40
    )


def test_appending_data_reassigns_only_rows_in_split_shards(spark):
    df = documents(spark, {i: "x" * 100 for i in range(330)})
    old_prefixes, new_prefixes = (
        {r.prefix for r in build_shard_directory(snapshot_df, 2000).collect()}
        for snapshot_df in (df.filter("doc_id < 300"), df)
    )
    assert old_prefixes & new_prefixes and new_prefixes - old_prefixes
    assert all(
        any(prefix.startswith(old) for old in old_prefixes) for prefix in new_prefixes
    )


def test_handles_edge_case_rows(spark, tmp_path, configure):
    configure({BROADCAST_ROWS_SETTING: 0})
    rows = [(None, f"é{i:097d}") for i in range(30)] + [
        (1, None),
        (2, ""),
        (3, "x" * 900_000),
    ]
    rows += [(4, "y" * 400)] * 3 + [(i, "z" * 50) for i in range(5, 40)]
    df = with_conflicting_columns(documents(spark, rows))
    shards_df, directory_df = write_shards(df, str(tmp_path), 1000)
    assert collect_sorted(shards_df.drop("shard")) == collect_sorted(df.drop("shard"))
    shard_sizes = Counter()
    for row in shards_df.collect():
        shard_sizes[row.shard] += len((row.text or "").encode())
    assert {row.shard: row.n_bytes for row in directory_df.collect()} == shard_sizes
    assert sorted(row.n_bytes for row in directory_df.collect() if row.oversized) == [
        1200,
        900_000,
    ]


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards_df, directory_df = write_shards(documents(spark, []), str(tmp_path))
    assert shards_df.count() == directory_df.count() == 0
    assert (
        assign_shards(documents(spark, {1: "new"}), directory_df).first().shard is None
    )
