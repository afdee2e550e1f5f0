"""Audit the records lost and gained when source files with the same name overwrite each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    get,
    least,
    struct,
)
from pyspark.sql.types import StructField

from cohortlens.functions import csv_text
from cohortlens.ingest.landed import REPORT_SUBMISSION_SCHEMA, SUBMISSION_PREFIX
from cohortlens.operators.joins import skew_join
from cohortlens.sinks.landing import deduplicate_by_file_name
from cohortlens.sources.archives import (
    MEMBER_KEY,
    SPLIT_COLUMNS,
    inspect_archives,
    read_line_blocks,
)
from cohortlens.workspace import materialise_as_parquet

_WINNER_COLUMNS = ("winner_archive", "winner_path")


def diff_overwritten_files(archives: DataFrame) -> DataFrame:
    """Count the `records` in each overwritten submission file, and those `lost` and `gained`.

    Each file is compared with the winner, the file retained by name deduplication. Records are
    compared numerically, with duplicates matched one to one. Identical records are pre-aggregated
    and the join is driven from the overwritten side, so a winner's records are never replicated
    for each file that it overwrites.
    """
    members = inspect_archives(archives).members.filter(
        col("landing_name").startswith(SUBMISSION_PREFIX)
    )
    winners = deduplicate_by_file_name(members).select(
        col("file_name").alias("landing_name"),
        *(col(name).alias(f"winner_{name}") for name in SPLIT_COLUMNS),
        *(col(name).alias(alias) for name, alias in zip(MEMBER_KEY, _WINNER_COLUMNS)),
    )
    overwritten = materialise_as_parquet(
        skew_join(members, winners, "landing_name").filter(
            (col(MEMBER_KEY[0]) != col(_WINNER_COLUMNS[0]))
            | (col(MEMBER_KEY[1]) != col(_WINNER_COLUMNS[1]))
        )
    )
    matched_winners = overwritten.select(
        *_WINNER_COLUMNS, *(f"winner_{name}" for name in SPLIT_COLUMNS)
    ).distinct()
    counts = materialise_as_parquet(
        _count_distinct_records(
            overwritten.select(*MEMBER_KEY, *SPLIT_COLUMNS).union(matched_winners)
        )
    )
    totals = counts.groupBy(*MEMBER_KEY).agg(F.sum("copies").alias("records"))
    file_pairs = overwritten.select(*MEMBER_KEY, *_WINNER_COLUMNS)
    winner_counts = counts.toDF(*_WINNER_COLUMNS, "record", "winner_copies")
    retained_counts = (
        skew_join(
            skew_join(counts, file_pairs, MEMBER_KEY),
            winner_counts,
            [*_WINNER_COLUMNS, "record"],
        )
        .groupBy(*MEMBER_KEY)
        .agg(F.sum(least("copies", "winner_copies")).alias("kept"))
    )
    pairs_with_counts = file_pairs.join(totals, list(MEMBER_KEY), "left").join(
        retained_counts, list(MEMBER_KEY), "left"
    )
    return (
        skew_join(
            pairs_with_counts,
            totals.toDF(*_WINNER_COLUMNS, "winner_records"),
            _WINNER_COLUMNS,
            "left",
        )
        .fillna(0, ["records", "kept", "winner_records"])
        .select(
            *MEMBER_KEY,
            *_WINNER_COLUMNS,
            "records",
            (col("records") - col("kept")).alias("lost"),
            (col("winner_records") - col("kept")).alias("gained"),
        )
    )


def _count_distinct_records(members: DataFrame) -> DataFrame:
    """Count `copies` of each distinct `record` per member, resolving columns by its own header."""
    header_names = csv_text.parse_header(col("header"))
    positions = (
        array_position(header_names, name).cast("int").alias(name)
        for name in REPORT_SUBMISSION_SCHEMA.names
    )

    def parse_field(field: StructField) -> Column:
        text = csv_text.unquote(get("fields", col(field.name) - 1))
        # Adding zero normalizes -0.0 to 0.0.
        return (csv_text.parse_number(text, field.dataType) + 0).alias(field.name)

    return (
        read_line_blocks(members)
        .select(*MEMBER_KEY, *positions, "lines")
        .withColumn("line", explode("lines"))
        .withColumn("fields", csv_text.split_fields(col("line")))
        .groupBy(
            *MEMBER_KEY,
            struct(*map(parse_field, REPORT_SUBMISSION_SCHEMA)).alias("record"),
        )
        .agg(count("*").alias("copies"))
    )
