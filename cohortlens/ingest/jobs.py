"""Ingestion jobs for ZIP archives. Jobs that land files write to `<output_dir>/landing`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from cohortlens.functions.paths import LANDED_SUFFIX
from cohortlens.ingest import landed
from cohortlens.ingest.inference import infer_column_types
from cohortlens.ingest.overwrites import diff_overwritten_files
from cohortlens.schemas import ENROLMENT_KEY, ENROLMENTS_SCHEMA, select_fields
from cohortlens.sinks.landing import (
    land_csv_members,
    land_csv_tree,
    compute_file_checksums,
    extract_archive_tree,
    deduplicate_by_file_name,
)
from cohortlens.sinks.plain import PlainTable
from cohortlens.sources import archives
from cohortlens.sources.tables import TableReader
from cohortlens.sources.trees import find_files
from cohortlens.workspace import resolve_output_folder


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive member with its checksum, plus one row per corrupt archive."""
    contents = archives.inspect_archives(
        TableReader(spark, data_dir).archives, checksums=True
    )
    members = contents.members.drop(*archives.SPLIT_COLUMNS, "entry").withColumn(
        "damaged", lit(False)
    )
    corrupt_archives = contents.damaged.select(
        "archive_name", lit(True).alias("damaged")
    )
    return members.unionByName(corrupt_archives, allowMissingColumns=True)


def archive_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset, compression details and read split of each member of the valid archives."""
    members = archives.inspect_archives(TableReader(spark, data_dir).archives).members
    return members.select(
        *archives.MEMBER_KEY,
        col("extent.offset").alias("header_offset"),
        col("extent.packed").alias("packed_bytes"),
        "size_bytes",
        "extent.method",
        col("extent.crc").alias("crc32"),
        "share",
    )


def unpacked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decompressed bytes of every member of the valid archives, in blocks."""
    return archives.read_member_bytes(TableReader(spark, data_dir).archives)


def landing_plan(
    spark: SparkSession, data_dir: str, landing_dir: str = "landing"
) -> DataFrame:
    """Dry run: list each CSV member's destination and whether it survives name deduplication."""
    members = archives.inspect_archives(TableReader(spark, data_dir).archives).members
    join_keys = ["archive_name", "member_path"]
    winners = deduplicate_by_file_name(members).select(
        *join_keys, lit(True).alias("wins")
    )
    destination = concat_ws("/", lit(landing_dir), "landing_name")
    return (
        members.filter(col("landing_name").isNotNull())
        .select(*join_keys, destination.alias("destination"))
        .join(winners, join_keys, "left")
        .fillna({"wins": False})
    )


def archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the CSV files from all archives in one flat directory and return the files written."""
    return _land_archives(
        TableReader(spark, data_dir).archives, resolve_output_folder(spark, output_dir)
    )


def archive_reingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_run_from: str = "2025-08-01 00:00:00",
) -> DataFrame:
    """Land archives in two consecutive runs and report which files were kept, added or replaced."""
    output_root = resolve_output_folder(spark, output_dir)
    archives_df = TableReader(spark, data_dir).archives
    is_first_run = col("received_at") < lit(second_run_from).cast("timestamp_ntz")
    first_run, second_run = (
        _land_archives(
            archives_df.filter(predicate), output_root, f"damaged_{run_name}"
        ).select("file_name", col("archive_name").alias(run_name))
        for run_name, predicate in (("first", is_first_run), ("second", ~is_first_run))
    )
    status = (
        when(col("second").isNull(), "kept")
        .when(col("first").isNull(), "added")
        .otherwise("replaced")
    )
    files = first_run.join(second_run, "file_name", "full")
    return files.join(
        compute_file_checksums(files, f"{output_root}/landing"), "file_name"
    ).select(
        "file_name",
        coalesce("second", "first").alias("archive_name"),
        "sha256",
        status.alias("status"),
    )


def landed_file_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the archives, then list the size of every CSV file, including hidden and empty files."""
    files = find_files(
        spark, _prepare_landing_dir(spark, data_dir, output_dir), LANDED_SUFFIX
    )
    return files.select(
        col("path").alias("file_name"), col("length").alias("size_bytes")
    )


def folder_tree_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_from: str = "2025-08-15 00:00:00",
) -> DataFrame:
    """Extract the archives to a directory tree, then land and report on every CSV file in it.

    Each archive gets its own directory in `<output_dir>/tree`, or in `<output_dir>/tree/_late` if
    it was received at or after `late_from`.
    """
    output_root = resolve_output_folder(spark, output_dir)
    is_late = col("received_at") >= lit(late_from).cast("timestamp_ntz")
    subfolder = concat_ws("/", when(is_late, "_late"), "archive_name")
    extracted = extract_archive_tree(
        TableReader(spark, data_dir).archives, f"{output_root}/tree", subfolder
    )
    extracted.report_damage(f"{output_root}/damaged")
    return land_csv_tree(spark, f"{output_root}/tree", f"{output_root}/landing")


def overwritten_records_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submissions lost and gained when one source file overwrites another."""
    return diff_overwritten_files(TableReader(spark, data_dir).archives)


def landed_record_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the archives, then count the total and malformed records in each input file."""
    landing_dir = _prepare_landing_dir(spark, data_dir, output_dir)
    submissions = landed.get_submission_files(spark, landing_dir).records(
        landed.DELIVERED_SUBMISSION_SCHEMA
    )
    enrolments = landed.get_enrolment_files(spark, landing_dir).records(
        ENROLMENTS_SCHEMA
    )
    return (
        submissions.unionByName(enrolments, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count_if(col("bad_fields") > 0).alias("bad_records"),
        )
    )


def landed_column_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the archives, then count nulls per file in the reports' id, code and score columns."""
    return landed.count_nulls_by_file(
        spark, _prepare_landing_dir(spark, data_dir, output_dir)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every input file in the archives."""
    return infer_column_types(TableReader(spark, data_dir).archives)


def submission_files_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the archives and load submissions into a typed table, quarantining malformed records."""
    output_root = resolve_output_folder(spark, output_dir)
    source = landed.get_submission_files(
        spark, _prepare_landing_dir(spark, data_dir, output_root)
    )
    return _write_table(
        source.records(landed.DELIVERED_SUBMISSION_SCHEMA), output_root, "submissions"
    )


def enrolment_files_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the archives and load enrolments into a typed table, preserving string values."""
    output_root = resolve_output_folder(spark, output_dir)
    schema = select_fields(
        ENROLMENTS_SCHEMA,
        *ENROLMENT_KEY,
        "home_region",
        "studied_credits",
        "final_result",
    )
    source = landed.get_enrolment_files(
        spark, _prepare_landing_dir(spark, data_dir, output_root)
    )
    return _write_table(source.records(schema), output_root, "enrolments").drop(
        "bad_fields"
    )


def _write_table(records: DataFrame, output_root: str, table_name: str) -> DataFrame:
    table = PlainTable(records.sparkSession, output_root, table_name)
    return landed.store_records(
        records, table, f"{output_root}/quarantine/{table_name}"
    )


def _land_archives(
    archives_df: DataFrame, output_root: str, error_report_name: str = "damaged"
) -> DataFrame:
    result = land_csv_members(archives_df, f"{output_root}/landing")
    result.report_damage(f"{output_root}/{error_report_name}")
    return result.files


def _prepare_landing_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    output_root = resolve_output_folder(spark, output_dir)
    _land_archives(TableReader(spark, data_dir).archives, output_root)
    return f"{output_root}/landing"
