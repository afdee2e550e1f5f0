"""Read large exported CSV files in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in one task, because a task starting mid-file cannot tell whether
it is inside quotes. Here a first pass counts the quotes in each block. A running total gives each
block's initial quote state, and therefore its first record boundary. A second pass reads between
consecutive boundaries and parses the records with Spark's CSV parser. No record text is shuffled.
Only compressed files are still read by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_csv,
    get,
    inline,
    lead,
    lit,
    when,
)
from pyspark.sql.types import StructType

from cohortlens.session import get_file_block_bytes, spread
from cohortlens.sources.byte_ranges import (
    COMPRESSED_FILES_GLOB,
    in_ranges,
    is_compressed,
)
from cohortlens.sources.folders import Folder
from cohortlens.tasks import quotes
from cohortlens.tasks.batches import map_files
from cohortlens.workspace import materialise_as_parquet

_MULTILINE_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "multiLine": True,
}
# U+FFFF is a reserved noncharacter and never occurs in text.
_NULL_SENTINEL = chr(0xFFFF)
_STRICT_CSV_OPTIONS = {"nullValue": _NULL_SENTINEL, "mode": "FAILFAST"}
_QUOTE_SCAN_SCHEMA = "location string, size bigint, start bigint, borders array<bigint>, exits array<int>"


def read_staged_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the named columns of exported CSV as strings. Empty fields become empty strings.

    `path` is a directory or a file, with LF or CRLF line endings. Quoted fields may span lines.
    Zero-byte and header-only files yield no rows; a header missing any of `columns` is an error.
    """
    # With line separator auto-detection, Spark would also normalise line endings in quoted fields.
    reader = spark.read.options(**_MULTILINE_CSV_OPTIONS, lineSep="\n")
    df = reader.csv(path)
    if not df.columns:
        return spark.range(0).select(*(lit("").alias(name) for name in columns))
    if has_crlf := df.columns[-1].endswith("\r"):
        reader = spark.read.options(**_MULTILINE_CSV_OPTIONS)
        df = reader.csv(path)
    if has_crlf or _has_large_file(spark, path):
        required_cols = {name.lower() for name in columns}
        expected_header = {
            i: name
            for i, name in enumerate(df.columns)
            if name.lower() in required_cols
        }
        compressed_df = reader.csv(
            path, df.schema, pathGlobFilter=COMPRESSED_FILES_GLOB
        )
        df = _read_in_splits(spark, path, df.schema, expected_header, {}).union(
            compressed_df
        )
    return df.select(*(coalesce(col(name), lit("")).alias(name) for name in columns))


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read exported CSV losslessly, distinguishing nulls from empty strings."""
    reader = spark.read.schema(schema).options(
        **_MULTILINE_CSV_OPTIONS, **_STRICT_CSV_OPTIONS, lineSep=line_sep
    )
    if line_sep == "\n" and not _has_large_file(spark, path):
        return reader.csv(path)
    compressed_df = reader.csv(path, pathGlobFilter=COMPRESSED_FILES_GLOB)
    return _read_in_splits(
        spark, path, schema, dict(enumerate(schema.names)), _STRICT_CSV_OPTIONS
    ).union(compressed_df)


def compute_record_splits(files_df: DataFrame) -> DataFrame:
    """Split uncompressed files (`location`, `size`) into record-aligned ranges (`start`, `end`).

    Quotes may appear anywhere. An unclosed quote makes the rest of its file a single record.
    """
    # Each window partition holds one row per block of a file.
    file_window = Window.partitionBy("location").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    quote_toggles = get("exits", 0)
    toggle_count = col("count")
    # Reset the count at any block whose final quote state does not depend on its initial state.
    count_at_reset = F.max(when(quote_toggles == get("exits", 1), toggle_count)).over(
        preceding_window
    )
    quote_state = ((toggle_count - coalesce(count_at_reset, lit(0))) % 2).cast("int")
    boundaries_df = materialise_as_parquet(
        map_files(in_ranges(files_df), quotes.scan_block, _QUOTE_SCAN_SCHEMA)
        .withColumn("count", F.sum(quote_toggles).over(file_window) - quote_toggles)
        .select("location", "size", get("borders", quote_state))
        .toDF("location", "size", "start")
        .dropna()
    )
    end = coalesce(lead("start").over(file_window), "size")
    return boundaries_df.select("location", "start", end.alias("end"))


def _read_in_splits(
    spark: SparkSession,
    path: str,
    schema: StructType,
    expected_header: Mapping[int, str],
    options: Mapping,
) -> DataFrame:
    """Read the uncompressed files in `path`, validating their headers against `expected_header`."""
    splits_df = compute_record_splits(
        _files(spark, path).filter(~is_compressed("location"))
    )
    read_records = partial(quotes.read_records, expected_header)
    records_df = spread(splits_df).mapInArrow(
        read_records, "record binary, is_ended boolean"
    )
    # The sentinel is also `from_csv`'s line separator. Without it a trailing stray quote is lost.
    text = concat_ws(
        "", col("record").cast("string"), when(col("is_ended"), _NULL_SENTINEL)
    )
    fields = from_csv(text, schema.toDDL(), {"escape": '"', **options})
    # The inline generator parses each record once; a pushed-down filter would parse it again.
    return records_df.select(inline(array(fields)))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.load(path, "binaryFile")
        .select("path", "length")
        .toDF("location", "size")
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    block_bytes = get_file_block_bytes(spark)
    return (
        Folder(spark, path).total_bytes() > block_bytes
        and not _files(spark, path).filter(col("size") > block_bytes).isEmpty()
    )
