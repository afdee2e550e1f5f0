"""Read incoming CSV files whose column layouts may differ.

Spark's CSV reader applies the first header it finds to every file. Incoming files may each use
a different column order, so fields are parsed by position and then mapped to columns using each
file's own header. This takes a single scan regardless of the number of layouts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    from_csv,
    get,
    inline,
    lit,
    octet_length,
    trim,
)
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.functions import csv_text
from cohortlens.functions.paths import base_name
from cohortlens.session import get_shuffle_partitions
from cohortlens.sources.byte_ranges import in_ranges
from cohortlens.tasks import files
from cohortlens.tasks.batches import map_files
from cohortlens.workspace import materialise_as_parquet

# Broadcasting layouts up to this size is far cheaper than shuffling the lines of their files.
_BROADCAST_LAYOUT_BYTES = 128 * 2**20
_SIMPLE_HEADER_PATTERN = re.compile(
    r'("?)[a-z]\w*\1(,("?)[a-z]\w*\3)*', re.ASCII | re.IGNORECASE
)


class CsvFileSource:
    """Reads the CSV files in `path` that match `pattern`. `found` is true if any is non-empty.

    A value is null if its column or field is missing or empty, or if it fails numeric parsing.
    In `strict` mode numbers must be plain digits; otherwise export formats such as `NaN` are valid.
    Strings are not trimmed. Blank lines and headers are skipped, including headers repeated in
    concatenated exports. Fields cannot contain line breaks, so large files are split across tasks.

    Headers are read eagerly and records lazily.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pattern: str = "*.csv",
        strict: bool = True,
    ):
        self._spark = spark
        self._path = path
        self._pattern = pattern
        self._strict = strict
        self._headers = materialise_as_parquet(self._read_headers())
        summary = _summarise_headers(self._headers)
        self.found = summary.files > 0
        self._layout_bytes = summary.bytes or 0
        self._has_colons = summary.colons > 0
        self._width = summary.width or 1
        use_shared_header = summary.first == summary.last and not self._has_colons
        self._shared_names = (
            _parse_simple_header(summary.first) if use_shared_header else None
        )

    def records(self, schema: StructType) -> DataFrame:
        """Return `file_name`, the `schema` columns, `bad_fields` and `raw_text` for each record.

        `bad_fields` counts the non-null numeric fields that could not be parsed.
        """
        parse_error_flags = (
            (col(field.name).isNotNull() & self._typed(field).isNull()).cast("int")
            for field in schema
            if not isinstance(field.dataType, StringType)
        )
        return self._by_own_header(schema.names).select(
            "file_name",
            *map(self._typed, schema),
            reduce(add, parse_error_flags, lit(0)).alias("bad_fields"),
            "raw_text",
        )

    def table(self, schema: StructType) -> DataFrame:
        """Return only the `schema` columns, using a fast path when all files share a header."""
        read_columns = (
            self._by_shared_header if self._shared_names else self._by_own_header
        )
        return read_columns(schema.names).select(*map(self._typed, schema))

    def _typed(self, field: StructField) -> Column:
        raw_col = col(field.name)
        if isinstance(field.dataType, StringType):
            return raw_col
        return csv_text.parse_number(raw_col, field.dataType, not self._strict).alias(
            field.name
        )

    def _read_headers(self) -> DataFrame:
        files_df = (
            self._spark.read.format("binaryFile")
            .load(self._path, pathGlobFilter=self._pattern)
            .select(
                _file_id(), col("path").alias("location"), col("length").alias("size")
            )
            .coalesce(get_shuffle_partitions(self._spark))
        )
        header = col("header").cast("string")
        return map_files(
            files_df,
            files.read_header,
            "file_id string, location string, size long, header binary",
        ).select(
            "file_id",
            "location",
            "size",
            base_name(col("location")).alias("file_name"),
            header.alias("header"),
            csv_text.parse_header(header).alias("names"),
        )

    def _by_own_header(self, columns: Sequence[str]) -> DataFrame:
        positions = (
            (array_position("names", c) - 1).cast("int").alias(c) for c in columns
        )
        layouts_df = self._headers.select("file_id", "file_name", "header", *positions)
        if self._layout_bytes <= _BROADCAST_LAYOUT_BYTES:
            layouts_df = broadcast(layouts_df)
        line = col("value")
        positional_cols = [f"_field_{position}" for position in range(self._width)]
        parsed = from_csv(
            line, ", ".join(f"{c} string" for c in positional_cols), {"escape": '"'}
        )
        selected_cols = (
            get(array(*positional_cols), name).alias(name) for name in columns
        )
        # The inline generator parses each line once; a pushed-down filter would parse it again.
        return (
            self._lines()
            .join(layouts_df, "file_id")
            .filter((trim(line) != "") & (line != col("header")))
            .select("*", inline(array(parsed)))
            .select("file_name", *selected_cols, line.alias("raw_text"))
        )

    def _lines(self) -> DataFrame:
        """Read lines with their `file_id`. Arrow opens names with colons, as Hadoop cannot."""
        lines_df = self._spark.read.text(self._path, pathGlobFilter=self._pattern)
        if not self._has_colons:
            return lines_df.select(_file_id(), "value")
        colon_files_df = self._headers.filter(col("file_name").contains(":"))
        ranges_df = in_ranges(
            colon_files_df.select("file_id", "location", "size")
        ).drop("size")
        arrow_lines_df = map_files(
            ranges_df, files.read_lines, "file_id string, value binary"
        )
        hadoop_lines_df = lines_df.filter(~col("_metadata.file_name").contains(":"))
        return hadoop_lines_df.select(_file_id(), "value").union(
            arrow_lines_df.select("file_id", col("value").cast("string"))
        )

    def _by_shared_header(self, columns: Sequence[str]) -> DataFrame:
        """Read with Spark's built-in CSV reader, which needs no join and prunes unused columns."""
        header = self._shared_names
        schema = StructType([StructField(name, StringType()) for name in header])
        df = self._spark.read.csv(
            self._path, schema, header=True, escape='"', pathGlobFilter=self._pattern
        )
        present_cols = [name for name in columns if name in header]
        is_header_row = reduce(
            and_, (col(name).eqNullSafe(name) for name in present_cols or header)
        )
        null_col = lit(None).cast("string")
        return df.filter(~is_header_row).select(
            *(
                name if name in present_cols else null_col.alias(name)
                for name in columns
            )
        )


def _summarise_headers(headers_df: DataFrame) -> Row:
    """Aggregate the header statistics used to choose a read strategy."""
    layout = concat_ws("", "file_id", "file_name", "header")
    return headers_df.agg(
        count("*").alias("files"),
        F.sum(octet_length(layout) + 64).alias("bytes"),
        count_if(col("file_name").contains(":")).alias("colons"),
        F.max(array_size("names")).alias("width"),
        F.min("header").cast("binary").alias("first"),
        F.max("header").cast("binary").alias("last"),
    ).first()


def _parse_simple_header(header: bytes | None) -> list[str] | None:
    """Return the header's names, or None unless all are usable as Spark column names unchanged."""
    text = bytes(header or b"").decode(errors="replace")
    names = text.replace('"', "").split(",")
    is_simple = _SIMPLE_HEADER_PATTERN.fullmatch(text) and len(
        {name.lower() for name in names}
    ) == len(names)
    return names if is_simple else None


def _file_id() -> Column:
    return col("_metadata.file_path").alias("file_id")


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header, inferring the schema in an extra pass."""
    return spark.read.csv(
        path, header=True, inferSchema=True, enforceSchema=False, escape='"'
    )
