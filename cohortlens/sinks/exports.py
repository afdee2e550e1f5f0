"""Exports to folders of part files for downstream tools. Each overwrites the previous export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.folders import Folder

# CSV fields may contain line breaks, so most readers cannot split a file. Cap its size instead.
MAX_CSV_ROWS_PER_FILE = 5_000_000
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def check_safe_to_overwrite(
    spark: SparkSession, path: str, *allowed_prefixes: str
) -> None:
    """Raise `FileExistsError` if `path` contains non-Spark files and no `_SUCCESS` marker.

    This stops a mistyped path from wiping an unrelated folder. `allowed_prefixes` are additional
    name prefixes to treat as Spark output.
    """
    folder = Folder(spark, path)
    if not folder.has("_SUCCESS"):
        unexpected_names = [
            n
            for n in folder.names()
            if not n.startswith(("part-", "_", *allowed_prefixes))
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{folder.location} holds {unexpected_names[0]} and is no earlier output"
            )


def export_csv(rows: DataFrame, path: str) -> None:
    """Write CSV that any standard reader can parse losslessly, with a header in each file.

    Nulls become empty fields, quotes are doubled and whitespace is preserved. An empty DataFrame
    produces a header-only file.
    """
    file_options = {
        "header": True,
        "lineSep": "\n",
        "maxRecordsPerFile": MAX_CSV_ROWS_PER_FILE,
    }
    _export(rows, path, "csv", **file_options, **CSV_OPTIONS)


def export_json(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as JSON Lines, including null fields, and read the result back."""
    _export(rows, path, "json", ignoreNullFields=False)
    return rows.sparkSession.read.json(path, rows.schema, mode="FAILFAST")


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write `rows` as Parquet."""
    _export(rows, path, "parquet")


def export_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet and read the result back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _export(rows: DataFrame, path: str, file_format: str, **options: object) -> None:
    check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.save(path, file_format, "overwrite", **options)
