"""Warehouse backends for published tables: Parquet directories, the Spark catalog or a database.

The database backend is in `cohortlens.sinks.jdbc`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cohortlens.sinks.plain import PlainTable
from cohortlens.sinks.switches import CatalogSwitch, to_sql_literal


@dataclass(frozen=True)
class Field:
    """A column of a published table.

    Rows with an empty `required` field are dropped. An empty numeric value is stored as null if
    the field is `optional` and fails the load otherwise. Strings over `max_length` also fail it.
    """

    name: str
    data_type: DataType
    required: bool = False
    optional: bool = False
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)


@dataclass(frozen=True)
class TableSpec:
    """The name and columns of a published table."""

    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


class Warehouse(Protocol):
    """Interface for the destination that a load publishes to."""

    def create(self, spec: TableSpec) -> None:
        """Create an empty table if it does not exist. An existing table is never altered."""

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        """Atomically overwrite the table with `rows`. On failure the table is left unchanged."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table. Raises `TableNotFoundError` if it does not exist."""

    def totals(self, name: str, measure: str | None = None) -> DataFrame:
        """Return one row with the table's `row_count` and, if `measure` is given, its `value_sum`.

        The aggregation is pushed down to the backend. Both values are 0 for an empty table.
        Raises `TableNotFoundError` if the table does not exist.
        """


class FolderWarehouse:
    """Stores tables as Parquet under `root`. Any reader can open a table by its `address`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def create(self, spec: TableSpec) -> None:
        self.table(spec.name).create(spec.schema)

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        self.table(spec.name).replace(rows)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec.name).read()

    def totals(self, name: str, measure: str | None = None) -> DataFrame:
        sum_exprs = (
            [coalesce(F.sum(measure), lit(0.0)).alias("value_sum")] if measure else []
        )
        return self.table(name).read().agg(count("*").alias("row_count"), *sum_exprs)

    def address(self, name: str) -> str:
        """Return the address external readers use for a table. It is stable across loads.

        This is the path `<root>/<name>` on a local or mounted disk, and `<root>/<name>/{a/a,b/b}`
        on other filesystems.
        """
        return self.table(name).address

    def table(self, name: str) -> PlainTable:
        """Return the table with the given name."""
        return PlainTable(self.spark, self.root, name)


class CatalogWarehouse(FolderWarehouse):
    """Stores tables as Parquet under `root`, addressed by name in a catalog `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        super().__init__(spark, root)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(root)}"
        )

    def table(self, name: str) -> PlainTable:
        switch = CatalogSwitch(self.spark, self.root, name, self.database)
        return PlainTable(self.spark, self.root, name, switch)
