"""Parquet tables with atomic overwrites and a stable address that standard readers can open.

Each table has two slots (blue-green). New data is written in full to the inactive slot before
readers are switched to it. If a writer fails at any point, readers see either all the old rows or
all the new ones, and the next write overwrites any partial output. Reads have no side effects.
Concurrent writers are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cohortlens.sinks.exports import write_parquet
from cohortlens.sinks.stored import TableNotFoundError, check_schema_matches
from cohortlens.sinks.switches import SLOTS, BlueGreenSwitch, create_path_switch
from cohortlens.sources.folders import Folder

_COLUMNS_FILE = "_columns.json"


class PlainTable:
    """A Parquet table with atomic overwrites and a fixed schema."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        switch: BlueGreenSwitch | None = None,
    ):
        self.spark = spark
        self.switch = switch or create_path_switch(spark, root, name)
        self.address = self.switch.address

    def schema(self) -> StructType | None:
        """Return the table's schema, or None if the table does not exist.

        Raises an error if the address contains anything other than this kind of table.
        """
        active_slot = self.switch.current()
        return (
            None
            if active_slot is None
            else self._columns_in(self.switch.folder(active_slot))
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if self.switch.current() is None:
            self.replace(self._no_rows(schema))

    def read(self) -> DataFrame:
        """Read the active slot. The result must be consumed before the next overwrite."""
        if (active_slot := self.switch.current()) is None:
            raise TableNotFoundError(f"There is no table {self.address}")
        folder = self.switch.folder(active_slot)
        return self.spark.read.schema(self._columns_in(folder)).parquet(folder)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with `rows`, which may derive from its current data."""
        self.switch.turn_to(self.prepare(rows))

    def prepare(self, rows: DataFrame) -> str:
        """Stage `rows` in the inactive slot, invisible to readers, and return the slot's name."""
        if (schema := self.schema()) is not None:
            check_schema_matches(self.address, schema, rows.schema)
        inactive_slot = min(set(SLOTS) - {self.switch.current()})
        folder = self.switch.folder(inactive_slot)
        write_parquet(rows, folder)
        Folder(self.spark, folder).write_record(
            _COLUMNS_FILE, rows.schema.toNullable().jsonValue()
        )
        return inactive_slot

    def forget_earlier_rows(self) -> None:
        """Purge the inactive slot so that only the current rows remain in storage."""
        self.prepare(self._no_rows(self.read().schema))

    def _columns_in(self, folder: str) -> StructType:
        return StructType.fromJson(
            Folder(self.spark, folder).read_record(_COLUMNS_FILE)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(0, numPartitions=1).select(*null_cols)
