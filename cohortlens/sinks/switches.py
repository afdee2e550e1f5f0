"""Blue-green switches that atomically point readers at one of a table's two slots.

Each switch exposes a stable `address` that can be read without this library. Switching slots is
a single atomic filesystem or catalog operation, so a writer that crashes at any point leaves
nothing to roll back or recover.
"""

from __future__ import annotations

import json
import os
from contextlib import suppress
from pathlib import Path
from typing import Protocol

from pyspark.sql import SparkSession

from cohortlens.sources.folders import Folder

SLOTS = ("a", "b")


class BlueGreenSwitch(Protocol):
    """Points a stable `address` at one of the `SLOTS`."""

    address: str

    def current(self) -> str | None:
        """Return the active slot, or None. Raise if something else occupies the address."""

    def folder(self, slot: str) -> str:
        """Return the current location of a slot's files."""

    def turn_to(self, slot: str) -> None:
        """Activate `slot`, which must be fully written."""


def create_path_switch(spark: SparkSession, root: str, name: str) -> BlueGreenSwitch:
    """Create a switch that depends only on the filesystem of `root`."""
    return (SymlinkSwitch if Folder(spark, root).mounted_at else RenameSwitch)(
        spark, root, name
    )


class SymlinkSwitch:
    """Switch for local and mounted disks, where `<root>/<name>` is a symlink to the active slot.

    Switching renames a new symlink over the old one. Readers see an ordinary Parquet directory.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._root = Folder(spark, root)
        self._link = Path(self._root.mounted_at, name)
        self._targets = {slot: f"_{name}.copies/{slot}" for slot in SLOTS}
        self.address = f"{self._root.location}/{name}"

    def current(self) -> str | None:
        if not os.path.lexists(self._link):
            return None
        target = os.readlink(self._link) if self._link.is_symlink() else None
        return _resolve_slot(target, self._targets, self.address)

    def folder(self, slot: str) -> str:
        return f"{self._root.location}/{self._targets[slot]}"

    def turn_to(self, slot: str) -> None:
        temp_link = self._link.with_name(f".{self._link.name}.to-{slot}")
        # If a writer crashed between these two steps, its leftover link has the right target.
        with suppress(FileExistsError):
            temp_link.symlink_to(self._targets[slot])
        temp_link.replace(self._link)


class RenameSwitch:
    """Switch for filesystems with atomic directory renames but no symlinks, such as HDFS.

    Both slots share a parent directory named after the active slot. The glob
    `<root>/<name>/{a/a,b/b}` therefore matches exactly one of them, and Spark accepts it as a path.
    """

    _NEITHER = "_unpublished"

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._table = Folder(spark, f"{root}/{name}")
        slot_paths = ",".join(f"{slot}/{slot}" for slot in SLOTS)
        self.address = f"{self._table.location}/{{{slot_paths}}}"

    def current(self) -> str | None:
        names = self._table.names()
        if names in ([], [self._NEITHER]):
            return None
        return _resolve_slot(
            names, {slot: [slot] for slot in SLOTS}, self._table.location
        )

    def folder(self, slot: str) -> str:
        return f"{self._table.location}/{self.current() or self._NEITHER}/{slot}"

    def turn_to(self, slot: str) -> None:
        self._table.rename(self.current() or self._NEITHER, slot)


class CatalogSwitch:
    """Switch for any storage, including object stores, that repoints the table `<database>.<name>`.

    No files move. Only the catalog tracks the active slot, so it must be persistent, like a Hive
    metastore. Other sessions keep their cached file listing until they run `REFRESH TABLE`.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, database: str):
        self._spark = spark
        self._folders = {
            s: Folder(spark, f"{root}/_{name}.listed/{s}").location for s in SLOTS
        }
        self.address = f"{database}.`{name}`"

    def current(self) -> str | None:
        if not self._spark.catalog.tableExists(self.address):
            return None
        metadata_json = self._spark.sql(
            f"DESCRIBE EXTENDED {self.address} AS JSON"
        ).first()[0]
        location = Folder(
            self._spark, json.loads(metadata_json).get("location", "/")
        ).location
        return _resolve_slot(location, self._folders, self.address)

    def folder(self, slot: str) -> str:
        return self._folders[slot]

    def turn_to(self, slot: str) -> None:
        location = to_sql_literal(self.folder(slot))
        if self._spark.catalog.tableExists(self.address):
            self._spark.sql(f"ALTER TABLE {self.address} SET LOCATION {location}")
        else:
            self._spark.sql(
                f"CREATE TABLE {self.address} USING parquet LOCATION {location}"
            )


def to_sql_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _resolve_slot(
    actual: object, expected_by_slot: dict[str, object], address: str
) -> str:
    for slot, expected in expected_by_slot.items():
        if actual == expected:
            return slot
    raise FileExistsError(f"{address} exists and is no table of this library")
