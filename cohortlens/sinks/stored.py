"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so a failed job loses the data. Instead, each
write goes to a new subdirectory (a *layer*), and a small numbered commit record then lists the
table's layers. Readers use the latest commit. Concurrent writers are not supported.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from cohortlens.operators.joins import null_safe_join
from cohortlens.sources.folders import Folder, Subfolder

# Number of recent commits whose layers are retained for in-flight readers.
RETAINED_COMMITS = 3
MAX_LAYERS = 16

_DELETED_COL = "_deleted"
_LAYER_COL = "_layer"


class TableNotFoundError(LookupError):
    """Raised when a table has not been created."""


def check_schema_matches(table: str, expected: StructType, actual: StructType) -> None:
    """Raise `ValueError` if the incoming schema differs from the table's existing schema."""
    if expected.simpleString() != actual.simpleString():
        raise ValueError(
            f"{table} holds {expected.simpleString()}, not {actual.simpleString()}"
        )


@dataclass(frozen=True)
class Commit:
    """A table snapshot. `batch` is the ID of the latest batch it includes."""

    number: int
    schema: StructType
    layers: tuple[str, ...]
    batch: int | None

    def includes(self, batch: int | None) -> bool:
        return batch is not None and self.batch is not None and batch <= self.batch


class VersionedTable:
    """A table that supports overwrite and append. The first commit fixes its schema.

    A write with a `batch` ID is skipped if that batch is already committed, which makes
    retries after a restart idempotent. Batch IDs must be increasing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._commits = Folder(spark, f"{path}/_commits")
        self._last: Commit | None = None
        self._last_used: dict[Subfolder, int] = {}
        # A streaming query writes on its own thread while other threads read.
        self._lock = threading.Lock()

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or None if the table does not exist."""
        with self._lock:
            cached_version = self._last.number if self._last else 0
            version = self._last_number(cached_version)
            if version > cached_version:
                record = self._commits.read_record(_commit_file_name(version))
                schema = StructType.fromJson(record["schema"])
                self._last = Commit(
                    version, schema, tuple(record["layers"]), record["batch"]
                )
            return self._last

    def includes(self, batch: int) -> bool:
        """Return whether the given batch has been committed."""
        commit = self.last_commit()
        return commit is not None and commit.includes(batch)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self.last_commit() is None:
            self._commit(schema, (), None)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        commit = self._existing()
        return self._combine(commit.schema, commit.layers)

    def locations(self) -> list[str]:
        """Return the Parquet directories referenced by the latest commit."""
        return [self._location(name) for name in self._existing().layers]

    def unused_locations(self) -> list[str]:
        """Return orphaned directories from earlier runs, for a retention job to clean up."""
        referenced = {"_commits", *self._existing().layers}
        return [
            self._location(name)
            for name in self._folder.names()
            if name not in referenced
        ]

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        if self._accepts(rows.schema, batch):
            self._write(rows, rows.schema, (), batch)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append `rows` to the table."""
        self._add_layer(rows, rows.schema, batch)

    def _last_number(self, version: int) -> int:
        """Find the latest version by exponential search. Gapless numbering avoids a listing."""
        step = 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version += step
                step *= 2
            else:
                step //= 2
        return version

    def _accepts(self, schema: StructType, batch: int | None) -> bool:
        commit = self.last_commit()
        if commit is None:
            return True
        check_schema_matches(self._folder.location, commit.schema, schema)
        return not commit.includes(batch)

    def _add_layer(
        self, rows: DataFrame, schema: StructType, batch: int | None
    ) -> None:
        if self._accepts(schema, batch):
            self._write(rows, schema, self._last.layers if self._last else (), batch)
            if len(self._last.layers) > MAX_LAYERS:
                self._fold(self._last)

    def _fold(self, commit: Commit) -> None:
        """Compact the newest layers, skipping a large layer until newer ones add up to its size."""
        sizes = [self._folder.size(name) for name in commit.layers]
        candidates = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
        start = next(candidates, len(sizes) - 2)
        compacted_df = self._combine(
            commit.schema, commit.layers[start:], over_others=start > 0
        )
        self._write(compacted_df, commit.schema, commit.layers[:start], None)

    def _combine(
        self, schema: StructType, layers: Sequence[str], over_others: bool = False
    ) -> DataFrame:
        """Merge `layers`. Set `over_others` if the result will sit on top of older layers."""
        if not layers:
            return self.spark.sql("SELECT 1 LIMIT 0").select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        return self.spark.read.schema(schema).parquet(*map(self._location, layers))

    def _write(
        self,
        rows: DataFrame,
        schema: StructType,
        base_layers: Sequence[str],
        batch: int | None,
    ) -> None:
        layer = self._folder.new_subfolder()
        try:
            rows.write.parquet(layer.location)
        except BaseException:
            layer.discard()
            raise
        self._commit(schema, (*base_layers, layer.name), batch)
        self._last_used[layer] = self._last.number
        self._discard_superseded()

    def _commit(
        self, schema: StructType, layers: Sequence[str], batch: int | None
    ) -> None:
        if self._last and batch is None:
            batch = self._last.batch
        version = self._last.number + 1 if self._last else 1
        schema = schema.toNullable()
        record = {"schema": schema.jsonValue(), "layers": list(layers), "batch": batch}
        with self._lock:
            self._commits.write_record(_commit_file_name(version), record)
            self._last = Commit(version, schema, tuple(layers), batch)

    def _discard_superseded(self) -> None:
        """Delete layers written by this instance that no retained commit references."""
        for layer, version in list(self._last_used.items()):
            if layer.name in self._last.layers:
                self._last_used[layer] = self._last.number
            elif self._last.number - version >= RETAINED_COMMITS:
                layer.discard()
                del self._last_used[layer]

    def _existing(self) -> Commit:
        commit = self.last_commit()
        if commit is None:
            raise TableNotFoundError(f"There is no table at {self._folder.location}")
        return commit

    def _location(self, name: str) -> str:
        return f"{self._folder.location}/{name}"


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. Write cost scales with the rows changed.

    Each upsert adds a layer, and reads take each key's row from the newest layer that has it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(
        self, rows: DataFrame, batch: int | None = None, delete: Column | None = None
    ) -> None:
        """Insert or update one row per key. Where `delete` is true, delete the key instead."""
        changes_df = rows if delete is None else rows.withColumn(_DELETED_COL, delete)
        self._add_layer(changes_df, rows.schema, batch)

    def _combine(
        self, schema: StructType, layers: Sequence[str], over_others: bool = False
    ) -> DataFrame:
        layer_schema = StructType(list(schema)).add(_DELETED_COL, "boolean")
        read_layers = super()._combine
        df = read_layers(layer_schema, layers[:1])
        # The base layer is large, so anti-join it on the changed keys instead of aggregating it.
        if len(layers) > 1:
            delta_dfs = (
                read_layers(layer_schema, [name]).withColumn(
                    _LAYER_COL, lit(layer_index)
                )
                for layer_index, name in enumerate(layers[1:])
            )
            changes_df = reduce(DataFrame.unionByName, delta_dfs)
            value_cols = (name for name in layer_schema.names if name not in self.keys)
            latest_df = changes_df.groupBy(*self.keys).agg(
                *(max_by(c, _LAYER_COL).alias(c) for c in value_cols)
            )
            unchanged_df = null_safe_join(
                df, changes_df.select(*self.keys), self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(latest_df)
        if over_others:
            return df
        return df.filter(~col(_DELETED_COL).eqNullSafe(True)).drop(_DELETED_COL)


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
