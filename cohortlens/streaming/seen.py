"""Table-backed row history for streaming deduplication and joins.

Duplicates and late rows can arrive at any time, so nothing can be evicted. Spark's streaming
deduplication and stream-stream joins would keep the full history in state stores, access it row by
row and shuffle all copies of a row to one task. A table stores the same data far more cheaply, and
each batch is matched against it with a regular join that is pre-aggregated and split on skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, year

from cohortlens.operators.joins import null_safe_join
from cohortlens.sinks.stored import VersionedTable

_BATCH_COL = "_batch"
_PARTITION_COL = "_shelf"
_NUM_ID_BUCKETS = 4096


def month_number(timestamp: Column) -> Column:
    """Convert a timestamp to a month number that is consecutive across years."""
    return year(timestamp) * 12 + F.month(timestamp)


def id_bucket(id_col: str) -> Column:
    """Hash an ID column into a fixed number of buckets."""
    return pmod(F.hash(id_col), lit(_NUM_ID_BUCKETS))


def collect_months(
    rows: DataFrame, timestamp_col: str, before: int = 0, after: int = 0
) -> list[int]:
    """Collect the distinct months in `timestamp_col`, each padded by `before` and `after` months.

    The result size is bounded by the date range, regardless of row count.
    """
    months = rows.select(month_number(col(timestamp_col))).distinct().collect()
    return sorted(
        {month + offset for (month,) in months for offset in range(-before, after + 1)}
    )


class SeenRowStore:
    """The distinct rows seen in `stream`, stored at `path` with the ID of the batch that added each.

    Rows are clustered into logical partitions by `partition_expr`, a low-cardinality integer such
    as `month_number` or `id_bucket`. Partition-filtered reads and duplicate lookups skip the files,
    row groups and pages of other partitions.
    """

    def __init__(
        self, stream: DataFrame, path: str, partition_expr: Column | None = None
    ):
        self.table = VersionedTable(stream.sparkSession, path)
        self._columns = stream.columns
        self._shelf = lit(0) if partition_expr is None else partition_expr
        self.table.create(self._filed(stream, 0).schema)

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store and return the batch's previously unseen rows. Replaying a batch is idempotent."""
        if not self.table.includes(batch):
            new_rows = rows.select(*self._columns).distinct()
            if self.table.locations():
                history = self.read(self.shelves_of(rows))
                # This join order lets Spark broadcast a small batch against a large history.
                duplicates = null_safe_join(
                    history, new_rows, self._columns, "left_semi"
                )
                new_rows = null_safe_join(
                    new_rows, duplicates, self._columns, "left_anti"
                )
            self.table.append(
                self._filed(new_rows, batch).sortWithinPartitions(_PARTITION_COL), batch
            )
        return self.table.read().filter(col(_BATCH_COL) == batch).select(*self._columns)

    def shelves_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of `rows`."""
        return [
            partition for (partition,) in rows.select(self._shelf).distinct().collect()
        ]

    def read(
        self, partitions: Sequence[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read stored rows, optionally filtered to `partitions` and to batch IDs below `before`."""
        rows = self.table.read()
        if partitions is not None:
            # Use a SQL string, because building thousands of literals individually is slow.
            rows = rows.filter(
                f"{_PARTITION_COL} IN ({', '.join(map(str, partitions)) or 'NULL'})"
            )
        if before is not None:
            rows = rows.filter(col(_BATCH_COL) < before)
        return rows.select(*self._columns)

    def _filed(self, rows: DataFrame, batch: int) -> DataFrame:
        return rows.withColumns(
            {_PARTITION_COL: self._shelf, _BATCH_COL: lit(batch).cast("bigint")}
        )
