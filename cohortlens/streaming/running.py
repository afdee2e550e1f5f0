"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlens.session import defaults_set
from cohortlens.sinks.stored import KeyedTable, VersionedTable
from cohortlens.workspace import short_lived_tables

# State is never evicted, so keep it on disk rather than the heap unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamHandle:
    """A started streaming `query` and a function to `read` its stored result at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    last_table: VersionedTable,
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` for each batch not yet committed to `last_table`.

    `last_table` must be the table that `write_batch` commits last. `interval` is a trigger interval
    such as "1 minute". Without one, the query stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if last_table.includes(batch_id):
            # A batch replayed after a restart must still execute so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_tables():
                write_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query copies the session config on start, so the original values can be restored immediately.
    with defaults_set(stream.sparkSession, _STATE_STORE_SETTINGS):
        return writer.start()


def start_upsert_stream(
    updates: DataFrame,
    table: KeyedTable,
    folder: str,
    interval: str | None,
    delete: Column | None = None,
) -> StreamHandle:
    """Upsert the rows of a streaming aggregate into `table` as they change."""
    table.create(updates.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id, delete)

    return StreamHandle(
        start_foreach_batch(updates, write_batch, table, folder, interval, "update"),
        table.read,
    )
