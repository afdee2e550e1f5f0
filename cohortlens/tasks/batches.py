"""Adapter between Arrow record batches and the task functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_files(
    files: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    batch_size: int = 1000,
) -> DataFrame:
    """Flat-map `func` over `files` on the executors, passing each row's columns as keyword arguments.

    Intended for rows that represent whole files. Output is emitted in batches of `batch_size` rows.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def iter_output_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from func(**batch.slice(index, 1).to_pylist()[0])

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_output_rows(batches)
        while chunk := list(islice(rows, batch_size)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return files.mapInArrow(map_batches, output_schema)
