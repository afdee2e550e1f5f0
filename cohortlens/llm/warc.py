"""Write web pages to WARC archives and read them back. Each file is handled by a single task."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, substring_index, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.frames import (
    join_with_auto_broadcast,
    text_or_empty,
    use_small_batches,
)
from cohortlens.llm.warc_format import digest, encode_record, read_records
from cohortlens.operators.joins import skew_join
from cohortlens.session import get_shuffle_partitions
from cohortlens.sources.folders import Folder
from cohortlens.tasks.files import locate
from cohortlens.workspace import materialise_as_parquet

PAGE_ID_HEADER = "Page-Id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
BATCH_BYTES = 8 * 2**20
PART_BYTES = 32 * 2**20

_RECORD_SCHEMA = (
    "location string, offset long, length long, problem string, headers map<string, string>, "
    "payload_bytes long, part int, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`; return `location`, `n_records`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` gets a
    response record and the others get revisit records that refer to it. Null `html` becomes an
    empty payload, and a null `url` an empty target URI. Duplicate rows produce identical records,
    and a page with a null id is always a response. Long pages are not truncated. Other columns are
    ignored, and empty input writes no files.

    Each partition is written to a temporary file that is renamed on completion, so a task retried
    after executor loss overwrites its own output.
    """
    use_small_batches(pages.sparkSession)
    payloads_df = pages.select(
        "page_id",
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates_df = materialise_as_parquet(
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where(col("original") < col("last"))
        .drop("last")
    )
    refers_to = when(col("page_id") > col("original"), col("original"))
    records_df = join_with_auto_broadcast(
        payloads_df, duplicates_df, "content", "left"
    ).withColumn("refers_to", refers_to)
    output_folder = Folder(pages.sparkSession, folder).create()
    timestamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    with output_folder.drafts() as draft_prefix:
        write_fn = partial(
            _write_partition,
            folder=output_folder.location,
            draft_prefix=draft_prefix,
            run=uuid.uuid4().hex[:12],
            date=timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"),
            level=level,
        )
        return materialise_as_parquet(
            records_df.mapInArrow(write_fn, "location string, n_records long")
        )


def read_warc(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Read one row per gzip member from the archives at each fully qualified `location`.

    A valid record has `record_type`, `record_id`, `target_uri`, its `headers` keyed by lowercase
    name and its `payload`, with both digests verified. An invalid member has a `problem` along with
    its `location`, `offset` and `length`, and does not affect other records. An empty file gives no
    rows, null locations are skipped and duplicates are read once. A missing file fails the job.

    Records may be of any size. When `payload_bytes` exceeds `part_bytes`, the payload is split
    across several rows that are numbered by `part` from 0 and otherwise identical.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_fn = partial(
        _read_files, schema=to_arrow_schema(schema), part_bytes=part_bytes
    )
    locations_df = files.select("location").where(col("location").isNotNull())
    repartitioned_df = locations_df.repartition(
        get_shuffle_partitions(files.sparkSession), "location"
    ).distinct()
    headers = col("headers")
    return repartitioned_df.mapInArrow(read_fn, schema).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "target_uri": headers["warc-target-uri"],
        }
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the pages written by `write_warc`, resolving each revisit to its response record.

    Columns: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `problem`.
    """
    headers = col("headers")
    entries_df = materialise_as_parquet(
        records.where(col("part") == 0).select(
            headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            "payload_bytes",
            substring_index(headers["warc-payload-digest"], ":", -1).alias(
                "payload_digest"
            ),
            "record_type",
            "record_id",
            headers["warc-refers-to"].alias("target"),
            "problem",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses_df = (
        entries_df.where(~is_revisit)
        .groupBy(col("record_id").alias("target"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits_df = skew_join(
        entries_df.where(is_revisit).drop("payload_bytes"),
        responses_df,
        "target",
        "left",
    )
    return revisits_df.unionByName(
        entries_df.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def _make_record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{content_hash.hex()}').urn}>"


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original_page_id = page["refers_to"]
    is_revisit = original_page_id is not None
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": digest(payload),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(original_page_id, page["content"]) if is_revisit else None
        ),
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, http_header if is_revisit else http_header + payload, level
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    draft_prefix: str,
    run: str,
    date: str,
    level: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = locate(folder)
    file_name = f"pages-{run}-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/{draft_prefix}{uuid.uuid4().hex}.partial"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for page in batch.slice(start, 256).to_pylist():
                    archive.write(_encode_page_record(page, date, level))
            n_records += batch.num_rows
    if n_records:
        filesystem.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"location": [f"{folder}/{file_name}"], "n_records": [n_records]}
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for location in (uri for batch in batches for uri in batch["location"].to_pylist()):
        filesystem, path = locate(location)
        with filesystem.open_input_file(path) as source:
            for record in read_records(source, part_bytes):
                rows.append({"location": location, **record})
                buffered_bytes += len(record.get("payload", b"")) + 2048
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
