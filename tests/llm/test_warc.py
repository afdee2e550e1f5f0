"""Tests for WARC archives: lossless round trips and handling of simulated corruption."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pyarrow.parquet as pq
import pytest

from cohortlens.llm import warc_format
from cohortlens.llm.jobs import warc_round_trip
from cohortlens.llm.warc import build_page_index, read_warc, write_warc
from cohortlens.llm.warc_format import digest, encode_record, read_records
from tests.llm.rows import collect_sorted, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def reference_rows(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            i
            for i, _, other_html in pages
            if (other_html or "") == (html or "") and i is not None
        ]
        is_revisit = (
            page_id is not None
            and len(payload) >= min_revisit_bytes
            and min(matching_ids) < page_id
        )
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_original_id = (
            ("revisit", min(matching_ids)) if is_revisit else ("response", None)
        )
        rows.append((page_id, len(payload), sha1, *type_and_original_id, None))
    return sorted(rows, key=repr)


def record(content: bytes, **headers: str) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, content, 6)


def parse_errors_or_payloads(archive: bytes, part_bytes: int = 10**8) -> list:
    records = list(read_records(io.BytesIO(archive), part_bytes))
    assert sum(rec["length"] for rec in records) == len(archive)
    return [rec.get("problem") or rec["payload"] for rec in records]


def test_corpus_pages_round_trip(spark, corpus_dir):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    ]
    assert collect_sorted(warc_round_trip(spark, corpus_dir)) == reference_rows(pages)


@pytest.mark.parametrize("least", [0, 4])
def test_edge_case_pages_round_trip_through_valid_gzip_files(spark, tmp_path, least):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né😀"
    pages = [
        (9, None, None),
        (3, "", ""),
        (5, "http://a/\r\nX: é", warc_like_html),
        (-4, "b", warc_like_html),
        (-4, "b", warc_like_html),
        (None, "c", warc_like_html),
        (6, "d", "é" * 3_000_000),
        (7, "e", "abc"),
        (8, "e", "abc"),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    records_df = read_warc(write_warc(pages_df, str(tmp_path), least))
    assert collect_sorted(build_page_index(records_df)) == reference_rows(pages, least)
    assert {bytes(row.payload) for row in records_df.collect()} == {
        (p[2] or "").encode() for p in pages
    }
    files = list(tmp_path.iterdir())
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n") for path in files
    )


def test_large_page_is_read_in_parts_and_its_revisit_resolves(spark, tmp_path):
    html = "".join(f"<p>{number} é" for number in range(300_000))
    pages = [(1, "a", html), (2, "b", html), (3, "c", "small")]
    files_df = write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    records_df = read_warc(files_df, part_bytes=500_000)
    assert collect_sorted(build_page_index(records_df)) == reference_rows(pages)
    parts = sorted(
        records_df.filter("target_uri = 'a'").select("part", "payload").collect()
    )
    assert (
        len(parts) == 7 and b"".join(payload for _, payload in parts) == html.encode()
    )


@pytest.mark.parametrize("chunk_bytes", [1, 2, 3, 7])
def test_parsing_does_not_depend_on_decompression_chunk_size(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_format, "INFLATE_BYTES", chunk_bytes)
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": digest(b"\r\n\r\nbody"),
    }
    archive = record(b"HTTP/1.1 200\r\n\r\n\r\n\r\nbody", **headers) + record(b"")
    assert parse_errors_or_payloads(archive) == [b"\r\n\r\nbody", b""]


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        build_page_index(
            read_warc(
                write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
            )
        ).count()
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_corrupt_record_does_not_affect_other_records():
    valid_record = record(b"good")
    random_payload = random.Random(1).randbytes(100_000)
    bit_flipped = bytearray(record(random_payload))
    bit_flipped[50_000] ^= 1
    decompressed = gzip.decompress(valid_record)
    cases = {
        "bad_compression": bytes(bit_flipped),
        "bad_header": gzip.compress(b"HTTP/1.1\r\n\r\n"),
        "bad_length": gzip.compress(decompressed.replace(b"Length: 4", b"Length: 5")),
        "bad_block_digest": gzip.compress(decompressed.replace(b"good", b"evil")),
        "bad_payload_digest": record(
            b"good", **{"WARC-Payload-Digest": digest(b"other")}
        ),
        "unknown_digest": record(b"good", **{"WARC-Payload-Digest": "rot13:tbbq"}),
    }
    for error_code, corrupt_record in cases.items():
        assert parse_errors_or_payloads(
            valid_record + corrupt_record + record(random_payload), 10**6
        ) == [b"good", error_code, random_payload]
    assert parse_errors_or_payloads(valid_record + valid_record[:-5]) == [
        b"good",
        "truncated",
    ]
    assert parse_errors_or_payloads(b"") == []


def test_parses_hex_digests_and_folded_headers():
    hex_digest = f"sha256:{hashlib.sha256(b'x').hexdigest()}"
    headers = {"WARC-Payload-Digest": hex_digest, "Note": "two\r\n lines"}
    (parsed,) = read_records(io.BytesIO(record(b"x", **headers)), 1000)
    assert (parsed["payload"], parsed["headers"]["note"]) == (b"x", "two lines")
