"""Test files, archives and folders too large for one task, using small blocks to simulate scale."""

from __future__ import annotations

import csv
import gzip
import hashlib
import io
import random
import tracemalloc
import zipfile
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from cohortlens.ingest.jobs import archive_directory
from cohortlens.plans.jobs import report_single_files
from cohortlens.plans.published import STUDENT_MEAN_SCORES_SPEC
from cohortlens.session import FILE_BLOCK_SETTING
from cohortlens.sinks.assembly import assemble_files
from cohortlens.sinks.exports import export_csv
from cohortlens.sinks.landing import land_csv_members, land_csv_tree
from cohortlens.sources import archives
from cohortlens.sources.csv_files import CsvFileSource
from cohortlens.sources.folders import Folder
from cohortlens.sources.quoted_csv import read_exported_csv, read_staged_csv
from cohortlens.sources.trees import find_files
from cohortlens.tasks import blocks, files, quotes, zips
from tests import by_hand, school, worked_example
from tests.compare import assert_rows_equal

SPLITS_SCHEMA = (
    "file_name string, location string, start long, length long, offset long"
)
CSV_EDGE_CASES = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "#",
    "é漢",
    '"\n1,"',
    "NULL",
    "a",
]


def generate_edge_case_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    texts = (
        "".join(rng.choices(CSV_EDGE_CASES, k=rng.randrange(6)))
        for _ in range(2 * count)
    )
    rows = [(next(texts), str(number), next(texts)) for number in range(count)]
    return [*rows, ("longer than a block\n" * 300, "-1", "")]


def to_csv_bytes(
    rows: list, line_end: str = "\r\n", quoting: int = csv.QUOTE_MINIMAL
) -> bytes:
    lines = []
    for row in rows:
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines).encode()


@pytest.fixture
def writers(monkeypatch, tmp_path_factory):
    """Return a callable that counts the tasks that have written blocks to temporary files."""
    marker_dir = tmp_path_factory.mktemp("writers")
    original_write = blocks.write_into_draft

    def write_spy(*args, **kwargs):
        (marker_dir / str(TaskContext.get().taskAttemptId())).touch()
        return original_write(*args, **kwargs)

    monkeypatch.setattr(blocks, "write_into_draft", write_spy)
    return lambda: len(list(marker_dir.iterdir()))


@settings(max_examples=200, deadline=None)
@given(
    rows=st.lists(st.tuples(*[st.text('a,"\r\n', max_size=6)] * 2), max_size=8),
    block_bytes=st.integers(3, 30),
    chunk_bytes=st.integers(1, 20),
    mark=st.sampled_from([b"", b"\xef\xbb\xbf"]),
    line_end=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_splits_align_with_record_boundaries_for_any_block_size(
    tmp_path_factory, rows, block_bytes, chunk_bytes, mark, line_end, quoting
):
    content = mark + to_csv_bytes([("x", "y"), *rows], line_end, quoting).removesuffix(
        line_end.encode()
    )
    path = tmp_path_factory.getbasetemp() / "borders.csv"
    path.write_bytes(content)
    location, size, boundaries, state = f"file:{path}", len(content), [], 0
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "BLOCK_BYTES", chunk_bytes)
        for start, end in pairwise([*range(0, size, block_bytes), size]):
            [(*_, first_boundaries, exit_states)] = quotes.scan_block(
                location, size, start, end
            )
            boundaries += (
                [first_boundaries[state]] if first_boundaries[state] is not None else []
            )
            state = exit_states[state]
        splits = [
            dict(location=location, start=a, end=b)
            for a, b in pairwise([*boundaries, size])
        ]
        batches = quotes.read_records(
            {0: "x", 1: "y"}, [pa.RecordBatch.from_pylist(splits)]
        )
        records = [
            record for batch in batches for record in batch["record"].to_pylist()
        ]
    assert records == [to_csv_bytes([row], "", quoting) for row in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_multiline_csv_is_read_in_parallel(spark, configure, tmp_path, line_end):
    rows = generate_edge_case_rows(800)
    columns = ["first", "number", "last"]
    (tmp_path / "one.csv").write_bytes(to_csv_bytes([columns, *rows], line_end))
    assert_rows_equal(read_staged_csv(spark, str(tmp_path), columns), rows)
    configure({FILE_BLOCK_SETTING: 999})
    split_df = read_staged_csv(spark, str(tmp_path / "one.csv"), columns[::-1])
    assert_rows_equal(split_df, [row[::-1] for row in rows])
    assert split_df.select(spark_partition_id()).distinct().count() > 5


def test_split_read_of_part_files_preserves_types_and_nulls(spark, configure, tmp_path):
    rows = [
        (text, int(n), None if int(n) % 3 else n)
        for text, n, _ in generate_edge_case_rows(300)
    ]
    df = spark.createDataFrame(
        rows, "text string, number int, other string"
    ).repartition(2)
    export_csv(df, str(tmp_path))
    configure({FILE_BLOCK_SETTING: 500})
    assert_rows_equal(read_exported_csv(spark, str(tmp_path), df.schema), rows)
    (tmp_path / "part-swapped.csv").write_text("number,text,other\n1,2,3\n")
    with pytest.raises(Exception, match="part-swapped.csv"):
        read_exported_csv(spark, str(tmp_path), df.schema).collect()


@pytest.mark.parametrize("kind", ["stray quote", "compressed", "ragged"])
def test_malformed_or_compressed_csv_rows_are_independent_of_block_size(
    spark, configure, tmp_path, kind
):
    malformed = {
        "stray quote": '5" disk,1\n7" disk,2\n',
        "ragged": "short\n\n1,2,3\n",
    }.get(kind, "")
    csv_bytes = f"a,b\n{malformed}".encode() + to_csv_bytes(
        [(f"{n}\nlines", n) for n in range(200)], "\n"
    )
    name, content = (
        ("t.csv.gz", gzip.compress(csv_bytes))
        if kind == "compressed"
        else ("t.csv", csv_bytes)
    )
    (tmp_path / name).write_bytes(content)
    expected = read_staged_csv(spark, str(tmp_path), ["a", "b"]).collect()
    configure({FILE_BLOCK_SETTING: 100})
    assert len(expected) >= 200
    assert_rows_equal(read_staged_csv(spark, str(tmp_path), ["a", "b"]), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_is_read_in_parallel_despite_unescaped_quotes_and_compressed_siblings(
    spark, configure, tmp_path, line_end
):
    columns = ["first", "number", "last"]
    valid_rows = generate_edge_case_rows(300)
    unescaped_rows = [
        (f'{n}" disk', "stray", 'a""b' + '"' * (n % 4)) for n in range(len(valid_rows))
    ]
    unquoted_lines = ((",".join(row) + line_end).encode() for row in unescaped_rows)
    lines = (
        to_csv_bytes([row], line_end) + line
        for row, line in zip(valid_rows, unquoted_lines)
    )
    (tmp_path / "large.csv").write_bytes(
        to_csv_bytes([columns], line_end) + b"".join(lines)
    )
    gzip_rows = [("two\nlines", "packed", "")]
    (tmp_path / "small.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([columns, *gzip_rows], line_end))
    )
    configure({FILE_BLOCK_SETTING: 499})
    df = read_staged_csv(spark, str(tmp_path), columns)
    assert_rows_equal(df, valid_rows + unescaped_rows + gzip_rows)
    assert (
        df.filter("number = 'stray'").select(spark_partition_id()).distinct().count()
        > 5
    )


def test_split_read_matches_spark_whole_file_read_for_arbitrary_quotes(
    spark, configure, tmp_path
):
    # Deliberately malformed input: CSV special characters in random order.
    for seed in range(4):
        malformed = "".join(random.Random(seed).choices('ab ,,""\n\n', k=6000))
        (tmp_path / f"{seed}.csv").write_text(f"x,y,z\n{malformed}")
    (tmp_path / "unclosed.csv").write_text('x,y,z\n1,"never\n' + "closed,\n" * 50)
    expected = read_staged_csv(spark, str(tmp_path), "xyz").collect()
    configure({FILE_BLOCK_SETTING: 61})
    assert len(expected) > 2000
    assert_rows_equal(read_staged_csv(spark, str(tmp_path), "xyz"), expected)


@settings(max_examples=200, deadline=None)
@given(text=st.text("aé \r\n\ufeff\x85", max_size=30), block_bytes=st.integers(1, 9))
def test_byte_ranges_yield_each_line_once_for_any_block_size(
    tmp_path_factory, text, block_bytes
):
    path = tmp_path_factory.getbasetemp() / "lines.csv"
    size = path.write_bytes(text.encode())
    ranges = pairwise([*range(0, size, block_bytes), size])
    actual = [
        line
        for bounds in ranges
        for _, line in files.read_lines("", f"file:{path}", *bounds)
    ]
    lines = text.removeprefix("\ufeff").encode().splitlines()
    assert actual == [line for line in lines if line.strip(b" ")]


def test_large_file_with_colon_in_name_is_read_in_parallel(spark, configure, tmp_path):
    rows = [(number, f"é {number}") for number in range(900)]
    (tmp_path / "10:30.csv").write_bytes(
        b"\xef\xbb\xbf" + to_csv_bytes([("n", "text"), *rows])
    )
    (tmp_path / "11:45.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([("n", "text"), *rows]))
    )
    configure({FILE_BLOCK_SETTING: 301})
    schema = StructType.fromDDL("n int, text string")
    df = CsvFileSource(spark, str(tmp_path), "*.csv*").table(schema)
    assert_rows_equal(df, rows + rows)
    assert df.select(spark_partition_id()).distinct().count() > 5


def test_reports_are_written_with_fixed_file_names(spark, tmp_path):
    report_single_files(
        spark, school.write(worked_example.TABLES, tmp_path), str(tmp_path / "out")
    )
    *lines, trailing = (
        (tmp_path / "out/mean_scores/mean_scores_data.csv").read_bytes().split(b"\r\n")
    )
    header, *records = csv.reader(line.decode() for line in lines)
    assert not trailing and header == STUDENT_MEAN_SCORES_SPEC.names
    typed_rows = [
        (int(s), m or None, p or None, float(mean), int(n))
        for s, m, p, mean, n in records
    ]
    assert_rows_equal(typed_rows, worked_example.EXPECTED_MEAN_SCORES)
    assert sum(path.is_file() for path in (tmp_path / "out").rglob("*")) == 3


@pytest.mark.parametrize("store", ["RawLocalFileSystem", "LocalFileSystem"])
def test_unmounted_filesystem_concatenates_parts_when_supported(
    spark, configure, monkeypatch, tmp_path, store
):
    hadoop_conf = {
        "fs.file.impl": f"org.apache.hadoop.fs.{store}",
        "fs.file.impl.disable.cache": "true",
    }
    configure({FILE_BLOCK_SETTING: 100, **hadoop_conf})
    monkeypatch.setattr(Folder, "mounted_at", None)
    assert Folder(spark, str(tmp_path)).joins_files() == (store == "RawLocalFileSystem")
    (source := tmp_path / "source").write_bytes(
        content := random.Random(1).randbytes(1500)
    )
    ranges = [
        ("big", 250, 1250, 0),
        ("big", 0, 250, 1250),
        ("small", 5, 9, 0),
        ("none", 0, 0, 0),
    ]
    splits_df = spark.createDataFrame(
        [(n, f"file:{source}", *rest) for n, *rest in ranges], SPLITS_SCHEMA
    )
    assemble_files(splits_df, str(tmp_path / "out"))
    assert by_hand.read_folder_contents(tmp_path / "out") == {
        "big": content[250:] + content[:250],
        "small": content[5:14],
        "none": b"",
    }


def test_retried_and_late_task_attempts_do_not_corrupt_output(tmp_path):
    (source := tmp_path / "source").write_bytes(b"abc")
    folder = f"file:{tmp_path}"
    splits = [{"location": f"file:{source}", "start": 0, "length": 3}]
    for offset in (3, 0, 3):
        list(blocks.open_draft(folder, ".draft"))
        list(blocks.write_into_draft(folder, ".draft", offset, splits))
    for _ in range(2):
        assert list(blocks.finish(folder, True, ".draft", "copy", 6)) == [
            ("copy", 6, hashlib.sha256(b"abcabc").hexdigest())
        ]
        with pytest.raises(FileNotFoundError):
            list(blocks.write_into_draft(folder, ".draft", 3, splits))


def test_large_file_in_directory_tree_is_copied_in_parallel(
    spark, configure, tmp_path, writers
):
    configure({FILE_BLOCK_SETTING: 4096})
    sizes = {
        "a/big.csv": 50_000,
        "b/big.csv": 99_999,
        "b/10:30 é.csv": 8192,
        "b/small.csv": 10,
    }
    tree = {path: random.Random(size).randbytes(size) for path, size in sizes.items()}
    for path, content in tree.items():
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / path).write_bytes(content)
    assert_rows_equal(
        land_csv_tree(spark, str(tmp_path / "tree"), str(tmp_path / "landing")),
        [
            (p, len(c), hashlib.sha256(c).hexdigest(), p != "a/big.csv")
            for p, c in tree.items()
        ],
    )
    assert by_hand.read_folder_contents(tmp_path / "landing") == {
        p[2:]: c for p, c in tree.items()
    }
    assert writers() > 5


def test_large_uncompressed_member_is_verified_and_copied_in_ranges(
    spark, configure, tmp_path, writers
):
    configure({FILE_BLOCK_SETTING: 4096, archives.SPLIT_BYTES_SETTING: 10_000})
    content = random.Random(2).randbytes(70_001)
    valid_zip = school.make_zip(
        [("x/big.csv", content), ("small.csv", "a")], zipfile.ZIP_STORED
    )
    archive_rows = [{"archive_name": "a", "content": valid_zip}]
    # Deliberately corrupt one bit of the large member's data (b) or its local header file name (c).
    for name, offset in (("b", 60_000), ("c", 31)):
        corrupt_zip = bytearray(valid_zip)
        corrupt_zip[offset] ^= 1
        archive_rows.append({"archive_name": name, "content": bytes(corrupt_zip)})
    result = land_csv_members(
        school.make_dataframe(spark, "archives", archive_rows), str(tmp_path)
    )
    assert_rows_equal(result.damaged.select("archive_name"), [("b",), ("c",)])
    assert_rows_equal(
        result.files.filter("size_bytes > 1"),
        [
            (
                "big.csv",
                "a",
                "x/big.csv",
                len(content),
                hashlib.sha256(content).hexdigest(),
            )
        ],
    )
    assert by_hand.read_folder_contents(tmp_path) == {
        "big.csv": content,
        "small.csv": b"a",
    }
    assert writers() > 5


def test_archive_splits_are_balanced_by_size_and_do_not_reread_central_directory(
    spark, configure, tmp_path
):
    configure({archives.SPLIT_BYTES_SETTING: 100_000})
    members = {f"{n}.csv": bytes([n]) * (500 if n % 8 else 60_000) for n in range(160)}
    content = school.make_zip(members.items())
    (tmp_path / "a.zip").write_bytes(content)
    members_df = archives.inspect_archives(
        archives.find_archives(spark, str(tmp_path))
    ).members
    split_sizes = Counter()
    for row in members_df.collect():
        split_sizes[row.share] += row.size_bytes
    assert len(split_sizes) == 20 and max(split_sizes.values()) < 1.1 * min(
        split_sizes.values()
    )
    # Strip the central directory so that any attempt to reread it fails.
    (tmp_path / "a.zip").write_bytes(content[: content.index(b"PK\x01\x02")])
    schema = "archive_name string, member_path string, block int, bytes binary"
    extracted_df = archives.map_members(members_df, zips.read_byte_blocks, schema)
    assert {
        row.member_path: bytes(row.bytes) for row in extracted_df.collect()
    } == members
    validated_df = archives.map_members(
        members_df, zips.check_entries, zips.ENTRY_SCHEMA
    )
    assert validated_df.filter(col("damage").isNull()).count() == len(members)


def test_central_directory_offsets_match_zipfile(spark, odd_school):
    archive_rows = by_hand.read_archives(odd_school)
    contents = {row["archive_name"]: row["content"] for row in archive_rows}
    expected = []
    for member in by_hand.extract_archives(archive_rows)[0]:
        entry = zipfile.ZipFile(io.BytesIO(contents[member.archive])).getinfo(
            member.path
        )
        offset_and_sizes = entry.header_offset, entry.compress_size, entry.file_size
        expected.append(
            (
                member.archive,
                member.path,
                *offset_and_sizes,
                entry.compress_type,
                entry.CRC,
                0,
            )
        )
    assert_rows_equal(archive_directory(spark, odd_school), expected)


def test_corruption_detection_matches_zipfile_for_every_bit_flip():
    valid_zip = b"a stub before the archive" + school.make_zip(
        [("é/a.csv", "a,b\n" * 9), ("b.csv", "")]
    )
    # Deliberately corrupt each copy of the archive by flipping one bit.
    for bit in range(8 * len(valid_zip)):
        content = (int.from_bytes(valid_zip, "big") ^ 1 << bit).to_bytes(
            len(valid_zip), "big"
        )
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                expected = sorted(
                    len(archive.read(entry)) for entry in archive.infolist()
                )
        except Exception:
            expected = [None]
        rows = zips.list_entries("a", "", share_bytes=2**62, content=content)
        assert sorted(size for *_, size, _, _ in rows) == expected, bit


def test_flat_folder_listing_is_paginated_and_sizes_are_read_in_parallel(
    spark, tmp_path
):
    memory_peaks = []
    sizes = {f"{number}.csv": number % 7 for number in range(5000)}
    for count in (500, 5000):
        for name in list(sizes)[:count]:
            (tmp_path / name).write_bytes(bytes(sizes[name]))
        tracemalloc.start()
        assert (
            sum(1 for _ in files.list_entries(".csv", 100, f"file:{tmp_path}")) == count
        )
        memory_peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert memory_peaks[1] < memory_peaks[0] + 50_000
    (tmp_path / "folder.csv").mkdir()
    (tmp_path / "folder.csv/inner.csv").touch()
    (tmp_path / "dangling.csv").symlink_to("nowhere")
    files_df = find_files(spark, str(tmp_path), ".csv", page_entries=100)
    assert_rows_equal(
        files_df.select("path", "length"), [*sizes.items(), ("folder.csv/inner.csv", 0)]
    )
    assert len(files_df.inputFiles()) > 8


def test_small_tree_is_listed_in_one_pass_regardless_of_depth(spark, tmp_path):
    names = ["_late", ".hidden", "a b", "c:d", "é", "folder.csv"]
    paths = ["/".join([*names[:depth], "same.csv"]) for depth in range(len(names) + 1)]
    tmp_path.joinpath(*names, "empty").mkdir(parents=True)
    assert find_files(spark, str(tmp_path), ".csv").isEmpty()
    for path in [*paths, "_late/upper.CSV"]:
        (tmp_path / path).touch()
    files_df = find_files(spark, str(tmp_path), ".csv")
    assert_rows_equal(files_df.select("path", "length"), [(path, 0) for path in paths])
    assert len({file.rpartition("/")[0] for file in files_df.inputFiles()}) == 1


@pytest.mark.parametrize(
    "page_entries, handed_back", [(5000, 136), (210, 195), (1, 200)]
)
def test_walk_defers_most_subfolders_of_large_tree_to_other_tasks(
    spark, tmp_path, page_entries, handed_back
):
    sizes = {f"{folder}/{name}.csv": folder for folder in range(200) for name in "ab"}
    for path, size in sizes.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(bytes(size))
    entries = files.walk(".csv", page_entries, 64, f"file:{tmp_path}")
    assert sum(is_folder for *_, is_folder in entries) == handed_back
    files_df = find_files(spark, str(tmp_path), ".csv", page_entries)
    assert_rows_equal(files_df.select("path", "length"), sizes.items())
