"""Test archive extraction, file landing and CSV parsing against a reference implementation."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections import Counter
from datetime import datetime
from itertools import cycle

import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from cohortlens.ingest import jobs
from cohortlens.ingest.inference import infer_column_types
from cohortlens.ingest.landed import (
    DELIVERED_SUBMISSION_SCHEMA,
    InputTables,
    get_submission_files,
)
from cohortlens.plans.jobs import full_refresh
from cohortlens.sinks.landing import land_csv_members
from cohortlens.sources import archives
from cohortlens.sources.folders import Folder
from cohortlens.tasks import files, zips
from tests import by_hand, school
from tests.compare import assert_rows_equal

SUBMISSION_COLUMNS = {
    "id_assessment": "bigint",
    "id_student": "bigint",
    "date_submitted": "int",
    "is_banked": "int",
    "score": "double",
}
ENROLMENT_COLUMNS = {
    "id_student": "bigint",
    "code_module": "string",
    "code_presentation": "string",
    "home_region": "string",
    "studied_credits": "int",
    "final_result": "string",
}


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, shared_tables, odd_school) -> str:
    return odd_school if request.param == "odd" else shared_tables(request.param)


def expected_manifest(landed: dict[str, by_hand.ArchiveMember]) -> list[tuple]:
    return [
        (name, m.archive, m.path, len(m.content), m.sha256)
        for name, m in landed.items()
    ]


def expected_contents(landed: dict[str, by_hand.ArchiveMember]) -> dict[str, bytes]:
    return {name: member.content for name, member in landed.items()}


def test_lists_members_and_one_row_per_corrupt_archive(spark, data_dir):
    members, corrupt_archives = by_hand.extract_archives(
        by_hand.read_archives(data_dir)
    )
    assert corrupt_archives
    expected = [
        (
            m.archive,
            m.path,
            len(m.content),
            m.sha256,
            m.name if m.path.endswith(".csv") else None,
            False,
        )
        for m in members
    ]
    expected += [(name, None, None, None, None, True) for name in corrupt_archives]
    assert_rows_equal(jobs.archive_members(spark, data_dir), expected)


def test_ingest_is_idempotent_and_lands_only_selected_members_unchanged(
    spark, data_dir, tmp_path
):
    archive_rows = by_hand.read_archives(data_dir)
    expected = by_hand.landed(archive_rows)
    for _ in range(2):
        assert_rows_equal(
            jobs.archive_ingest(spark, data_dir, str(tmp_path)),
            expected_manifest(expected),
        )
        assert by_hand.read_folder_contents(tmp_path / "landing") == expected_contents(
            expected
        )
    assert {path.name for path in tmp_path.iterdir()} == {"landing", "damaged"}
    corrupt_df = spark.read.csv(str(tmp_path / "damaged"), header=True).select(
        "archive_name"
    )
    assert_rows_equal(
        corrupt_df, [(name,) for name in by_hand.extract_archives(archive_rows)[1]]
    )


def test_reingest_overwrites_only_files_with_matching_names(spark, data_dir, tmp_path):
    archive_rows = by_hand.read_archives(data_dir)
    first_batch = by_hand.landed(
        row for row in archive_rows if row["received_at"] < datetime(2025, 8, 1)
    )
    second_batch = by_hand.landed(
        row for row in archive_rows if row["received_at"] >= datetime(2025, 8, 1)
    )
    status_by_presence = {
        (True, False): "kept",
        (False, True): "added",
        (True, True): "replaced",
    }
    expected = [
        (
            name,
            member.archive,
            member.sha256,
            status_by_presence[name in first_batch, name in second_batch],
        )
        for name, member in (first_batch | second_batch).items()
    ]
    assert {row[3] for row in expected} == set(status_by_presence.values())
    assert_rows_equal(jobs.archive_reingest(spark, data_dir, str(tmp_path)), expected)
    assert by_hand.read_folder_contents(tmp_path / "landing") == expected_contents(
        first_batch | second_batch
    )


def test_landing_plan_flags_selected_members(spark, odd_school):
    archive_rows = by_hand.read_archives(odd_school)
    selected_members = by_hand.landed(archive_rows).values()
    expected = [
        (m.archive, m.path, f"inbox/{m.name}", m in selected_members)
        for m in by_hand.extract_archives(archive_rows)[0]
        if m.path.endswith(".csv")
    ]
    assert_rows_equal(jobs.landing_plan(spark, odd_school, "inbox"), expected)


def test_extracted_blocks_reassemble_into_member_contents(spark, tmp_path):
    large_content = bytes(range(256)) * 10_000
    archive_rows = school.generate_edge_case_archives()
    archive_rows.append(
        {
            **archive_rows[0],
            "archive_name": "big.zip",
            "content": school.make_zip([("x", large_content)]),
        }
    )
    reassembled = {}
    blocks_df = jobs.unpacked_members(
        spark, school.write({"archives": archive_rows}, tmp_path)
    )
    for row in sorted(blocks_df.collect()):
        assert len(row.bytes) <= files.BLOCK_BYTES
        key = row.archive_name, row.member_path
        reassembled[key] = reassembled.get(key, b"") + bytes(row.bytes)
    assert reassembled == {
        (m.archive, m.path): m.content
        for m in by_hand.extract_archives(archive_rows)[0]
    }


def test_reports_landed_file_sizes_and_record_counts(spark, odd_school):
    archive_rows = by_hand.read_archives(odd_school)
    expected_sizes = [
        (name, len(member.content))
        for name, member in by_hand.landed(archive_rows).items()
    ]
    assert any(name.startswith(".") for name, _ in expected_sizes) and any(
        not size for _, size in expected_sizes
    )
    assert_rows_equal(jobs.landed_file_sizes(spark, odd_school), expected_sizes)
    rows = by_hand.records(archive_rows, "studentAssessment", SUBMISSION_COLUMNS)
    rows += by_hand.records(archive_rows, "studentInfo", ENROLMENT_COLUMNS)
    invalid_counts = Counter(row[0] for row in rows if row[-1])
    expected_counts = [
        (name, count, invalid_counts[name])
        for name, count in Counter(row[0] for row in rows).items()
    ]
    assert_rows_equal(jobs.landed_record_counts(spark, odd_school), expected_counts)


def test_counts_nulls_in_report_columns_per_file(spark, data_dir):
    columns_by_prefix = {
        "studentAssessment": {
            "id_assessment": "bigint",
            "id_student": "bigint",
            "score": "double",
        },
        "studentInfo": {
            "id_student": "bigint",
            "code_module": "string",
            "code_presentation": "string",
        },
    }
    expected = []
    for prefix, columns in columns_by_prefix.items():
        rows = by_hand.records(by_hand.read_archives(data_dir), prefix, columns)
        row_counts = Counter(row[0] for row in rows)
        null_counts = Counter(
            (row[0], name)
            for row in rows
            for name, value in zip(columns, row[1:])
            if value is None
        )
        expected += [
            (file, row_counts[file], name, count)
            for (file, name), count in null_counts.items()
        ]
    assert expected
    assert_rows_equal(jobs.landed_column_gaps(spark, data_dir), expected)


def test_loads_submission_files_and_quarantines_invalid_records(
    spark, data_dir, tmp_path
):
    expected = by_hand.records(
        by_hand.read_archives(data_dir), "studentAssessment", SUBMISSION_COLUMNS
    )
    assert_rows_equal(
        jobs.submission_files_to_table(spark, data_dir, str(tmp_path)), expected
    )
    quarantined = spark.read.parquet(str(tmp_path / "quarantine/submissions")).collect()
    assert quarantined
    assert_rows_equal(
        [(row.file_name, row.bad_fields) for row in quarantined],
        [(row[0], row[-1]) for row in expected if row[-1]],
    )
    for row in quarantined:
        lines = (tmp_path / "landing" / row.file_name).read_bytes().splitlines()
        assert row.raw_text.encode() in lines


def test_loads_enrolment_files_and_preserves_string_values(spark, data_dir):
    expected = by_hand.records(
        by_hand.read_archives(data_dir), "studentInfo", ENROLMENT_COLUMNS
    )
    assert_rows_equal(
        jobs.enrolment_files_to_table(spark, data_dir), [row[:-1] for row in expected]
    )


def test_column_types_are_inferred_per_member(spark, data_dir):
    expected = []
    for member in by_hand.extract_archives(by_hand.read_archives(data_dir))[0]:
        if not re.fullmatch(r"student.*\.csv", member.name) or not member.lines:
            continue
        header, *lines = member.lines
        for index, name in enumerate(header):
            values = [
                line[index] for line in lines if index < len(line) and line[index]
            ]
            type_patterns = {"integer": r"-?[0-9]+", "double": r"-?[0-9]+(\.[0-9]+)?"}
            matching_types = (
                dtype
                for dtype, pattern in type_patterns.items()
                if all(re.fullmatch(pattern, v) for v in values)
            )
            inferred_type = next(matching_types, "string") if values else "string"
            expected.append(
                (
                    member.archive,
                    member.path,
                    index + 1,
                    name,
                    len(values),
                    inferred_type,
                )
            )
    assert_rows_equal(jobs.csv_schema_inference(spark, data_dir), expected)


def test_inference_includes_last_line_of_multi_block_member(spark):
    text = "a,b\n" + "1234567,7654321\n" * 150_000 + "1.5,?\n"
    archive_row = {
        "archive_name": "a",
        "content": school.make_zip([("student.csv", text)]),
    }
    inferred_df = infer_column_types(
        school.make_dataframe(spark, "archives", [archive_row])
    )
    expected = [(1, "a", 150_001, "double"), (2, "b", 150_001, "string")]
    assert_rows_equal(inferred_df.drop("archive_name", "member_path"), expected)


def test_file_split_across_partitions_is_parsed_with_its_own_header(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    (tmp_path / "studentAssessment_a.csv").write_text(
        "score,id_student\n"
        + "".join(f"1,{student_id}\n" for student_id in range(2000))
    )
    (tmp_path / "studentAssessment_b.csv").write_text("id_student,score\n-1,2\n")
    result_df = (
        InputTables(spark, str(tmp_path)).submissions().select("id_student", "score")
    )
    assert_rows_equal(
        result_df, [(-1, 2.0), *((student_id, 1.0) for student_id in range(2000))]
    )


def test_files_with_identical_headers_skip_join_and_return_same_rows(
    spark, tmp_path, capsys
):
    edge_case_csv = by_hand.landed(school.generate_edge_case_archives())[
        "studentAssessment_2.csv"
    ].content
    for index in range(2):
        (tmp_path / f"studentAssessment_{index}.csv").write_bytes(edge_case_csv)
    submission_files = get_submission_files(spark, str(tmp_path))
    result_df = submission_files.table(DELIVERED_SUBMISSION_SCHEMA)
    result_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert_rows_equal(
        result_df,
        submission_files.records(DELIVERED_SUBMISSION_SCHEMA)
        .select(*result_df.columns)
        .collect(),
    )


def test_skips_header_rows_even_if_repeated_or_not_utf8(spark, tmp_path):
    header = "année,id_student\r\n".encode("latin-1")
    (tmp_path / "studentInfo.csv").write_bytes(
        header + b"x,1\r\n  \r\n" + header + b"x,2\r\n"
    )
    assert_rows_equal(
        InputTables(spark, str(tmp_path)).enrolments().select("id_student"),
        [(1,), (2,)],
    )


@pytest.mark.parametrize("share_bytes", [archives.DEFAULT_SPLIT_BYTES, 150])
def test_zip_files_on_storage_match_in_memory_archives(
    spark, configure, tmp_path, share_bytes
):
    configure({archives.SPLIT_BYTES_SETTING: share_bytes})
    archive_rows = school.generate_edge_case_archives()
    assert any(not archive_row["content"] for archive_row in archive_rows)
    source_dir = tmp_path / "drops ü%"
    for archive_row, prefix in zip(
        archive_rows, cycle(["_", "_late/", "nested/.deep/10:30/"])
    ):
        archive_row["archive_name"] = prefix + archive_row["archive_name"]
        (source_dir / archive_row["archive_name"]).parent.mkdir(
            parents=True, exist_ok=True
        )
        (source_dir / archive_row["archive_name"]).write_bytes(archive_row["content"])
    archives_df = archives.find_archives(spark, str(source_dir))
    inspection = archives.inspect_archives(archives_df, checksums=True)
    members, corrupt_archives = by_hand.extract_archives(archive_rows)
    assert_rows_equal(
        inspection.members.select("archive_name", "member_path", "sha256"),
        [(member.archive, member.path, member.sha256) for member in members],
    )
    assert_rows_equal(
        inspection.damaged.select("archive_name"),
        [(name,) for name in corrupt_archives],
    )
    assert_rows_equal(
        land_csv_members(archives_df, str(tmp_path / "landing ü%")).files,
        expected_manifest(by_hand.landed(archive_rows)),
    )


def test_large_inline_archive_is_split_across_tasks_without_shuffling_content(
    spark, configure, tmp_path
):
    configure(
        {archives.SPLIT_BYTES_SETTING: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    content = school.make_zip((f"{index}.csv", f"a\n{index}\n") for index in range(60))
    archive_rows = [{"archive_name": "large.zip", "content": content}]
    archives_df = school.make_dataframe(spark, "archives", archive_rows)
    assert (
        archives.inspect_archives(archives_df)
        .members.select("share")
        .distinct()
        .count()
        > 3
    )
    extracted_df = archives.read_member_bytes(archives_df)
    assert "content" not in extracted_df._jdf.queryExecution().executedPlan().toString()
    assert extracted_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        land_csv_members(archives_df, str(tmp_path)).files,
        expected_manifest(by_hand.landed(archive_rows)),
    )


def test_folder_tree_ingest_extracts_archives_and_lands_nested_csv_files(
    spark, data_dir, tmp_path
):
    archive_rows = by_hand.read_archives(data_dir)
    late_archives = {
        row["archive_name"]
        for row in archive_rows
        if row["received_at"] >= datetime(2025, 8, 15)
    }
    members_by_path = {}
    for member in by_hand.extract_archives(archive_rows)[0]:
        parts = [part for part in member.path.split("/") if part not in ("", ".", "..")]
        members_by_path[
            "/".join(
                ["_late"] * (member.archive in late_archives) + [member.archive, *parts]
            )
        ] = member
    csv_members = {
        path: members_by_path[path]
        for path in sorted(members_by_path, key=str.encode)
        if path.endswith(".csv")
    }
    selected_paths = {member.name: path for path, member in csv_members.items()}
    expected = [
        (path, len(m.content), m.sha256, selected_paths[m.name] == path)
        for path, m in csv_members.items()
    ]
    assert_rows_equal(jobs.folder_tree_ingest(spark, data_dir, str(tmp_path)), expected)
    extracted_files = (
        path for path in (tmp_path / "tree").rglob("*") if path.is_file()
    )
    assert {
        str(path.relative_to(tmp_path / "tree")) for path in extracted_files
    } == set(members_by_path)
    landed = {name: csv_members[path] for name, path in selected_paths.items()}
    assert by_hand.read_folder_contents(tmp_path / "landing") == expected_contents(
        landed
    )


def test_overwrite_audit_counts_removed_and_added_records(spark, data_dir):
    columns = {"id_assessment": "bigint", "id_student": "bigint", "score": "double"}

    def count_records(member: by_hand.ArchiveMember) -> Counter:
        rows = (dict(zip(member.lines[0], line)) for line in member.lines[1:])
        return Counter(
            tuple(
                by_hand.cast_value(row.get(name, ""), dtype)
                for name, dtype in columns.items()
            )
            for row in rows
        )

    archive_rows = by_hand.read_archives(data_dir)
    landed = by_hand.landed(archive_rows)
    expected = []
    for member in by_hand.extract_archives(archive_rows)[0]:
        if (
            re.fullmatch(r"studentAssessment.*\.csv", member.name)
            and member != landed[member.name]
        ):
            replacement = landed[member.name]
            old_records = count_records(member)
            new_records = count_records(replacement)
            counts = (
                old_records.total(),
                (old_records - new_records).total(),
                (new_records - old_records).total(),
            )
            expected.append(
                (
                    member.archive,
                    member.path,
                    replacement.archive,
                    replacement.path,
                    *counts,
                )
            )
    assert expected
    assert_rows_equal(jobs.overwritten_records_audit(spark, data_dir), expected)


def test_reads_files_with_colon_in_name(spark, tmp_path):
    members = [
        ("studentAssessment_10:30.csv", "\ufeffid_student,score\r\n1,5\r\n\r\n2,x\r\n"),
        ("studentAssessment_b.csv", "id_student,score\n3,7\n"),
        ("studentInfo:.csv", "id_student,code_module\n1,é\n"),
    ]
    archive_rows = [{"archive_name": "a.zip", "content": school.make_zip(members)}]
    input_dir = school.write({"archives": archive_rows}, tmp_path)
    expected = by_hand.records(archive_rows, "studentAssessment", SUBMISSION_COLUMNS)
    assert_rows_equal(jobs.submission_files_to_table(spark, input_dir), expected)
    assert [
        row.code_module
        for row in jobs.enrolment_files_to_table(spark, input_dir).collect()
    ] == ["é"]
    assert {
        row.table_name: row.row_count
        for row in full_refresh(spark, input_dir).collect()
    } == {
        "student_mean_scores": 1,
        "module_pass_rates": 0,
        "assessment_difficulty": 0,
    }


def test_repeated_header_widens_inferred_types_to_string(spark):
    text = "id_student,score\n1,5\nid_student,score\n2,6\n"
    archive_row = {
        "archive_name": "a",
        "content": school.make_zip([("student.csv", text)]),
    }
    inferred_df = infer_column_types(
        school.make_dataframe(spark, "archives", [archive_row])
    )
    assert_rows_equal(
        inferred_df.select("filled_values", "inferred_type"), [(3, "string")] * 2
    )


def test_input_tables_parse_only_exported_number_formats(spark, tmp_path):
    scores_by_text = {
        "5d": None,
        "7f": None,
        "+5": None,
        " 5": None,
        "1.0E-4": 1e-4,
        "NaN": math.nan,
    }
    lines = "".join(
        f"{student_id},{text}\n" for student_id, text in enumerate(scores_by_text)
    )
    (tmp_path / "studentAssessment.csv").write_text(f"id_student,score\n{lines}")
    result_df = (
        InputTables(spark, str(tmp_path)).submissions().select("id_student", "score")
    )
    assert_rows_equal(result_df, enumerate(scores_by_text.values()))


def test_empty_input_lands_no_files(spark, tmp_path):
    input_dir = school.write({}, tmp_path)
    assert_rows_equal(
        jobs.submission_files_to_table(spark, input_dir, str(tmp_path / "out")), []
    )
    assert by_hand.read_folder_contents(tmp_path / "out/landing") == {}


def test_failed_copy_raises_and_leaves_no_partial_file(spark, tmp_path):
    (tmp_path / "x.csv" / "in the way").mkdir(parents=True)
    archive_row = {"archive_name": "a", "content": school.make_zip([("x.csv", "a\n")])}
    with pytest.raises(Exception, match="x.csv"):
        land_csv_members(
            school.make_dataframe(spark, "archives", [archive_row]), str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["x.csv"]


def test_interrupted_atomic_write_preserves_existing_file(tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            if self.tell():
                raise OSError("lost")
            return super().read(1)

    (tmp_path / "x.csv").write_bytes(b"earlier")
    with pytest.raises(OSError, match="lost"):
        files.write_file_atomically(
            FailingStream(b"later"), fs.LocalFileSystem(), str(tmp_path), "x.csv"
        )
    assert by_hand.read_folder_contents(tmp_path) == {"x.csv": b"earlier"}


def test_cleanup_removes_temp_files_from_current_run_only(spark, tmp_path):
    (tmp_path / ".other-run.partial").write_bytes(b"half")
    with pytest.raises(ZeroDivisionError), Folder(
        spark, str(tmp_path)
    ).drafts() as prefix:
        (tmp_path / f"{prefix}1.partial").write_bytes(b"half")
        raise ZeroDivisionError
    assert list(by_hand.read_folder_contents(tmp_path)) == [".other-run.partial"]


def test_storage_error_is_not_reported_as_corruption(tmp_path):
    with pytest.raises(zips.StorageError):
        zips.list_entries("gone.zip", f"file:{tmp_path}/gone.zip", share_bytes=10**6)


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_reports_corrupt_compressed_data(method):
    content = bytearray(school.make_zip([("x.csv", bytes(range(256)) * 20)], method))
    # Corrupt the member's data but leave the zip central directory intact.
    content[50:70] = bytes(20)
    rows = zips.list_entries("a", "", share_bytes=10**6, content=bytes(content))
    [(*_, path, _, _, error)] = rows
    assert path is None and error
