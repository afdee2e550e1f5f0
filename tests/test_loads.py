"""Test CSV staging, load validation and the guarantees of each warehouse type."""

from __future__ import annotations

import csv
import uuid

import pyarrow.parquet as pq
import pytest

from cohortlens.plans import loads
from cohortlens.plans.published import (
    ASSESSMENT_DIFFICULTY_SPEC,
    MODULE_PASS_RATES_SPEC,
    STUDENT_MEAN_SCORES_SPEC,
)
from cohortlens.sinks.exports import export_csv
from cohortlens.sinks.plain import PlainTable
from cohortlens.sinks.warehouse import FolderWarehouse, TableSpec
from cohortlens.sources.quoted_csv import read_exported_csv, read_staged_csv
from tests.compare import assert_rows_equal

EXISTING_ROWS = [
    (1, "AAA", "", 70.0, 2),
    (1, "AAA", "", 70.0, 2),
    (5_000_000_000, " é ", "2014B", 0.0, 0),
]


def mean_scores(spark, rows):
    return spark.createDataFrame(rows, STUDENT_MEAN_SCORES_SPEC.schema)


def staged(tmp_path, spec: TableSpec, *lines: str) -> str:
    path = tmp_path / "staged.csv"
    path.write_text("\n".join([",".join(spec.names), *lines]) + "\n")
    return str(path)


def test_edge_case_text_round_trips_through_standard_csv_readers(spark, tmp_path):
    texts = [
        None,
        "",
        " x ",
        "a,b",
        '"',
        'a"b',
        "\\",
        'a\\"b',
        "#x",
        "NULL",
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "é漢",
    ]
    rows = [(text, number) for number, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, number int").repartition(2)
    export_csv(df, str(tmp_path))
    string_rows = [(text or "", str(number)) for text, number in rows]
    assert_rows_equal(read_exported_csv(spark, str(tmp_path), df.schema), rows)
    assert_rows_equal(
        read_staged_csv(spark, str(tmp_path), ["number", "text"]),
        [row[::-1] for row in string_rows],
    )
    parsed_rows = []
    for part in tmp_path.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as file:
            parsed_rows += [
                (row["text"], row["number"]) for row in csv.DictReader(file)
            ]
    assert_rows_equal(parsed_rows, string_rows)


@pytest.mark.parametrize("target", ["", "thesis.txt"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        export_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "thesis.txt").read_text() == "the only copy"


def test_publish_exposes_only_current_rows_and_prunes_old_versions(spark, tmp_path):
    folder = tmp_path / STUDENT_MEAN_SCORES_SPEC.name
    for run in range(4):
        df = mean_scores(spark, [(run, "A", "B", 1.0, 1)]).coalesce(1)
        loads.publish(
            df, STUDENT_MEAN_SCORES_SPEC, FolderWarehouse(spark, str(tmp_path))
        )
        assert pq.read_table(folder)["id_student"].to_pylist() == [run]
    assert_rows_equal(
        spark.read.parquet(str(folder), recursiveFileLookup=True),
        [(3, "A", "B", 1.0, 1)],
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_replace_does_not_overwrite_non_table_folder(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t/thesis.txt").write_text("the only copy")
    with pytest.raises(FileExistsError):
        PlainTable(spark, str(tmp_path), "t").replace(spark.range(1))
    assert (tmp_path / "t/thesis.txt").exists()


def test_load_drops_only_rows_with_empty_required_fields(spark, tmp_path):
    lines = [
        "A,,6,0,0.0",
        "B,J,6,0,0E-14",
        "C,J,6,0,",
        ",ELEVENCHARS,6,6,100",
        " ,J,6,6,100",
    ]
    warehouse = FolderWarehouse(spark, str(tmp_path))
    loads.load_staged(
        spark,
        staged(tmp_path, MODULE_PASS_RATES_SPEC, *lines),
        MODULE_PASS_RATES_SPEC,
        warehouse,
    )
    expected = [("A", "", 6, 0, 0.0), ("B", "J", 6, 0, 0.0), (" ", "J", 6, 6, 100.0)]
    assert_rows_equal(warehouse.read(MODULE_PASS_RATES_SPEC), expected)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_externally_staged_file_is_loaded_by_column_name(spark, tmp_path, quoting):
    with (tmp_path / "staged.csv").open("w", newline="", encoding="utf-8") as file:
        rows = [STUDENT_MEAN_SCORES_SPEC.names, *EXISTING_ROWS]
        csv.writer(file, quoting=quoting).writerows(row[::-1] for row in rows)
    warehouse = FolderWarehouse(spark, str(tmp_path))
    loads.load_staged(
        spark, str(tmp_path / "staged.csv"), STUDENT_MEAN_SCORES_SPEC, warehouse
    )
    assert_rows_equal(warehouse.read(STUDENT_MEAN_SCORES_SPEC), EXISTING_ROWS)


@pytest.mark.parametrize("count", ["abc", "3000000000", "1.5", ""])
def test_invalid_number_fails_load_without_partial_output(spark, tmp_path, count):
    path = staged(
        tmp_path,
        ASSESSMENT_DIFFICULTY_SPEC,
        "1,50.0,,1,Medium",
        f"2,50.0,1.0,{count},Medium",
    )
    warehouse = FolderWarehouse(spark, str(tmp_path))
    with pytest.raises(loads.LoadValidationError, match="1 value.* num_submissions"):
        loads.load_staged(spark, path, ASSESSMENT_DIFFICULTY_SPEC, warehouse)
    assert_rows_equal(warehouse.read(ASSESSMENT_DIFFICULTY_SPEC), [])
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


@pytest.mark.parametrize(
    "content", ["", ",".join(STUDENT_MEAN_SCORES_SPEC.names) + "\n"]
)
def test_empty_staged_file_truncates_table(spark, tmp_path, content):
    warehouse = FolderWarehouse(spark, str(tmp_path))
    loads.publish(
        mean_scores(spark, EXISTING_ROWS), STUDENT_MEAN_SCORES_SPEC, warehouse
    )
    (tmp_path / "staged.csv").write_text(content)
    loads.load_staged(
        spark, str(tmp_path / "staged.csv"), STUDENT_MEAN_SCORES_SPEC, warehouse
    )
    assert_rows_equal(warehouse.read(STUDENT_MEAN_SCORES_SPEC), [])
