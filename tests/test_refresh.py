"""End-to-end tests for the full refresh and the CLI, including failure handling."""

from __future__ import annotations

import json
import signal
import threading
import time

import pytest

from cohortlens import cli
from cohortlens.plans import jobs
from cohortlens.plans.published import MODULE_PASS_RATES_SPEC, STUDENT_MEAN_SCORES_SPEC
from cohortlens.sinks.warehouse import FolderWarehouse
from tests import school, worked_example
from tests.compare import assert_rows_equal

ROW_COUNTS = {name: count for name, count, _ in worked_example.EXPECTED_AUDIT}


class FaultInjector(FolderWarehouse):
    """Warehouse that raises the next of `faults` on each pass rates load until none remain."""

    def __init__(self, spark, root, *faults):
        super().__init__(spark, root)
        self.faults = list(faults)

    def replace(self, spec, df):
        if spec == MODULE_PASS_RATES_SPEC and self.faults:
            raise self.faults.pop(0)
        super().replace(spec, df)


def expected_summary(load_runs: dict[str, int]) -> dict:
    return {
        name: (1, load_runs.get(name, 1), count) for name, count in ROW_COUNTS.items()
    }


def test_full_refresh_loads_archives_into_three_tables_idempotently(spark, tmp_path):
    archives = [
        {
            "archive_name": "a.zip",
            "content": school.make_zip(worked_example.SOURCE_FILES.items()),
        },
        {"archive_name": "b.zip", "content": b"cut short"},
    ]
    data_dir = school.write({"archives": archives}, tmp_path)
    for _ in range(2):
        assert_rows_equal(
            jobs.full_refresh(spark, data_dir, str(tmp_path / "out")),
            worked_example.EXPECTED_AUDIT,
        )
    mean_scores = FolderWarehouse(spark, str(tmp_path / "out/warehouse")).read(
        STUDENT_MEAN_SCORES_SPEC
    )
    assert_rows_equal(
        mean_scores,
        [
            (s, module or "", *rest)
            for s, module, *rest in worked_example.EXPECTED_MEAN_SCORES
        ],
    )


def test_cli_refresh_fails_when_all_archives_are_corrupt(
    spark, monkeypatch, tmp_path, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives/empty.zip").touch()
    options = ("archives", "landing", "staging", "warehouse")
    assert (
        cli.main(["refresh", *(f"--{name}={tmp_path / name}" for name in options)]) == 1
    )
    assert "submissions or enrolments" in capsys.readouterr().out
    assert not (tmp_path / "warehouse").exists()
    assert (
        spark.read.csv(str(tmp_path / "staging/damaged"), header=True).first()[0]
        == "empty.zip"
    )
    assert_rows_equal(
        jobs.full_refresh(spark, school.write({}, tmp_path)),
        [(t, 0, 0.0) for t in ROW_COUNTS],
    )


def test_cli_lists_and_runs_jobs(spark, monkeypatch, tmp_path, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["list"]) == 0
    assert "full_refresh: Go from zipped drops" in capsys.readouterr().out
    data_dir = school.write(worked_example.TABLES, tmp_path)
    output_dir = str(tmp_path / "saved")
    command = [
        "run",
        "pass_rates",
        "--data",
        data_dir,
        "--set",
        "pass_mark=80.5",
        "--save",
        output_dir,
    ]
    assert cli.main(command) == 0
    pass_counts = spark.read.parquet(output_dir).select(
        "code_module", "passed_students"
    )
    assert_rows_equal(pass_counts, [("AAA", 0), ("CCC", 0), (None, 1)])
    with pytest.raises(SystemExit, match="takes pass_mark"):
        cli.main(["run", "pass_rates", "--data", data_dir, "--set", "colour=red"])
