"""Tests that external readers see a consistent table after a writer crash, for each switch type."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time
import uuid
from itertools import count
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from cohortlens.sinks import plain
from cohortlens.sinks.switches import CatalogSwitch, SymlinkSwitch, RenameSwitch
from cohortlens.sinks.warehouse import CatalogWarehouse, FolderWarehouse
from cohortlens.sources.folders import Folder

# Every call that modifies storage or the catalog during a table replacement.
WRITE_OPERATIONS = (
    (plain, "write_parquet"),
    (Folder, "write_file"),
    (Folder, "rename"),
    (Path, "symlink_to"),
    (Path, "replace"),
    (CatalogSwitch, "turn_to"),
)

# A second Spark application whose write never ends: one task commits its file and the other hangs.
HANGING_WRITER_SCRIPT = """
import sys
from cohortlens.session import build_session
from cohortlens.sinks.plain import PlainTable

spark = build_session("local[2]")
hang = "IF(id = 2, java_method('java.lang.Thread', 'sleep', 120000L), '') IS NOT NULL"
PlainTable(spark, sys.argv[1], "t").replace(spark.range(1, 3, numPartitions=2).where(hang))
"""


class SimulatedCrash(BaseException):
    """Raised to simulate termination of the writer process."""


@pytest.fixture(params=[SymlinkSwitch, RenameSwitch, CatalogSwitch])
def warehouse(request, spark, configure, tmp_path):
    root = tmp_path / "it's 100%"
    if request.param is CatalogSwitch:
        instance = CatalogWarehouse(spark, str(root), f"test_{uuid.uuid4().hex}")
    elif request.param is SymlinkSwitch:
        instance = FolderWarehouse(spark, str(root))
    else:
        # Use a Hadoop ViewFs mount table to simulate a filesystem without symlinks.
        mount_table = f"store{uuid.uuid4().hex}"
        configure({f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()})
        instance = FolderWarehouse(spark, f"viewfs://{mount_table}/data/tables")
    assert isinstance(instance.table("t").switch, request.param)
    return instance


def read_ids(spark, path_or_table: str) -> list[int]:
    df = (
        spark.read.parquet(path_or_table)
        if "/" in path_or_table
        else spark.table(path_or_table)
    )
    return sorted(row.id for row in df.collect())


def snapshot_mtimes(folder: Path) -> dict:
    return {path: path.lstat().st_mtime_ns for path in folder.rglob("*")}


def inject_crash_after(patch: pytest.MonkeyPatch, num_writes: int) -> None:
    write_counter = count(1)

    def wrap_with_crash(write_fn):
        def wrapper(*args):
            write_fn(*args)
            if next(write_counter) == num_writes:
                raise SimulatedCrash

        return wrapper

    for target, name in WRITE_OPERATIONS:
        patch.setattr(target, name, wrap_with_crash(getattr(target, name)))


def test_replace_is_atomic_when_writer_crashes_after_any_write(
    spark, warehouse, monkeypatch, tmp_path
):
    old_df = spark.range(1, numPartitions=1)
    new_df = spark.range(1, 3, numPartitions=2)
    address, observed = warehouse.address("t"), []
    for num_writes in count(1):
        warehouse.table("t").replace(old_df)
        assert read_ids(spark, address) == [0]
        try:
            with monkeypatch.context() as patch:
                inject_crash_after(patch, num_writes)
                warehouse.table("t").replace(new_df)
            break
        except SimulatedCrash:
            mtimes_before = snapshot_mtimes(tmp_path)
            observed.append(read_ids(spark, address))
            assert (
                sorted(row.id for row in warehouse.table("t").read().collect())
                == observed[-1]
            )
            assert snapshot_mtimes(tmp_path) == mtimes_before
    assert len(observed) >= 3 and observed == [[0]] * (len(observed) - 1) + [[1, 2]]
    assert warehouse.address("t") == address
    assert len({path.resolve() for path in tmp_path.rglob("*.parquet")}) == 3


def test_orphan_files_are_never_read_and_are_removed_by_next_load(
    spark, warehouse, tmp_path
):
    table = warehouse.table("t")
    table.replace(spark.range(1))
    # Simulate the corrupt files left by a job that was killed during task commit.
    for subdir in ("", "/_temporary/0/task_0"):
        Folder(spark, table.switch.folder("b") + subdir).write_file(
            "part-broken.parquet", b"PAR1"
        )
    assert read_ids(spark, table.address) == [0]
    table.replace(table.read().selectExpr("id + 7 AS id"))
    assert read_ids(spark, table.address) == [7] and not list(
        tmp_path.rglob("part-broken*")
    )


def test_killed_writer_process_leaves_table_unchanged(spark, tmp_path):
    table = FolderWarehouse(spark, str(tmp_path)).table("t")
    table.replace(spark.range(1))
    command = [sys.executable, "-c", HANGING_WRITER_SCRIPT, tmp_path]
    repo_root = Path(__file__).parent.parent
    with subprocess.Popen(command, cwd=repo_root, start_new_session=True) as writer:
        while not list(tmp_path.glob("_t.copies/b/_temporary/0/task_*/*.parquet")):
            assert writer.poll() is None
            time.sleep(0.1)
        os.killpg(writer.pid, signal.SIGKILL)
    assert (
        pq.read_table(tmp_path / "t")["id"].to_pylist()
        == read_ids(spark, table.address)
        == [0]
    )
    table.replace(spark.range(5, 6))
    assert read_ids(spark, table.address) == [5] and not list(
        tmp_path.rglob("_temporary")
    )


def test_replace_does_not_overwrite_externally_written_data(spark, warehouse):
    table = warehouse.table("t")
    external_dir = Folder(spark, f"{warehouse.root}/t")
    spark.range(3).write.parquet(external_dir.location)
    if isinstance(table.switch, CatalogSwitch):
        spark.catalog.createTable(table.address, external_dir.location, "parquet")
    with pytest.raises(FileExistsError):
        table.replace(spark.range(1))
    assert read_ids(spark, external_dir.location) == [0, 1, 2]


def test_other_engines_resolve_symlink_after_warehouse_is_moved(spark, tmp_path):
    table = FolderWarehouse(spark, str(tmp_path / "first")).table("t")
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert [row.id for row in snapshot_df.collect()] == [0]
    new_root = (tmp_path / "first").rename(tmp_path / "second")
    assert pq.read_table(new_root / "t")["id"].to_pylist() == [5]
    assert duckdb.read_parquet(f"{new_root}/t/*.parquet").fetchall() == [(5,)]
