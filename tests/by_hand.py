"""Single-machine Python reference implementation of ingestion, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import hashlib
import io
import math
import re
import zipfile
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq


@dataclass(frozen=True)
class ArchiveMember:
    archive: str
    path: str
    content: bytes

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.content).hexdigest()

    @property
    def lines(self) -> list[list[str]]:
        """The parsed CSV rows, header first, excluding blank lines."""
        buffer = io.StringIO(self.content.decode("utf-8-sig"), newline="")
        return [line for line in csv.reader(buffer) if line]


def read_archives(folder: str) -> list[dict]:
    return pq.read_table(Path(folder) / "archives.parquet").to_pylist()


def extract_archives(
    archives: Iterable[Mapping],
) -> tuple[list[ArchiveMember], list[str]]:
    """Return the members of valid archives and the names of corrupt archives."""
    members, corrupt_names = [], []
    for row in archives:
        try:
            with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                files = {
                    entry.filename: archive.read(entry) for entry in archive.infolist()
                }
        except zipfile.BadZipFile:
            corrupt_names.append(row["archive_name"])
            continue
        members += [
            ArchiveMember(row["archive_name"], path, content)
            for path, content in files.items()
            if not path.endswith("/")
        ]
    return members, corrupt_names


def landed(archives: Iterable[Mapping]) -> dict[str, ArchiveMember]:
    """Return the expected contents of the landing folder, keyed by file name."""
    members = sorted(
        extract_archives(archives)[0],
        key=lambda m: (m.archive.encode(), m.path.encode()),
    )
    return {member.name: member for member in members if member.path.endswith(".csv")}


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def cast_value(text: str, data_type: str):
    if data_type == "string":
        return text or None
    if data_type == "double":
        is_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) and math.isfinite(
            float(text)
        )
        return float(text) if is_number else None
    limit = 2**63 if data_type == "bigint" else 2**31
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def records(
    archives: Iterable[Mapping], prefix: str, schema: Mapping[str, str]
) -> list[tuple]:
    """Return the file name, typed values and invalid field count of each landed record."""
    rows = []
    for name, member in landed(archives).items():
        if not name.startswith(prefix) or not member.lines:
            continue
        header, *lines = member.lines
        # Typed tables exclude repeated header rows.
        for line in (line for line in lines if line != header):
            raw_values = [dict(zip(header, line)).get(column, "") for column in schema]
            values = [
                cast_value(text, data_type)
                for text, data_type in zip(raw_values, schema.values())
            ]
            n_invalid = sum(
                text != "" and value is None for text, value in zip(raw_values, values)
            )
            rows.append((name, *values, n_invalid))
    return rows
