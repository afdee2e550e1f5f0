"""Write a single file in parallel, one block per task. Every step is idempotent."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

from cohortlens.tasks.files import digest, locate, placed, read_range


def open_draft(folder: str, draft: str) -> Iterator[tuple]:
    """Create the staging file `draft` on a mounted disk if it does not exist."""
    open(f"{locate(folder)[1]}/{draft}", "ab").close()
    yield (draft,)


def write_into_draft(
    folder: str, draft: str, offset: int, pieces: list[dict]
) -> Iterator[tuple]:
    """Copy a block's byte ranges (`pieces`) to `offset` in a staging file on a mounted disk.

    The file must exist, so a task attempt that outlives its job cannot create a second, partial one.
    """
    with open(f"{locate(folder)[1]}/{draft}", "r+b") as target:
        target.seek(offset)
        _copy_byte_ranges(pieces, target)
        target.flush()
        os.fsync(target.fileno())
    yield (draft,)


def write_part(
    folder: str, draft: str, part: str, pieces: list[dict]
) -> Iterator[tuple]:
    """Copy a block's byte ranges (`pieces`) to a separate part file for the store to concatenate."""
    with placed(*locate(folder), part, draft) as target:
        _copy_byte_ranges(pieces, target)
    yield (draft,)


def _copy_byte_ranges(pieces: list[dict], target: BinaryIO) -> None:
    for byte_range in pieces:
        for chunk in read_range(
            byte_range["location"], byte_range["start"], byte_range["length"]
        ):
            target.write(chunk)


def finish(
    folder: str, checksum: bool, draft: str, file_name: str, size: int
) -> Iterator[tuple]:
    """Verify the staging file's size, rename it to `file_name` and optionally compute its checksum."""
    filesystem, path = locate(folder)
    staging_path = f"{path}/{draft}"
    final_path = f"{path}/{file_name}"
    # If the staging file is missing, an earlier task attempt has already renamed it.
    staged_size = filesystem.get_file_info(staging_path).size
    if (
        filesystem.get_file_info(final_path).size
        if staged_size is None
        else staged_size
    ) != size:
        raise OSError(f"The copy of {file_name} does not have its {size} bytes")
    if staged_size is not None:
        with suppress(FileNotFoundError):
            filesystem.move(staging_path, final_path)
    with filesystem.open_input_stream(final_path, compression=None) as source:
        yield file_name, size, digest(source)[1] if checksum else None
