"""Reading and writing single files on shared storage from inside a task."""

from __future__ import annotations

import hashlib
import io
import os
import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

from pyarrow import fs

BLOCK_BYTES = 1 << 20

# Hadoop and Arrow name the same stores differently.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system and path for a qualified Hadoop path, which is not URL-encoded."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", location
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = fs.FileSystem.from_uri(uri)
    store, root = _filesystem_cache[uri]
    return store, root.rstrip("/") + path


def digest(source: BinaryIO, copy: BinaryIO | None = None) -> tuple[int, str]:
    """Size and SHA-256 of a stream, read block by block and passed on to `copy` if given."""
    size, checksum = 0, hashlib.sha256()
    while block := source.read(BLOCK_BYTES):
        size += len(block)
        checksum.update(block)
        if copy is not None:
            copy.write(block)
    return size, checksum.hexdigest()


def read_range(location: str, start: int, length: int) -> Iterator[bytes]:
    """Exactly `length` bytes of a file from `start` on, block by block."""
    store, path = locate(location)
    with store.open_input_file(path) as source:
        for position in range(start, start + length, BLOCK_BYTES):
            wanted = min(BLOCK_BYTES, start + length - position)
            if len(block := source.read_at(wanted, position)) < wanted:
                raise OSError(f"{location} is shorter than when it was listed")
            yield block


@contextmanager
def placed(
    store: fs.FileSystem, folder: str, name: str, draft_prefix: str
) -> Iterator[BinaryIO]:
    """A stream that becomes the file `folder/name`.

    The file is written as a hidden draft and gets its name only when it is complete, so readers
    never see part of one and a task may be repeated, or run twice at once, without harm.
    """
    partial = f"{folder}/{draft_prefix}{uuid.uuid4().hex}.partial"
    try:
        with store.open_output_stream(partial, compression=None) as stream:
            yield stream
        store.move(partial, f"{folder}/{name}")
    except BaseException:
        with suppress(OSError):
            store.delete_file(partial)
        raise


def write_file_atomically(
    source: BinaryIO,
    store: fs.FileSystem,
    folder: str,
    name: str,
    draft_prefix: str = ".",
) -> tuple[int, str]:
    """Copy a stream to `folder/name`, whole or not at all, and return its digest."""
    with placed(store, folder, name, draft_prefix) as copy:
        return digest(source, copy)


def iter_non_blank_lines(source: BinaryIO) -> Iterator[str]:
    """The lines of UTF-8 text that are not blank, without byte order mark and line ends."""
    with io.TextIOWrapper(source, encoding="utf-8-sig", errors="replace") as text:
        for line in text:
            if line.strip(" \n"):
                yield line.rstrip("\n")


def read_header(file_id: str, location: str, size: int) -> Iterator[tuple]:
    """The exact bytes of a file's first line that is not blank, if any. Only its start is read."""
    _, header = next(read_lines(file_id, location), (file_id, None))
    yield file_id, location, size, header


def read_lines(
    file_id: str, location: str, start: int = 0, end: int | None = None
) -> Iterator[tuple]:
    """The exact bytes of each line of a file that is not blank and begins from `start` up to `end`.

    So ranges that cover a file give each of its lines once, wherever they are cut.
    """
    store, path = locate(location)
    with (store.open_input_file if start else store.open_input_stream)(path) as source:
        position = source.seek(start - 1) if start else 0
        # Latin-1 has one character for each byte.
        for number, text in enumerate(io.TextIOWrapper(source, "latin-1", newline="")):
            if end is not None and position >= end:
                break
            position, line = position + len(text), text.encode("latin-1").rstrip(
                b"\r\n"
            )
            if number == 0:
                line = b"" if start else line.removeprefix(BOM_UTF8)
            if line.strip(b" "):
                yield file_id, line


def list_entries(suffix: str, measured_entries: int, location: str) -> Iterator[tuple]:
    """Location, length and whether it is a folder, for one file or for what a folder holds.

    Files count only if their name ends in `suffix`. On a mounted disk the folder is streamed, and
    only the files among the first `measured_entries` get their length, which takes a call each.
    """
    store, path = locate(location)
    if (own := store.get_file_info(path)).is_file:
        if location.endswith(suffix):
            yield location, own.size, False
    elif isinstance(store, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            wanted = (
                e
                for e in entries
                if e.is_dir() or e.name.endswith(suffix) and e.is_file()
            )
            for number, entry in enumerate(wanted):
                length = entry.stat().st_size if number < measured_entries else None
                yield f"{location.rstrip('/')}/{entry.name}", length, entry.is_dir()
    else:
        for entry in store.get_file_info(fs.FileSelector(path)):
            is_folder = entry.type == fs.FileType.Directory
            if is_folder or entry.is_file and entry.path.endswith(suffix):
                yield f"{location.rstrip('/')}/{entry.base_name}", entry.size, is_folder


def walk(
    suffix: str, page_entries: int, most_subfolders: int, location: str
) -> Iterator[tuple]:
    """Like `list_entries`, but with the first subfolders, at any depth, replaced by what they hold.

    No folder is opened after `most_subfolders` of them or a page of entries. The rest are entries
    themselves, for other tasks to take on.
    """
    waiting, taken, seen = [location], 0, 0
    while waiting:
        for place, length, is_folder in list_entries(
            suffix, page_entries - seen, waiting.pop()
        ):
            seen += 1
            if is_folder and taken < most_subfolders:
                waiting.append(place)
                taken += 1
            else:
                yield place, length, is_folder
        if seen >= page_entries:
            break
    for folder in waiting:
        yield folder, None, True


def measure(location: str) -> Iterator[tuple]:
    """The entry of a file on a mounted disk, with its length."""
    yield location, os.path.getsize(locate(location)[1]), False


def land_found(
    folder: str, draft_prefix: str, location: str, path: str, landed: bool
) -> Iterator[tuple]:
    """Size and checksum of a stored file, which is also copied into `folder` if it is to be."""
    store, own_path = locate(location)
    with store.open_input_stream(own_path, compression=None) as source:
        if landed:
            name = path.rpartition("/")[2]
            yield path, *write_file_atomically(
                source, *locate(folder), name, draft_prefix
            ), True
        else:
            yield path, *digest(source), False


def read_digest(folder: str, file_name: str) -> Iterator[tuple]:
    """Size and checksum of a stored file."""
    store, path = locate(f"{folder}/{file_name}")
    with store.open_input_stream(path, compression=None) as source:
        yield file_name, *digest(source)
