"""Reading a zip archive's directory, or some of its members, inside a task.

The directory is parsed once per archive. It gives each entry an *extent*, which is all that a task
needs to open that entry alone. Members are streamed, so none has to fit in memory.
"""

from __future__ import annotations

import hashlib
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

from cohortlens.tasks.files import (
    BLOCK_BYTES,
    digest,
    iter_non_blank_lines,
    locate,
    write_file_atomically,
)

EXTENT_SCHEMA = (
    "struct<offset bigint, limit bigint, packed bigint, size bigint, method int, flags int,"
    " crc bigint, name_crc bigint>"
)
# A folder entry, or one that a later entry of the same path supersedes, has no `member_path`. An
# entry has `size_bytes` once it has been read to its end.
ENTRY_SCHEMA = (
    f"archive_name string, location string, share int, extent {EXTENT_SCHEMA}, entry int,"
    " member_path string, size_bytes bigint, sha256 string, damage string"
)
# Opening an entry is as much work as reading about this many bytes.
ENTRY_OVERHEAD_BYTES = 1024

# A local file header: signature, flags, and the lengths of the name and the extra field.
_LOCAL_HEADER_FORMAT = "<4s2xH18xHH"
_LOCAL_HEADER_SIGNATURE = b"PK\x03\x04"
_ENCRYPTED_OR_PATCHED_FLAGS = 0x61
_UTF8_NAME_FLAG = 0x800
_CRC_POLYNOMIAL = 0xEDB88320


class StorageError(Exception):
    """The store failed, which says nothing about the archive. The task fails and is retried."""


class _StorageFileReader(io.RawIOBase):
    """A file whose read errors cannot be mistaken for damage, as `zipfile` does with OSError."""

    def __init__(self, location: str):
        self._location = location
        self._position = 0
        store, path = self._guarded(locate, location)
        self._file = self._guarded(store.open_input_file, path)
        self._size = self._guarded(self._file.size)

    def _guarded(self, operation, *arguments):
        try:
            return operation(*arguments)
        except (OSError, ValueError) as error:
            raise StorageError(f"Cannot read {self._location}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("Seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        wanted = min(len(buffer), self._size - self._position)
        if wanted <= 0:
            return 0
        block = self._guarded(self._file.read_at, wanted, self._position)
        buffer[: len(block)] = block
        self._position += len(block)
        return len(block)


def _open_archive(location: str, content: bytes | None = None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    return io.BufferedReader(_StorageFileReader(location), BLOCK_BYTES)


def store_and_list(
    folder: str, archive_name: str, content: bytes, **options
) -> list[tuple]:
    """Keep an archive that came as bytes as a file in `folder`, and list its entries."""
    name = hashlib.sha256(archive_name.encode()).hexdigest()
    write_file_atomically(io.BytesIO(content), *locate(folder), name)
    return list_entries(archive_name, f"{folder}/{name}", content=content, **options)


def list_entries(
    archive_name: str,
    location: str,
    share_bytes: int,
    checksums: bool = False,
    content: bytes | None = None,
) -> list[tuple]:
    """Parse the directory and deal the entries out. If they fit one share, check it too."""

    def listed(file: BinaryIO) -> Iterator[tuple]:
        entries = list(_iter_directory_entries(file, share_bytes))
        is_small = (
            sum(_estimate_cost(extent) for _, extent, *_ in entries) <= share_bytes
        )
        for share, extent, number, path in entries:
            measures = (
                _compute_size_and_checksum(file, extent, checksums)
                if is_small
                else (None, None)
            )
            yield share, extent, number, path, *measures

    with _open_archive(location, content) as file:
        return _to_entry_or_error_rows(archive_name, location, listed(file))


def check_entries(
    archive_name: str, location: str, members: list[dict], checksums: bool = False
) -> list[tuple]:
    """Read each of a share's entries to its end."""

    def checked(file: BinaryIO) -> Iterator[tuple]:
        for entry in members:
            listed = (
                entry[name] for name in ("share", "extent", "entry", "member_path")
            )
            yield *listed, *_compute_size_and_checksum(file, entry["extent"], checksums)

    with _open_archive(location) as file:
        return _to_entry_or_error_rows(archive_name, location, checked(file))


def _to_entry_or_error_rows(
    archive_name: str, location: str, entries: Iterator[tuple]
) -> list[tuple]:
    """These as `ENTRY` rows, or one row of damage if reading them finds the archive at fault."""
    try:
        return [(archive_name, location, *entry, None) for entry in entries]
    except (StorageError, MemoryError):
        raise
    except Exception as error:
        return [
            (archive_name, location, *[None] * 6, f"{type(error).__name__}: {error}")
        ]


def _iter_directory_entries(file: BinaryIO, share_bytes: int) -> Iterator[tuple]:
    """Entries in the order of their bytes, in runs that are within `share_bytes` or one entry."""
    with zipfile.ZipFile(file) as archive:
        ordered = sorted(
            enumerate(archive.infolist()), key=lambda pair: pair[1].header_offset
        )
        limits = [*(entry.header_offset for _, entry in ordered[1:]), archive.start_dir]
        share = held = 0
        for (number, entry), limit in zip(ordered, limits):
            extent, path = (
                _build_extent(entry, min(limit, archive.start_dir)),
                entry.filename,
            )
            if held and held + _estimate_cost(extent) > share_bytes:
                share, held = share + 1, 0
            held += _estimate_cost(extent)
            # Of several entries with one path, `getinfo` gives the last.
            is_member = not path.endswith("/") and archive.getinfo(path) is entry
            yield share, extent, number, path if is_member else None


def _build_extent(entry: zipfile.ZipInfo, limit: int) -> dict:
    if not (
        0 <= entry.header_offset <= limit - entry.compress_size
        and entry.file_size < 2**63
    ):
        raise zipfile.BadZipFile(f"{entry.filename!r} does not fit its place")
    return {
        "offset": entry.header_offset,
        "limit": limit,
        "packed": entry.compress_size,
        "size": entry.file_size,
        "method": entry.compress_type,
        "flags": entry.flag_bits,
        "crc": entry.CRC,
        "name_crc": zlib.crc32(entry.orig_filename.encode()),
    }


def _estimate_cost(extent: dict) -> int:
    return max(extent["packed"], extent["size"]) + ENTRY_OVERHEAD_BYTES


def _seek_to_data(file: BinaryIO, extent: dict) -> int:
    """Hold an entry's own header against the directory, and move to its first byte of data."""
    file.seek(extent["offset"])
    header = file.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
    signature, flags, name_bytes, extra_bytes = struct.unpack(
        _LOCAL_HEADER_FORMAT, header
    )
    name = file.read(name_bytes).decode("utf-8" if flags & _UTF8_NAME_FLAG else "cp437")
    start = file.seek(extra_bytes, io.SEEK_CUR)
    if (
        signature != _LOCAL_HEADER_SIGNATURE
        or zlib.crc32(name.encode()) != extent["name_crc"]
    ):
        raise zipfile.BadZipFile(
            f"The entry at byte {extent['offset']} is not the one listed"
        )
    if start + extent["packed"] > extent["limit"]:
        raise zipfile.BadZipFile(f"{name!r} overlaps what follows it")
    if extent["flags"] & _ENCRYPTED_OR_PATCHED_FLAGS:
        raise zipfile.BadZipFile(f"{name!r} is encrypted or a patch")
    return start


def _open_entry(file: BinaryIO, extent: dict) -> BinaryIO:
    """An entry's bytes as a stream that verifies their CRC at its end."""
    start = _seek_to_data(file, extent)
    entry = zipfile.ZipInfo(f"at byte {start}")
    entry.compress_type, entry.CRC = extent["method"], extent["crc"]
    entry.compress_size, entry.file_size = extent["packed"], extent["size"]
    return zipfile.ZipExtFile(file, "r", entry)


def _compute_size_and_checksum(
    file: BinaryIO, extent: dict, checksum: bool
) -> tuple[int, str | None]:
    source = _open_entry(file, extent)
    if checksum:
        return digest(source)
    return sum(map(len, iter(partial(source.read, BLOCK_BYTES), b""))), None


def crc_of_range(
    block_bytes: int,
    archive_name: str,
    location: str,
    entry: int,
    extent: dict,
    skip: int,
) -> Iterator[tuple]:
    """What one range of an uncompressed entry adds to its CRC, or null if its header is damaged.

    A CRC is linear, so the entry's is the exclusive or of what all its ranges add.
    """
    with _open_archive(location) as file:
        try:
            file.seek(_seek_to_data(file, extent) + skip)
        except (zipfile.BadZipFile, struct.error, UnicodeError):
            yield archive_name, entry, None
            return
        crc, end = 0, min(skip + block_bytes, extent["size"])
        for position in range(skip, end, BLOCK_BYTES):
            crc = zlib.crc32(file.read(min(BLOCK_BYTES, end - position)), crc)
    yield archive_name, entry, _shift_crc(crc, extent["size"] - end)


def _shift_crc(crc: int, following_bytes: int) -> int:
    """The CRC times x to the power of the bits that follow, by repeated squaring."""
    power = 1 << 23
    while following_bytes:
        following_bytes, is_odd = divmod(following_bytes, 2)
        crc = _gf2_multiply(crc, power) if is_odd else crc
        power = _gf2_multiply(power, power)
    return crc


def _gf2_multiply(first: int, second: int) -> int:
    """The product of two polynomials modulo that of the CRC. Bit 31 is the constant term."""
    product = 0
    for bit in range(32):
        product = (
            (product >> 1)
            ^ (product & 1) * _CRC_POLYNOMIAL
            ^ (first >> bit & 1) * second
        )
    return product


def copy_members(
    folder: str,
    draft_prefix: str,
    archive_name: str,
    location: str,
    members: list[dict],
) -> Iterator[tuple]:
    """Unpack each of `members` into `folder` under its `file_name`, which may have subfolders.

    One that is to be copied `in_ranges` is left to other tasks: its row says where its bytes start.
    """
    store, folder_path = locate(folder)
    with _open_archive(location) as file:
        for member in members:
            name, extent = member["file_name"], member["extent"]
            origin = name, archive_name, member["member_path"]
            if subfolder := name.rpartition("/")[0]:
                store.create_dir(f"{folder_path}/{subfolder}")
            if member["in_ranges"]:
                yield *origin, extent["size"], None, location, _seek_to_data(
                    file, extent
                )
            else:
                copied = write_file_atomically(
                    _open_entry(file, extent), store, folder_path, name, draft_prefix
                )
                yield *origin, *copied, None, None


def read_byte_blocks(
    archive_name: str, location: str, members: list[dict]
) -> Iterator[tuple]:
    """The unpacked bytes of each of `members` in numbered blocks, at least one per member."""
    with _open_archive(location) as file:
        for member in members:
            source = _open_entry(file, member["extent"])
            rest = iter(partial(source.read, BLOCK_BYTES), b"")
            for number, block in enumerate(chain([source.read(BLOCK_BYTES)], rest)):
                yield archive_name, member["member_path"], number, block


def read_line_blocks(
    archive_name: str, location: str, members: list[dict]
) -> Iterator[tuple]:
    """All lines after the header of each of `members`, in numbered blocks that carry the header."""
    with _open_archive(location) as file:
        for member in members:
            lines = iter_non_blank_lines(_open_entry(file, member["extent"]))
            header = next(lines, None)
            if header is not None:
                for number, block in enumerate(_batch_lines(lines)):
                    yield archive_name, member["member_path"], header, number, block


def _batch_lines(lines: Iterator[str]) -> Iterator[list[str]]:
    """Lists of about `BLOCK_BYTES` characters. The last may be empty, so there is always one."""
    block, size = [], 0
    for line in lines:
        block.append(line)
        size += len(line)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block
