"""WARC 1.1 records (ISO 28500) as bytes, one gzip member each, for use inside tasks."""

from __future__ import annotations

import base64
import hashlib
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
END_OF_HEADER = b"\r\n\r\n"
READ_CHUNK_BYTES = 1 << 14
INFLATE_BYTES = 1 << 20


class InvalidRecordError(ValueError):
    """A member that cannot be trusted. The message names the problem."""


class _DecompressionError(Exception):
    """A member whose end cannot be found."""


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """A digest as WARC headers give it: the algorithm, a colon and the value in base 32."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """One gzip member. Headers that are None are left out; length and block digest are added."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {v}" for name, v in fields.items() if v is not None),
    ]
    record = b"".join(
        ["\r\n".join(lines).encode(), END_OF_HEADER, block, END_OF_HEADER]
    )
    deflater = zlib.compressobj(level, wbits=GZIP_WBITS)
    return deflater.compress(record) + deflater.flush()


def read_records(source: BinaryIO, part_bytes: int) -> Iterator[dict]:
    """Each member of an archive in turn, verified as it inflates, whatever its size.

    A payload of over `part_bytes` is not held. It is inflated again once it has been verified, and
    comes in numbered parts. A member that cannot be trusted has a `problem` and nothing else but
    its place. After broken compression, reading goes on at the next gzip header.
    """
    offset, pending = 0, b""
    while pending or (pending := source.read(READ_CHUNK_BYTES)):
        member = _GzipMemberReader(source, pending)
        try:
            fields = _read_verified_record(member, part_bytes)
            pending = member.skip_to_end()
            end = source.tell() - len(pending)
        except _DecompressionError as error:
            end, pending = _seek_next_member(source, offset + 1), b""
            fields = {"problem": str(error)}
        record = {"offset": offset, "length": end - offset, "part": 0, **fields}
        if record.get("payload_bytes", 0) <= part_bytes:
            yield record
        else:
            source.seek(offset)
            again = _GzipMemberReader(source, b"")
            for number, part in enumerate(
                _parts(_iter_payload(again, _headers(again)), part_bytes)
            ):
                yield {**record, "part": number, "payload": part}
            source.seek(end + len(pending))
        offset = end


class _GzipMemberReader:
    """The content of one gzip member, inflated as it is asked for."""

    def __init__(self, source: BinaryIO, compressed: bytes):
        self._source = source
        self._compressed = compressed
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        self._ahead = b""

    def read(self, most: int = INFLATE_BYTES) -> bytes:
        """Up to `most` bytes, and none only at the end."""
        while not (self._ahead or self._inflater.eof):
            compressed = self._compressed or self._source.read(READ_CHUNK_BYTES)
            try:
                self._ahead = self._inflater.decompress(compressed, INFLATE_BYTES)
            except zlib.error:
                raise _DecompressionError("bad_compression") from None
            if not (compressed or self._ahead or self._inflater.eof):
                raise _DecompressionError("truncated")
            self._compressed = self._inflater.unconsumed_tail
        taken, self._ahead = self._ahead[:most], self._ahead[most:]
        return taken

    def take(self, count: int) -> Iterator[bytes]:
        """The next `count` bytes in chunks, or as many as are left."""
        while count and (chunk := self.read(count)):
            count -= len(chunk)
            yield chunk

    def head(self, most: int) -> Iterator[bytes]:
        """Like `take`, but ending after the first blank line."""
        before = b""
        for chunk in self.take(most):
            if (found := (before + chunk).find(END_OF_HEADER)) >= 0:
                end = found + len(END_OF_HEADER) - len(before)
                self._ahead = chunk[end:] + self._ahead
                yield chunk[:end]
                return
            before = (before + chunk)[1 - len(END_OF_HEADER) :]
            yield chunk

    def skip_to_end(self) -> bytes:
        """Pass over what is left, and return the bytes that were read beyond the member."""
        while self.read():
            pass
        return self._inflater.unused_data


def _seek_next_member(source: BinaryIO, position: int) -> int:
    """Move to the first gzip header from `position` on, or to the end."""
    while True:
        source.seek(position)
        window = source.read(READ_CHUNK_BYTES)
        found = window.find(GZIP_MAGIC)
        if found >= 0 or len(window) < READ_CHUNK_BYTES:
            position += found if found >= 0 else len(window)
            source.seek(position)
            return position
        position += READ_CHUNK_BYTES - len(GZIP_MAGIC) + 1


def _read_verified_record(member: _GzipMemberReader, most_held: int) -> dict:
    """A record's `headers`, `payload_bytes` and, unless it is too large, `payload`."""
    try:
        headers, held, size = _headers(member), [], 0
        for chunk in _iter_payload(member, headers):
            if (size := size + len(chunk)) <= most_held:
                held.append(chunk)
    except InvalidRecordError as error:
        return {"problem": str(error)}
    return {"headers": headers, "payload_bytes": size, "payload": b"".join(held)}


def _headers(member: _GzipMemberReader) -> dict[str, str]:
    """The headers by lower-case name."""
    is_warc = b"".join(member.take(len(b"WARC/"))) == b"WARC/"
    head = b"".join(member.head(sys.maxsize)) if is_warc else b""
    if not head.endswith(END_OF_HEADER):
        raise InvalidRecordError("bad_header")
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:-2])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _iter_payload(
    member: _GzipMemberReader, headers: Mapping[str, str]
) -> Iterator[bytes]:
    """The payload of the block that `Content-Length` marks off. It is verified at its end."""
    length = headers.get("content-length", "")
    if not (length.isdecimal() and len(length) < 19):
        raise InvalidRecordError("bad_length")
    # A revisit, or a record that was cut on purpose, gives the digest of bytes it lacks.
    is_partial = headers.get("warc-type") == "revisit" or "warc-truncated" in headers
    of_block = _DigestVerifier(headers.get("warc-block-digest"))
    of_payload = _DigestVerifier(
        None if is_partial else headers.get("warc-payload-digest")
    )
    left = int(length)
    if headers.get("content-type", "").startswith("application/http"):
        for chunk in member.head(left):
            left -= len(chunk)
            of_block.update(chunk)
    for chunk in member.take(left):
        of_block.update(chunk)
        of_payload.update(chunk)
        yield chunk
    if b"".join(member.take(len(END_OF_HEADER) + 1)) != END_OF_HEADER:
        raise InvalidRecordError("bad_length")
    of_block.require("bad_block_digest")
    of_payload.require("bad_payload_digest")


def _parts(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    held = bytearray()
    for chunk in chunks:
        held += chunk
        while len(held) > size:
            yield bytes(held[:size])
            del held[:size]
    yield bytes(held)


class _DigestVerifier:
    """Compares bytes with a digest in base 32 or base 16. One that is absent is not checked."""

    def __init__(self, stated: str | None):
        algorithm, _, self._value = (
            (stated or "").lower().replace("-", "").partition(":")
        )
        if stated is not None and algorithm not in ("md5", "sha1", "sha256", "sha512"):
            raise InvalidRecordError("unknown_digest")
        self._digest = None if stated is None else hashlib.new(algorithm)

    def update(self, chunk: bytes) -> None:
        if self._digest:
            self._digest.update(chunk)

    def require(self, problem: str) -> None:
        if self._digest:
            in_base_32 = (
                base64.b32encode(self._digest.digest()).decode().lower().rstrip("=")
            )
            if self._value.rstrip("=") not in (in_base_32, self._digest.hexdigest()):
                raise InvalidRecordError(problem)
