"""Finding where CSV records end by counting double quotes, inside a task.

A quote inside a quoted field is doubled, so only runs of an odd number of quotes matter. After a
comma or line feed such a run opens a field or closes the open one. Anywhere else it cannot open
one, as in `5" disk`, so no field is open after it, whatever came before. A line feed therefore ends
a record exactly if an even number of the first kind lie between it and the last of the second.
"""

from __future__ import annotations

import csv
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from cohortlens.tasks.files import BLOCK_BYTES, read_range

_QUOTE, _LINE_FEED, _CARRIAGE_RETURN = b'"\n\r'
_FIELD_TERMINATORS = list(b",\n")


class _QuoteTracker:
    """Follows a text chunk by chunk and knows if it `is_inside` a quoted field.

    `before` is the last byte ahead of the text that is no quote, with the quotes after it. A run
    of quotes takes effect where it ends, so it may be cut anywhere.
    """

    def __init__(self, before: bytes = b"\n", is_inside: int = 0):
        self._before = before
        self.is_inside = is_inside

    def record_ends(self, chunk: bytes) -> np.ndarray:
        """The places of the line feeds in the next chunk that end a record."""
        text = self._before + chunk
        lead = len(self._before)
        self._before = _trailing_quote_run(text)
        data = np.frombuffer(text.rstrip(b'"'), np.uint8)
        ahead, last = np.flatnonzero(np.diff(data == _QUOTE)).reshape(-1, 2).T
        ahead = ahead[(last - ahead) % 2 == 1]
        flips = np.isin(data[ahead], _FIELD_TERMINATORS)
        count = np.cumsum(np.append(self.is_inside, flips))
        is_inside = (
            count - np.maximum.accumulate(count * np.append(False, ~flips))
        ) % 2
        self.is_inside = int(is_inside[-1])
        feeds = np.flatnonzero(data[lead:] == _LINE_FEED)
        return feeds[is_inside[np.searchsorted(ahead, feeds + lead)] == 0]


def scan_block(location: str, size: int, start: int, end: int) -> Iterator[tuple]:
    """What follows if a block starts outside a quoted field, and what if it starts inside one.

    For both cases that is where its first record begins, if any does, and 1 if it ends inside.
    """
    before = _read_preceding_quote_run(location, start)
    cases = [_QuoteTracker(before, case) for case in (0, 1)]
    borders = [None if start else 0, None]
    position = _skip_bom(location, start, end)
    for chunk in read_range(location, position, end - position):
        for case, quoting in enumerate(cases):
            if len(ends := quoting.record_ends(chunk)) and borders[case] is None:
                borders[case] = position + int(ends[0]) + 1
        position += len(chunk)
    yield location, size, start, borders, [quoting.is_inside for quoting in cases]


def _skip_bom(location: str, start: int, end: int) -> int:
    """`start`, or the end of the byte order mark if it lies in one."""
    if start < len(BOM_UTF8) <= end and _read(location, 0, len(BOM_UTF8)) == BOM_UTF8:
        return len(BOM_UTF8)
    return start


def _read_preceding_quote_run(location: str, position: int) -> bytes:
    """The `_last_run` of a file up to `position`. Its start counts as a line feed."""
    run, step = b"", 1
    while not run.rstrip(b'"'):
        earlier = _skip_bom(location, max(position - step, 0), position)
        run = _trailing_quote_run((_read(location, earlier, position) or b"\n") + run)
        position = earlier
        step = min(16 * step, BLOCK_BYTES)
    return run


def _trailing_quote_run(text: bytes) -> bytes:
    """The last byte that is no quote, and a quote if an odd number of them follow it."""
    rest = text.rstrip(b'"')
    return rest[-1:] + b'"' * ((len(text) - len(rest)) % 2)


def _read(location: str, start: int, end: int) -> bytes:
    return b"".join(read_range(location, start, end - start))


def read_records(
    names: Mapping[int, str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each `record` in the spans from `start` to `end` of the files at `location`.

    A file's first record is its header, which must have the `names` at their positions. Every
    record `is_ended` by a line end, except perhaps the last of a file.
    """
    for span in (row for batch in batches for row in batch.to_pylist()):
        wants_header = span["start"] == 0
        for records, is_ended in _iter_records(**span):
            if wants_header and len(records):
                line = records[0].as_py().decode(errors="replace")
                header = dict(enumerate(next(csv.reader([line]))))
                if any(
                    header.get(at, "").lower() != name.lower()
                    for at, name in names.items()
                ):
                    raise ValueError(
                        f"{span['location']} lacks the columns {[*names.values()]}"
                    )
                records, wants_header = records[1:], False
            yield pa.record_batch(
                {"record": records, "is_ended": np.full(len(records), is_ended)}
            )


def _iter_records(
    location: str, start: int, end: int
) -> Iterator[tuple[pa.Array, bool]]:
    unfinished = []
    quoting = _QuoteTracker()
    start = _skip_bom(location, start, end)
    for chunk in read_range(location, start, end - start):
        if len(ends := quoting.record_ends(chunk)):
            yield _cut(
                b"".join([*unfinished, chunk]), ends + sum(map(len, unfinished))
            ), True
            unfinished, chunk = [], chunk[ends[-1] + 1 :]
        unfinished.append(chunk)
    if last := b"".join(unfinished):
        yield _cut(last, np.array([len(last)])), False


def _cut(text: bytes, ends: np.ndarray) -> pa.Array:
    """The records that end at these places, without their line ends. Empty ones are left out."""
    starts = np.append(0, ends[:-1] + 1)
    stops = ends - (
        (np.frombuffer(text, np.uint8)[ends - 1] == _CARRIAGE_RETURN) & (ends > starts)
    )
    # Every second item is a record, and those between are line ends.
    offsets = np.column_stack([starts, stops]).ravel().astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    items = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return items.take(2 * np.flatnonzero(stops > starts))
