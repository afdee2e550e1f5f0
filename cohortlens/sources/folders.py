"""Access directories and small metadata files, such as commit records, on any Hadoop filesystem."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._new_array = spark.sparkContext._gateway.new_array
        unqualified = self._path_class(path)
        self._store = unqualified.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._store.makeQualified(unqualified)
        self.location: str = self._path.toString()

    @property
    def mounted_at(self) -> str | None:
        """The directory's OS path, or None if it is not on a local or mounted disk."""
        return (
            self._path.toUri().getPath() if self.location.startswith("file:") else None
        )

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        if not self._store.mkdirs(self._path):
            raise OSError(f"Cannot create {self.location}")
        return self

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._store.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden ones."""
        if not self._store.exists(self._path):
            return []
        entry_names = (
            status.getPath().getName() for status in self._store.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith("."))

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._store.getContentSummary(self._child(name)).getLength()

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files at or under this path, which may be a glob."""
        matches = self._store.globStatus(self._path) or []
        return sum(
            self._store.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def read_record(self, name: str) -> dict:
        """Read a JSON object from a file."""
        stream = self._store.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, name: str, record: dict) -> None:
        """Write a JSON object to a new file."""
        self.write_file(name, json.dumps(record).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid.uuid4().hex}.partial"
        stream = self._store.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.has(name) or not self._store.rename(
            self._child(temp_name), self._child(name)
        ):
            self._store.delete(self._child(temp_name), False)
            raise FileExistsError(f"Another writer got to {self.location}/{name} first")

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Yield a unique hidden prefix for temporary files, and delete any leftovers on exit.

        A task that is killed or loses its executor cannot clean up its own files.
        """
        prefix = f".{uuid.uuid4().hex}-"
        try:
            yield prefix
        finally:
            prefix_filter = self._hadoop.fs.GlobFilter(f"{prefix}*")
            for status in self._store.listStatus(self._path, prefix_filter):
                self._store.delete(status.getPath(), False)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not exist."""
        if self.has(new_name) or not self._store.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Cannot rename {self.location}/{name} to {new_name}")

    def joins_files(self) -> bool:
        """Return whether the filesystem supports native file concatenation, as HDFS does."""
        return self._store.hasPathCapability(self._path, "fs.capability.paths.concat")

    def join_files(self, name: str, parts: Sequence[str]) -> None:
        """Concatenate `parts` into a new file natively. The filesystem may delete the parts."""
        paths = self._new_array(self._path_class, len(parts))
        for index, part in enumerate(parts):
            paths[index] = self._child(part)
        self._store.create(self._child(name), False).close()
        self._store.concat(self._child(name), paths)

    def new_subfolder(self) -> Subfolder:
        """Allocate a uniquely named subdirectory."""
        return Subfolder(self)

    def _child(self, name: str):
        return self._path_class(self._path, name)


class Subfolder:
    """A uniquely named directory owned by this run. A run may delete only directories it owns."""

    def __init__(self, parent: Folder):
        self._parent = parent
        self.name = f"data-{uuid.uuid4().hex}"
        self.location = f"{parent.location}/{self.name}"

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._parent._store.delete(self._parent._child(self.name), True)
