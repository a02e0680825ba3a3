"""Folders on any Hadoop file system, and journals that track their committed contents."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from tablehaul.errors import StorageError

SUCCESS_MARKER = "_SUCCESS"

State = TypeVar("State")


def unique_name(prefix: str) -> str:
    """Generate a folder name with a random suffix to avoid collisions between attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def normalize_local_uri(uri: str) -> str:
    """Normalize a hostless URI to the form ``Folder`` uses. Spark returns both ``file:/a`` and ``file:///a``."""
    return uri.replace(":///", ":/", 1)


def is_hidden(name: str) -> bool:
    """Return whether the name is hidden, as for markers, checksum files and temporary folders."""
    return name.startswith(("_", "."))


@dataclass(frozen=True)
class DataFile:
    """A snapshot of a file's metadata at listing time."""

    uri: str
    size: int
    modified_ms: int
    place: Folder = field(compare=False)


class Folder:
    """A path such as ``file:/...``, ``hdfs://...`` or ``s3a://...``, accessed with a session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.uri = f"{self.uri}/{name}".rstrip("/")
        return child

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    @property
    def _path(self):
        return self._new_path(self.uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def data_size(self) -> int:
        """Return the size in bytes, excluding top-level hidden entries, or 0 if the folder does not exist."""
        if not self.exists():
            return 0
        hidden = [self / entry.getPath().getName() for entry in self._matching("[_.]*")]
        return self.size() - sum(entry.size() for entry in hidden)

    def files(self) -> list[str]:
        """Return the sorted names of the files directly in the folder."""
        return sorted(
            entry.getPath().getName() for entry in self._entries() if entry.isFile()
        )

    def folders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def count(self, pattern: str) -> int:
        """Count the entries directly in the folder that match a glob pattern such as ``*.csv``."""
        return len(self._matching(pattern))

    def data_files(self) -> list[DataFile]:
        """List data files recursively, skipping hidden files and folders."""
        files = []
        for entry in self._entries():
            if is_hidden((child := self / entry.getPath().getName()).name):
                continue
            if entry.isFile():
                files.append(
                    DataFile(
                        child.uri, entry.getLen(), entry.getModificationTime(), child
                    )
                )
            else:
                files += child.data_files()
        return files

    def delete_file(self) -> None:
        """Delete this file. Must only be called by ``OwnedFileTracker``."""
        if not self.is_file() or not self._fs.delete(self._path, False):
            raise StorageError(f"cannot delete the file {self}")

    def _matching(self, pattern: str) -> Sequence:
        """Return sorted glob matches. They stay in the JVM, so large folders need no extra Py4J calls."""
        return self._fs.globStatus((self / pattern)._path) or ()

    def _entries(self) -> list:
        return list(self._fs.listStatus(self._path)) if self.exists() else []

    def rename(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise StorageError(
                f"cannot create {target}: it exists already, or another job is writing there"
            )

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._fs.createNewFile((self / name)._path)

    def read_json(self, name: str) -> dict:
        stream = self._fs.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file. Never overwrites an existing file."""
        temp_file = self / unique_name(".draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        temp_file.rename(self / name)


class Journal(Generic[State]):
    """An append-only log for an export, table or job, with one small JSON file per entry, numbered from 1.

    ``reducer`` computes the next state from the previous state and an entry. Each entry is read only once.
    """

    def __init__(self, folder: Folder, reducer: Callable[[State | None, dict], State]):
        self.folder = folder
        self._after = reducer
        self._latest: tuple[int, State | None] = 0, None

    def latest(self) -> tuple[int, State | None]:
        """Return the latest sequence number and state, or ``(0, None)`` if the journal is empty."""
        sequence_no, state = self._latest
        while (self.folder / (name := f"{sequence_no + 1:08d}.json")).exists():
            sequence_no = sequence_no + 1
            state = self._after(state, self.folder.read_json(name))
        self._latest = sequence_no, state
        return self._latest

    def record(self, sequence_no: int, entry: dict) -> None:
        """Append an entry. Fails if a concurrent writer has already used the sequence number."""
        self.folder.create_json(f"{sequence_no:08d}.json", entry)
