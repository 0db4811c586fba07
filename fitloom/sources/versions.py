"""Versioned output directories with atomic, non-destructive writes.

Each write goes to a new numbered directory and is committed by writing its manifest last. Readers use the
latest committed version, so they never see a partial write, and a rerun supersedes an output without deleting it.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

_MANIFEST = "_manifest.json"
_VERSION_NAME = re.compile(r"v[0-9]{8}")


class Folder:
    """A directory on any file system supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self) -> Iterator[str]:
        """Lazily list entry names. A regular file yields its own name, and a missing path yields nothing."""
        root = self._hadoop_path(self.path)
        if self._files.exists(root):
            entries = self._files.listStatusIterator(root)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path(self.path))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist, but its parent directory must."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Could not move {self.path}/{name} to {new_name}.")

    def read_json(self, name: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically."""
        temp_path = self._child(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"Could not write {self.path}/{name}.")


@dataclass(frozen=True)
class Version:
    """A version directory and its manifest metadata."""

    name: str
    path: str
    details: dict[str, Any] = field(default_factory=dict)


def _next_version_name(names: list[str]) -> str:
    return f"v{int(names[-1][1:]) + 1 if names else 1:08d}"


class VersionStore:
    """Manages the version directories under a path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._known: list[str] = []

    def names(self) -> list[str]:
        """Return all version names, committed or not. The listing is cached so long-running streams do not repeat it."""
        if not self._known:
            self._known = sorted(filter(_VERSION_NAME.fullmatch, self._folder.names()))
        while self._folder.has(name := _next_version_name(self._known)):
            self._known.append(name)
        return self._known

    def _complete(self, names: list[str]) -> Iterator[Version]:
        for name in names:
            manifest = self._folder.read_json(f"{name}/{_MANIFEST}")
            if manifest is not None:
                yield Version(name, f"{self.path}/{name}", manifest)

    def all(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list(self._complete(self.names()))

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self._complete(self.names()[::-1]), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"Nothing complete has been written to {self.path}."
            )
        return version

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without an error."""
        name = _next_version_name(self.names())
        self._folder.make(name)
        version = Version(name, f"{self.path}/{name}")
        yield version
        self._folder.write_json(f"{name}/{_MANIFEST}", version.details)
