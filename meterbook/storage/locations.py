"""Path operations on any file system Spark supports, using Spark's own credentials."""

import os
import uuid
from contextlib import closing
from datetime import UTC, datetime
from functools import cached_property
from os import PathLike
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def time_stamp() -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:6]}"


def _file_names(directory: str) -> list[str]:
    """List the file names in a mounted directory, excluding Hadoop checksum files."""
    with os.scandir(os.fsencode(directory)) as entries:
        names = [
            entry.name.decode(errors="replace") for entry in entries if entry.is_file()
        ]
    return [
        name for name in names if not (name.startswith(".") and name.endswith(".crc"))
    ]


class Location:
    """A file or directory path. Handles metadata and small control files only, never table data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        parent: "Location | None" = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # JVM calls are slow, so reuse the parent's cached lookups.
        self._root = parent._root if parent else self

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self)

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _path(self):
        return self._root._path_class(self.path)

    @cached_property
    def _files(self):
        if self._root is not self:
            return self._root._files
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def mounted_path(self) -> str | None:
        """The absolute local path, or None if the URI scheme is not ``file``."""
        parsed_uri = urlparse(self.uri)
        return unquote(parsed_uri.path) if parsed_uri.scheme == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def file_paths(self) -> list[str]:
        """Return sorted absolute paths for this file, or the files directly in this directory."""
        if (local_path := self.mounted_path) and os.path.isdir(local_path):
            # List locally to avoid several JVM calls per file.
            base_path = self._files.makeQualified(self._path).toString().rstrip("/")
            return sorted(f"{base_path}/{name}" for name in _file_names(local_path))
        entries = self._files.listStatus(self._path)
        return sorted(entry.getPath().toString() for entry in entries if entry.isFile())

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def copy_to(self, target: "Location") -> None:
        """Copy this file to ``target``, which must not exist yet."""
        with closing(self._files.open(self._path)) as input_stream:
            with closing(target._files.create(target._path, False)) as output_stream:
                input_stream.transferTo(output_stream)

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Intended for small files only."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()
