"""Small-file I/O and directory listing on any filesystem accessible to the cluster."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, for use on executors."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


class Folder:
    """A directory accessed through the session's Hadoop configuration (HDFS, S3, local, ...)."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(path).toString().rstrip("/")

    def locate(self, name: str) -> str:
        """Resolve `name` against this directory, unless it is already a fully qualified URI."""
        return name if ":/" in name else f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._path(name))

    def count_files(self, name: str) -> int:
        """Count the files under `name` recursively."""
        return self._files.getContentSummary(self._path(name)).getFileCount()

    def subfolders(self, name: str) -> list[str]:
        """Return the names of the immediate subdirectories of `name`."""
        entries = self._files.listStatus(self._path(name))
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.locate(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        name = self._make_subfolder(prefix)
        self._files.deleteOnExit(self._path(name))
        return self.locate(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        name = self._make_subfolder(prefix)
        try:
            yield self.locate(name)
        finally:
            self._files.delete(self._path(name), True)

    def _make_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(name))
        return name

    def _path(self, name: str):
        return self._new_path(self.locate(name))
