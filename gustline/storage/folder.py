"""Access small files stored alongside tables, using Spark's own file systems and credentials."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

_CHUNK_BYTES = 16 << 20


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return (
            self._files.makeQualified(self._as_path(self.path)).toUri().toASCIIString()
        )

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._as_path(self.path))

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._as_path(self / name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._files.getContentSummary(self._as_path(self / name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, relative to this folder and sorted by name."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last matching file name in sort order, if any."""
        statuses = self._matches(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def read(self, name: str) -> bytes:
        """Read a file's content."""
        stream = self._files.open(self._as_path(self / name))
        try:
            return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> "OwnPath":
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._as_path(self / f".{uuid4().hex}.draft")
        target_path = self._as_path(self / name)
        stream = self._files.create(temp_path, False)
        try:
            for offset in range(0, len(content), _CHUNK_BYTES):
                stream.write(content[offset : offset + _CHUNK_BYTES])
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            OwnPath(self._files, temp_path).remove()
            raise FileExistsError(self / name)
        return OwnPath(self._files, target_path)

    def change_suffix(self, old: str, new: str) -> None:
        """Rename all files ending in `old` to end in `new`."""
        for name in self.glob(f"*{old}"):
            if not self._files.rename(
                self._as_path(self / name),
                self._as_path(self / name.removesuffix(old) + new),
            ):
                raise OSError(f"can't rename {self / name}")

    def new_subfolder(self, prefix: str) -> "OwnPath":
        """Create a uniquely named subfolder."""
        path = self._as_path(self / f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(path)
        return OwnPath(self._files, path)

    def _matches(self, pattern: str) -> Sequence:
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return self._files.globStatus(self._as_path(f"{escaped_path}/{pattern}")) or ()


class OwnPath:
    """A handle to a file or folder created by this process. Only these paths are ever deleted."""

    def __init__(self, fs, path):
        self._files = fs
        self._path = path
        self.path: str = path.toString()

    def remove(self) -> None:
        """Delete the path immediately."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the path when the application exits."""
        self._files.deleteOnExit(self._path)
