"""Versioned outputs that are written in full each time, such as exports and saved models."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from gustline.storage.folder import Folder
from gustline.storage.scratch import scratch_path

_VERSION_GLOB = "[0-9]" * 6
_COMPLETE = "_COMPLETE"


class VersionedFolder:
    """A folder of numbered, immutable versions. A version is visible only once it is marked complete."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def complete(self) -> list[str]:
        """Return the paths of all complete versions, oldest first."""
        return [
            self._folder / marker.partition("/")[0]
            for marker in self._folder.glob(f"{_VERSION_GLOB}/{_COMPLETE}")
        ]

    def latest(self) -> str | None:
        """Return the path of the latest complete version, if any."""
        return max(self.complete(), default=None)

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield the path for a new version, and mark it complete if the block exits without an error."""
        path = self._folder / f"{int(self._folder.last(_VERSION_GLOB) or 0) + 1:06d}"
        yield path
        Folder(self._folder.spark, path).publish(_COMPLETE, b"")


def new_export(
    spark: SparkSession, export_dir: str | None, name: str
) -> AbstractContextManager[str]:
    """Start a new version of `<export_dir>/<name>`, or of a scratch folder if `export_dir` is not given."""
    return VersionedFolder(
        spark, f"{export_dir}/{name}" if export_dir else scratch_path(spark, name)
    ).new()


def latest_export(spark: SparkSession, export_dir: str, name: str) -> str | None:
    """Return the path of the latest complete version of `<export_dir>/<name>`, if any."""
    return VersionedFolder(spark, f"{export_dir}/{name}").latest()
