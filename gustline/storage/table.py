"""Parquet tables with atomic commits.

Overwriting Parquet in place deletes before it writes, so a failure in between loses data. Instead, every
change is written to a new folder and committed by publishing a small manifest that lists the table's
folders. Readers see either the old snapshot or the new one. Each table supports one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gustline.schemas import enforce_schema
from gustline.session import lent_settings
from gustline.storage.folder import Folder

# Partition column values: numbers, dates, simple strings or None. They are compared as strings.
Partition = tuple

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# With a single writer, a task must sort all its rows by partition, expanded to about 50x their stored size.
# With concurrent writers it buffers one row group each, and sorts only the rows remaining once it hits this limit.
_MAX_OPEN_FILES = 16
_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 << 20}


class BatchId(NamedTuple):
    """Identifies a micro-batch so that table writes are idempotent when it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)

    def has_taken(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number

    def folders_of(self, partitions: Iterable[Partition] | None) -> list[str]:
        if partitions is None:
            return self.folders
        requested = {
            tuple(None if value is None else str(value) for value in values)
            for values in partitions
        }
        return [
            folder for folder in self.folders if _parse_partition(folder) in requested
        ]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION else value for value in values)


class Table:
    """A table with a declared schema, partitioned by the expressions in `layout`.

    With `cluster_by`, each write is shuffled into evenly sized files that are sorted by those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: dict[str, Column] | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.layout = layout or {}
        self.cluster_by = cluster_by
        self._folder = Folder(spark, path)
        self._manifests = Folder(spark, self._folder / "_manifests")
        self._known_version = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._has_version(1)

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition(folder) for folder in self._manifest().folders}

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions that `rows` belong to."""
        return [
            tuple(row)
            for row in rows.select(*self.layout.values()).distinct().collect()
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits don't affect the result."""
        paths = [
            self._folder / folder for folder in self._manifest().folders_of(partitions)
        ]
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(self.schema.names)

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows."""
        self.replace([], rows, batch)

    def append_new(self, rows: DataFrame, key_cols: list[str]) -> None:
        """Append only the rows whose keys are not already in the table."""
        new_df = rows.join(self.read(), key_cols, "left_anti")
        if not self.exists() or not new_df.isEmpty():
            self.append(new_df)

    def overwrite(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Replace all rows."""
        self.replace(None, rows, batch)

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table with a bulk load of any size. This may need an extra scan of the partition columns."""
        rows = enforce_schema(rows, self.schema)
        self.overwrite(
            self.dealt_out(rows, self.partitions_of(rows))
            if self.layout and not self.cluster_by
            else rows
        )

    def dealt_out(
        self, rows: DataFrame, partitions: Collection[Partition]
    ) -> DataFrame:
        """Rebalance rows spanning `partitions` if needed, so that no write task has to sort its entire input.

        If the partition count reaches the per-task open file limit, rows are shuffled by partition into chunks of
        bounded size. Otherwise they are returned unchanged.
        """
        return self._by_partition(rows) if len(partitions) >= _MAX_OPEN_FILES else rows

    def replace(
        self,
        partitions: Iterable[Partition] | None,
        rows: DataFrame,
        batch: BatchId | None = None,
    ) -> None:
        """Atomically drop the given partitions and add `rows`, which may be derived from them."""
        current = self._manifest()
        if current.has_taken(batch):
            return
        version = current.version + 1
        dropped = set(current.folders_of(partitions))
        folders = [
            folder for folder in current.folders if folder not in dropped
        ] + self._write(rows, version)
        updated = _Manifest(
            version, folders, current.batches | dict([batch] if batch else [])
        )
        self._manifests.publish(
            _manifest_name(version), json.dumps(asdict(updated)).encode()
        )

    def compact(self) -> None:
        """Compact partitions fragmented by multiple appends into a few large files."""
        folder_counts = Counter(map(_parse_partition, self._manifest().folders))
        if fragmented := [
            partition for partition, count in folder_counts.items() if count > 1
        ]:
            self.replace(fragmented, self._by_partition(self.read(fragmented)))

    def superseded_folders(self) -> list[str]:
        """Return the folders the table no longer references. They can be deleted once no running job reads them."""
        active_folders = set(self._manifest().folders)
        return [
            self._folder / folder
            for folder in self._leaves("write=*")
            if folder not in active_folders
        ]

    def _by_partition(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumns(self.layout)
            .hint("rebalance", *self.layout)
            .select(self.schema.names)
        )

    def _write(self, rows: DataFrame, version: int) -> list[str]:
        write_dir = f"write=v{version}-{uuid4().hex[:12]}"
        output_df = enforce_schema(rows, self.schema).withColumns(self.layout)
        if self.cluster_by:
            output_df = output_df.hint("rebalance", *self.layout).sortWithinPartitions(
                *self.layout, *self.cluster_by
            )
        settings, options = (
            (_WRITER_SETTINGS, _ROW_GROUP_OPTIONS)
            if self.layout and not self.cluster_by
            else ({}, {})
        )
        with lent_settings(rows.sparkSession, settings):
            output_df.write.options(**options).partitionBy(*self.layout).parquet(
                self._folder / write_dir
            )
        return self._leaves(write_dir)

    def _leaves(self, write_dir: str) -> list[str]:
        return self._folder.glob(
            "/".join([write_dir, *(f"{name}=*" for name in self.layout)])
        )

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so an exponential search finds it in a few probes."""
        version, step = self._known_version, 1
        while step:
            version, step = (
                (version + step, 2 * step)
                if self._has_version(version + step)
                else (version, step // 2)
            )
        self._known_version = version
        return (
            _Manifest(**json.loads(self._manifests.read(_manifest_name(version))))
            if version
            else _Manifest()
        )

    def _has_version(self, version: int) -> bool:
        return self._manifests.holds(_manifest_name(version))
