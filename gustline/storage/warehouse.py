"""The warehouse: a folder of tables with declared schemas."""

import json
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from gustline.storage.catalog import TABLES
from gustline.storage.folder import Folder
from gustline.storage.scratch import scratch_path
from gustline.storage.table import Partition, Table

# File in a sandbox that points to its base warehouse.
_BASE_FILE = "_base"

# File in a table's folder that stores the bucket count. If it is absent, the table has a single bucket.
_BUCKETS_FILE = "_buckets"

_TABLE_NAME_PATTERN = re.compile(r"[^\W_]\w*(\.[^\W_]\w*)*")

PartitionSelector = Callable[[set[Partition]], Iterable[Partition]]


class Warehouse:
    """Provides access to the tables under one root folder.

    A table that no job has written yet is read from plain Parquet at `<name>.parquet`. This allows exported
    tables to be queried directly, and manually maintained inputs to be added by copying them in.

    `names` maps catalog table names to those used by an existing warehouse. `schema.table` maps to a subfolder.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: Mapping[str, str] | None = None
    ):
        self.names = _validate_table_names(names or {})
        self.spark = spark
        self.folder = Folder(spark, path)
        is_sandbox = self.folder.holds(_BASE_FILE)
        self._base = (
            Warehouse(spark, *json.loads(self.folder.read(_BASE_FILE)))
            if is_sandbox
            else None
        )

    @classmethod
    def at(cls, spark: SparkSession, warehouse: "str | Warehouse") -> "Warehouse":
        """Open the warehouse at a path, or return an existing `Warehouse` unchanged."""
        return warehouse if isinstance(warehouse, Warehouse) else cls(spark, warehouse)

    @property
    def path(self) -> str:
        """The warehouse's root path."""
        return self.folder.path

    def sandbox(self) -> "Warehouse":
        """Create a copy-on-write sandbox of this warehouse in scratch space."""
        folder = Folder(self.spark, scratch_path(self.spark, "sandbox"))
        folder.publish(_BASE_FILE, json.dumps([self.path, self.names]).encode())
        return Warehouse(self.spark, folder.path)

    def has(self, name: str) -> bool:
        """Return whether the table is available to read."""
        if self._is_managed(name):
            return True
        return (
            self._base.has(name)
            if self._base
            else self.folder.holds(f"{self._place(name)}.parquet")
        )

    def read(
        self, name: str, select_partitions: PartitionSelector | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned by `select_partitions`. Plain Parquet is unpartitioned and read in full."""
        if self._is_managed(name):
            table = self._open(name)
            return table.read(
                select_partitions(table.partitions()) if select_partitions else None
            )
        if self._base:
            return self._base.read(name, select_partitions)
        return self.spark.read.schema(TABLES[name].schema).parquet(
            self._plain_path(name)
        )

    def received(self, name: str) -> DataFrame:
        """Read `run_archives` or `market_files` with the received-file columns of `gustline.sources.landing`."""
        return self.read(name).toDF(
            "file_id", "folder", "file_name", "received_at", "content"
        )

    def table(self, name: str) -> Table:
        """Open a table for writing. If no job has written it yet, initialize it with the rows `read` returns."""
        if not self._is_managed(name) and self.has(name):
            self.load(name, self._offered(name))
        return self._open(name)

    def declare_buckets(self, name: str, get_count: Callable[[], int]) -> None:
        """Set a new table's buckets per partition to `get_count()`. No-op if it is already written or bucketed."""
        if not TABLES[name].bucket_by:
            raise ValueError(f"the table {name} has no column to make buckets by")
        folder = Folder(self.spark, self.folder / self._place(name))
        if (
            not (self._is_managed(name) or folder.holds(_BUCKETS_FILE))
            and (num_buckets := get_count()) > 1
        ):
            folder.publish(_BUCKETS_FILE, str(num_buckets).encode())

    def load(self, name: str, rows: DataFrame) -> None:
        """Create or overwrite a table. Input that doesn't match its schema is rejected."""
        self._open(name).load(rows)

    def register_views(self, *names: str) -> None:
        """Register current snapshots of the named tables as temp views. Defaults to all existing tables."""
        for name in names or filter(self.has, TABLES):
            self.read(name).createOrReplaceTempView(name)

    def _offered(self, name: str) -> DataFrame:
        """Like `read`, but infer the schema of plain Parquet so that mismatches can be detected."""
        if self._is_managed(name):
            return self.read(name)
        return (
            self._base._offered(name)
            if self._base
            else self.spark.read.parquet(self._plain_path(name))
        )

    def _is_managed(self, name: str) -> bool:
        rel_path = self._place(name)
        return (
            self.folder.holds(rel_path)
            and Table(self.spark, self.folder / rel_path, TABLES[name].schema).exists()
        )

    def _open(self, name: str) -> Table:
        spec = TABLES[name]
        folder = Folder(self.spark, self.folder / self._place(name))
        layout = spec.layout()
        if spec.bucket_by and folder.holds(_BUCKETS_FILE):
            layout["bucket"] = pmod(
                xxhash64(spec.bucket_by), lit(int(folder.read(_BUCKETS_FILE)))
            )
        return Table(self.spark, folder.path, spec.schema, layout, spec.cluster_by)

    def _place(self, name: str) -> str:
        return self.names.get(name, name).replace(".", "/")

    def _plain_path(self, name: str) -> str:
        return self.folder / f"{self._place(name)}.parquet"


def _validate_table_names(names: Mapping[str, str]) -> dict[str, str]:
    """Reject mappings with unknown tables (likely typos), names that escape the warehouse folder, or collisions."""
    invalid = [
        f"{name}={alias}"
        for name, alias in names.items()
        if name not in TABLES or not _TABLE_NAME_PATTERN.fullmatch(alias)
    ]
    if invalid or len({names.get(name, name) for name in TABLES}) < len(TABLES):
        raise ValueError(
            f"not a usable mapping of table names: {invalid or 'two tables have one name'}"
        )
    return dict(names)
