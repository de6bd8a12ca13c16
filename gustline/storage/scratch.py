"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gustline.session import lent_settings
from gustline.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _current_folder(spark: SparkSession) -> str:
    if scope_path := _scope.get():
        return scope_path
    app_id = spark.sparkContext.applicationId
    root = get_checkpoint_root(spark)
    if (app_id, root) not in _application_folders:
        folder = Folder(spark, root).new_subfolder(f"gustline-{app_id}")
        folder.remove_on_exit()
        _application_folders[app_id, root] = folder.path
    return _application_folders[app_id, root]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or the enclosing `scratch_scope` exits."""
    return f"{_current_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Required for long-running applications."""
    folder = Folder(spark, _current_folder(spark)).new_subfolder("scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> DataFrame:
    """Write rows to scratch Parquet and read them back, so they are computed once for multiple consumers.

    Unlike a cache, the output survives executor loss, allows column pruning per consumer, and gives the
    planner an accurate size for broadcast decisions. Setting `rows_per_file` lets many tasks read one
    task's output in parallel without a shuffle.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    # A write must run with the settings it was planned with, including temporary overrides from another thread.
    with lent_settings(spark, {}):
        rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            *partition_by
        ).parquet(path)
    quoted_cols = [f"`{name.replace('`', '``')}`" for name in rows.columns]
    return spark.read.schema(rows.schema).parquet(path).select(quoted_cols)
