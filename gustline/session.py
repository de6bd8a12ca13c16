"""SparkSession utilities: session setup, concurrent jobs and DataFrames from local data."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# These settings don't affect results: the library works in any session and any time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A streaming micro-batch runs more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Model weight rows are wide, and a task holds several copies of each batch it sends to Python.
    ARROW_BATCH_BYTES_KEY: "8m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12

_overrides_lock = Lock()
_override_sessions: list[SparkSession] = []
_saved_settings: list[tuple[SparkSession, str]] = []


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("gustline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings that aren't already set on the session.

    Threads share the session, so settings are only unset when the last active context exits.
    """
    try:
        with _overrides_lock:
            _override_sessions.append(spark)
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                    _saved_settings.append((spark, key))
        yield
    finally:
        with _overrides_lock:
            _override_sessions.remove(spark)
            while _saved_settings and not _override_sessions:
                session, key = _saved_settings.pop()
                session.conf.unset(key)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size for wide rows, unless the session already sets its own limit."""
    return lent_settings(
        spark, {ARROW_BATCH_BYTES_KEY: SETTINGS[ARROW_BATCH_BYTES_KEY]}
    )


def map_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Call `job` on each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], row_schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid converting NumPy arrays to lists."""
    records = [dict(zip(row_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(row_schema)), row_schema
    )
