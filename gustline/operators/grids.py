"""Align many sparse series to a common time grid.

The dense time-by-series result is built without a cross join. Instead, each series is split into
*spans* between consecutive values, and each span is exploded into the grid rows it covers.
Only the sparse values are shuffled, and each resulting *cell* carries the nearest value on either side,
which is all that the fill rules in `gustline.operators.filling` need.

A span has the columns `start` and `start_value`, `stop` and `stop_value` (grid positions and values, null
where the series has no value on that side) and covers the positions `first` to `last`. It is flagged
`long` unless it is known to be short. Long spans take only a few bytes but can expand to any number of cells,
so they are chunked and repartitioned before being exploded.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from gustline.functions.times import DAY, QUARTER_HOUR, slot, slot_start
from gustline.operators.ordering import number_rows
from gustline.operators.partitioning import spread, task_count
from gustline.storage.scratch import materialize

# Maximum time range of a series that one task sorts at once, regardless of the series length.
BLOCK_SECONDS = 32 * DAY

# Number of cells per chunk of a long span.
CHUNK_LENGTH = 256

# Approximate number of cells held in memory by a task that assembles or reads wide rows.
GATHERED_CELLS = 1 << 20

# Minimum number of wide rows per task, as long as they fit within `_MAX_CELLS`. With fewer, many spans
# would be replicated across tasks, and each task's output file would be mostly header.
_GATHERED_TIMES = 64
_MAX_CELLS = 16 << 20


class Grid(ABC):
    """Timestamps indexed by consecutive positions, with a separate grid for each `by` group."""

    def spans(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Split each series into spans that together cover the grid.

        `points` has the series `keys`, `ts` and `value`, with at most one row per series and timestamp. A point
        that is off the grid or has a null value only ensures that its series appears in the output.
        """
        return self.cover(link_consecutive_values(self.locate(points), keys))

    def cover(self, links: DataFrame) -> DataFrame:
        """Convert the output of `link_consecutive_values` to spans, extending open ends to the grid bounds."""
        first, last = col("start"), col("stop") - 1
        bounds = {"first": coalesce(first, "first"), "last": coalesce(last, "last")}
        long_spans = self.with_extent(
            links.filter("long").drop("first", "last")
        ).withColumns(bounds)
        return (
            links.filter("NOT long")
            .withColumns({"first": first, "last": last})
            .unionByName(long_spans)
        )

    def cells(self, spans: DataFrame) -> DataFrame:
        """Return one row per series and grid timestamp, with `ts`, `position` and the span's columns."""
        return self.with_time(explode_spans(spans))

    def fill(self, points: DataFrame, keys: Sequence[str], rule: Column) -> DataFrame:
        """Fill each series at every grid timestamp using `rule`, returning `ts`, the keys and `value`."""
        return self.cells(self.spans(points, keys)).select(
            "ts", *keys, rule.alias("value")
        )

    @abstractmethod
    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the `position` of each row's `ts`, or null if it is not on the grid."""

    @abstractmethod
    def with_time(self, rows: DataFrame) -> DataFrame:
        """Add the `ts` of each row's `position`."""

    @abstractmethod
    def with_extent(self, rows: DataFrame) -> DataFrame:
        """Add the `first` and `last` position of each row's grid."""


@dataclass(frozen=True)
class ObservedGrid(Grid):
    """A grid of the timestamps observed in a dataset, which may be irregularly spaced."""

    times: DataFrame
    length: int
    by: tuple[str, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str] = ()) -> "ObservedGrid":
        """Build a grid from the distinct `ts` values in `rows`."""
        return cls(
            *number_rows(rows.select(*by, "ts").distinct(), [*by, "ts"]), tuple(by)
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.times, [*self.by, "ts"], "left")

    def with_time(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.times.select("position", "ts"), "position")

    def with_extent(self, rows: DataFrame) -> DataFrame:
        if self.by:
            return rows.join(
                _extents(self.times, self.by, col("position")), list(self.by)
            )
        return rows.withColumns({"first": lit(0), "last": lit(self.length - 1)})


@dataclass(frozen=True)
class QuarterHourGrid(Grid):
    """A regular 15-minute grid. Positions are computed from timestamps rather than stored."""

    extents: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def covering(cls, rows: DataFrame, by: Sequence[str] = ()) -> "QuarterHourGrid":
        """Build a grid from the earliest to the latest `ts` in `rows`, both floored to the quarter-hour."""
        return cls(_extents(rows, by, slot(col("ts"), QUARTER_HOUR)), tuple(by))

    def time_count(self) -> int:
        """Return the total number of timestamps across all grids."""
        return self.extents.agg(F.sum(col("last") - col("first") + 1)).first()[0] or 0

    def locate(self, rows: DataFrame) -> DataFrame:
        slot_index = slot(col("ts"), QUARTER_HOUR)
        return rows.withColumn(
            "position",
            when(slot_start(slot_index, QUARTER_HOUR) == col("ts"), slot_index),
        )

    def with_time(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("ts", slot_start(col("position"), QUARTER_HOUR))

    def with_extent(self, rows: DataFrame) -> DataFrame:
        if self.by:
            return rows.join(self.extents, list(self.by))
        extent = self.extents.select(struct("first", "last")).scalar()
        return rows.withColumn("extent", extent).select(*rows.columns, "extent.*")


def explode_spans(spans: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode each span into one row per `position` it covers, or only the first `limit` positions if given."""

    def explode_positions(step: int) -> Column:
        return explode(
            when(col("first") <= col("last"), sequence("first", "last", lit(step)))
        )

    def truncate_spans(rows: DataFrame, length: int) -> DataFrame:
        return rows.withColumn("last", least("last", col("first") + length - 1))

    if limit:
        chunks = truncate_spans(spans, limit)
    else:
        string_cols = [name for name, dtype in spans.dtypes if dtype == "string"]
        chunks = truncate_spans(
            spans.filter("long").withColumn("first", explode_positions(CHUNK_LENGTH)),
            CHUNK_LENGTH,
        )
        chunks = spans.filter("NOT long").union(
            chunks.repartition(task_count(spans.sparkSession), *string_cols, "first")
        )
    return chunks.withColumn("position", explode_positions(1)).drop(
        "first", "last", "long"
    )


def assemble_vectors(
    spans: DataFrame, rule: Column, width: int, length: int, origin: int = 0
) -> DataFrame:
    """Build a `values` array per `position`, indexed by `column` and filled using `rule`, null where there is no span.

    The output covers `width` columns and `length` positions starting at `origin`, sorted by position. Spans are
    partitioned by position range before being exploded, so cells are assembled locally and never shuffled.
    """
    width, parallelism = (
        max(width, 1),
        spans.sparkSession.sparkContext.defaultParallelism,
    )
    min_rows = min(_GATHERED_TIMES, _MAX_CELLS // width)
    bucket_size = max(
        1, min_rows, min(GATHERED_CELLS // width, math.ceil(length / parallelism))
    )

    # Avoid `collect_list`, which holds an object per cell, many times the size of the numeric value.
    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.empty((bucket_size, width))
        null_mask = np.ones((bucket_size, width), bool)
        positions = np.empty(bucket_size, np.int64)
        populated = np.zeros(bucket_size, bool)
        for batch in batches:
            position, column, value = (
                array.to_numpy(zero_copy_only=False) for array in batch.columns
            )
            row = (position - origin) % bucket_size
            positions[row], populated[row], values[row, column] = position, True, value
            null_mask[row, column] = (
                batch["value"].is_null().to_numpy(zero_copy_only=False)
            )
        for row in np.flatnonzero(populated):
            vector = pa.ListArray.from_arrays(
                [0, width], pa.array(values[row], mask=null_mask[row])
            )
            yield pa.record_batch(
                [positions[row : row + 1], vector], ["position", "values"]
            )

    first = greatest(col("first") - origin, lit(0))
    last = least(col("last") - origin, lit(length - 1))
    bucket = col("run")
    buckets = when(
        first <= last, sequence(floor(first / bucket_size), floor(last / bucket_size))
    )
    partitioned = spans.withColumn("run", explode(buckets)).repartitionById(
        max(1, math.ceil(length / bucket_size)), bucket.cast("int")
    )
    bounds = origin + greatest(first, bucket * bucket_size), origin + least(
        last, bucket * bucket_size + bucket_size - 1
    )
    cells = partitioned.withColumn("position", explode(sequence(*bounds))).select(
        "position", "column", rule.alias("value")
    )
    return cells.mapInArrow(assemble_partition, "position bigint, values array<double>")


def materialize_spans(spans: DataFrame, label: str) -> DataFrame:
    """Materialize spans or links, and read them back so their small size doesn't limit parallelism when exploded."""
    is_long = col("long") | (col("stop") - col("start") > CHUNK_LENGTH)
    materialized = materialize(spans.withColumn("long", is_long), label)
    return spread(materialized.filter("NOT long")).union(materialized.filter("long"))


def _extents(rows: DataFrame, by: Sequence[str], position: Column) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )


def link_consecutive_values(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each value that has a `position` with the next in its series, and add an open-ended link at each end.

    A window links consecutive values within each time block. Only the first and last value of each block are
    shuffled again to link across blocks, so no single task holds an entire long series. Cross-block and
    open-ended links also carry the `first` and `last` position of the series' points, including null-valued ones.
    """
    blocks = points.select(
        *keys, slot(col("ts"), BLOCK_SECONDS).alias("block"), "position", "value"
    )
    blocks = blocks.repartition(
        task_count(points.sparkSession), *keys, "block"
    ).withColumns(
        {
            "start": when(col("value").isNotNull(), col("position")),
            "start_value": col("value"),
        }
    )

    block_window = Window.partitionBy(*keys, "block").orderBy("start")
    inner_links = blocks.select(
        *keys,
        "start",
        "start_value",
        lead("start").over(block_window).alias("stop"),
        lead("start_value").over(block_window).alias("stop_value"),
    )
    # A single predicate on both ends can't be pushed below the window, so both branches reuse the same shuffle.
    inner_links = inner_links.filter(coalesce(col("stop") - col("start"), lit(0)) > 0)

    def make_endpoint(position: Column, value: Column, name: str) -> Column:
        return when(
            position.isNotNull(),
            struct(position.alias(name), value.alias(f"{name}_value")),
        )

    block_endpoints = blocks.groupBy(*keys, "block").agg(
        make_endpoint(F.min("start"), min_by("start_value", "start"), "stop").alias(
            "opening"
        ),
        make_endpoint(F.max("start"), max_by("start_value", "start"), "start").alias(
            "closing"
        ),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    series_endpoints = block_endpoints.groupBy(*keys).agg(
        array_prepend(sort_array(collect_list("closing")), None).alias("left"),
        array_append(sort_array(collect_list("opening")), None).alias("right"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    boundary_links = series_endpoints.withColumn(
        "link", explode(arrays_zip("left", "right"))
    )
    boundary_links = boundary_links.select(
        *keys, "link.left.*", "link.right.*", "first", "last"
    )
    inner_links = inner_links.withColumn("long", lit(False))
    boundary_links = boundary_links.withColumn("long", lit(True))
    return inner_links.unionByName(boundary_links, allowMissingColumns=True)
