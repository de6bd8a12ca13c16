"""Wide format for many series: one row per timestamp, with an array holding one value per series.

Only models and wide CSV need this format. An array is a single column regardless of the number of stations,
whereas `pivot` would make the planner and code generator handle one column per station.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    zip_with,
)

from gustline.operators.ordering import number_rows

# Limits on the rows and cells a task transposes at once, and on the series in each output batch.
_TRANSPOSE_MAX_TIMESTAMPS = 64
_TRANSPOSE_MAX_CELLS = 8 << 20
_TRANSPOSE_MAX_SERIES = 1024


def collect_ordered_list(
    value: Column | str, order_by: Sequence[Column | str]
) -> Column:
    """Aggregate a group's values into an array sorted by `order_by`, preserving nulls."""
    item = (col(value) if isinstance(value, str) else value).alias("item")
    return sort_array(collect_list(struct(*order_by, item)))["item"]


@dataclass(frozen=True)
class Matrix:
    """Series in wide format: `rows` has `ts` and `values`, and `columns` maps each array `position` to its `series`.

    If `in_order` is true, rows are sorted by timestamp both within and across partitions.
    """

    rows: DataFrame
    columns: DataFrame
    in_order: bool = False

    @classmethod
    def of(
        cls, cells: DataFrame, series: DataFrame, order_by: Sequence[str] = ("series",)
    ) -> "Matrix":
        """Build a matrix from dense cells (one per `ts` and row of `series`), with columns sorted by `order_by`."""
        rows = cells.groupBy("ts").agg(
            collect_ordered_list("value", order_by).alias("values")
        )
        return cls(
            rows, number_rows(series, order_by).rows.select("position", "series")
        )

    @classmethod
    def of_points(cls, points: DataFrame) -> "Matrix":
        """Build a matrix from sparse points, unique by `ts` and `series`. Gaps are null-padded after the shuffle."""
        columns, width = number_rows(points.select("series").distinct(), ["series"])
        indexed = (
            points.join(broadcast(columns), "series")
            .select("ts", "position", "value")
            .repartitionByRange("ts")
        )
        rows = indexed.groupBy("ts").agg(
            sort_array(collect_list(struct("position", "value"))).alias("points")
        )

        def left_pad_with_nulls(point: Column, prev_position: Column) -> Column:
            gap = coalesce(point["position"], lit(width)) - prev_position - 1
            return concat(
                array_repeat(lit(None), gap.cast("int")), array(point["value"])
            )

        # There is one more gap than there are points, so the trailing gap is zipped with a null that `slice` removes.
        segments = zip_with(
            "points", array_prepend("points.position", -1), left_pad_with_nulls
        )
        values = F.slice(flatten(segments), 1, width)
        return cls(
            rows.select("ts", values.alias("values")),
            columns.select("position", "series"),
        )

    def cells(self) -> DataFrame:
        """Unpivot to long format: `ts`, `series` and `value`."""
        # Plain `posexplode` would make Spark evaluate each array two more times just to check that it is non-empty.
        cells = self.rows.select(
            "ts", posexplode_outer("values").alias("position", "value")
        )
        return cells.join(self.columns, "position").select("ts", "series", "value")

    def cells_by_series(self) -> DataFrame:
        """Return the same rows as `cells`, locally clustered by series for better compression, without a shuffle."""
        cells = self.rows.select("ts", "values").mapInArrow(
            _transpose_batches, "ts timestamp_ntz, position bigint, value double"
        )
        return cells.join(broadcast(self.columns), "position").select(
            "ts", "series", "value"
        )


def _transpose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for first_row in rows:
        width = len(first_row["values"][0])
        block = [
            first_row,
            *islice(
                rows,
                min(
                    _TRANSPOSE_MAX_TIMESTAMPS - 1, _TRANSPOSE_MAX_CELLS // max(width, 1)
                ),
            ),
        ]
        timestamps, vectors = pa.concat_arrays([row["ts"] for row in block]), [
            row["values"].flatten() for row in block
        ]
        for start in range(0, width, _TRANSPOSE_MAX_SERIES):
            values = pa.concat_arrays(
                [vector.slice(start, _TRANSPOSE_MAX_SERIES) for vector in vectors]
            )
            col_idx, row_idx = np.divmod(np.arange(len(values)), len(block))
            transposed = values.take(row_idx * (len(values) // len(block)) + col_idx)
            yield pa.record_batch(
                [timestamps.take(row_idx), start + col_idx, transposed],
                ["ts", "position", "value"],
            )
