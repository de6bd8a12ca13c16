"""Assign exact row numbers without a window that would move a whole table or large group into one partition."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from gustline.storage.scratch import materialize


class NumberedRows(NamedTuple):
    """Rows with a `position` from 0 to `count - 1`."""

    rows: DataFrame
    count: int


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> NumberedRows:
    """Assign zero-based row numbers sorted by `order_by`, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Per-partition counts then give the
    offsets that convert those local IDs to global positions.
    """
    numbered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = numbered.withColumns(
        {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    numbered = materialize(numbered, "numbered")

    offsets, total = {}, 0
    for partition_id, first_id, row_count in sorted(
        numbered.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets[partition_id] = total - first_id
        total += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position = expr(f"_id + array({offsets_sql})[_part]")
    return NumberedRows(numbered.select(*df.columns, position.alias("position")), total)


def number_rows_by_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`. Keys must not be null."""
    numbered = number_rows(df, [*keys, *order_by]).rows
    group_stats = numbered.groupBy(*keys).agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
    joined = numbered.join(group_stats, list(keys))
    return joined.withColumn("position", col("position") - col("_first")).drop("_first")
