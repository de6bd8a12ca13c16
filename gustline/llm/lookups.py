"""Joins to narrow lookup tables that handle large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gustline.storage.scratch import materialize

# About 10 MB, given that the tables joined here have only a few numeric columns.
MAX_BROADCAST_ROWS = 200_000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 4

# Skew detection assumes this many equal-sized buckets, or more if they would be too large for a task. Keys that exceed
# one bucket are broadcast, so the bucket count is also capped; the cap takes effect from a trillion rows.
_PIECES, _MAX_PIECES = 4096, 1_000_000
_PIECE_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has few enough rows; otherwise Spark shuffles it."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a narrow, materialized lookup table with few rows per key. `how` is "inner" or "left".

    A small table is broadcast. Otherwise skewed keys are salted: their rows are split into buckets, and the matching
    lookup rows are replicated per bucket. Skewed keys are found by sampling, which affects balance but not the result.
    """
    keys = list(keys)
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), keys, how)

    skewed_keys = broadcast(_find_skewed_keys(rows, keys))
    n_buckets = coalesce("_pieces", lit(1))
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = rows.join(skewed_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*hashable_cols), n_buckets)
    )
    replicated = table.join(skewed_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def drop_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop the rows with the minimum `order_by` values for each key, using a single shuffle.

    Rows with skewed keys bypass the shuffle: their minimums are computed by partial aggregation and broadcast.
    """
    keys, sort_key = list(keys), struct(*order_by)
    skewed = rows.join(broadcast(_find_skewed_keys(rows, keys)), keys, "left_semi")
    minimums = broadcast(
        materialize(skewed.groupBy(keys).agg(F.min(sort_key).alias("_first")), "firsts")
    )
    non_skewed = rows.join(minimums, keys, "left_anti").withColumn(
        "_first", F.min(sort_key).over(Window.partitionBy(keys))
    )
    return (
        rows.join(minimums, keys)
        .unionByName(non_skewed)
        .filter(sort_key > col("_first"))
        .drop("_first")
    )


def _find_skewed_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys whose rows exceed one bucket, with the estimated number of buckets each needs in `_pieces`."""
    counts = materialize(
        rows.select(keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(keys).count(),
        "key-counts",
    )
    n_sampled = counts.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(
        min(n_sampled / _PIECES, _PIECE_ROWS * _SAMPLE_FRACTION),
        n_sampled / _MAX_PIECES,
        _MIN_SAMPLED_ROWS,
    )
    return counts.filter(col("count") > bucket_size).select(
        *keys, ceil(col("count") / bucket_size).alias("_pieces")
    )
