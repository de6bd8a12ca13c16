"""Feature standardization using the mean and standard deviation of each zone's training rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from gustline.functions.names import translate
from gustline.functions.numeric import sample_std
from gustline.models.network import as_matrix, as_vectors
from gustline.models.splits import is_train
from gustline.models.transfer import SharedArrays, collect_by_zone
from gustline.schemas import ZONES

_SCALER_PARAMS = ("source", "mean", "std")


def training_statistics(cells: DataFrame, feature_column: str) -> DataFrame:
    """Compute `value_count`, `mean` and `std` per zone and feature over the training rows."""
    train_value = when(is_train(), col("value"))
    return cells.groupBy("zone", feature_column).agg(
        F.count(train_value).alias("value_count"),
        avg(train_value).alias("mean"),
        sample_std(train_value).alias("std"),
    )


def vector_statistics(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute `training_statistics` for each `position` in `values`, joined to the zones' split labels on `ts`.

    Each value is scanned once: timestamps with the same (zone, split) memberships are pre-aggregated together, and
    each zone then merges the few partial aggregates that apply to it.
    """
    memberships = labels.groupBy("ts").agg(
        sort_array(collect_list(struct("zone", "split"))).alias("uses")
    )
    memberships = memberships.withColumn("use", xxhash64("uses"))
    cells = vectors.join(memberships.drop("uses"), "ts").select(
        "use", posexplode_outer("values").alias("position", "value")
    )
    partial_stats = cells.groupBy("use", "position").agg(
        struct(
            F.count("value").alias("count"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        ).alias("sums")
    )
    partial_stats = partial_stats.join(memberships.drop("ts").distinct(), "use").select(
        "position", "sums", inline("uses")
    )

    stats = when(is_train(), col("sums"))
    window = Window.partitionBy("zone", "position")
    mean = try_divide(
        F.sum(stats["count"] * stats.mean).over(window),
        F.sum(stats["count"]).over(window),
    )
    count = F.sum(stats["count"])
    sum_squares = F.sum(
        stats["count"] * (stats.variance + (stats.mean - col("mean")) ** 2)
    )
    std = when(
        F.min(stats.least) < F.max(stats.greatest), sqrt(sum_squares / (count - 1))
    ).when(count > 1, 0.0)
    return (
        partial_stats.withColumn("mean", mean)
        .groupBy("zone", "position")
        .agg(
            coalesce(count, lit(0)).alias("value_count"),
            F.max("mean").alias("mean"),
            std.alias("std"),
        )
    )


def scaler_digest() -> Column:
    """Return an aggregate expression that fingerprints a zone's features, their order and their scaling."""
    # Casting to float masks rounding differences caused by summation order.
    return bit_xor(_scaler_hash())


def _scaler_hash() -> Column:
    return xxhash64(
        "feature", "position", col("mean").cast("float"), col("std").cast("float")
    )


def scaled_vectors(scalers: DataFrame, columns: DataFrame) -> dict[str, Column]:
    """Return expressions for a row's `features` scaled for its zone, the `feature_count` and the `scaler` digest.

    `scalers` lists each model's features and their `position`. `columns` maps each `series` to its index in the
    unscaled vector. Missing or undefined values are imputed with 0, the standardized mean.
    """
    sources = columns.selectExpr("series AS feature", "position AS source")
    params = scalers.join(sources, "feature", "left").select(
        "zone", "position", _scaler_hash().alias("hash"), *_SCALER_PARAMS
    )
    counts = dict.fromkeys(ZONES, 0)
    digests = dict.fromkeys(ZONES, 0)

    def collect_params() -> Iterator[tuple[str, np.ndarray]]:
        for zone, zone_params in collect_by_zone(params, lit(8 * len(params.columns))):
            counts[zone], digests[zone] = len(zone_params), int(
                np.bitwise_xor.reduce(zone_params["hash"].to_numpy())
            )
            yield zone, np.concatenate(
                [
                    zone_params.sort_by("position")[name].to_numpy()
                    for name in _SCALER_PARAMS
                ],
                dtype=float,
            )

    broadcast_params = SharedArrays(scalers.sparkSession, collect_params())

    # Spark interprets higher-order array functions element by element, which is about 10x slower than this UDF.
    @arrow_udf("array<double>")
    def scale(zones: pa.Array, features: pa.Array) -> pa.Array:
        zone_names, zone_indices = np.unique(
            zones.to_numpy(zero_copy_only=False), return_inverse=True
        )
        vectors = as_matrix(features)
        scaled_by_zone = [
            standardize_vectors(
                vectors[zone_indices == index],
                *np.split(broadcast_params[zone] if counts[zone] else np.empty(0), 3)
            )
            for index, zone in enumerate(zone_names)
        ]
        return pa.concat_arrays(map(as_vectors, scaled_by_zone)).take(
            np.argsort(np.argsort(zone_indices, stable=True))
        )

    zone = col("zone")
    return {
        "features": scale(zone, "features"),
        "feature_count": translate(zone, counts),
        "scaler": translate(zone, digests).cast("bigint"),
    }


def standardize_vectors(
    vectors: np.ndarray, source_indices: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Return z-scores for the columns at `source_indices`, with 0 where missing or undefined."""
    is_missing = np.isnan(source_indices)
    z_scores = np.zeros((len(vectors), len(source_indices)))
    if not is_missing.all():
        with np.errstate(all="ignore"):
            raw_scores = (
                vectors.take(
                    np.where(is_missing, 0, source_indices).astype(int), axis=1
                )
                - mean
            ) / std
        np.copyto(z_scores, raw_scores, where=np.isfinite(raw_scores) & ~is_missing)
    return z_scores
