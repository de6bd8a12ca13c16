"""Station time series on a time grid: wind power, wind direction and derived features."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from gustline.features.training_set import TRAINING_FILL_LIMIT
from gustline.features.wind import (
    get_full_hour_directions,
    load_hourly_wind,
    to_power_points,
    interpolate_quarter_hour_directions,
    with_direction,
)
from gustline.features.zones import build_generation_grid
from gustline.functions.direction import cosine, sector, one_hot_encode_sector, sine
from gustline.functions.names import DIRECTION_SUFFIX, series_name
from gustline.functions.times import QUARTERS_PER_HOUR
from gustline.operators.filling import is_observed, linear, no_fill
from gustline.operators.grids import ObservedGrid
from gustline.operators.per_series import apply_to_each_series
from gustline.storage.editions import new_export
from gustline.storage.scratch import materialize
from gustline.storage.warehouse import Warehouse

# Minimum number of non-null values on the training grid required to keep a feature.
MIN_SERIES_VALUES = 3000


def join_power_direction(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return hourly power and direction for each listed station at every timestamp observed for any station."""
    wind = load_hourly_wind(Warehouse(spark, warehouse))
    points = wind.withColumn("value", struct("vw", "dd"))
    return (
        ObservedGrid.of(wind)
        .fill(points, ["stationid"], no_fill())
        .select("ts", "stationid", "value.*")
    )


def interpolate_wind_power(
    spark: SparkSession, warehouse: str, limit: int = TRAINING_FILL_LIMIT
) -> DataFrame:
    """Resample station power to the training grid, linearly interpolating the first `limit` rows of each gap."""
    tables = Warehouse(spark, warehouse)
    grid = build_generation_grid(tables)
    cells = grid.cells(
        grid.spans(to_power_points(load_hourly_wind(tables)), ["series"])
    )
    is_interpolated = col("value").isNotNull() & ~is_observed()
    return cells.withColumn("value", linear(limit)).select(
        "ts", "series", "value", is_interpolated.alias("interpolated")
    )


def drop_sparse_series(
    spark: SparkSession,
    warehouse: str,
    export: str | None = None,
    min_values: int = MIN_SERIES_VALUES,
) -> DataFrame:
    """Report which power series have at least `min_values` non-null values, and export those as `dense_features`."""
    tables = Warehouse(spark, warehouse)
    grid = build_generation_grid(tables)
    spans = materialize(
        grid.spans(to_power_points(load_hourly_wind(tables)), ["series"]), "power-spans"
    )

    def interpolate_spans(series_spans: DataFrame) -> DataFrame:
        return grid.cells(series_spans).select(
            "ts", "series", linear(TRAINING_FILL_LIMIT).alias("value")
        )

    ts_with_value = when(col("value").isNotNull(), col("ts"))
    report = (
        interpolate_spans(spans)
        .groupBy("series")
        .agg(
            count("value").alias("value_count"),
            F.min(ts_with_value).alias("first_ts"),
            F.max(ts_with_value).alias("last_ts"),
            (count("value") >= min_values).alias("kept"),
        )
    )
    report = materialize(report, "series-report")
    with new_export(spark, export, "dense_features") as path:
        interpolate_spans(
            spans.join(report.where("kept"), "series", "left_semi")
        ).write.parquet(path)
    return report


def interpolate_direction(spark: SparkSession, warehouse: str) -> DataFrame:
    """Interpolate each station's hourly wind direction to 15-minute intervals along the shorter arc."""
    directions = interpolate_quarter_hour_directions(
        load_hourly_wind(Warehouse(spark, warehouse))
    )
    return directions.select(
        "ts", series_name(DIRECTION_SUFFIX).alias("series"), "value"
    )


def turn_between_hours(directions: pd.Series) -> pd.Series:
    """Interpolate one 15-minute pandas series like `interpolate_direction`. The series must start on the hour."""
    hourly = directions.to_numpy()[::QUARTERS_PER_HOUR]
    deltas = 180 - (hourly[:-1] - hourly[1:] + 180) % 360
    interpolated = (
        hourly[:-1, None]
        + np.arange(1, QUARTERS_PER_HOUR) * deltas[:, None] / QUARTERS_PER_HOUR
    )
    return pd.Series(
        np.append(np.column_stack([hourly[:-1], interpolated]), hourly[-1]),
        directions.index,
    )


def apply_per_series(
    spark: SparkSession,
    warehouse: str,
    function: Callable[[pd.Series], pd.Series] = turn_between_hours,
) -> DataFrame:
    """Apply a user-supplied pandas function to each station's 15-minute wind direction series."""
    points, grid = get_full_hour_directions(
        load_hourly_wind(Warehouse(spark, warehouse))
    )
    return apply_to_each_series(points, grid, function).withColumnRenamed(
        "values", "directions"
    )


def direction_sectors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bin each 15-minute wind direction into one of four compass sectors and one-hot encode it."""
    sectors = (
        interpolate_direction(spark, warehouse)
        .withColumn("sector", sector(col("value")))
        .drop("value")
    )
    return sectors.withColumns(one_hot_encode_sector(col("sector")))


def mean_direction(spark: SparkSession, warehouse: str) -> DataFrame:
    """Average the sine and cosine of wind direction across stations per quarter-hour. Opposite directions cancel."""
    return (
        interpolate_direction(spark, warehouse)
        .groupBy("ts")
        .agg(
            count("value").alias("station_count"),
            avg(sine(col("value"))).alias("mean_sin"),
            avg(cosine(col("value"))).alias("mean_cos"),
        )
    )


def wind_power_components(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decompose station power on the training grid into east and north components."""
    tables = Warehouse(spark, warehouse)
    wind = materialize(load_hourly_wind(tables), "wind")
    power = build_generation_grid(tables).fill(
        to_power_points(wind), ["stationid"], linear(TRAINING_FILL_LIMIT)
    )
    return with_direction(power, wind).select(
        "ts",
        "stationid",
        (col("value") * sine(col("dd"))).alias("vw_sin"),
        (col("value") * cosine(col("dd"))).alias("vw_cos"),
    )
