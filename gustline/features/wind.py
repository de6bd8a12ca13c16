"""Wind history for the listed stations, using lead-1 forecasts as a proxy for observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from gustline.functions.names import DIRECTION_SUFFIX, POWER_SUFFIX, series_name
from gustline.functions.physics import usable_power
from gustline.functions.times import (
    HOUR,
    QUARTERS_PER_HOUR,
    add_seconds,
    floor_time,
    lead_hours,
)
from gustline.operators.filling import interpolate_shortest_arc
from gustline.operators.grids import QuarterHourGrid
from gustline.storage.forecast_history import lead_one_history
from gustline.storage.warehouse import Warehouse


def lead_one(forecasts: DataFrame) -> DataFrame:
    """Filter to forecasts with a lead time of at least one hour and less than two."""
    return forecasts.filter(lead_hours() == 1)


def filter_listed_stations(df: DataFrame, listed_stations: DataFrame) -> DataFrame:
    """Filter to the stations used by the models.

    Apply this after aggregating. Spark pushes the semi join down to the scan if the list is small enough to
    broadcast. Otherwise, duplicates have already been removed before the shuffle by station.
    """
    return df.join(listed_stations, "stationid", "left_semi")


def training_power() -> Column:
    """Return a forecast row's usable power for training, with nulls replaced by 0."""
    return coalesce(usable_power(), lit(0.0))


def to_generation_time(valid_time: Column) -> Column:
    """Shift a weather timestamp back one hour, as weather is labelled by interval end and generation by start."""
    return add_seconds(valid_time, -HOUR)


def aggregate_hourly_wind(
    forecasts: DataFrame, listed_stations: DataFrame
) -> DataFrame:
    """Aggregate forecasts to power `vw`, direction `dd` and `row_count` per listed `stationid` and `ts`.

    Duplicates resolve to the mean power and the minimum direction, since an arithmetic mean is invalid for angles.
    """
    grouped = forecasts.groupBy(
        "stationid", to_generation_time(col("forecast_timestamp")).alias("ts")
    )
    wind = grouped.agg(
        avg(training_power()).alias("vw"),
        F.min("dd").alias("dd"),
        count("*").alias("row_count"),
    )
    return filter_listed_stations(wind, listed_stations)


def load_hourly_wind(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's lead-1 history and apply `aggregate_hourly_wind`."""
    return aggregate_hourly_wind(
        lead_one_history(warehouse), warehouse.read("listed_stations")
    )


def to_power_points(wind: DataFrame) -> DataFrame:
    """Convert hourly wind to one `series` per station, with power as the `value`."""
    return wind.withColumns(
        {"series": series_name(POWER_SUFFIX), "value": col("vw")}
    ).drop("vw", "dd")


def to_direction_points(wind: DataFrame) -> DataFrame:
    """Convert hourly wind to one `series` per station, with direction as the `value`."""
    return wind.withColumns(
        {"series": series_name(DIRECTION_SUFFIX), "value": col("dd")}
    ).drop("vw", "dd")


def get_full_hour_directions(wind: DataFrame) -> tuple[DataFrame, QuarterHourGrid]:
    """Return direction points with values nulled except on the hour, and the grid covering those hours."""
    is_full_hour = floor_time(col("ts"), HOUR) == col("ts")
    points = to_direction_points(wind).withColumn(
        "value", when(is_full_hour, col("value"))
    )
    return points, QuarterHourGrid.covering(wind.filter(is_full_hour))


def interpolate_quarter_hour_directions(wind: DataFrame) -> DataFrame:
    """Interpolate hourly directions along the shortest arc to one `value` per `stationid` and 15-minute `ts`."""
    points, grid = get_full_hour_directions(wind)
    return grid.fill(points, ["stationid"], interpolate_shortest_arc(QUARTERS_PER_HOUR))


def with_direction(cells: DataFrame, wind: DataFrame) -> DataFrame:
    """Left join the 15-minute direction `dd` on `stationid` and `ts`."""
    directions = interpolate_quarter_hour_directions(wind).withColumnRenamed(
        "value", "dd"
    )
    # Force a sort-merge join: the planner can't estimate the exploded row count and might choose to broadcast.
    return cells.join(directions.hint("merge"), ["stationid", "ts"], "left")
