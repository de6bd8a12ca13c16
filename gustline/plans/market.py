"""Analytical queries on generation, capacity and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, trunc, try_divide, when

from gustline.features.day_ahead import (
    compute_forecast_errors,
    latest_pairs,
    union_revisions,
)
from gustline.features.zones import (
    ONSHORE_WIND,
    get_latest_area_values,
    get_capacity_as_of,
    get_capacity_changes,
    get_recent_capacity,
    to_zone_values,
)
from gustline.functions.names import translate
from gustline.functions.numeric import mean_absolute_error, mean_squared_error
from gustline.functions.times import HOUR, QUARTERS_PER_HOUR, floor_time
from gustline.operators.asof import asof_join
from gustline.operators.filling import forward_fill
from gustline.operators.grids import ObservedGrid
from gustline.operators.revisions import latest_revisions
from gustline.schemas import GENERATION, MARKET_SERIES, PRICES, ZONE_MAPCODES, ZONES
from gustline.sources.capacity import parse_capacity
from gustline.storage.warehouse import Warehouse

# Interval length in hours for each resolution that can be priced.
_HOURS_BY_RESOLUTION = {"PT15M": 0.25, "PT30M": 0.5, "PT60M": 1.0}


def align_generation_capacity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pivot generation and recent capacity by zone, and full outer join them on timestamp."""
    tables = Warehouse(spark, warehouse)
    generation = (
        get_latest_area_values(tables.read("generation"), GENERATION)
        .groupBy("ts")
        .agg(
            *(
                F.max(when(col("mapcode") == mapcode, col("value"))).alias(
                    mapcode.lower()
                )
                for mapcode in sorted(ZONE_MAPCODES.values())
            )
        )
    )
    capacity = (
        get_recent_capacity(tables.read("capacity_lines"))
        .groupBy(col("datum").alias("ts"))
        .agg(*(max_by(zone, "line_no").alias(f"cap_{zone.lower()}") for zone in ZONES))
    )
    return generation.join(capacity, "ts", "full")


def capacity_asof(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each zone's installed capacity at every generation timestamp, and its ratio to the recent peak."""
    tables = Warehouse(spark, warehouse)
    timestamps = (
        get_latest_area_values(tables.read("generation"), GENERATION)
        .select("ts")
        .distinct()
    )
    return get_capacity_as_of(
        timestamps, get_recent_capacity(tables.read("capacity_lines"))
    )


def zone_capacity_factor(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each zone's daily onshore wind energy and capacity factor."""
    tables = Warehouse(spark, warehouse)
    generation = to_zone_values(
        get_latest_area_values(tables.read("generation"), GENERATION)
    )
    capacity_changes = get_capacity_changes(
        parse_capacity(tables.read("capacity_lines"))
    )
    joined = asof_join(generation, capacity_changes, ["zone"]).filter(
        col("capacity_mw") > 0
    )
    return joined.groupBy("zone", col("ts").cast("date").alias("utc_date")).agg(
        count("*").alias("quarter_hours"),
        (F.sum("value") / QUARTERS_PER_HOUR).alias("energy_mwh"),
        (F.sum("value") / F.sum("capacity_mw")).alias("capacity_factor"),
    )


def forward_fill_generation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Forward-fill each generation series over its resolution's timestamps, recording when each value was observed."""
    generation = (
        Warehouse(spark, warehouse)
        .read("generation")
        .withColumnRenamed("datetime", "ts")
    )
    points = latest_revisions(generation, [*MARKET_SERIES, "ts"], GENERATION.measure)
    grid = ObservedGrid.of(points, by=["resolutioncode"])
    start_times = grid.times.select(
        col("position").alias("start"), col("ts").alias("observed_at")
    )
    spans = grid.spans(points, MARKET_SERIES).join(start_times, "start", "left")
    return grid.cells(spans).select(
        *MARKET_SERIES, "ts", forward_fill().alias("value"), "observed_at"
    )


def day_ahead_forecast_error(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute error metrics for the published day-ahead forecast against actuals, per area and production type."""
    tables = Warehouse(spark, warehouse)
    revisions = union_revisions(
        tables.read("generation"), tables.read("generation_forecast")
    )
    error = col("error")
    return (
        compute_forecast_errors(latest_pairs(revisions))
        .groupBy(MARKET_SERIES)
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("bias"),
            mean_absolute_error(error).alias("mae"),
            mean_squared_error(error).alias("mse"),
        )
    )


def wind_market_value(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the monthly market value of each bidding zone's onshore wind generation at hourly day-ahead prices."""
    tables = Warehouse(spark, warehouse)
    is_bidding_zone = col("areatypecode") == "BZN"

    wind = tables.read("generation").filter(
        is_bidding_zone
        & (col("productiontype") == ONSHORE_WIND.production_type)
        & col("resolutioncode").isin(*_HOURS_BY_RESOLUTION)
    )
    energy = (
        latest_revisions(
            wind, ["mapcode", "resolutioncode", "datetime"], GENERATION.measure
        )
        .dropna()
        .select(
            "mapcode",
            "resolutioncode",
            floor_time(col("datetime"), HOUR).alias("datetime"),
            (
                col("value") * translate(col("resolutioncode"), _HOURS_BY_RESOLUTION)
            ).alias("energy"),
        )
    )
    hourly_prices = tables.read("prices").filter(
        is_bidding_zone & (col("resolutioncode") == "PT60M")
    )
    prices = latest_revisions(
        hourly_prices, ["mapcode", "currency", "datetime"], PRICES.measure
    ).dropna()

    month_start = trunc(col("datetime").cast("date"), "month").alias("month_start")
    by_month = energy.join(prices, ["mapcode", "datetime"]).groupBy(
        "mapcode", "resolutioncode", "currency", month_start
    )
    totals = by_month.agg(
        F.sum("energy").alias("energy_mwh"),
        F.sum(col("energy") * col("value")).alias("revenue"),
    )
    return totals.withColumn("capture_price", try_divide("revenue", "energy_mwh"))
