"""Queries on the stored weather forecasts: derived physical quantities, data quality and history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from gustline.features.wind import lead_one, load_hourly_wind, filter_listed_stations
from gustline.functions.direction import cosine, sector, sine
from gustline.functions.numeric import finite, mean_absolute_error, mean_squared_error
from gustline.functions.physics import compute_air_properties, is_in_operating_range
from gustline.functions.times import HOUR, lead_hours, slot, slot_start
from gustline.operators.grids import link_consecutive_values
from gustline.operators.retention import RetentionPolicy, strictest_retention
from gustline.storage.forecast_history import lead_one_history
from gustline.storage.warehouse import Warehouse

_ROW_KEY = ["forecast_timestamp", "time_of_prediction", "stationid"]

# Wind speeds at or above this threshold (m/s) are error codes from the feed.
_IMPLAUSIBLE_SPEED = 100

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# A distinct-count sketch with 2^14 entries is exact up to that cardinality and within about 1% above it.
_SKETCH_BITS = 14


def weather_diagnostics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each forecast row with its wind power density, intermediate quantities and direction components."""
    forecasts = Warehouse(spark, warehouse).read("forecasts")
    return forecasts.select(
        *_ROW_KEY,
        "pppp",
        "ttt",
        "td",
        "ff",
        *(
            column.alias(name)
            for name, column in compute_air_properties()._asdict().items()
        ),
        sine(col("dd")).alias("sinus"),
        cosine(col("dd")).alias("cosinus"),
    )


def unit_corrected_wind_power(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return humidity, air density and wind power in consistent units, alongside the power used as model input."""
    si_properties = compute_air_properties(si_units=True)
    return (
        Warehouse(spark, warehouse)
        .read("forecasts")
        .select(
            *_ROW_KEY,
            finite(100 * si_properties.phi).alias("humidity_percent"),
            si_properties.rho.alias("rho_si"),
            si_properties.vw.alias("vw_si"),
            compute_air_properties().vw.alias("vw"),
        )
    )


def compare_retention_policies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the rows per run that each retention policy would keep, without deleting anything."""
    forecasts = Warehouse(spark, warehouse).read("forecasts")
    retention_df = forecasts.select(
        col("time_of_prediction").alias("run"), strictest_retention().alias("needs")
    )
    policies = {
        "kept_lead_one": RetentionPolicy.LEAD_ONE,
        "kept_day_ahead": RetentionPolicy.DAY_AHEAD,
    }
    run_counts = (
        retention_df.filter(col("run").isNotNull())
        .groupBy("run")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col("needs") <= policy.value).alias(name)
                for name, policy in policies.items()
            ),
        )
    )
    is_latest_run = col("run") == forecasts.agg(F.max("time_of_prediction")).scalar()
    return run_counts.withColumns(
        {
            name: when(is_latest_run, col("row_count")).otherwise(col(name))
            for name in policies
        }
    )


def repeated_forecast_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find duplicate lead-1 (station, timestamp) keys for listed stations. `variants` > 1 means conflicting values."""
    tables = Warehouse(spark, warehouse)
    key_counts = (
        lead_one_history(tables)
        .groupBy("stationid", "forecast_timestamp")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct("pppp", "ttt", "td", "ff", "dd")).alias("variants"),
        )
    )
    return filter_listed_stations(
        key_counts.filter(col("row_count") > 1), tables.read("listed_stations")
    )


def weather_history_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find ranges of consecutive missing hours within each listed station's history."""
    tables = Warehouse(spark, warehouse)
    hour_slot = slot(col("forecast_timestamp"), HOUR).alias("position")
    station_hours = lead_one_history(tables).select("stationid", hour_slot).distinct()
    station_hours = filter_listed_stations(
        station_hours, tables.read("listed_stations")
    )
    observed_hours = station_hours.withColumns(
        {"ts": slot_start(col("position"), HOUR), "value": lit(True)}
    )
    gaps = link_consecutive_values(observed_hours, ["stationid"]).select(
        "stationid",
        slot_start(col("start") + 1, HOUR).alias("first_missing"),
        slot_start(col("stop") - 1, HOUR).alias("last_missing"),
        coalesce(col("stop") - col("start") - 1, lit(0)).alias("hours"),
    )
    return gaps.filter(col("hours") > 0)


def wind_rose(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute wind frequency and power by compass sector for each listed station."""
    wind = load_hourly_wind(Warehouse(spark, warehouse)).dropna(subset=["dd"])
    sector_totals = wind.groupBy("stationid", sector(col("dd")).alias("sector")).agg(
        count("*").alias("row_count"), F.sum("vw").alias("power")
    )
    station_window = Window.partitionBy("stationid")
    return sector_totals.select(
        "stationid",
        "sector",
        "row_count",
        (col("power") / col("row_count")).alias("mean_vw"),
        (col("row_count") / F.sum("row_count").over(station_window)).alias(
            "time_share"
        ),
        try_divide("power", F.sum("power").over(station_window)).alias("power_share"),
    )


def weather_error_by_lead(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute wind speed error by lead time against the lead-1 forecast for the same station and timestamp."""
    forecasts = (
        Warehouse(spark, warehouse)
        .read("forecasts")
        .filter(col("ff") < _IMPLAUSIBLE_SPEED)
    )
    join_keys = ["stationid", "forecast_timestamp"]
    reference = lead_one(forecasts).groupBy(join_keys).agg(avg("ff").alias("truth"))
    # Pre-aggregate duplicates into counts so they can't skew the join.
    longer_leads = forecasts.withColumn("lead_hours", lead_hours()).filter(
        col("lead_hours") > 1
    )
    longer_leads = longer_leads.groupBy(*join_keys, "lead_hours", "ff").agg(
        count("*").alias("copies")
    )

    error = col("ff") - col("truth")
    weight = col("copies")
    return (
        longer_leads.join(reference, join_keys)
        .groupBy("lead_hours")
        .agg(
            F.sum(weight).alias("pairs"),
            mean_absolute_error(error, weight).alias("mae"),
            mean_squared_error(error, weight).alias("mse"),
        )
    )


def approx_wind_power_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of wind power density per lead time, within the turbine operating range."""
    forecasts = (
        Warehouse(spark, warehouse).read("forecasts").filter(is_in_operating_range())
    )
    power = forecasts.select(
        lead_hours().alias("lead_hours"), compute_air_properties().vw.alias("vw")
    )
    lead_stats = power.groupBy("lead_hours").agg(
        count("vw").alias("value_count"),
        percentile_approx("vw", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    ]
    is_valid = col("lead_hours").isNotNull() & (col("value_count") > 0)
    return lead_stats.filter(is_valid).select("lead_hours", "value_count", *quantiles)


def approx_daily_coverage(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate distinct stations and (station, timestamp) pairs per run date. Only sketches are shuffled."""

    def estimate_distinct(*columns: str):
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    forecasts = Warehouse(spark, warehouse).read("forecasts").dropna(subset=_ROW_KEY)
    return forecasts.groupBy(
        col("time_of_prediction").cast("date").alias("run_date")
    ).agg(
        count("*").alias("row_count"),
        estimate_distinct("stationid").alias("station_count"),
        estimate_distinct("stationid", "forecast_timestamp").alias("cell_count"),
    )
