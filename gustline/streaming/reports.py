"""Streaming report tables, updated incrementally from forecast and market rows, including arbitrarily late data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from gustline.features.day_ahead import (
    compute_forecast_errors,
    latest_pairs,
    union_revisions,
)
from gustline.features.wind import (
    to_generation_time,
    lead_one,
    filter_listed_stations,
    training_power,
)
from gustline.functions.numeric import mean, mean_absolute_error, mean_squared_error
from gustline.functions.times import HOUR, floor_time
from gustline.schemas import MARKET_SERIES
from gustline.storage.table import BatchId
from gustline.storage.warehouse import Warehouse
from gustline.streaming.batches import Schedule, upsert

STATIONS_PER_BUCKET = 1024


def start_hourly_power(
    forecasts: DataFrame,
    warehouse: str,
    schedule: Schedule,
    stations_per_bucket: int = STATIONS_PER_BUCKET,
) -> StreamingQuery:
    """Start a query that upserts each listed station's mean hourly power from a forecast stream into `hourly_power`.

    A new table gets one bucket per `stations_per_bucket` listed stations. A late row rewrites only the partition for
    its bucket and day.
    """
    tables = Warehouse(forecasts.sparkSession, warehouse)
    tables.declare_buckets(
        "hourly_power",
        lambda: _get_bucket_count(tables, "listed_stations", stations_per_bucket),
    )

    def aggregate_power(df: DataFrame) -> DataFrame:
        return df.groupBy("stationid", "ts").agg(
            F.sum("row_count").alias("row_count"),
            mean(col("vw"), col("row_count")).alias("vw"),
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        upsert(
            tables.table("hourly_power"),
            filter_listed_stations(
                aggregate_power(batch_df), tables.read("listed_stations")
            ),
            aggregate_power,
            batch_id,
        )

    power_df = lead_one(forecasts).select(
        "stationid",
        to_generation_time(floor_time(col("forecast_timestamp"), HOUR)).alias("ts"),
        lit(1).alias("row_count"),
        training_power().alias("vw"),
    )
    return schedule.start(power_df, process_batch)


def start_latest_wind(
    forecasts: DataFrame,
    warehouse: str,
    schedule: Schedule,
    stations_per_bucket: int = STATIONS_PER_BUCKET,
) -> StreamingQuery:
    """Start a query that upserts the latest run's wind for each station and valid time into `latest_wind`.

    Ties within a run are broken by highest speed, then highest direction. A new table gets one bucket per
    `stations_per_bucket` rows of the station snapshot. A late row rewrites only the partition for its bucket and day.
    """
    tables = Warehouse(forecasts.sparkSession, warehouse)
    tables.declare_buckets(
        "latest_wind",
        lambda: _get_bucket_count(tables, "stations", stations_per_bucket),
    )
    table = tables.table("latest_wind")
    key_columns = ["stationid", "forecast_timestamp"]

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(key_columns).agg(
            F.max(struct("time_of_prediction", "ff", "dd")).alias("winner")
        )
        return latest_df.select(*key_columns, "winner.*")

    wind_df = forecasts.select(table.schema.names).dropna(
        subset=[*key_columns, "time_of_prediction"]
    )
    return schedule.start(
        wind_df,
        lambda batch_df, batch_id: upsert(
            table, deduplicate(batch_df), deduplicate, batch_id
        ),
    )


def start_daily_errors(
    generation: DataFrame,
    generation_forecast: DataFrame,
    warehouse: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that maintains the published forecast's error metrics per series and day in `daily_errors`.

    The latest revisions, including corrections, are upserted into `day_ahead_pairs`, and the affected days are
    re-aggregated.
    """
    tables = Warehouse(generation.sparkSession, warehouse)
    pairs_table = tables.table("day_ahead_pairs")

    def process_batch(revisions_df: DataFrame, batch_id: BatchId) -> None:
        affected_days = upsert(
            pairs_table, latest_pairs(revisions_df), latest_pairs, batch_id
        )
        errors_df = compute_forecast_errors(pairs_table.read(affected_days)).withColumn(
            "utc_date", col("datetime").cast("date")
        )
        metrics_df = errors_df.groupBy(*MARKET_SERIES, "utc_date").agg(
            count("*").alias("pairs"),
            mean_absolute_error(col("error")).alias("mae"),
            mean_squared_error(col("error")).alias("mse"),
        )
        tables.table("daily_errors").replace(affected_days, metrics_df, batch_id)

    return schedule.start(
        union_revisions(generation, generation_forecast), process_batch
    )


def _get_bucket_count(
    tables: Warehouse, table_name: str, stations_per_bucket: int
) -> int:
    return (
        math.ceil(tables.read(table_name).count() / stations_per_bucket)
        if tables.has(table_name)
        else 1
    )
