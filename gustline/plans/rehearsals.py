"""Dry runs that preview the effect of each batch job on the tables.

Each runs the real job against a sandbox of the warehouse and returns the resulting data. Input files are
restored to a scratch directory from the warehouse tables that record the landing areas.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from gustline.functions.times import is_any_of
from gustline.jobs import market_load, weather_load
from gustline.jobs.forecasting import forecast_zones
from gustline.jobs.retraining import run_model_chain
from gustline.jobs.tables import create_tables, describe_columns, fill_wind_speeds
from gustline.schemas import (
    GENERATION,
    GENERATION_FORECAST,
    INT,
    MARKET_DATASETS,
    MARKET_ROWS,
    PRICES,
    TEXT,
    TIME,
    MarketDataset,
    schema,
)
from gustline.session import create_local_dataframe, map_concurrently, run_concurrently
from gustline.sources.archives import Archives
from gustline.sources.landing import land_files, read_landing
from gustline.sources.market_files import (
    filter_valid_lines,
    parse_market_files,
    materialize_lines,
    to_market_rows,
)
from gustline.storage.catalog import STAGING_TABLES
from gustline.storage.scratch import scratch_path
from gustline.storage.warehouse import Warehouse

# Default `as_of` time for dry runs, fixed so that results are reproducible.
DRY_RUN_TIME = datetime(2020, 6, 4, 12, 30)


def prepare_sandbox(
    spark: SparkSession, warehouse: str, landing_table: str, *target_tables: str
) -> tuple[Warehouse, str]:
    """Create a sandbox with its own copy of `target_tables`, and a landing directory restored from `landing_table`."""
    sandbox = Warehouse(spark, warehouse).sandbox()
    landing_dir = scratch_path(spark, "landing")
    run_concurrently(
        spark,
        lambda: land_files(sandbox.received(landing_table), landing_dir),
        lambda: map_concurrently(spark, sandbox.table, target_tables),
    )
    return sandbox, landing_dir


def create_warehouse_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Create and populate the five staging tables, and describe their columns as exposed to Spark SQL."""
    create_tables(spark, Warehouse(spark, warehouse).sandbox().path)
    return describe_columns({name: spark.table(name) for name in STAGING_TABLES})


def read_run_archives(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read forecast rows from all valid archives, including duplicates and reissues. Invalid ones are quarantined."""
    sandbox, landing_dir = prepare_sandbox(spark, warehouse, "run_archives")
    archives = Archives.unpack(read_landing(spark, landing_dir))
    weather_load.quarantine_archives(sandbox, archives)
    return archives.forecasts(archives.sound(), "file_id").withColumnRenamed(
        "file_id", "archive_id"
    )


def ingest_weather_runs(
    spark: SparkSession,
    warehouse: str,
    as_of: datetime = DRY_RUN_TIME,
    policy: weather_load.LoadPolicy = weather_load.HOURLY,
) -> DataFrame:
    """Return the forecast table after the hourly load, which retains lead 1 of superseded runs."""
    sandbox, landing_dir = prepare_sandbox(
        spark, warehouse, "run_archives", "forecasts", "stations"
    )
    weather_load.load_due_runs(spark, as_of, landing_dir, sandbox.path, policy)
    return sandbox.read("forecasts")


def ingest_weather_day_ahead(
    spark: SparkSession, warehouse: str, as_of: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the forecast table after the day-ahead load, which retains twelve lead times of superseded runs."""
    return ingest_weather_runs(spark, warehouse, as_of, weather_load.DAY_AHEAD)


def backfill_weather_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill all landed runs and summarize every stored run, flagging the newly loaded ones."""
    sandbox, landing_dir = prepare_sandbox(
        spark, warehouse, "run_archives", "forecasts", "stations"
    )
    loaded_runs = weather_load.backfill_runs(spark, landing_dir, sandbox.path)
    run = col("time_of_prediction")
    is_new = is_any_of(run, loaded_runs)
    return (
        sandbox.read("forecasts")
        .filter(run.isNotNull())
        .groupBy(run.alias("run"), is_new.alias("loaded"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("stationid").alias("station_count"),
            F.max("forecast_timestamp").alias("last_valid"),
            avg("ff").alias("mean_ff"),
        )
    )


def refresh_station_snapshot(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the station table after overwriting it from the latest delivered run."""
    sandbox, landing_dir = prepare_sandbox(spark, warehouse, "run_archives", "stations")
    weather_load.refresh_stations(spark, landing_dir, sandbox.path)
    return sandbox.read("stations")


def prune_forecast_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the forecast table after pruning, which retains the latest run in full and lead 1 of all others."""
    sandbox = Warehouse(spark, warehouse).sandbox()
    weather_load.prune_history(spark, sandbox.path)
    return sandbox.read("forecasts")


def wind_speed_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the narrow wind-speed table, populated with the forecast rows that satisfy its constraints."""
    sandbox = Warehouse(spark, warehouse).sandbox()
    fill_wind_speeds(spark, sandbox.path)
    return sandbox.read("wind_speeds")


def read_market_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the valid data lines of all market files into a common schema. Invalid lines are quarantined."""
    sandbox, landing_dir = prepare_sandbox(spark, warehouse, "market_files")
    lines = materialize_lines(parse_market_files(read_landing(spark, landing_dir)))
    market_load.quarantine_lines(sandbox, lines)
    return filter_valid_lines(lines).select("file_id", "line_no", *MARKET_ROWS.names)


def ingest_generation_month(
    spark: SparkSession, warehouse: str, as_of: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the actual generation table after reloading its due month."""
    return _ingest_month(spark, warehouse, as_of, GENERATION)


def ingest_generation_forecast_month(
    spark: SparkSession, warehouse: str, as_of: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the published day-ahead forecast table after reloading its due month."""
    return _ingest_month(spark, warehouse, as_of, GENERATION_FORECAST)


def ingest_prices_month(
    spark: SparkSession, warehouse: str, as_of: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the day-ahead price table after reloading its due month."""
    return _ingest_month(spark, warehouse, as_of, PRICES)


def backfill_market_months(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill all deliveries and summarize each market table by month, including the source delivery time."""
    sandbox, landing_dir = prepare_sandbox(
        spark,
        warehouse,
        "market_files",
        *(dataset.table for dataset in MARKET_DATASETS)
    )
    loaded_deliveries = market_load.backfill_months(spark, landing_dir, sandbox.path)
    keys = ["table_name", "year", "month"]
    sources = create_local_dataframe(
        spark,
        [
            (row.table_name, row.file_year, row.file_month, row.received_at)
            for row in loaded_deliveries
        ],
        schema(table_name=TEXT, year=INT, month=INT, delivered_at=TIME),
    )
    totals = (
        market_rows(sandbox)
        .groupBy(keys)
        .agg(
            count("*").alias("row_count"),
            F.sum("value").alias("value_sum"),
            F.max("updatetime").alias("last_update"),
        )
    )
    return totals.join(sources, keys, "left").select(
        *keys, "delivered_at", "row_count", "value_sum", "last_update"
    )


def market_rows(tables: Warehouse) -> DataFrame:
    """Union all three market tables using a common schema."""
    return reduce(
        DataFrame.union,
        [to_market_rows(tables.read(d.table), d) for d in MARKET_DATASETS],
    )


def forecast_zone_generation(
    spark: SparkSession,
    warehouse: str,
    as_of: datetime = DRY_RUN_TIME,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the batch of quarter-hourly zone forecasts that the deployed models would append."""
    return forecast_zones(
        spark,
        as_of,
        Warehouse(spark, warehouse).sandbox().path,
        models_dir or warehouse,
    )


def retrain_and_forecast(
    spark: SparkSession, warehouse: str, as_of: datetime = DRY_RUN_TIME
) -> DataFrame:
    """Return the batch of zone forecasts that retrained models would append."""
    return run_model_chain(
        spark,
        as_of,
        Warehouse(spark, warehouse).sandbox().path,
        scratch_path(spark, "chain"),
    )


def _ingest_month(
    spark: SparkSession, warehouse: str, as_of: datetime, dataset: MarketDataset
) -> DataFrame:
    sandbox, landing_dir = prepare_sandbox(
        spark, warehouse, "market_files", dataset.table
    )
    market_load.load_due_month(spark, as_of, landing_dir, sandbox.path, dataset)
    return sandbox.read(dataset.table)
