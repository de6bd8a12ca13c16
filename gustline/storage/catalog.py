"""The warehouse's tables, and how each is laid out.

A layout follows the table's unit of change. Pruning drops whole `retention` partitions of the forecasts, a
restatement replaces one month and an upsert the days that it touches, so none of them rewrites history.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gustline import schemas
from gustline.functions.times import HOUR, year_month, slot
from gustline.operators.retention import strictest_retention

PartitionLayout = Callable[[], dict[str, Column]]


class TableSpec(NamedTuple):
    """A table's declaration. The layout is a function because expressions need a running session.

    A table with `bucket_by` can be created with its partitions split further, by a hash of that column.
    """

    schema: StructType
    layout: PartitionLayout = dict
    cluster_by: Sequence[str] = ()
    bucket_by: str | None = None


def _by_columns(*columns: str) -> PartitionLayout:
    return lambda: {name: col(name) for name in columns}


def _by_day(time_column: str) -> PartitionLayout:
    return lambda: {"day": col(time_column).cast("date")}


def _by_run(run_column: str) -> PartitionLayout:
    return lambda: {"run_hour": slot(col(run_column), HOUR)}


def _by_run_month() -> dict[str, Column]:
    return {"run_month": year_month(col("run"))}


def _by_run_month_and_retention() -> dict[str, Column]:
    return {
        "run_month": year_month(col("time_of_prediction")),
        "retention": strictest_retention(),
    }


TABLES = {
    # Filled by the weather and market loads.
    "forecasts": TableSpec(schemas.FORECASTS, _by_run_month_and_retention),
    "stations": TableSpec(schemas.STATIONS),
    **{
        dataset.table: TableSpec(dataset.schema, _by_columns("year", "month"))
        for dataset in schemas.MARKET_DATASETS
    },
    "quarantined_archives": TableSpec(schemas.QUARANTINED_ARCHIVES),
    "quarantined_lines": TableSpec(schemas.QUARANTINED_LINES),
    # Kept by hand or by other tools.
    "listed_stations": TableSpec(schemas.LISTED_STATIONS),
    "capacity_lines": TableSpec(schemas.CAPACITY_LINES),
    "run_archives": TableSpec(schemas.RUN_ARCHIVES),
    "market_files": TableSpec(schemas.MARKET_FILES),
    # Results of batch jobs.
    "predictions": TableSpec(schemas.PREDICTIONS, _by_day("time_of_forecast")),
    "wind_speeds": TableSpec(
        schemas.WIND_SPEEDS,
        _by_day("forecasttime"),
        ["forecasttime", "time_of_prediction"],
    ),
    "refused_wind_speeds": TableSpec(schemas.REJECTED_WIND_SPEEDS),
    # Results of streams.
    "hourly_power": TableSpec(
        schemas.HOURLY_POWER, _by_day("ts"), ["stationid"], bucket_by="stationid"
    ),
    "latest_wind": TableSpec(
        schemas.LATEST_WIND,
        _by_day("forecast_timestamp"),
        ["stationid"],
        bucket_by="stationid",
    ),
    "daily_errors": TableSpec(schemas.DAILY_ERRORS, _by_day("utc_date"), ["mapcode"]),
    "run_forecasts": TableSpec(schemas.RUN_FORECASTS, _by_run("run")),
    # What streams remember between batches.
    "weather_admissions": TableSpec(schemas.ADMISSIONS, _by_run_month),
    "scoring_admissions": TableSpec(schemas.ADMISSIONS, _by_run_month),
    "runs_before_stream": TableSpec(schemas.RUNS),
    "run_weather": TableSpec(schemas.RUN_WEATHER, _by_run("time_of_prediction")),
    "delivered_files": TableSpec(
        schemas.DELIVERED_FILES, _by_columns("table_name", "file_year", "file_month")
    ),
    "months_before_stream": TableSpec(
        schemas.MARKET_ROWS, _by_columns("table_name", "year", "month")
    ),
    "day_ahead_pairs": TableSpec(
        schemas.DAY_AHEAD_PAIRS, _by_day("datetime"), ["mapcode"]
    ),
}

STAGING_TABLES = (
    "forecasts",
    "stations",
    "generation",
    "generation_forecast",
    "prices",
)
