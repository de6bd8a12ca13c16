"""The scheduled cycle: load the data that is due, then forecast from the updated tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from gustline.features.zones import with_market_values
from gustline.jobs.forecasting import forecast_zones
from gustline.jobs.market_load import load_due_month
from gustline.jobs.weather_load import load_due_runs
from gustline.schemas import FORECAST_COLUMNS, MARKET_DATASETS
from gustline.session import run_concurrently
from gustline.storage.warehouse import Warehouse


def run_cycle(
    spark: SparkSession,
    as_of: datetime,
    weather_landing_path: str,
    market_landing_path: str,
    warehouse_path: str,
    models_path: str,
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the due weather runs and market months, and append a forecast timestamped `as_of`.

    `table_names` overrides the warehouse's default table names. Every step is idempotent, so an interrupted cycle
    can be rerun. Returns each `zone` and `ts` of the stored batch with its `forecast`, plus the `actual` and
    published `day_ahead` values where available in the market tables.
    """
    warehouse = Warehouse(spark, warehouse_path, table_names)

    def load_weather_and_forecast() -> DataFrame:
        load_due_runs(spark, as_of, weather_landing_path, warehouse)
        return forecast_zones(spark, as_of, warehouse, models_path)

    batch, _ = run_concurrently(
        spark,
        load_weather_and_forecast,
        lambda: load_due_month(
            spark, as_of, market_landing_path, warehouse, *MARKET_DATASETS
        ),
    )
    forecast_by_zone = create_map(
        *(
            item
            for zone, column in FORECAST_COLUMNS.items()
            for item in (lit(zone), column)
        )
    )
    forecasts = batch.select(
        "ts", "time_of_forecast", explode(forecast_by_zone).alias("zone", "forecast")
    )
    return with_market_values(forecasts, warehouse, "left")
