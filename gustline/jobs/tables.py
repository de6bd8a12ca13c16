"""Jobs that create and profile the warehouse tables and populate the narrow wind-speed table."""

from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from gustline.schemas import WIND_SPEEDS
from gustline.session import map_concurrently, run_concurrently
from gustline.storage.catalog import STAGING_TABLES
from gustline.storage.warehouse import Warehouse

MAX_STATION_ID_LENGTH = 5


def create_tables(spark: SparkSession, warehouse_path: str) -> None:
    """Create any missing staging tables and register all five as SQL views.

    A new table is seeded from its plain Parquet export if the directory has one with a compatible schema,
    and starts empty if there is none. Existing tables are left unchanged.
    """
    warehouse = Warehouse(spark, warehouse_path)

    def create_if_missing(name: str) -> None:
        table = warehouse.table(name)
        if not table.exists():
            table.overwrite(table.read())

    map_concurrently(spark, create_if_missing, STAGING_TABLES)
    warehouse.register_views(*STAGING_TABLES)


def describe_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each column's 1-based position, data type, row count and null count, scanning each table once."""

    def build_column_stats(position: int, field: StructField) -> Column:
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
        )

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        stats = df.agg(
            array(*starmap(build_column_stats, enumerate(df.schema, start=1))).alias(
                "columns"
            )
        )
        return stats.select(lit(name).alias("table_name"), inline("columns"))

    return reduce(
        DataFrame.union, [describe_table(name, df) for name, df in tables.items()]
    )


def fill_wind_speeds(spark: SparkSession, warehouse_path: str) -> None:
    """Rebuild `wind_speeds` from the forecast table, sorted for time-based lookups.

    Rows that fail validation are written to `refused_wind_speeds`; their values are never truncated or clamped.
    """
    warehouse = Warehouse(spark, warehouse_path)
    forecasts = warehouse.read("forecasts").withColumnRenamed(
        "forecast_timestamp", "forecasttime"
    )
    speed = col("ff").try_cast(WIND_SPEEDS["ff"].dataType)
    rejection_reason = (
        when(
            isnull("forecasttime") | isnull("time_of_prediction") | isnull("stationid"),
            "missing_key",
        )
        .when(length("stationid") > MAX_STATION_ID_LENGTH, "id_too_long")
        .when(col("ff").isNotNull() & speed.isNull(), "speed_out_of_range")
    )
    checked_df = forecasts.select(*WIND_SPEEDS.names, rejection_reason.alias("reason"))
    valid_df = (
        checked_df.filter(isnull("reason")).withColumn("ff", speed).drop("reason")
    )
    run_concurrently(
        spark,
        lambda: warehouse.table("wind_speeds").overwrite(valid_df),
        lambda: warehouse.table("refused_wind_speeds").overwrite(
            checked_df.dropna(subset=["reason"])
        ),
    )
