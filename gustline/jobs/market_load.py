"""Load market files. Each delivery is a full snapshot of one month of one table."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, month, year

from gustline.functions.names import format_month_file_name
from gustline.functions.times import time_literal
from gustline.schemas import MARKET_DATASETS, QUARANTINED_LINES, MarketDataset
from gustline.session import map_concurrently, run_concurrently
from gustline.sources.landing import read_landing
from gustline.sources.market_files import (
    filter_invalid_lines,
    is_in_deliveries,
    filter_valid_lines,
    latest_valid_deliveries,
    parse_market_files,
    materialize_lines,
    to_table_rows,
)
from gustline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Keep reloading a month for this many days after it ends to pick up late-arriving data.
SETTLING_DAYS = 2


def get_due_month(as_of: Column) -> tuple[Column, Column]:
    """Return the year and month to reload on the given date."""
    settled_date = date_sub(as_of.cast("date"), SETTLING_DAYS)
    return year(settled_date), month(settled_date)


def load_due_month(
    spark: SparkSession,
    as_of: datetime,
    landing_path: str,
    warehouse_or_path: str | Warehouse,
    *datasets: MarketDataset,
) -> list[Row]:
    """Overwrite each dataset's due month with its latest valid delivery up to `as_of`, and return those deliveries.

    A month is redelivered daily and its latest delivery is almost always valid, so deliveries are tried
    newest first and superseded files are never opened.
    """
    warehouse = Warehouse.at(spark, warehouse_or_path)
    cutoff = time_literal(as_of)
    file_names = [
        format_month_file_name(*get_due_month(cutoff), lit(dataset.name))
        for dataset in datasets
    ]
    candidates = read_landing(spark, landing_path).filter(
        col("file_name").isin(file_names) & (col("received_at") <= cutoff)
    )
    loaded_deliveries = []
    while len(loaded_deliveries) < len(datasets):
        latest_deliveries = (
            candidates.groupBy("file_name")
            .agg(F.max("received_at").alias("received_at"))
            .collect()
        )
        if not latest_deliveries:
            break
        lines = materialize_lines(
            parse_market_files(candidates.filter(is_in_deliveries(latest_deliveries)))
        )
        valid_deliveries = _validate_deliveries(warehouse, lines)
        _replace_months(warehouse, valid_deliveries, lines)
        candidates = candidates.filter(
            ~is_in_deliveries(latest_deliveries)
            & ~col("file_name").isin([row.file_name for row in valid_deliveries])
        )
        loaded_deliveries += valid_deliveries
    return loaded_deliveries


def backfill_months(
    spark: SparkSession, landing_path: str, warehouse_path: str
) -> list[Row]:
    """Validate all deliveries, then load and return the latest valid one for every month of the three tables."""
    warehouse = Warehouse(spark, warehouse_path)
    files = read_landing(spark, landing_path)
    # Validation needs only headers and invalid lines, so data from superseded deliveries is never materialized.
    validation_lines = parse_market_files(files).filter(
        (col("line_no") == 1) | col("fault").isNotNull()
    )
    valid_deliveries = _validate_deliveries(
        warehouse, materialize_lines(validation_lines, "market-findings")
    )
    _replace_months(
        warehouse,
        valid_deliveries,
        materialize_lines(
            parse_market_files(files.filter(is_in_deliveries(valid_deliveries)))
        ),
    )
    return valid_deliveries


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Quarantine invalid lines with their file, line number and error, skipping those already recorded."""
    invalid_lines = filter_invalid_lines(lines).select(QUARANTINED_LINES.names)
    warehouse.table("quarantined_lines").append_new(
        invalid_lines, ["file_id", "line_no"]
    )


def _validate_deliveries(warehouse: Warehouse, lines: DataFrame) -> list[Row]:
    """Quarantine invalid lines and return each month's latest valid delivery."""
    jobs = latest_valid_deliveries(lines).collect, lambda: quarantine_lines(
        warehouse, lines
    )
    return run_concurrently(warehouse.spark, *jobs)[0]


def _replace_months(
    warehouse: Warehouse, deliveries: list[Row], lines: DataFrame
) -> None:
    valid_lines = filter_valid_lines(lines).filter(is_in_deliveries(deliveries))

    def overwrite_partitions(dataset: MarketDataset) -> None:
        if months := [
            (row.file_year, row.file_month)
            for row in deliveries
            if row.table_name == dataset.table
        ]:
            warehouse.table(dataset.table).replace(
                months, to_table_rows(valid_lines, dataset)
            )
            log.info("replaced the months %s of %s", months, dataset.table)

    map_concurrently(warehouse.spark, overwrite_partitions, MARKET_DATASETS)
