"""Tests for bulk loading historical data into a table. The weather data is synthetic."""

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, sqrt

from gustline.functions.times import DAY, HOUR, add_seconds, time_literal
from gustline.schemas import MEASURES
from gustline.storage.warehouse import Warehouse
from tests.builders import TODAY
from tests.compare import assert_same_rows
from tests.costs import measured

ROW_COUNT = 6000


def history(spark, months: int) -> DataFrame:
    """Build forecasts for `months` months, with lead times in every retention tier, interleaved in one partition."""
    run_time = add_seconds(
        time_literal(TODAY), floor(col("id") / 3) % months * 31 * DAY
    )
    valid_time = add_seconds(run_time, (1 + col("id") % 3 * 6) * HOUR)
    keys = {
        "forecast_timestamp": valid_time,
        "time_of_prediction": run_time,
        "stationid": col("id").cast("string"),
    }
    return (
        spark.range(ROW_COUNT, numPartitions=1)
        .withColumns(keys | dict.fromkeys(MEASURES, sqrt("id")))
        .drop("id")
    )


def test_load_is_spread_across_tasks_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = Warehouse(session, str(tmp_path))
    history_df = history(session, months=12)
    tables.load("forecasts", history_df)
    task_ids = [
        Path(file).name.split("-")[1] for file in tables.read("forecasts").inputFiles()
    ]
    assert len(task_ids) == 36 and max(map(task_ids.count, task_ids)) < 16
    assert_same_rows(tables.read("forecasts"), history_df)


def test_short_history_loads_unchanged_without_shuffle(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path))
    history_df = history(spark, months=5)
    with measured(spark) as costs:
        tables.load("forecasts", history_df)
    assert costs.shuffled_rows <= len(tables.table("forecasts").partitions()) == 15
    assert_same_rows(tables.read("forecasts"), history_df)
