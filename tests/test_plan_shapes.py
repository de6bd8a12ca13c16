"""Check physical plan properties that queries need in order to scale. Small-data results would not show regressions."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from gustline.features.scoring import load_scoring_power
from gustline.features.wind import load_hourly_wind
from gustline.functions.times import QUARTER_HOUR, slot_start
from gustline.operators.filling import linear
from gustline.operators.grids import QuarterHourGrid
from gustline.plans import market, scoring, series, training_data, weather
from gustline.schemas import PRICES
from gustline.sources.market_files import parse_market_files
from gustline.storage.forecast_history import latest_run_rows
from gustline.storage.scratch import materialize
from gustline.storage.warehouse import Warehouse
from tests.builders import (
    HOUR,
    TODAY,
    forecast,
    create_df,
    make_market_file,
    make_market_line,
    write_tables,
)
from tests.compare import assert_same_rows


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def received(spark, file: dict) -> DataFrame:
    schema = "file_id bigint, folder string, file_name string, received_at timestamp_ntz, content binary"
    return create_df(
        spark, schema, [(1, file["folder"], file["file_name"], TODAY, file["content"])]
    )


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "query",
    [
        series.wind_power_components,
        market.capacity_asof,
        market.forward_fill_generation,
        scoring.scoring_input_sql,
        scoring.deployed_model_error,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_requires_no_broadcast_or_cartesian_product(
    no_broadcasts, odd_warehouse, query
):
    assert not re.findall(
        "Broadcast|CartesianProduct",
        get_final_plan(query(no_broadcasts, odd_warehouse)),
    )


@pytest.mark.parametrize(
    "query", [series.interpolate_wind_power, weather.weather_history_gaps]
)
def test_both_span_types_reuse_one_scan_and_shuffle(spark, odd_warehouse, query):
    plan = get_final_plan(query(spark, odd_warehouse))
    assert plan.count("FileScan parquet [forecast_timestamp") == 1
    assert re.search(r"ReusedExchange .* hashpartitioning\(\w+#\d+, block#", plan)


def test_unused_measure_columns_are_pruned(spark, odd_warehouse):
    (columns,) = re.findall(
        r"FileScan parquet \[(forecast_.*?)\]",
        get_final_plan(weather.wind_rose(spark, odd_warehouse)),
    )
    assert re.findall(r"(\w+)#", columns)[3:] == ["pppp", "ttt", "td", "dd", "ff"]


def test_top_stations_limit_is_applied_before_shuffle_by_zone(spark, odd_warehouse):
    plan = get_final_plan(training_data.station_zone_correlation(spark, odd_warehouse))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_month_filter_prunes_market_table_partitions(spark, odd_warehouse):
    prices_df = Warehouse(spark, odd_warehouse).sandbox().table("prices").read()
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ = 5",
        get_final_plan(prices_df.filter("month = 5")),
    )


def test_long_series_is_distributed_across_partitions(spark):
    hourly_df = spark.range(0, 200_000, 4).select(
        lit("only").alias("series"),
        slot_start(col("id"), QUARTER_HOUR).alias("ts"),
        lit(1.0).alias("value"),
    )
    hourly_df = materialize(hourly_df, "hours")
    filled_df = QuarterHourGrid.covering(hourly_df).fill(
        hourly_df, ["series"], linear(4)
    )
    sizes = get_partition_sizes(filled_df)
    assert sum(sizes) == 199_997 and max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize(
    "query", [series.interpolate_direction, scoring.resample_scoring_grid]
)
def test_long_and_open_ended_gaps_are_distributed_across_partitions(
    spark, tmp_path, query
):
    stations = [str(i) for i in range(30)]
    rows = [
        forecast("0", TODAY, 1),
        *(forecast(station, TODAY + 9000 * HOUR, 1) for station in stations),
    ]
    listed_stations = [{"stationid": station} for station in stations]
    sizes = get_partition_sizes(
        query(
            spark,
            write_tables(tmp_path, forecasts=rows, listed_stations=listed_stations),
        )
    )
    assert sum(sizes) == 30 * 36_001 and max(sizes) < sum(sizes) / 6


def test_unused_forecast_partitions_are_pruned(spark, odd_warehouse):
    def get_input_partitions(df: DataFrame) -> set[tuple[str, str]]:
        return set(
            re.findall(r"run_month=(\w+)/retention=(\d)", " ".join(df.inputFiles()))
        )

    unmanaged = Warehouse(spark, odd_warehouse)
    managed = Warehouse(spark, odd_warehouse).sandbox()
    managed.table("forecasts")
    june_partitions = {("202006", level) for level in "012"}
    assert get_input_partitions(load_hourly_wind(managed)) == {
        ("202003", "0"),
        ("202005", "0"),
        ("202006", "0"),
    }
    assert get_input_partitions(latest_run_rows(managed)) == june_partitions
    assert get_input_partitions(load_scoring_power(managed)) == june_partitions | {
        ("202005", "0")
    }
    assert "GreaterThan(forecast_timestamp" in spark._jvm.PythonSQLUtils.explainString(
        load_scoring_power(managed)._jdf.queryExecution(), "formatted"
    )
    assert_same_rows(load_scoring_power(managed), load_scoring_power(unmanaged))


def test_large_market_file_is_distributed_across_partitions(spark):
    file = make_market_file(
        1,
        f"2020_6_{PRICES.name}.csv",
        TODAY,
        [make_market_line(PRICES, TODAY, 1)] * 60_000,
    )
    sizes = get_partition_sizes(parse_market_files(received(spark, file)))
    assert sum(sizes) == 60_001 and max(sizes) < sum(sizes) / 3


def test_fault_filter_splits_each_line_once(spark):
    file = make_market_file(
        1, f"2020_6_{PRICES.name}.csv", TODAY, [make_market_line(PRICES, TODAY, 1)]
    )
    filtered_df = parse_market_files(received(spark, file)).filter(
        "line_no = 1 OR fault IS NOT NULL"
    )
    assert get_final_plan(filtered_df).count("split(text#") == 1
