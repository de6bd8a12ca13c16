import math

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from gustline.functions.times import HOUR, add_seconds, time_literal
from gustline.plans import weather
from gustline.plans.sql import statement
from tests.builders import TODAY
from tests.compare import run_sql


def test_quantile_rank_error_is_within_half_a_percent(spark, warehouse):
    reference_df = (
        run_sql(statement("forecast_air"), warehouse)
        .to_pandas()
        .query("3 < ff < 32")
        .dropna(subset="vw")
    )
    values_by_lead = {
        lead: np.sort(group.vw) for lead, group in reference_df.groupby("lead_hours")
    }
    result = weather.approx_wind_power_quantiles(spark, warehouse).collect()

    assert {row.lead_hours: row.value_count for row in result} == {
        lead: len(group) for lead, group in values_by_lead.items()
    }
    for row in result:
        values = values_by_lead[row.lead_hours]
        count = row.value_count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_small_counts_are_exact(spark, warehouse):
    exact_counts_sql = """
        SELECT time_of_prediction::DATE, count(*),
            count(DISTINCT stationid), count(DISTINCT (stationid, forecast_timestamp))
        FROM forecasts
        WHERE stationid IS NOT NULL AND forecast_timestamp IS NOT NULL AND time_of_prediction IS NOT NULL
        GROUP BY 1
    """
    expected = [
        tuple(row.values()) for row in run_sql(exact_counts_sql, warehouse).to_pylist()
    ]
    assert sorted(weather.approx_daily_coverage(spark, warehouse).collect()) == sorted(
        expected
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    df = spark.range(300_000).select(
        add_seconds(time_literal(TODAY), HOUR * (col("id") % 3)).alias(
            "forecast_timestamp"
        ),
        time_literal(TODAY).alias("time_of_prediction"),
        floor(col("id") / 3).cast("string").alias("stationid"),
    )
    df.write.parquet(str(tmp_path / "once" / "forecasts.parquet"))
    df.union(df).repartition(5).write.parquet(
        str(tmp_path / "twice" / "forecasts.parquet")
    )

    baseline, with_duplicates = (
        weather.approx_daily_coverage(spark, str(tmp_path / name)).first()
        for name in ("once", "twice")
    )
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((100_000, 300_000), rel=0.03)
    )
