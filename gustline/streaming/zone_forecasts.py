"""Streaming zone forecasts, scored for each weather run as its archives arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gustline.features.scoring import (
    HISTORY_START,
    ScoringSeries,
    aggregate_quarter_hour_power,
)
from gustline.features.wind import lead_one
from gustline.functions.times import is_any_of, time_literal
from gustline.models.deployed import DeployedModels, pivot_by_zone
from gustline.sources.landing import stream_landing
from gustline.storage.table import BatchId
from gustline.storage.warehouse import Warehouse
from gustline.streaming.admission import AdmissionLog
from gustline.streaming.batches import Schedule


def start_zone_forecasts(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    models_path: str,
    schedule: Schedule,
    since: datetime = HISTORY_START,
) -> StreamingQuery:
    """Start a query that scores each run independently with the currently deployed models and updates `run_forecasts`.

    The measures needed for scoring are stored by run, so a run can be rescored when a folder's archive arrives late.
    """
    tables = Warehouse(spark, warehouse)
    weather_table = tables.table("run_weather")
    forecasts_table = tables.table("run_forecasts")

    def score_batch(files_df: DataFrame, batch_id: BatchId) -> None:
        archives, admitted_df, reprocessed_runs = AdmissionLog(
            tables.table("scoring_admissions"), landing
        ).admit(files_df, batch_id)
        if run_partitions := forecasts_table.partitions_of(admitted_df):
            stale_partitions = (
                forecasts_table.partitions_of(
                    admitted_df.filter(is_any_of(col("run"), reprocessed_runs))
                )
                if reprocessed_runs
                else []
            )
            weather_table.replace(
                stale_partitions,
                archives.forecasts(admitted_df).select(weather_table.schema.names),
                batch_id,
            )
            # A run scored in isolation is both the latest run and the full history, so its lead-1 rows count twice.
            weather_df = weather_table.read(run_partitions).withColumn(
                "run", col("time_of_prediction")
            )
            weather_df = weather_df.union(
                lead_one(weather_df).filter(
                    col("forecast_timestamp") > time_literal(since)
                )
            )
            power_df = aggregate_quarter_hour_power(
                weather_df, tables.read("listed_stations"), by=["run"]
            )
            scored_df = DeployedModels.load(spark, models_path).forecast(
                ScoringSeries.of(power_df, by=["run"])
            )
            forecasts_table.replace(run_partitions, pivot_by_zone(scored_df), batch_id)

    return schedule.start(
        stream_landing(spark, landing, schedule.files_per_batch), score_batch
    )
