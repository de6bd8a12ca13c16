"""Individual scoring pipeline steps and monitoring queries for the deployed models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from gustline.features.scoring import (
    HISTORY_START,
    ScoringSeries,
    aggregate_quarter_hour_power,
    load_scoring_power,
    fill_scoring_gaps,
    load_model_input,
)
from gustline.features.zones import (
    get_latest_area_values,
    with_market_values,
    to_zone_values,
)
from gustline.functions.names import explode_zones
from gustline.functions.numeric import (
    mean_absolute_error,
    mean_squared_error,
    sample_std,
)
from gustline.functions.physics import usable_power
from gustline.functions.times import as_utc, lead_hours
from gustline.models.deployed import DeployedModels
from gustline.operators.filling import no_fill
from gustline.plans.series import interpolate_wind_power
from gustline.schemas import GENERATION
from gustline.session import map_concurrently, run_concurrently
from gustline.storage.forecast_history import lead_one_history, latest_run_rows
from gustline.storage.scratch import materialize
from gustline.storage.warehouse import Warehouse

# Requires the views created by `register_scoring_views`. `:since` is the history's exclusive lower bound.
SCORING_INPUT_SQL = """
SELECT 'history' AS source, forecast_timestamp, time_of_prediction, stationid, vw
FROM history_power LEFT SEMI JOIN listed_stations USING (stationid)
WHERE forecast_timestamp > CAST(:since AS TIMESTAMP_NTZ)
UNION ALL
SELECT 'latest', forecast_timestamp, time_of_prediction, stationid, vw
FROM newest_power LEFT SEMI JOIN listed_stations USING (stationid)
UNION ALL
SELECT 'latest', NULL, NULL, stationid, 0
FROM (SELECT DISTINCT stationid FROM listed_stations WHERE stationid IS NOT NULL)
LEFT ANTI JOIN (SELECT DISTINCT stationid FROM newest_power) USING (stationid)
"""


def register_scoring_views(tables: Warehouse) -> None:
    """Register temp views for `forecasts` and `listed_stations`, plus the lead-1 history and latest run with `vw`."""
    tables.register_views("forecasts", "listed_stations")
    for view_name, df in {
        "history_power": lead_one_history(tables),
        "newest_power": latest_run_rows(tables),
    }.items():
        df.withColumn("vw", usable_power()).createOrReplaceTempView(view_name)


def scoring_input_sql(
    spark: SparkSession, warehouse: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Query the lead-1 history and latest run of the listed stations using Spark SQL.

    Stations missing from the latest run get a placeholder row with zero power.
    """
    register_scoring_views(Warehouse(spark, warehouse))
    return spark.sql(SCORING_INPUT_SQL, {"since": as_utc(since).isoformat()})


def resample_scoring_grid(
    spark: SparkSession, warehouse: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Resample the scoring input to a regular 15-minute grid without filling gaps."""
    return ScoringSeries.of(
        load_scoring_power(Warehouse(spark, warehouse), since)
    ).cells(no_fill())


def prepare_scoring_features(
    spark: SparkSession,
    warehouse: str,
    models: str | None = None,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Return gap-filled, scaled features for the deployed models. `models` defaults to the warehouse path."""
    series = ScoringSeries.of(load_scoring_power(Warehouse(spark, warehouse), since))
    scalers = DeployedModels.load(spark, models or warehouse).features.drop("weights")
    return series.inputs(scalers).select("zone", "ts", "feature", "value", "filled")


def training_scoring_skew(
    spark: SparkSession, warehouse: str, since: datetime = HISTORY_START
) -> DataFrame:
    """Measure the skew between training and scoring power values per station, at matching timestamps."""
    training_df, scoring_df = run_concurrently(
        spark,
        lambda: interpolate_wind_power(spark, warehouse).select(
            "series", "ts", col("value").alias("training")
        ),
        lambda: ScoringSeries.of(
            load_scoring_power(Warehouse(spark, warehouse), since)
        ).cells(fill_scoring_gaps()),
    )
    difference = col("value") - col("training")
    return (
        training_df.dropna()
        .join(scoring_df.hint("merge"), ["series", "ts"])
        .groupBy("series")
        .agg(
            count("*").alias("pairs"),
            mean_absolute_error(difference).alias("mean_abs_diff"),
            F.max(F.abs(difference)).alias("max_abs_diff"),
            avg("training").alias("training_mean"),
        )
    )


def feature_drift(
    spark: SparkSession,
    warehouse: str,
    models: str | None = None,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Report stations that are new or missing since training, and the standardized mean shift of the rest."""
    power = load_scoring_power(Warehouse(spark, warehouse), since)
    recent_stats = power.groupBy(col("series").alias("feature")).agg(
        count("value").alias("value_count"),
        avg("value").alias("recent_mean"),
        sample_std(col("value")).alias("recent_std"),
    )
    scalers = DeployedModels.load(spark, models or warehouse).features.withColumn(
        "in_model", lit(True)
    )
    status = (
        when(isnull("value_count"), "vanished")
        .when(col("in_model"), "both")
        .otherwise("new")
    )
    return (
        recent_stats.withColumn("zone", explode_zones())
        .join(scalers, ["zone", "feature"], "full")
        .select(
            "zone",
            "feature",
            status.alias("status"),
            coalesce("value_count", lit(0)).alias("value_count"),
            "recent_mean",
            "recent_std",
            try_divide(col("recent_mean") - col("mean"), col("std")).alias("shift"),
        )
    )


def deployed_model_error(
    spark: SparkSession,
    warehouse: str,
    models: str | None = None,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Compare the daily error per zone of the deployed models and the published forecast, at matching timestamps."""
    tables = Warehouse(spark, warehouse)
    forecasts = DeployedModels.load(spark, models or warehouse).forecast(
        load_model_input(tables, since)
    )
    return _forecast_errors(forecasts, tables, col("ts").cast("date").alias("utc_date"))


def hindcast_error_by_lead(
    spark: SparkSession, warehouse: str, models: str | None = None
) -> DataFrame:
    """Compare the error of the deployed models and the published forecast by weather lead time.

    Each lead time is scored independently and evaluated at the full hours for which it has data.
    """
    tables = Warehouse(spark, warehouse)
    group_cols = ["lead_hours"]
    weather = (
        tables.read("forecasts")
        .withColumn("lead_hours", lead_hours())
        .filter(col("lead_hours") >= 1)
    )
    power = materialize(
        aggregate_quarter_hour_power(
            weather, tables.read("listed_stations"), group_cols
        ),
        "power-by-lead",
    )
    forecasts = DeployedModels.load(spark, models or warehouse).forecast(
        ScoringSeries.of(power, group_cols).at_full_hours()
    )
    return _forecast_errors(forecasts, tables, col("lead_hours"))


def compare_scoring_preparations(
    spark: SparkSession,
    warehouse: str,
    models: str | None = None,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Compare the deployed models' error per zone under default 'scoring' and 'training' preprocessing."""
    tables = Warehouse(spark, warehouse)
    deployed_models = DeployedModels.load(spark, models or warehouse)

    def predict(preparation: str) -> DataFrame:
        series = load_model_input(
            tables, since, like_training=preparation == "training"
        )
        return (
            deployed_models.forecast(series)
            .withColumnRenamed("forecast", preparation)
            .dropna()
        )

    def build_error_metrics(preparation: str) -> Column:
        error = col(preparation) - col("value")
        return struct(
            lit(preparation).alias("preparation"),
            count("*").alias("pairs"),
            mean_absolute_error(error).alias("mae"),
            mean_squared_error(error).alias("mse"),
        )

    preparations = ("scoring", "training")
    scoring_forecasts, training_forecasts = map_concurrently(
        spark, predict, preparations
    )
    actuals = to_zone_values(
        get_latest_area_values(tables.read("generation"), GENERATION)
    )
    by_zone = (
        scoring_forecasts.join(training_forecasts, ["zone", "ts"])
        .join(actuals, ["zone", "ts"])
        .groupBy("zone")
    )
    return by_zone.agg(
        array(*map(build_error_metrics, preparations)).alias("both")
    ).select("zone", inline("both"))


def _forecast_errors(
    forecasts: DataFrame, tables: Warehouse, group_col: Column
) -> DataFrame:
    """Aggregate model and published forecast errors over timestamps that have both forecasts and an actual value."""
    model_error = col("forecast") - col("actual")
    day_ahead_error = col("day_ahead") - col("actual")
    # Filtering on the forecast column would make Spark run inference twice: for the filter and for the value.
    day_ahead_error = when(model_error.isNotNull(), day_ahead_error)
    metrics = (
        with_market_values(forecasts, tables)
        .groupBy("zone", group_col)
        .agg(
            count(model_error).alias("pairs"),
            mean_absolute_error(model_error).alias("model_mae"),
            mean_squared_error(model_error).alias("model_mse"),
            mean_absolute_error(day_ahead_error).alias("day_ahead_mae"),
            mean_squared_error(day_ahead_error).alias("day_ahead_mse"),
        )
    )
    return metrics.filter(col("pairs") > 0)
