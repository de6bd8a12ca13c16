"""Walk-forward backtest of weekly retraining, using only the data available as of each Monday.

Splitting the current training set leaks future data: it includes corrections published days later, stations that didn't
exist yet, and gaps filled from later values. Instead, each Monday (an **origin**) gets a point-in-time training set.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from gustline.features.training_set import TrainingSet, TrainingSetRules
from gustline.features.wind import (
    aggregate_hourly_wind,
    filter_listed_stations,
    to_power_points,
)
from gustline.features.zones import ONSHORE_WIND, get_latest_area_values
from gustline.functions.numeric import mean_absolute_error, mean_squared_error
from gustline.functions.times import time_literal, week_start
from gustline.models.examples import Examples
from gustline.models.ridge import PENALTY, fit_ridges
from gustline.models.row_space import RowSpace
from gustline.models.splits import all_for_training
from gustline.models.store import ModelStore
from gustline.models.training import scale_for_training
from gustline.schemas import DOUBLE, GENERATION, LONG, RUN_WEATHER, TEXT, TIME, schema
from gustline.session import (
    MAX_CONCURRENT_JOBS,
    create_local_dataframe,
    map_concurrently,
    run_concurrently,
    small_arrow_batches,
)
from gustline.storage.forecast_history import lead_one_history
from gustline.storage.scratch import materialize, scratch_scope
from gustline.storage.table import Table
from gustline.storage.warehouse import Warehouse

PREDICTIONS_SCHEMA = schema(
    zone=TEXT,
    ts=TIME,
    origin=TIME,
    train_rows=LONG,
    feature_count=LONG,
    label=DOUBLE,
    prediction=DOUBLE,
)
WEEKLY_ERRORS_SCHEMA = schema(
    zone=TEXT,
    origin=TIME,
    train_rows=LONG,
    test_rows=LONG,
    mse=DOUBLE,
    mae=DOUBLE,
    folder=TEXT,
)

_FITS_SCHEMA = schema(zone=TEXT, train_rows=LONG)


@dataclass(frozen=True)
class Knowledge:
    """A snapshot of the training source data, read from the warehouse once and shared by all origins."""

    weather: DataFrame
    generation: DataFrame
    listed_stations: DataFrame
    capacity_lines: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Knowledge":
        """Load the current source data from the warehouse."""
        listed_stations = warehouse.read("listed_stations")
        weather, generation = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                filter_listed_stations(
                    lead_one_history(warehouse), listed_stations
                ).select(RUN_WEATHER.names),
                "weather",
            ),
            lambda: materialize(
                warehouse.read(GENERATION.table).filter(ONSHORE_WIND.matches()),
                "generation",
            ),
        )
        return cls(
            weather, generation, listed_stations, warehouse.read("capacity_lines")
        )

    def before(self, origin: datetime) -> "Knowledge":
        """Filter to rows available before `origin`. The manually maintained lists have no history and aren't filtered."""
        cutoff = time_literal(origin)
        weather = self.weather.filter(_weather_available_at() < cutoff)
        generation = self.generation.filter(_market_available_at() < cutoff)
        return replace(self, weather=weather, generation=generation)

    def examples(self, rules: TrainingSetRules) -> Examples:
        """Build training examples from this snapshot only."""
        power = to_power_points(
            aggregate_hourly_wind(self.weather, self.listed_stations)
        )
        generation = materialize(
            get_latest_area_values(self.generation, GENERATION), "output"
        )
        return Examples.of(
            TrainingSet.align(power, generation, self.capacity_lines, rules)
        )

    def checksums(self, origins: Sequence[datetime]) -> dict[datetime, int]:
        """Compute a checksum of the rows available before each origin, in a single pass."""
        sources = (
            (self.weather, _weather_available_at()),
            (self.generation, _market_available_at()),
            (self.capacity_lines, time_literal(None)),
        )
        hashes = [
            df.select(
                week_start(available_at).alias("week"),
                xxhash64(to_json(struct("*"))).alias("hash"),
            )
            for df, available_at in sources
        ]
        hashes = hashes[0].union(hashes[1]).dropna().union(hashes[2])
        weekly_checksums = (
            hashes.groupBy("week").agg(F.sum(col("hash").cast("decimal(38)"))).collect()
        )
        return {
            origin: sum(
                int(total)
                for week, total in weekly_checksums
                if not week or week < origin
            )
            for origin in origins
        }


def backtest_retraining(
    spark: SparkSession,
    warehouse_path: str,
    models_path: str,
    rules: TrainingSetRules = TrainingSetRules(),
) -> DataFrame:
    """Refit each zone's ridge regression at every origin, and predict the labelled timestamps of the following week.

    Returns rows matching `PREDICTIONS_SCHEMA`, except where a zone had no training data, and writes `weekly_errors`. The
    features are those of the current training set, excluding stations not yet available at the origin.

    Each origin's models are saved under `models_path`, in a directory named by origin date and input hash. An interrupted
    run therefore resumes, next week's run fits one origin, and a backfill refits only the origins whose inputs changed.
    """
    snapshot = Knowledge.of(Warehouse(spark, warehouse_path))
    current_examples = snapshot.examples(rules).split(
        lambda labels: labels.withColumn("origin", week_start(col("ts")))
    )
    origins = sorted(
        row.origin
        for row in current_examples.labels.select("origin").distinct().collect()
    )
    stores = {
        origin: ModelStore(
            spark,
            f"{models_path}/{origin:%Y-%m-%d}-{_hash_inputs(checksum, rules, PENALTY)}",
        )
        for origin, checksum in snapshot.checksums(origins).items()
    }

    pending_origins = [
        origin
        for origin, store in stores.items()
        if not _get_fits_table(store).exists()
    ]
    for batch_start in range(0, len(pending_origins), MAX_CONCURRENT_JOBS):
        with scratch_scope(spark):
            _refit(
                snapshot,
                {
                    origin: stores[origin]
                    for origin in pending_origins[batch_start:][:MAX_CONCURRENT_JOBS]
                },
                rules,
            )

    weekly_predictions = map_concurrently(
        spark,
        lambda origin: _predict_week(current_examples, origin, stores[origin]),
        origins,
    )
    empty_df = create_local_dataframe(spark, [], PREDICTIONS_SCHEMA).withColumn(
        "folder", lit("")
    )
    with small_arrow_batches(spark):
        predictions = materialize(
            reduce(DataFrame.union, filter(None, weekly_predictions), empty_df),
            "backtest",
        )

    error = col("prediction") - col("label")
    metrics = predictions.groupBy("zone", "origin", "train_rows", "folder").agg(
        F.count("*").alias("test_rows"),
        mean_squared_error(error).alias("mse"),
        mean_absolute_error(error).alias("mae"),
    )
    weekly_errors(spark, models_path).overwrite(metrics)
    return predictions.drop("folder")


def weekly_errors(spark: SparkSession, models_path: str) -> Table:
    """Return the latest backtest's table of error metrics and model `folder` per zone and origin."""
    return Table(spark, f"{models_path}/weekly_errors", WEEKLY_ERRORS_SCHEMA)


def _weather_available_at() -> Column:
    return col("time_of_prediction")


def _market_available_at() -> Column:
    """Return the later of a market row's event and publication times, or null (never available) without `updatetime`."""
    return when(col("updatetime").isNotNull(), greatest("datetime", "updatetime"))


def _hash_inputs(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]


def _get_fits_table(store: ModelStore) -> Table:
    """Return the table of zones fitted for an origin. It is written last and serves as the completion marker."""
    return Table(store.spark, store.folder / "fits", _FITS_SCHEMA)


def _refit(
    snapshot: Knowledge, stores: Mapping[datetime, ModelStore], rules: TrainingSetRules
) -> None:
    """Build the given origins' training sets concurrently, fit all their zones in shared passes and save the models."""
    spark = snapshot.weather.sparkSession

    def prepare_training_data(origin: datetime) -> tuple[DataFrame, RowSpace | None]:
        examples = snapshot.before(origin).examples(rules).split(all_for_training)
        scaled_df = scale_for_training(examples, stores[origin])
        return scaled_df, stores[origin].row_space(examples, scaled_df)

    training_data, row_spaces = (
        dict(zip(stores, results))
        for results in zip(*map_concurrently(spark, prepare_training_data, stores))
    )
    models = fit_ridges(training_data, spaces=row_spaces)

    def save_models(origin: datetime) -> None:
        zone_counts = training_data[origin].groupBy("zone", "scaler").count().collect()
        for zone, scaler, _ in zone_counts:
            stores[origin].save_network(zone, models[origin][zone], scaler)
        _get_fits_table(stores[origin]).overwrite(
            create_local_dataframe(
                spark, [(zone, count) for zone, _, count in zone_counts], _FITS_SCHEMA
            )
        )

    map_concurrently(spark, save_models, stores)


def _predict_week(
    current_examples: Examples, origin: datetime, store: ModelStore
) -> DataFrame | None:
    """Predict the week starting at `origin` with its saved models, or return None if it has none."""
    fitted_zones = _get_fits_table(store).read()
    if fitted_zones.isEmpty():
        return None
    labels = current_examples.labels.filter(col("origin") == time_literal(origin)).join(
        broadcast(fitted_zones), "zone"
    )
    features = replace(
        current_examples.features,
        rows=current_examples.features.rows.filter(
            week_start(col("ts")) == time_literal(origin)
        ),
    )
    predictions = store.predict(Examples(labels, features)).withColumn(
        "feature_count", col("feature_count").cast("long")
    )
    return predictions.select(
        *PREDICTIONS_SCHEMA.names, lit(store.folder.path).alias("folder")
    )
