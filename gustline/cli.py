"""Command-line interface with subcommands for batch jobs, streaming jobs and queries."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gustline.features.feature_sets import FeatureSet
from gustline.features.scoring import HISTORY_START
from gustline.features.training_set import TrainingSet, TrainingSetRules
from gustline.jobs import database_sync, extracts, market_load, weather_load
from gustline.jobs.backtesting import backtest_retraining, weekly_errors
from gustline.jobs.cycle import run_cycle
from gustline.jobs.forecasting import forecast_zones
from gustline.jobs.releases import deploy_best_features, promote_models
from gustline.jobs.retraining import fit_models, run_model_chain
from gustline.jobs.tables import create_tables, fill_wind_speeds
from gustline.models.control import FULL_SIZE, TrainingSettings
from gustline.models.store import ModelStore
from gustline.operators.retention import RetentionPolicy
from gustline.schemas import (
    FORECASTS,
    GENERATION,
    GENERATION_FORECAST,
    MARKET_DATASETS,
    ZONES,
)
from gustline.session import build_session, map_concurrently
from gustline.sources.capacity import read_capacity_lines
from gustline.sources.database import Database
from gustline.storage.catalog import STAGING_TABLES, TABLES
from gustline.storage.warehouse import Warehouse
from gustline.streaming import reports
from gustline.streaming.batches import Schedule, stream_parquet
from gustline.streaming.market_months import start_month_restatement
from gustline.streaming.weather_runs import start_weather_load
from gustline.streaming.zone_forecasts import start_zone_forecasts

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], None]

_POLICIES = {"hourly": weather_load.HOURLY, "day-ahead": weather_load.DAY_AHEAD}
_RETENTIONS = {level.name.lower().replace("_", "-"): level for level in RetentionPolicy}
_DATASETS = {dataset.table: dataset for dataset in MARKET_DATASETS}
_SETTING_OPTIONS = {
    f"--{field.name.replace('_', '-')}": {
        "type": field.type,
        "help": f"default: {field.default}",
    }
    for field in fields(TrainingSettings)
}

_ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse"},
    "landing": {"help": "folder into which the files are delivered"},
    "market_landing": {"help": "the same for market files"},
    "inbox": {"help": "folder in which Parquet files of new rows appear"},
    "forecast_inbox": {"help": "the same for rows of the published forecast"},
    "export": {"help": "folder for CSV exports"},
    "models": {"help": "model folder"},
    "work": {"help": "folder for the stages' outputs; give the same one to resume"},
    "training_set": {"help": "folder of a training set's CSV files"},
    "file": {"help": "path of the file"},
    "market_table": {"choices": _DATASETS},
    "table": {"choices": TABLES},
    "url": {"help": "JDBC URL of the database"},
    "year": {"type": int},
    "month": {"type": int},
    "stamp": {"type": datetime.fromisoformat, "help": "time_of_forecast of the batch"},
    "name": {
        "help": "module and function in gustline.plans, such as weather.wind_rose"
    },
    "statement": {"help": "SQL that reads the warehouse's tables by name"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it says otherwise; default: now",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "default": HISTORY_START,
        "help": "score the history after this time",
    },
    "--policy": {"choices": _POLICIES, "default": "hourly"},
    "--retention": {"choices": _RETENTIONS, "default": "lead-one"},
    "--coverage": {
        "type": Fraction,
        "default": TrainingSetRules.coverage,
        "help": "least share of known series",
    },
    "--tail": {
        "type": int,
        "default": TrainingSetRules.tail,
        "help": "number of latest times to drop",
    },
    "--keep-target-gaps": {
        "action": "store_true",
        "help": "don't carry a zone's output forward over gaps",
    },
    "--refuse-repeats": {
        "action": "store_true",
        "help": "fail if a cell has several rows, instead of merging them",
    },
    "--pivot-header": {
        "action": "store_true",
        "help": "write the three header lines of a pandas pivot",
    },
    "--feature-sets": {
        "nargs": "+",
        "type": FeatureSet,
        "choices": list(FeatureSet),
        "default": list(FeatureSet),
    },
    "--names": {
        "type": Path,
        "help": "local file of the tables' own names, one table=schema.name per line",
    },
    "--like-training": {
        "action": "store_true",
        "help": "prepare the features exactly as training does",
    },
    "--zones": {"nargs": "+", "choices": ZONES, "default": ZONES},
    "--full-size": {
        "action": "store_true",
        "help": "start from 41 layers of 1,600 units and 500 epochs",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int},
    "--max-age-hours": {
        "type": int,
        "help": "refuse archives that arrive later than this after their run",
    },
    "--properties": {
        "type": Path,
        "help": "local file of JDBC settings, one key=value per line",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    **_SETTING_OPTIONS,
}
_RULE_OPTIONS = ("--coverage", "--tail", "--keep-target-gaps")
_TRAINING_OPTIONS = ("--full-size", *_SETTING_OPTIONS)
_DATABASE_OPTIONS = ("--properties", "--names")
_STREAM_OPTIONS = ("--checkpoint", "--interval", "--files-per-batch")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="gustline", description="Wind-power analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, as_of=datetime.now(UTC))
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("create-tables", "warehouse")
def _create_tables(spark: SparkSession, args: Args) -> None:
    """Create the five staging tables."""
    create_tables(spark, args.warehouse)


@_command("load-capacity", "file", "warehouse")
def _load_capacity(spark: SparkSession, args: Args) -> None:
    """Overwrite the capacity table from a semicolon-separated file."""
    Warehouse(spark, args.warehouse).load(
        "capacity_lines", read_capacity_lines(spark, args.file)
    )


@_command("load-station-list", "file", "warehouse")
def _load_station_list(spark: SparkSession, args: Args) -> None:
    """Overwrite the list of stations used by the models from a file with one id per line."""
    Warehouse(spark, args.warehouse).load(
        "listed_stations", spark.read.text(args.file).toDF("stationid")
    )


@_command("load-weather", "landing", "warehouse", "--as-of", "--policy")
def _load_weather(spark: SparkSession, args: Args) -> None:
    """Load the weather runs that are due, and prune older ones."""
    weather_load.load_due_runs(
        spark, args.as_of, args.landing, args.warehouse, _POLICIES[args.policy]
    )


@_command("backfill-weather", "landing", "warehouse")
def _backfill_weather(spark: SparkSession, args: Args) -> None:
    """Backfill all runs in the landing directory that are missing from the warehouse."""
    weather_load.backfill_runs(spark, args.landing, args.warehouse)


@_command("prune-weather", "warehouse", "--retention")
def _prune_weather(spark: SparkSession, args: Args) -> None:
    """Apply a retention policy to the stored runs."""
    weather_load.prune_history(spark, args.warehouse, _RETENTIONS[args.retention])


@_command("refresh-stations", "landing", "warehouse")
def _refresh_stations(spark: SparkSession, args: Args) -> None:
    """Overwrite the station table from the latest run in the landing directory."""
    weather_load.refresh_stations(spark, args.landing, args.warehouse)


@_command("fill-wind-speeds", "warehouse")
def _rebuild_wind_speeds(spark: SparkSession, args: Args) -> None:
    """Rebuild the narrow wind-speed table."""
    fill_wind_speeds(spark, args.warehouse)


@_command("load-market", "market_table", "landing", "warehouse", "--as-of")
def _load_market(spark: SparkSession, args: Args) -> None:
    """Reload the month that is due for a market table."""
    market_load.load_due_month(
        spark, args.as_of, args.landing, args.warehouse, _DATASETS[args.market_table]
    )


@_command("backfill-market", "landing", "warehouse")
def _backfill_market(spark: SparkSession, args: Args) -> None:
    """Reload the market tables for every month in the landing directory."""
    market_load.backfill_months(spark, args.landing, args.warehouse)


@_command(
    "cycle", "landing", "market_landing", "warehouse", "models", "--as-of", "--names"
)
def _run_cycle(spark: SparkSession, args: Args) -> None:
    """Load the weather runs and market months that are due, and append a forecast."""
    run_cycle(
        spark,
        args.as_of,
        args.landing,
        args.market_landing,
        args.warehouse,
        args.models,
        _pairs(args.names),
    )


@_command("export", "warehouse", "export", "--refuse-repeats", "--pivot-header")
def _export(spark: SparkSession, args: Args) -> None:
    """Export station power and direction, zone generation and its published forecast as wide CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    options = (args.refuse_repeats, args.pivot_header)
    map_concurrently(
        spark,
        lambda extract: extract.write(warehouse, args.export, *options),
        extracts.EXTRACTS,
    )


@_command("training-set", "warehouse", "export", *_RULE_OPTIONS)
def _export_training_set(spark: SparkSession, args: Args) -> None:
    """Export the training set and print its path."""
    training_set = TrainingSet.build(
        Warehouse(spark, args.warehouse), _build_training_set_rules(args)
    )
    print(extracts.write_training_set(training_set, args.export))


@_command("direction-sets", "warehouse", "export", "--feature-sets", *_RULE_OPTIONS)
def _export_direction_sets(spark: SparkSession, args: Args) -> None:
    """Export a training set for each feature set and print their paths."""
    paths = extracts.export_training_sets(
        spark,
        args.feature_sets,
        args.warehouse,
        args.export,
        _build_training_set_rules(args),
    )
    print(*paths.values(), sep="\n")


@_command("train", "training_set", "models", "--zones", *_TRAINING_OPTIONS)
def _train(spark: SparkSession, args: Args) -> None:
    """Train or resume training the zone models, and show the errors for each fold."""
    fit_models(
        spark,
        args.training_set,
        args.models,
        args.zones,
        _build_training_settings(args),
    )
    ModelStore(spark, args.models).metrics.read().orderBy("zone", "fold").show()


@_command("deploy", "models")
def _deploy(spark: SparkSession, args: Args) -> None:
    """Deploy the trained models in a model directory."""
    ModelStore(spark, args.models).deploy()


@_command(
    "deploy-best",
    "warehouse",
    "export",
    "models",
    "--feature-sets",
    *_RULE_OPTIONS,
    *_TRAINING_OPTIONS,
)
def _deploy_best(spark: SparkSession, args: Args) -> None:
    """Train on several feature sets, and deploy the best model for each zone."""
    paths = extracts.export_training_sets(
        spark,
        args.feature_sets,
        args.warehouse,
        args.export,
        _build_training_set_rules(args),
    )
    deploy_best_features(
        spark, paths, args.models, _build_training_settings(args)
    ).show()


@_command("promote", "training_set", "models", *_TRAINING_OPTIONS)
def _promote(spark: SparkSession, args: Args) -> None:
    """Train candidate models, and promote those that outperform the deployed ones."""
    results = promote_models(
        spark, args.training_set, args.models, _build_training_settings(args)
    )
    results.select("zone", "promoted").distinct().orderBy("zone").show()


@_command("backtest", "warehouse", "models", *_RULE_OPTIONS)
def _backtest(spark: SparkSession, args: Args) -> None:
    """Refit a baseline on the data available each Monday, and show its errors for the following week."""
    backtest_retraining(
        spark, args.warehouse, args.models, _build_training_set_rules(args)
    )
    weekly_errors(spark, args.models).read().drop("folder").orderBy(
        "origin", "zone", ascending=[False, True]
    ).show()


@_command("forecast", "warehouse", "models", "--as-of", "--since", "--like-training")
def _forecast(spark: SparkSession, args: Args) -> None:
    """Append a batch of zone forecasts from the deployed models."""
    forecast_zones(
        spark, args.as_of, args.warehouse, args.models, args.since, args.like_training
    )


@_command(
    "retrain",
    "warehouse",
    "work",
    "--as-of",
    "--since",
    *_RULE_OPTIONS,
    *_TRAINING_OPTIONS,
)
def _retrain(spark: SparkSession, args: Args) -> None:
    """Export, build the training set, train, deploy and forecast."""
    settings = _build_training_settings(args)
    rules = _build_training_set_rules(args)
    run_model_chain(
        spark, args.as_of, args.warehouse, args.work, settings, rules, args.since
    )


@_command(
    "stream-weather",
    "landing",
    "warehouse",
    "--retention",
    "--max-age-hours",
    *_STREAM_OPTIONS,
)
def _stream_weather(spark: SparkSession, args: Args) -> None:
    """Load weather archives as they arrive."""
    policy = _RETENTIONS[args.retention], args.max_age_hours
    start_weather_load(
        spark, args.landing, args.warehouse, _build_schedule(args), *policy
    ).awaitTermination()


@_command("stream-market", "landing", "warehouse", *_STREAM_OPTIONS)
def _stream_market(spark: SparkSession, args: Args) -> None:
    """Load market files as they arrive."""
    start_month_restatement(
        spark, args.landing, args.warehouse, _build_schedule(args)
    ).awaitTermination()


@_command("stream-forecasts", "landing", "warehouse", "models", *_STREAM_OPTIONS)
def _stream_forecasts(spark: SparkSession, args: Args) -> None:
    """Generate zone forecasts from each weather run as it arrives."""
    start_zone_forecasts(
        spark, args.landing, args.warehouse, args.models, _build_schedule(args)
    ).awaitTermination()


@_command("stream-power", "inbox", "warehouse", *_STREAM_OPTIONS)
def _stream_power(spark: SparkSession, args: Args) -> None:
    """Incrementally update hourly power for the listed stations from a forecast stream."""
    forecasts = stream_parquet(spark, args.inbox, FORECASTS, args.files_per_batch)
    reports.start_hourly_power(
        forecasts, args.warehouse, _build_schedule(args)
    ).awaitTermination()


@_command("stream-latest", "inbox", "warehouse", *_STREAM_OPTIONS)
def _stream_latest(spark: SparkSession, args: Args) -> None:
    """Incrementally update the latest wind forecast per station and timestamp from a forecast stream."""
    forecasts = stream_parquet(spark, args.inbox, FORECASTS, args.files_per_batch)
    reports.start_latest_wind(
        forecasts, args.warehouse, _build_schedule(args)
    ).awaitTermination()


@_command("stream-errors", "inbox", "forecast_inbox", "warehouse", *_STREAM_OPTIONS)
def _stream_errors(spark: SparkSession, args: Args) -> None:
    """Incrementally update the published forecast's daily error from the generation streams."""
    actual = stream_parquet(spark, args.inbox, GENERATION.schema, args.files_per_batch)
    forecast = stream_parquet(
        spark, args.forecast_inbox, GENERATION_FORECAST.schema, args.files_per_batch
    )
    reports.start_daily_errors(
        actual, forecast, args.warehouse, _build_schedule(args)
    ).awaitTermination()


@_command("import-database", "url", "warehouse", *_DATABASE_OPTIONS)
def _import_database(spark: SparkSession, args: Args) -> None:
    """Import the staging tables, and any others mapped in --names, from a relational warehouse."""
    database = _build_database(spark, args)
    database_sync.import_tables(
        database, args.warehouse, sorted({*STAGING_TABLES, *database.names})
    )


@_command(
    "publish-month",
    "market_table",
    "year",
    "month",
    "warehouse",
    "url",
    *_DATABASE_OPTIONS,
)
def _publish_month(spark: SparkSession, args: Args) -> None:
    """Replace a month of a market table in a relational warehouse."""
    dataset = _DATASETS[args.market_table]
    database_sync.publish_month(
        _build_database(spark, args), args.warehouse, dataset, args.year, args.month
    )


@_command("publish-forecast", "stamp", "warehouse", "url", *_DATABASE_OPTIONS)
def _publish_forecast(spark: SparkSession, args: Args) -> None:
    """Copy a batch of zone forecasts to a relational warehouse."""
    database_sync.publish_forecast(
        _build_database(spark, args), args.warehouse, args.stamp
    )


@_command("query", "name", "warehouse", "--output")
def _query(spark: SparkSession, args: Args) -> None:
    """Run one of the library's queries."""
    module_name, _, function_name = args.name.partition(".")
    query = getattr(
        importlib.import_module(f"gustline.plans.{module_name}"), function_name
    )
    _write_or_show(query(spark, args.warehouse), args)


@_command("sql", "statement", "warehouse", "--output")
def _sql(spark: SparkSession, args: Args) -> None:
    """Run SQL over the warehouse."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args)


@_command("compact", "table", "warehouse")
def _compact(spark: SparkSession, args: Args) -> None:
    """Compact a table's small files, and print its superseded directories."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def _build_training_set_rules(args: Args) -> TrainingSetRules:
    return TrainingSetRules(
        args.coverage, args.tail, fill_targets=not args.keep_target_gaps
    )


def _build_training_settings(args: Args) -> TrainingSettings:
    overrides = {
        field.name: getattr(args, field.name) for field in fields(TrainingSettings)
    }
    defaults = FULL_SIZE if args.full_size else TrainingSettings()
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_schedule(args: Args) -> Schedule:
    return Schedule(args.checkpoint, args.interval, args.files_per_batch)


def _build_database(spark: SparkSession, args: Args) -> Database:
    return Database(spark, args.url, _pairs(args.properties), names=_pairs(args.names))


def _pairs(path: Path | None) -> dict[str, str]:
    return (
        dict(
            line.split("=", 1) for line in path.read_text().splitlines() if "=" in line
        )
        if path
        else {}
    )


def _write_or_show(result: DataFrame, args: Args) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
