"""Queries on received and due deliveries in the landing areas, as recorded in `run_archives` and `market_files`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from gustline.functions.names import (
    format_month_file_name,
    parse_month_file_name,
    format_run_file_name,
)
from gustline.functions.times import (
    HOUR,
    add_seconds,
    ceil_time,
    floor_time,
    slot,
    slot_start,
)
from gustline.jobs.market_load import get_due_month
from gustline.jobs.weather_load import HOURLY, LoadPolicy
from gustline.operators.partitioning import spread
from gustline.operators.revisions import revision_struct
from gustline.schemas import GENERATION, MARKET_DATASETS, MARKET_SERIES
from gustline.session import run_concurrently
from gustline.sources.archives import audit_archives
from gustline.sources.market_files import (
    DELIVERY_KEY,
    FAULT_TYPES,
    filter_valid_lines,
    latest_valid_deliveries,
    parse_market_files,
    materialize_lines,
    stray_files,
    to_table_rows,
)
from gustline.sources.staging_csv import (
    read_market_csv,
    write_market_csv,
    write_report_csv,
)
from gustline.storage.editions import new_export
from gustline.storage.scratch import materialize
from gustline.storage.warehouse import Warehouse


def validate_run_archives(spark: SparkSession, warehouse: str) -> DataFrame:
    """Classify each weather archive, and count the stations, time steps and missing values in valid ones."""
    audit = audit_archives(spread(Warehouse(spark, warehouse).received("run_archives")))
    return audit.select(
        col("file_id").alias("archive_id"),
        "run",
        "status",
        "placemarks",
        "time_steps",
        "missing_values",
    )


def due_run_manifest(
    spark: SparkSession, warehouse: str, policy: LoadPolicy = HOURLY
) -> DataFrame:
    """List the runs due at each hour in which an archive arrived, and whether they are stored or pending load."""
    tables = Warehouse(spark, warehouse)
    archives = tables.read("run_archives")
    hours = archives.select(
        floor_time(col("arrived_at"), HOUR).alias("as_of")
    ).distinct()
    due_runs = (
        hours.withColumn("hours_back", explode(lit(list(policy.hours_back))))
        .withColumn("run", add_seconds(col("as_of"), -HOUR * col("hours_back")))
        .withColumn("file_name", format_run_file_name(col("run")))
    )
    arrivals = archives.groupBy(
        "file_name", ceil_time(col("arrived_at"), HOUR).alias("there_by")
    ).count()
    archive_counts = (
        due_runs.join(arrivals, "file_name", "left")
        .groupBy(due_runs.columns)
        .agg(
            F.sum(
                when(col("there_by") <= col("as_of"), col("count")).otherwise(0)
            ).alias("archives")
        )
    )
    is_stored = col("is_stored").isNotNull()
    return archive_counts.join(
        _stored_runs(tables).withColumn("is_stored", lit(True)), "run", "left"
    ).select(
        *due_runs.columns,
        is_stored.alias("stored"),
        "archives",
        (~is_stored & (col("archives") > 0)).alias("to_load"),
    )


def missing_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the hourly runs missing from the stored history, with the number of archives available for each."""
    tables = Warehouse(spark, warehouse)
    stored_runs = materialize(_stored_runs(tables), "runs")
    first, last = stored_runs.agg(
        slot(ceil_time(F.min("run"), HOUR), HOUR), slot(F.max("run"), HOUR)
    ).first()
    hours = spark.range(0) if first is None else spark.range(first, last + 1)
    missing = hours.select(slot_start(col("id"), HOUR).alias("run")).join(
        stored_runs, "run", "left_anti"
    )
    archive_counts = tables.read("run_archives").groupBy("file_name").count()
    return (
        missing.withColumn("file_name", format_run_file_name(col("run")))
        .join(archive_counts, "file_name", "left")
        .select("run", "file_name", coalesce("count", lit(0)).alias("archives"))
    )


def validate_market_files(
    spark: SparkSession, warehouse: str, export_dir: str | None = None
) -> DataFrame:
    """Count each market file's invalid lines by fault type, and flag whether its delivery can be loaded.

    Files not recognized as market files are listed in the `stray_files` export.
    """
    files = Warehouse(spark, warehouse).received("market_files")
    counts = (
        parse_market_files(files)
        .groupBy("file_id", *DELIVERY_KEY)
        .agg(
            count_if(col("line_no") > 1).alias("data_lines"),
            *(count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
            count("fault").alias("faults"),
        )
    )

    def report_unrecognized_files() -> None:
        with new_export(spark, export_dir, "stray_files") as path:
            write_report_csv(stray_files(files), path)

    counts, _ = run_concurrently(
        spark,
        lambda: materialize_lines(counts, "file-counts"),
        report_unrecognized_files,
    )
    deliveries = counts.groupBy(DELIVERY_KEY).agg(
        (F.sum("faults") == 0).alias("delivery_sound")
    )
    return counts.join(deliveries, DELIVERY_KEY).select(
        "file_id", "data_lines", *FAULT_TYPES, "delivery_sound"
    )


def due_month_manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the monthly files due on each day since the first delivery, with their latest delivery as of that day."""
    files = (
        Warehouse(spark, warehouse)
        .read("market_files")
        .withColumn("day", col("delivered_at").cast("date"))
    )
    days = files.agg(sequence(F.min("day"), F.max("day")).alias("days")).select(
        explode("days").alias("as_of")
    )
    year, month = get_due_month(col("as_of"))
    due_files = days.withColumn(
        "dataset", explode(lit([dataset.name for dataset in MARKET_DATASETS]))
    ).withColumns(
        {
            "year": year,
            "month": month,
            "file_name": format_month_file_name(year, month, col("dataset")),
        }
    )
    daily_deliveries = files.groupBy("file_name", "day").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    latest = F.max(when(col("day") <= col("as_of"), col("delivered_at")))
    return (
        due_files.join(daily_deliveries, "file_name", "left")
        .groupBy(due_files.columns)
        .agg(latest.alias("newest_delivery"))
    )


def restatement_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the generation values that loading the latest valid deliveries would add, remove or change."""
    tables = Warehouse(spark, warehouse)
    months, delivered = _delivered_generation(tables)
    stored = tables.read("generation").join(months, ["year", "month"], "left_semi")

    keys = ["year", "month", *MARKET_SERIES, "datetime"]
    revisions = stored.select(
        *keys, revision_struct(GENERATION.measure).alias("old")
    ).unionByName(
        delivered.select(*keys, revision_struct(GENERATION.measure).alias("new")),
        allowMissingColumns=True,
    )
    latest = (
        revisions.dropna(subset=keys)
        .groupBy(keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    old, new = col("old.value"), col("new.value")
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(~old.eqNullSafe(new), "changed")
    )
    changes = latest.select(
        *keys,
        change_type.alias("change"),
        old.alias("old_value"),
        new.alias("new_value"),
    )
    return changes.dropna(subset=["change"])


def market_staging_csv(
    spark: SparkSession, warehouse: str, export_dir: str | None = None
) -> DataFrame:
    """Export each month's latest valid generation delivery as bulk-load CSV, and read it back."""
    _, delivered = _delivered_generation(Warehouse(spark, warehouse))
    with new_export(spark, export_dir, "generation_staging") as path:
        write_market_csv(delivered, GENERATION, path)
    return read_market_csv(spark, GENERATION, path)


def _stored_runs(tables: Warehouse) -> DataFrame:
    return (
        tables.read("forecasts")
        .select(col("time_of_prediction").alias("run"))
        .distinct()
    )


def _delivered_generation(tables: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the months with a valid generation delivery, and the rows of each month's latest valid delivery."""
    files = tables.received("market_files").filter(
        parse_month_file_name(col("file_name"))["table_name"] == GENERATION.table
    )
    lines = materialize_lines(parse_market_files(files))
    latest_deliveries = materialize(latest_valid_deliveries(lines), "deliveries")
    rows = to_table_rows(
        filter_valid_lines(lines).join(latest_deliveries, DELIVERY_KEY, "left_semi"),
        GENERATION,
    )
    return (
        latest_deliveries.selectExpr("file_year AS year", "file_month AS month"),
        rows,
    )
