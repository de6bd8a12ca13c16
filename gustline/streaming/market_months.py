"""Incrementally update the three market tables as deliveries arrive."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from gustline.jobs.market_load import quarantine_lines
from gustline.schemas import MARKET_DATASETS, MarketDataset
from gustline.session import map_concurrently, run_concurrently
from gustline.sources.landing import read_landing, stream_landing
from gustline.sources.market_files import (
    DELIVERY_KEY,
    MONTH_KEY,
    is_in_deliveries,
    filter_valid_lines,
    parse_market_files,
    materialize_lines,
    to_market_rows,
    to_table_rows,
)
from gustline.storage.table import BatchId, Partition
from gustline.storage.warehouse import Warehouse
from gustline.streaming.batches import Schedule


def start_month_restatement(
    spark: SparkSession, landing_path: str, warehouse_path: str, schedule: Schedule
) -> StreamingQuery:
    """Start a stream that syncs each delivered month to its latest valid delivery, regardless of arrival order.

    The stream tracks one row per file in `delivered_files` and rewrites a month only when its latest valid delivery
    changes. A delivery can span multiple batches, so a later file may invalidate it. The month then falls back to
    an older delivery, re-read from the landing area, or to the snapshot in `months_before_stream` taken before
    the month's first file was processed.
    """
    warehouse = Warehouse(spark, warehouse_path)
    delivered_files = warehouse.table("delivered_files")

    def process_batch(files: DataFrame, batch: BatchId) -> None:
        batch_label = lit(f"{batch.stream}/{batch.number}")
        lines = materialize_lines(parse_market_files(files))
        months, _ = run_concurrently(
            spark,
            lambda: delivered_files.partitions_of(lines),
            lambda: quarantine_lines(warehouse, lines),
        )
        known_months = delivered_files.partitions()
        _snapshot_initial_rows(
            warehouse,
            [month for month in months if tuple(map(str, month)) not in known_months],
            batch,
        )
        file_summaries = lines.groupBy("file_id", *DELIVERY_KEY, *MONTH_KEY).agg(
            count("fault").alias("faults")
        )
        delivered_files.append(file_summaries.withColumn("batch", batch_label), batch)

        tracked_files = delivered_files.read(months)
        is_prior_batch = col("batch") != batch_label
        restatements = _resolve_latest_deliveries(tracked_files, is_prior_batch)
        if to_reload := [
            month for month in restatements if month.changed and month.has_earlier_files
        ]:
            reloaded_df = read_landing(spark, landing_path).filter(
                is_in_deliveries(to_reload)
            )
            reloaded_df = parse_market_files(reloaded_df).join(
                tracked_files.filter(is_prior_batch), "file_id", "left_semi"
            )
            lines = lines.unionByName(materialize_lines(reloaded_df))
        rows = filter_valid_lines(lines).filter(
            is_in_deliveries([month for month in restatements if month.received_at])
        )
        map_concurrently(
            spark,
            lambda dataset: _apply_restatements(
                warehouse, dataset, restatements, rows, batch
            ),
            MARKET_DATASETS,
        )

    return schedule.start(
        stream_landing(spark, landing_path, schedule.files_per_batch), process_batch
    )


def _snapshot_initial_rows(
    warehouse: Warehouse, months: list[Partition], batch: BatchId
) -> None:
    def read_existing_rows(dataset: MarketDataset) -> DataFrame:
        partitions = [
            (year, month)
            for table_name, year, month in months
            if table_name == dataset.table
        ]
        return to_market_rows(warehouse.table(dataset.table).read(partitions), dataset)

    if months:
        first, second, third = map_concurrently(
            warehouse.spark, read_existing_rows, MARKET_DATASETS
        )
        warehouse.table("months_before_stream").replace(
            months, first.union(second).union(third), batch
        )


def _resolve_latest_deliveries(files: DataFrame, is_prior_batch: Column) -> list[Row]:
    """Return the months affected by this batch, with the `received_at` of their latest valid delivery, or null.

    A month is affected if its latest valid delivery has `changed` or has received additional files.
    """
    deliveries = files.groupBy(*DELIVERY_KEY, *MONTH_KEY).agg(
        (F.sum("faults") == 0).alias("is_sound"),
        (F.sum(when(is_prior_batch, col("faults"))) == 0).alias("was_sound"),
        bool_or(is_prior_batch).alias("has_earlier_files"),
        bool_or(~is_prior_batch).alias("has_new_files"),
    )
    months = deliveries.groupBy("file_name", *MONTH_KEY).agg(
        F.max(
            when(
                col("is_sound"),
                struct("received_at", "has_earlier_files", "has_new_files"),
            )
        ).alias("now"),
        F.max(when(col("was_sound"), col("received_at"))).alias("before"),
    )
    months = months.select("*", "now.*").withColumn(
        "changed", ~col("received_at").eqNullSafe(col("before"))
    )
    return months.filter(col("changed") | col("has_new_files")).collect()


def _apply_restatements(
    warehouse: Warehouse,
    dataset: MarketDataset,
    restatements: list[Row],
    rows: DataFrame,
    batch: BatchId,
) -> None:
    if months := [month for month in restatements if month.table_name == dataset.table]:
        to_replace = [
            (month.file_year, month.file_month) for month in months if month.changed
        ]
        to_restore = [
            (dataset.table, month.file_year, month.file_month)
            for month in months
            if not month.received_at
        ]
        snapshot_df = warehouse.table("months_before_stream").read(to_restore)
        combined_df = to_table_rows(rows, dataset).union(
            to_table_rows(snapshot_df, dataset)
        )
        warehouse.table(dataset.table).replace(to_replace, combined_df, batch)
