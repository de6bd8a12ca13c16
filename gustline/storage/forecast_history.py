"""Query and maintain the run history in the forecast table. Only recent partitions are read or rewritten."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gustline.functions.times import as_utc, is_any_of, lead_hours, time_literal
from gustline.operators.retention import RetentionPolicy, is_retained
from gustline.storage.table import BatchId, Partition
from gustline.storage.warehouse import Warehouse


def lead_one_history(warehouse: Warehouse, since: datetime | None = None) -> DataFrame:
    """Return the lead-1 rows, optionally only those valid after `since`, using partition pruning."""
    first_month = _month_of(as_utc(since) - timedelta(hours=2)) if since else 0

    def select_partitions(partitions: set[Partition]) -> list[Partition]:
        lead_one = [
            (month, level)
            for month, level in partitions
            if month and int(level) == RetentionPolicy.LEAD_ONE
        ]
        return [
            (month, level) for month, level in lead_one if int(month) >= first_month
        ]

    rows = warehouse.read("forecasts", select_partitions).filter(lead_hours() == 1)
    return (
        rows.filter(col("forecast_timestamp") > time_literal(since)) if since else rows
    )


def latest_run_rows(warehouse: Warehouse) -> DataFrame:
    """Return all rows of the latest stored run, reading only the latest month's partitions."""
    recent_df = warehouse.read("forecasts", _last_month_partitions)
    run_col = col("time_of_prediction")
    return recent_df.filter(run_col == recent_df.agg(F.max(run_col)).scalar())


def _month_of(run: datetime) -> int:
    return run.year * 100 + run.month


def _last_month_partitions(partitions: set[Partition]) -> list[Partition]:
    latest_month = max((int(month) for month, _ in partitions if month), default=None)
    return [
        (month, level)
        for month, level in partitions
        if month and int(month) == latest_month
    ]


def _partitions_for_runs(
    runs: Collection[datetime], retention: RetentionPolicy = RetentionPolicy.EVERYTHING
) -> set[Partition]:
    return {
        (str(_month_of(run)), str(level.value))
        for run in runs
        for level in RetentionPolicy
        if level <= retention
    }


class ForecastHistory:
    """Looks up, adds and prunes forecast runs using the table's run month and retention partitions."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("forecasts")

    def newest_run(self) -> datetime | None:
        """Return the timestamp of the latest stored run, if any."""
        return (
            self.table.read(_last_month_partitions(self.table.partitions()))
            .agg(F.max("time_of_prediction"))
            .first()[0]
        )

    def stored_runs(self, candidates: Collection[datetime]) -> DataFrame:
        """Return the candidate runs that exist in the table, as a `run` column."""
        return self._runs(_partitions_for_runs(candidates)).filter(
            is_any_of(col("run"), candidates)
        )

    def expiring_runs(self, retention: RetentionPolicy) -> DataFrame:
        """Return the runs with rows that the policy doesn't retain permanently, as a `run` column."""
        return self._runs(self._expiring(retention))

    def add(
        self,
        rows: DataFrame,
        newest_run: datetime | None,
        retention: RetentionPolicy,
        batch: BatchId | None = None,
        replaced_runs: Collection[datetime] = (),
        runs: Collection[datetime] = (),
    ) -> None:
        """Write `rows` in place of `replaced_runs` and prune all runs before `newest_run`, in a single commit.

        `runs` lists the runs in `rows`. It is used to detect a backlog of many months and rebalance it before writing.
        """
        expiring = self._expiring(retention)
        to_rewrite = _partitions_for_runs(replaced_runs).union(
            expiring if self._has_expired(expiring, newest_run) else []
        )
        is_replaced = is_any_of(col("time_of_prediction"), replaced_runs)
        combined_df = rows.union(self.table.read(to_rewrite).filter(~is_replaced))
        retained_df = combined_df.filter(
            is_retained(retention, time_literal(newest_run))
        )
        output_partitions = _partitions_for_runs(
            [*runs, *replaced_runs], retention
        ) | _partitions_for_runs([newest_run] if newest_run else [])
        self.table.replace(
            to_rewrite, self.table.dealt_out(retained_df, output_partitions), batch
        )

    def prune(self, retention: RetentionPolicy) -> None:
        """Delete the rows that have expired under the retention policy."""
        newest_run = self.newest_run()
        if self._has_expired(self._expiring(retention), newest_run):
            self.add(self.table.read([]), newest_run, retention)

    def _expiring(self, retention: RetentionPolicy) -> list[Partition]:
        return [
            (month, level)
            for month, level in self.table.partitions()
            if int(level) > retention
        ]

    def _has_expired(
        self, expiring: list[Partition], newest_run: datetime | None
    ) -> bool:
        is_superseded = col("time_of_prediction") < time_literal(newest_run)
        return (
            bool(expiring)
            and not self.table.read(expiring).filter(is_superseded).isEmpty()
        )

    def _runs(self, partitions: Collection[Partition]) -> DataFrame:
        return (
            self.table.read(partitions)
            .select(col("time_of_prediction").alias("run"))
            .distinct()
        )
