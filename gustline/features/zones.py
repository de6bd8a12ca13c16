"""Data per grid zone: onshore wind generation, its published forecast and installed capacity."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    max_by,
    try_divide,
)

from gustline.functions.names import explode_zones, mapcode_to_zone
from gustline.functions.times import time_literal
from gustline.operators.asof import asof_join
from gustline.operators.grids import ObservedGrid
from gustline.operators.revisions import revision_struct
from gustline.schemas import GENERATION, GENERATION_FORECAST, ZONES, MarketDataset
from gustline.sources.capacity import parse_capacity
from gustline.storage.warehouse import Warehouse

# The training set uses only this many data lines from the end of the capacity file.
RECENT_CAPACITY_LINES = 3


@dataclass(frozen=True)
class AreaSelection:
    """Filter criteria for market rows. Defaults to 15-minute onshore wind in German control areas."""

    since: datetime = datetime(2018, 1, 1)
    resolution: str = "PT15M"
    area_type: str = "CTA"
    production_type: str = "Wind Onshore"
    mapcode_like: str = "DE_%"

    def matches(self) -> Column:
        """Return the criteria as a filter predicate."""
        return (
            (col("datetime") >= time_literal(self.since))
            & (col("resolutioncode") == self.resolution)
            & (col("areatypecode") == self.area_type)
            & (col("productiontype") == self.production_type)
            & col("mapcode").like(self.mapcode_like)
        )


ONSHORE_WIND = AreaSelection()


def get_latest_area_values(
    df: DataFrame, dataset: MarketDataset, selection: AreaSelection = ONSHORE_WIND
) -> DataFrame:
    """Return the latest published `value` per selected `mapcode` and `ts`, with the `row_count` before deduplication."""
    selected = df.filter(selection.matches())
    return selected.groupBy("mapcode", col("datetime").alias("ts")).agg(
        F.max(revision_struct(dataset.measure))["value"].alias("value"),
        count("*").alias("row_count"),
    )


def build_generation_grid(warehouse: Warehouse) -> ObservedGrid:
    """Build the training grid from the timestamps for which any control area reports onshore wind."""
    return ObservedGrid.of(
        get_latest_area_values(warehouse.read(GENERATION.table), GENERATION)
    )


def to_zone_values(area_values: DataFrame) -> DataFrame:
    """Map `get_latest_area_values` output to `zone`, `ts` and `value`, keeping non-null rows of the four zones."""
    return area_values.select(
        mapcode_to_zone(col("mapcode")).alias("zone"), "ts", "value"
    ).dropna()


def with_market_values(
    df: DataFrame, warehouse: Warehouse, how: str = "inner"
) -> DataFrame:
    """Join the `actual` generation and its published `day_ahead` forecast on `zone` and `ts`."""
    for column_name, dataset in (
        ("actual", GENERATION),
        ("day_ahead", GENERATION_FORECAST),
    ):
        zone_values = to_zone_values(
            get_latest_area_values(warehouse.read(dataset.table), dataset)
        )
        df = df.join(
            zone_values.withColumnRenamed("value", column_name), ["zone", "ts"], how
        )
    return df


def get_recent_capacity(capacity_lines: DataFrame) -> DataFrame:
    """Parse the capacity file and return its last `RECENT_CAPACITY_LINES` data lines."""
    return (
        parse_capacity(capacity_lines)
        .orderBy(desc("line_no"))
        .limit(RECENT_CAPACITY_LINES)
    )


def get_capacity_changes(capacity: DataFrame) -> DataFrame:
    """Return `capacity_mw` per `zone` and `valid_from`, with its `share` of the zone's peak capacity.

    Empty cells are ignored. If several lines have the same date, the last one takes precedence.
    """
    capacity_by_zone = create_map(
        *(item for zone in ZONES for item in (lit(zone), col(zone)))
    )
    unpivoted = capacity.select(
        "line_no", "datum", explode(capacity_by_zone).alias("zone", "mw")
    ).dropna()
    changes = unpivoted.groupBy("zone", col("datum").alias("valid_from")).agg(
        max_by("mw", "line_no").alias("capacity_mw"), F.max("mw").alias("greatest")
    )
    peak_capacity = F.max("greatest").over(Window.partitionBy("zone"))
    return changes.withColumn("share", try_divide("capacity_mw", peak_capacity)).drop(
        "greatest"
    )


def get_capacity_as_of(times: DataFrame, capacity: DataFrame) -> DataFrame:
    """Return the `capacity_mw` and `share` in effect for each `ts` and `zone`, using an as-of join."""
    return asof_join(
        times.select("ts", explode_zones().alias("zone")),
        get_capacity_changes(capacity),
        ["zone"],
    )
