"""Scoring inputs for the deployed models: recent history plus the full latest run, at quarter-hour resolution.

Preprocessing differs between scoring and training: in scoring, timestamps aren't shifted back an hour, missing power
is interpolated rather than treated as zero, and longer gaps are filled. The deployed models have always been scored
this way (`ScoringSeries`). `SeriesLikeTraining` applies the training preprocessing instead.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    inline,
    isnull,
    least,
    lit,
    min_by,
    try_divide,
    when,
)

from gustline.features.feature_sets import FeatureSet
from gustline.features.training_set import TRAINING_FILL_LIMIT
from gustline.features.wind import (
    aggregate_hourly_wind,
    filter_listed_stations,
    to_power_points,
    with_direction,
)
from gustline.features.zones import build_generation_grid
from gustline.functions.names import (
    POWER_SUFFIX,
    explode_zones,
    series_name,
    extract_station_id,
)
from gustline.functions.numeric import z_score, to_hundredths
from gustline.functions.physics import usable_power
from gustline.functions.times import (
    HOUR,
    QUARTER_HOUR,
    QUARTERS_PER_HOUR,
    floor_time,
    lead_hours,
    slot,
    time_literal,
)
from gustline.operators.filling import interpolate_shortest_arc, linear
from gustline.operators.grids import (
    Grid,
    ObservedGrid,
    QuarterHourGrid,
    link_consecutive_values,
    materialize_spans,
    explode_spans,
)
from gustline.session import lent_settings
from gustline.storage.forecast_history import lead_one_history, latest_run_rows
from gustline.storage.scratch import materialize
from gustline.storage.warehouse import Warehouse

# Exclusive lower bound for the history.
HISTORY_START = datetime(2020, 5, 10)

# Maximum number of quarter-hours interpolated per gap during scoring: enough to cover one missing hourly value.
SCORING_FILL_LIMIT = 7

# The history's grouping key is nearly unique, so an aggregation task holds its entire input in memory, at many times
# the on-disk size. Small partitions keep memory bounded regardless of the number of stations and hours.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def aggregate_quarter_hour_power(
    forecasts: DataFrame, listed_stations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the listed stations' forecasts to one power `value` per `by` group, `series` and quarter-hour `ts`.

    Duplicate rows are averaged, then the earliest non-null value in each quarter-hour is used. `on_the_hour` flags
    groups with a row exactly on the hour, and `dd` is the minimum direction of those rows.
    """
    valid_time = col("forecast_timestamp")
    grouped = forecasts.filter(valid_time.isNotNull()).groupBy(
        *by, "stationid", valid_time
    )
    means = grouped.agg(avg(usable_power()).alias("vw"), F.min("dd").alias("dd"))

    on_the_hour = floor_time(valid_time, HOUR) == valid_time
    return (
        filter_listed_stations(means, listed_stations)
        .groupBy(
            *by,
            series_name(POWER_SUFFIX).alias("series"),
            floor_time(valid_time, QUARTER_HOUR).alias("ts")
        )
        .agg(
            min_by("vw", when(col("vw").isNotNull(), valid_time)).alias("value"),
            F.min(when(on_the_hour, col("dd"))).alias("dd"),
            bool_or(on_the_hour).alias("on_the_hour"),
        )
    )


def load_scoring_power(
    warehouse: Warehouse, since: datetime = HISTORY_START
) -> DataFrame:
    """Apply `aggregate_quarter_hour_power` to the history and latest run. That run's lead-1 rows appear in both."""
    forecasts = lead_one_history(warehouse, since).union(latest_run_rows(warehouse))
    return aggregate_quarter_hour_power(forecasts, warehouse.read("listed_stations"))


def fill_scoring_gaps() -> Column:
    """Return the gap-filling expression for scoring: interpolate short gaps and fill remaining nulls with zero."""
    return coalesce(linear(SCORING_FILL_LIMIT), lit(0.0))


class ModelInput(ABC):
    """Station wind data at the timestamps to forecast, grouped by the `by` columns."""

    by: tuple[str, ...] = ()

    def inputs(self, model_features: DataFrame, feature_set: FeatureSet) -> DataFrame:
        """Return each row of `model_features` at each `ts` with its scaled `value`. All must belong to `feature_set`.

        Missing values are imputed with the mean. Features with no series are omitted, since they would contribute 0.
        """
        values = feature_set.values(col("value"), col("dd"))
        exploded = inline(
            arrays_zip(feature_set.names(col("stationid")), values)
        ).alias("feature", "value")
        cells = self.winds(directed=feature_set != FeatureSet.POWER).select(
            *self.by, "ts", exploded
        )
        scaled_value = z_score(
            to_hundredths(col("value")), col("mean"), col("std")
        ).alias("value")
        return cells.join(model_features, "feature").select(
            *self.by, "ts", *model_features.columns, scaled_value
        )

    @abstractmethod
    def winds(self, directed: bool) -> DataFrame:
        """Return the gap-filled power `value` per `stationid` and `ts`, plus the direction `dd` if `directed`."""

    @abstractmethod
    def time_count(self) -> int:
        """Return the approximate number of timestamps across all `by` groups, used to size scoring tasks."""


@dataclass(frozen=True)
class ScoringSeries(ModelInput):
    """Station power as `spans` on a shared `grid`, built from the `points` returned by `aggregate_quarter_hour_power`.

    Models are scored at every grid timestamp, or only at the positions in `wanted` if it is set.
    """

    points: DataFrame
    grid: QuarterHourGrid
    spans: DataFrame
    wanted: DataFrame | None = None

    @classmethod
    def of(cls, power: DataFrame, by: Sequence[str] = ()) -> "ScoringSeries":
        """Align the output of `aggregate_quarter_hour_power` to a grid covering its time range, one per `by` group."""
        indexed_power = power.withColumn("position", slot(col("ts"), QUARTER_HOUR))
        with lent_settings(power.sparkSession, _SMALL_PARTITION_CONF):
            links = materialize_spans(
                link_consecutive_values(indexed_power, [*by, "series"]), "scoring-links"
            )
        extents = (
            links.filter("long")
            .groupBy(*by)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        grid = QuarterHourGrid(materialize(extents, "scoring-extents"), tuple(by))
        return cls(power, grid, grid.cover(links))

    @property
    def by(self) -> tuple[str, ...]:
        return self.grid.by

    def at_full_hours(self) -> "ScoringSeries":
        """Return a copy that is scored only at on-the-hour timestamps where at least one station has a row."""
        hours = (
            self.grid.locate(self.points.filter("on_the_hour"))
            .select(*self.by, "position")
            .distinct()
        )
        return replace(self, wanted=materialize(hours, "scoring-times"))

    def cells(self, fill_expr: Column) -> DataFrame:
        """Return one row per `series` and `ts`, with `value` computed by `fill_expr`."""
        return self.grid.cells(self._scored(self.spans)).select(
            *self.by, "ts", "series", fill_expr.alias("value")
        )

    def winds(self, directed: bool) -> DataFrame:
        cells = self.cells(fill_scoring_gaps())
        keys = [*self.by, "series"]
        if directed:
            points = self.points.withColumn("value", col("dd"))
            directions = self.grid.fill(
                points, keys, interpolate_shortest_arc(QUARTERS_PER_HOUR)
            )
            cells = cells.join(
                directions.withColumnRenamed("value", "dd").hint("merge"),
                [*keys, "ts"],
                "left",
            )
        return cells.withColumn(
            "stationid", extract_station_id(col("series"), POWER_SUFFIX)
        )

    def time_count(self) -> int:
        return self.grid.time_count() if self.wanted is None else self.wanted.count()

    def inputs(
        self, model_features: DataFrame, feature_set: FeatureSet = FeatureSet.POWER
    ) -> DataFrame:
        """Return scaled model inputs. For `POWER`, `value` is rounded after scaling and `filled` flags imputed values.

        A power feature that has no series or can't be scaled is imputed with the zone's minimum scaled value.
        Features are joined to their series before the spans are exploded, to avoid shuffling dense rows.
        """
        if feature_set != FeatureSet.POWER:
            return super().inputs(model_features, feature_set)
        by = list(self.by)
        spans = self.spans.withColumnRenamed("series", "feature")

        def scale(power: Column) -> Column:
            return to_hundredths(try_divide(power - col("mean"), col("std")))

        # Scaling is monotonic, so a feature's minimum scaled value comes from the min or max of its series. The limit
        # is safe because a span has no new values after its start, the interpolated values and the first zero fill.
        extremes = (
            explode_spans(spans, limit=SCORING_FILL_LIMIT + 2)
            .groupBy(*by, "feature")
            .agg(
                F.min(fill_scoring_gaps()).alias("calmest"),
                F.max(fill_scoring_gaps()).alias("windiest"),
            )
        )
        features = self.grid.extents.withColumn("zone", explode_zones()).join(
            model_features, "zone"
        )
        features = features.join(extremes, [*by, "feature"], "left")
        min_scaled = least(scale(col("calmest")), scale(col("windiest")))
        features = materialize(
            features.withColumn("least", min_scaled), "scoring-features"
        )

        valid = (
            features.dropna(subset=["least"])
            .drop("first", "last")
            .join(self._scored(spans), [*by, "feature"])
        )
        fill_values = features.groupBy(*by, "zone").agg(
            F.min("least").alias("stand_in")
        )
        missing = features.filter(isnull("least")).join(fill_values, [*by, "zone"])
        missing = self._scored(missing.withColumn("long", lit(True)))

        def densify(
            feature_spans: DataFrame, value: Column, is_imputed: bool
        ) -> DataFrame:
            columns = (
                *by,
                "ts",
                *model_features.columns,
                value.alias("value"),
                lit(is_imputed).alias("filled"),
            )
            return self.grid.cells(feature_spans).select(*columns)

        return densify(valid, scale(fill_scoring_gaps()), False).union(
            densify(missing, col("stand_in"), True)
        )

    def _scored(self, spans: DataFrame) -> DataFrame:
        """Restrict spans to the positions in `wanted`, if it is set."""
        if self.wanted is None:
            return spans
        cells = explode_spans(spans).join(
            self.wanted, [*self.by, "position"], "left_semi"
        )
        return cells.withColumnRenamed("position", "first").withColumns(
            {"last": col("first"), "long": lit(False)}
        )


@dataclass(frozen=True)
class SeriesLikeTraining(ModelInput):
    """Station wind data from `since` onward, with the same preprocessing as training.

    At timestamps on the training `grid`, values come from the lead-1 `history` and match the training set. All other
    quarter-hours, mainly future ones, apply the same rules to `outlook`, which is the history plus the latest run.
    """

    since: datetime
    grid: ObservedGrid
    history: DataFrame
    outlook: DataFrame

    @classmethod
    def of(
        cls, warehouse: Warehouse, since: datetime = HISTORY_START
    ) -> "SeriesLikeTraining":
        """Load from a warehouse, reading only the history that can affect values from `since` onward."""
        grid = build_generation_grid(warehouse)
        stations = warehouse.read("listed_stations")
        lookback = (
            grid.times.filter(col("ts") < time_literal(since))
            .orderBy(desc("ts"))
            .limit(TRAINING_FILL_LIMIT)
        )
        history = lead_one_history(
            warehouse, min((row.ts for row in lookback.collect()), default=since)
        )
        future = latest_run_rows(warehouse).filter(lead_hours() > 1)
        return cls(
            since,
            grid,
            aggregate_hourly_wind(history, stations),
            aggregate_hourly_wind(history.union(future), stations),
        )

    def winds(self, directed: bool) -> DataFrame:
        def fill_gaps(grid: Grid, wind: DataFrame) -> DataFrame:
            cells = grid.fill(
                to_power_points(wind), ["stationid"], linear(TRAINING_FILL_LIMIT)
            )
            cells = cells.filter(col("ts") >= time_literal(self.since))
            return with_direction(cells, wind) if directed else cells

        off_grid = fill_gaps(QuarterHourGrid.covering(self.outlook), self.outlook).join(
            self.grid.times, "ts", "left_anti"
        )
        return fill_gaps(self.grid, self.history).unionByName(off_grid)

    def time_count(self) -> int:
        observed = self.grid.times.filter(col("ts") >= time_literal(self.since))
        return max(
            observed.count(), QuarterHourGrid.covering(self.outlook).time_count()
        )


def load_model_input(
    warehouse: Warehouse, since: datetime = HISTORY_START, like_training: bool = False
) -> ModelInput:
    """Load the history and latest run with scoring preprocessing, or training preprocessing if `like_training`."""
    return (
        SeriesLikeTraining.of(warehouse, since)
        if like_training
        else ScoringSeries.of(load_scoring_power(warehouse, since))
    )
