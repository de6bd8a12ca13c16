"""The 15-minute training set: zone generation, capacity and station power aligned to the generation timestamps."""

from dataclasses import dataclass, replace
from enum import IntEnum
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    transform,
    when,
    zip_with,
)

from gustline.features.feature_sets import FeatureSet
from gustline.features.wind import (
    get_full_hour_directions,
    load_hourly_wind,
    to_power_points,
)
from gustline.features.zones import (
    get_latest_area_values,
    get_capacity_as_of,
    get_recent_capacity,
)
from gustline.functions.names import POWER_SUFFIX, extract_station_id
from gustline.functions.numeric import to_hundredths
from gustline.functions.times import QUARTERS_PER_HOUR
from gustline.operators.filling import (
    interpolate_shortest_arc,
    forward_fill,
    linear,
    no_fill,
)
from gustline.operators.grids import (
    GATHERED_CELLS,
    ObservedGrid,
    assemble_vectors,
    link_consecutive_values,
    materialize_spans,
    explode_spans,
)
from gustline.operators.matrix import Matrix, collect_ordered_list
from gustline.operators.ordering import number_rows
from gustline.schemas import GENERATION, ZONE_MAPCODES
from gustline.storage.scratch import materialize
from gustline.storage.warehouse import Warehouse

# Maximum number of grid rows to interpolate per gap in a station's power series for training.
TRAINING_FILL_LIMIT = 4

# Number of target and capacity columns, which precede the feature columns.
_LEADING_COLUMN_COUNT = 2 * len(ZONE_MAPCODES)


class SeriesKind(IntEnum):
    """The role of a series in the models, in training set column order."""

    TARGET = 0
    CAPACITY = 1
    FEATURE = 2


@dataclass(frozen=True)
class TrainingSetRules:
    """Rules for filling gaps and excluding timestamps from training.

    `fill_targets` forward-fills missing zone generation, which creates synthetic labels. A timestamp is
    dropped as sparse if the fraction of non-null series is below `coverage`. The latest `tail` remaining
    timestamps are also dropped, because zones report late and their last day is mostly missing.
    """

    coverage: Fraction = Fraction(3000, 3221)
    tail: int = 96
    fill_targets: bool = True

    def value(self) -> Column:
        """Return the gap-filling expression, which selects a fill method by series kind."""
        target_fill = forward_fill() if self.fill_targets else no_fill()
        return when(col("kind") == SeriesKind.TARGET.value, target_fill).otherwise(
            linear(TRAINING_FILL_LIMIT)
        )

    def filled(self, spans: DataFrame) -> DataFrame:
        """Explode spans into one gap-filled `value` per series and grid `position`."""
        return (
            explode_spans(spans)
            .withColumn("value", self.value())
            .drop("start", "start_value", "stop", "stop_value")
        )


@dataclass(frozen=True)
class TrainingSet:
    """All series as `spans`, with each grid timestamp's status in `verdicts`: 'kept', 'sparse' or 'tail'."""

    spans: DataFrame
    verdicts: DataFrame
    rules: TrainingSetRules

    @classmethod
    def build(
        cls, warehouse: Warehouse, rules: TrainingSetRules = TrainingSetRules()
    ) -> "TrainingSet":
        """Extract targets and features from the warehouse and align them."""
        power = to_power_points(load_hourly_wind(warehouse))
        generation = materialize(
            get_latest_area_values(warehouse.read("generation"), GENERATION), "output"
        )
        return cls.align(power, generation, warehouse.read("capacity_lines"), rules)

    @classmethod
    def align(
        cls,
        power: DataFrame,
        generation: DataFrame,
        capacity_lines: DataFrame,
        rules: TrainingSetRules = TrainingSetRules(),
    ) -> "TrainingSet":
        """Align station power (`series`, `ts`, `value`) to the timestamps of generation (`mapcode`, `ts`, `value`)."""
        grid = ObservedGrid.of(generation)
        # Add a null placeholder so that every zone has a series, even if it never reported.
        mapcodes = list(ZONE_MAPCODES.values())
        placeholders = generation.sparkSession.range(1, numPartitions=1).select(
            explode(lit(mapcodes)).alias("mapcode")
        )
        targets = generation.filter(col("mapcode").isin(mapcodes)).unionByName(
            placeholders, allowMissingColumns=True
        )
        capacity_shares = get_capacity_as_of(
            grid.times, get_recent_capacity(capacity_lines)
        )
        points = (
            power.select(
                lit(SeriesKind.FEATURE.value).alias("kind"), "series", "ts", "value"
            )
            .union(
                targets.select(lit(SeriesKind.TARGET.value), "mapcode", "ts", "value")
            )
            .union(
                capacity_shares.select(
                    lit(SeriesKind.CAPACITY.value), "zone", "ts", "share"
                )
            )
        )
        spans = materialize_spans(
            grid.spans(points, ["kind", "series"]), "training-spans"
        )
        return cls(
            spans,
            materialize(_validate_timestamps(spans, grid, rules), "training-times"),
            rules,
        )

    def series(self, kind: SeriesKind | None = None) -> DataFrame:
        """Return the `kind` and name of every `series`, optionally filtered by kind."""
        return (
            self._spans_of(kind)
            .filter(col("long") & col("start").isNull())
            .select("kind", "series")
        )

    def exact_cells(self, kind: SeriesKind | None = None) -> DataFrame:
        """Return the unrounded `value` of each series at each kept `ts`, or null if missing."""
        valid_times = self.verdicts.filter(col("verdict") == "kept").select(
            "position", "ts"
        )
        return valid_times.join(
            self.rules.filled(self._spans_of(kind)), "position"
        ).drop("position")

    def cells(self, kind: SeriesKind | None = None) -> DataFrame:
        """Return the cells rounded to two decimals, as used for storage and training."""
        return self.exact_cells(kind).withColumn("value", to_hundredths(col("value")))

    def joined_with(self, series_attributes: DataFrame) -> "TrainingSet":
        """Return a copy joined with per-series attributes. Joining at the span level avoids shuffling cells."""
        return replace(self, spans=self.spans.join(series_attributes, "series"))

    def matrix(self) -> Matrix:
        """Pivot to wide format: four targets, four capacities, then the features sorted by name."""
        columns = self._columns()
        cells = self.joined_with(columns.select("series", "column")).cells()
        rows = cells.groupBy("ts").agg(
            collect_ordered_list("value", ["column"]).alias("values")
        )
        return Matrix(rows, columns.select(col("column").alias("position"), "series"))

    def beside_directions(
        self, wind: DataFrame, materialize_rows: bool = True
    ) -> Matrix:
        """Return the unrounded wide matrix with station `directions`, interpolated from the hourly `dd` in `wind`.

        Power and direction spans are exploded in the same task. If `materialize_rows` is false, rows are recomputed for
        each consumer, but in timestamp order, which moves far less data than materializing and sorting them.
        """
        columns = self._columns()
        valid_times = self.verdicts.filter(col("verdict") == "kept").select(
            "position", "ts"
        )
        width, (min_position, max_position) = (
            columns.count(),
            valid_times.agg(F.min("position"), F.max("position")).first(),
        )
        origin, length = (
            (0, 0)
            if min_position is None
            else (min_position, max_position - min_position + 1)
        )

        station_id = extract_station_id(col("series"), POWER_SUFFIX).alias("stationid")
        stations = columns.filter(col("kind") == SeriesKind.FEATURE.value).select(
            station_id, "column"
        )
        direction_spans = _build_direction_spans(
            wind.join(broadcast(stations), "stationid"), valid_times
        )
        spans = self.joined_with(broadcast(columns.select("series", "column"))).spans
        spans = spans.unionByName(
            direction_spans.withColumn("column", col("column") + width),
            allowMissingColumns=True,
        )
        fill_expr = when(col("column") < width, self.rules.value()).otherwise(
            interpolate_shortest_arc(QUARTERS_PER_HOUR)
        )

        vectors = assemble_vectors(spans, fill_expr, 2 * width, length, origin).join(
            broadcast(valid_times), "position"
        )
        directions = F.slice("values", width + _LEADING_COLUMN_COUNT + 1, width).alias(
            "directions"
        )
        rows = vectors.select(
            "ts", F.slice("values", 1, width).alias("values"), directions
        )
        if materialize_rows:
            rows = materialize(
                rows, "winds", rows_per_file=max(1, GATHERED_CELLS // max(width, 1))
            )
        return Matrix(
            rows,
            columns.select(col("column").alias("position"), "series"),
            in_order=not materialize_rows,
        )

    @staticmethod
    def matrix_with_direction(wind_matrix: Matrix, feature_set: FeatureSet) -> Matrix:
        """Replace each station's power in a `beside_directions` matrix with the features in `feature_set`."""
        features = zip_with(
            F.slice("values", _LEADING_COLUMN_COUNT + 1, size("values")),
            "directions",
            feature_set.values,
        )
        values = transform(
            concat(F.slice("values", 1, _LEADING_COLUMN_COUNT), flatten(features)),
            to_hundredths,
        )

        column_index = col("position")
        station_id = extract_station_id(col("series"), POWER_SUFFIX)
        names = when(
            column_index >= _LEADING_COLUMN_COUNT, feature_set.names(station_id)
        ).otherwise(array("series"))
        position = (
            column_index
            + greatest(column_index - _LEADING_COLUMN_COUNT, lit(0))
            * (len(feature_set.suffixes) - 1)
            + col("offset")
        )
        expanded_columns = wind_matrix.columns.select(
            column_index, posexplode(names).alias("offset", "series")
        )
        rows = wind_matrix.rows.select("ts", values.alias("values"))
        return Matrix(
            rows,
            expanded_columns.select(position.alias("position"), "series"),
            wind_matrix.in_order,
        )

    def _columns(self) -> DataFrame:
        """Assign each series a `column` index, which is a cheaper sort key for cells than the series name."""
        return number_rows(self.series(), ["kind", "series"]).rows.withColumnRenamed(
            "position", "column"
        )

    def _spans_of(self, kind: SeriesKind | None) -> DataFrame:
        return (
            self.spans if kind is None else self.spans.filter(col("kind") == kind.value)
        )


def _build_direction_spans(wind: DataFrame, times: DataFrame) -> DataFrame:
    """Build spans per `column` and full hour with a direction, covering that hour's 15-minute positions in `times`.

    Directions are interpolated by elapsed time, but `times` may be irregular. Each hour therefore gets one span per
    contiguous run of quarter-hours, with `start` and `stop` shifted so that one position equals one quarter-hour.
    """
    points, grid = get_full_hour_directions(wind)
    links = link_consecutive_values(
        grid.locate(points.filter(col("value").isNotNull())), ["column"]
    )
    links = materialize(links.drop("first", "last", "long"), "direction-links")

    row_index = col("row")
    quarter_index = col("position")
    quarter_hours = grid.locate(times.withColumnRenamed("position", "row")).filter(
        quarter_index.isNotNull()
    )
    quarter_hours = quarter_hours.withColumns(
        {
            "start": quarter_index - pmod(quarter_index, QUARTERS_PER_HOUR),
            "shift": quarter_index - row_index,
        }
    )
    quarter_hours = quarter_hours.withColumn(
        "stretch",
        row_index - row_number().over(Window.partitionBy("start").orderBy(row_index)),
    )
    contiguous_runs = quarter_hours.groupBy("start", "shift", "stretch").agg(
        F.min(row_index).alias("first"), F.max(row_index).alias("last")
    )
    shifted_bounds = {bound: col(bound) - col("shift") for bound in ("start", "stop")}
    return (
        links.join(broadcast(contiguous_runs), "start")
        .withColumns(shifted_bounds)
        .drop("shift", "stretch")
    )


def _validate_timestamps(
    spans: DataFrame, grid: ObservedGrid, rules: TrainingSetRules
) -> DataFrame:
    min_coverage = Fraction(rules.coverage).limit_denominator()
    counts = (
        rules.filled(spans)
        .groupBy("position")
        .agg(count("*").alias("series_count"), count("value").alias("value_count"))
    )
    is_sparse = (
        col("value_count") * min_coverage.denominator
        < col("series_count") * min_coverage.numerator
    )
    tail = counts.filter(~is_sparse).orderBy(desc("position")).limit(rules.tail)
    in_tail = col("position") >= tail.agg(F.min("position")).scalar()
    status = when(is_sparse, "sparse").when(in_tail, "tail").otherwise("kept")
    return grid.with_time(counts).withColumn("verdict", status)
