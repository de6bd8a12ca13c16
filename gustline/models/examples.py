"""The training set as labelled feature vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    size,
    transform,
    try_divide,
    xxhash64,
)

from gustline.features.training_set import SeriesKind, TrainingSet
from gustline.functions.names import mapcode_to_zone
from gustline.functions.numeric import finite
from gustline.models.scaling import scaled_vectors, vector_statistics
from gustline.models.splits import Splitter
from gustline.operators.matrix import Matrix
from gustline.schemas import ZONE_MAPCODES, SchemaMismatchError
from gustline.session import run_concurrently
from gustline.storage.scratch import materialize

# Target and capacity series, which precede the features in a training set.
_ZONE_SERIES = {*ZONE_MAPCODES.values(), *ZONE_MAPCODES}


def extract_zone_labels(targets: DataFrame) -> DataFrame:
    """Convert target cells to `zone`, `ts` and `label`, dropping missing values and replacing infinities with 0."""
    return targets.dropna(subset=["value"]).select(
        mapcode_to_zone(col("series")).alias("zone"),
        "ts",
        coalesce(finite(col("value")), lit(0.0)).alias("label"),
    )


def feature_cells(training_set: TrainingSet) -> DataFrame:
    """Return the station features as `ts`, `series` and `value`, replacing infinities with null."""
    return (
        training_set.cells(SeriesKind.FEATURE)
        .withColumn("value", finite(col("value")))
        .drop("kind")
    )


@dataclass(frozen=True)
class Examples:
    """Per-zone `labels` and per-timestamp `features`. Features are shared by all zones and stored only once."""

    labels: DataFrame
    features: Matrix

    @classmethod
    def of(cls, training_set: TrainingSet) -> "Examples":
        """Create examples from a newly built training set."""
        return cls(
            extract_zone_labels(training_set.cells(SeriesKind.TARGET)),
            _feature_matrix(training_set.matrix()),
        )

    @classmethod
    def of_stored(cls, stored: Matrix) -> "Examples":
        """Create examples from a stored training set in wide format."""
        actual_series = {
            row.series
            for row in stored.columns.filter(
                col("position") < len(_ZONE_SERIES)
            ).collect()
        }
        if actual_series and actual_series != _ZONE_SERIES:
            raise SchemaMismatchError(
                f"a training set begins with {sorted(_ZONE_SERIES)}, not {sorted(actual_series)}"
            )
        zone_matrix = Matrix(
            stored.rows.withColumn("values", F.slice("values", 1, len(_ZONE_SERIES))),
            stored.columns,
        )
        targets = zone_matrix.cells().filter(
            col("series").isin(*ZONE_MAPCODES.values())
        )
        return cls(extract_zone_labels(targets), _feature_matrix(stored))

    def split(self, splitter: Splitter) -> "Examples":
        """Split the labels, and materialize labels and features because fitting reads them several times."""
        labels, vectors = run_concurrently(
            self.labels.sparkSession,
            lambda: materialize(splitter(self.labels).drop("position"), "labels"),
            lambda: materialize(self.features.rows, "vectors"),
        )
        return Examples(labels, Matrix(vectors, self.features.columns))

    def rows(self) -> DataFrame:
        """Join each label to its unscaled `features`."""
        joined = self.labels.join(self.features.rows, "ts")
        return joined.select(*self.labels.columns, col("values").alias("features"))

    def fit_scalers(self) -> DataFrame:
        """Compute `training_statistics` per `zone` and `feature`, including the feature's `position`."""
        stats = vector_statistics(self.features.rows, self.labels).join(
            self.features.columns, "position"
        )
        return stats.withColumnRenamed("series", "feature")

    def standardized(self, scalers: DataFrame) -> DataFrame:
        """Return each label with its `scaled_vectors` and a `checksum` for detecting data changes."""
        df = self.rows().withColumn(
            "checksum", xxhash64(*self.labels.columns, "features")
        )
        return df.withColumns(scaled_vectors(scalers, self.features.columns))

    def standardized_cells(self, scalers: DataFrame) -> DataFrame:
        """Standardize in long format using only joins, returning the scaler rows per `ts` with the scaled `value`.

        Features missing from the examples are always 0, so their cells are omitted. One missing feature per zone is
        kept as a placeholder, so that a model covers every timestamp even if all its stations are missing.
        """
        sources = self.features.columns.selectExpr(
            "series AS feature", "position + 1 AS source"
        )
        missing = (
            scalers.join(sources, "feature", "left_anti")
            .groupBy("zone")
            .agg(F.min("feature").alias("feature"))
        )
        placeholders = scalers.join(missing, ["zone", "feature"]).withColumn(
            "source", lit(0)
        )
        padded_values = concat(array(lit(None).cast("double")), "values")
        cells = self.features.rows.select(
            "ts", posexplode_outer(padded_values).alias("source", "value")
        )
        z_score = finite(try_divide(col("value") - col("mean"), col("std")))
        joined = cells.join(
            scalers.join(sources, "feature").unionByName(placeholders), "source"
        )
        return joined.select(
            *scalers.columns, "ts", coalesce(z_score, lit(0.0)).alias("value")
        )


def _feature_matrix(training_set: Matrix) -> Matrix:
    """Drop targets and capacities from a wide training set and replace infinities with null."""
    offset = len(_ZONE_SERIES)
    values = transform(F.slice("values", offset + 1, size("values")), finite)
    columns = training_set.columns.withColumn(
        "position", col("position") - offset
    ).filter("position >= 0")
    return Matrix(training_set.rows.withColumn("values", values), columns)
