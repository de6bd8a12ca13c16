"""Deployed neural networks, stored as tables.

Each network has one row of weights per station and per unit. Scoring reads these as ordinary DataFrames (`inference`),
so model size is limited by the cluster rather than by a single process.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from gustline.features.feature_sets import FeatureSet
from gustline.features.scoring import ModelInput
from gustline.models.examples import Examples
from gustline.models.inference import predict_from_sums
from gustline.models.network import InvalidNetworkError, Layer, Network, as_matrix
from gustline.models.products import (
    MAX_NARROW_LAYER_UNITS,
    partial_products,
    summed_products,
)
from gustline.models.transfer import collect_by_zone
from gustline.operators.ordering import number_rows_by_group
from gustline.schemas import (
    FORECAST_COLUMNS,
    MODEL_FEATURES,
    MODEL_LAYERS,
    ZONES,
    enforce_schema,
)
from gustline.session import map_concurrently, run_concurrently
from gustline.storage.editions import VersionedFolder
from gustline.storage.folder import Folder

# Writers buffer a full row group and readers decode up to one at a time, so wide weight rows need small row groups.
_PARQUET_OPTIONS = {"parquet.block.size": 2 << 20, "parquet.enable.dictionary": False}

_FEATURE_SETS_FILE = "feature_sets.json"


def deployment_versions(spark: SparkSession, model_dir: str) -> VersionedFolder:
    """Return the versioned folder holding the models deployed to `model_dir`."""
    return VersionedFolder(spark, f"{model_dir}/deployed")


@dataclass(frozen=True)
class DeployedModels:
    """Per-zone models. `features` holds the scalers and input weights, and `layers` the remaining parameters.

    Zones missing from `feature_sets` default to power features only.
    """

    features: DataFrame
    layers: DataFrame
    feature_sets: Mapping[str, FeatureSet] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DeployedModels":
        """Load the latest deployed version, falling back to the two tables directly under `model_dir`."""
        version_dir = Folder(
            spark, deployment_versions(spark, model_dir).latest() or model_dir
        )
        feature_set_names = (
            json.loads(version_dir.read(_FEATURE_SETS_FILE))
            if version_dir.holds(_FEATURE_SETS_FILE)
            else {}
        )
        return cls(
            spark.read.schema(MODEL_FEATURES).parquet(
                version_dir / "model_features.parquet"
            ),
            spark.read.schema(MODEL_LAYERS).parquet(
                version_dir / "model_layers.parquet"
            ),
            {zone: FeatureSet(name) for zone, name in feature_set_names.items()},
        )

    def save(self, model_dir: str, **audit_tables: DataFrame) -> None:
        """Atomically deploy the models and any audit tables as a new version under `model_dir`."""
        spark = self.features.sparkSession
        tables = {
            "model_features": enforce_schema(self.features, MODEL_FEATURES),
            "model_layers": enforce_schema(self.layers, MODEL_LAYERS),
            **audit_tables,
        }
        writers = {
            name: df.write.options(**_PARQUET_OPTIONS) for name, df in tables.items()
        }
        with deployment_versions(spark, model_dir).new() as version_dir:
            map_concurrently(
                spark,
                lambda name: writers[name].parquet(f"{version_dir}/{name}.parquet"),
                writers,
            )
            Folder(spark, version_dir).publish(
                _FEATURE_SETS_FILE, json.dumps(dict(self.feature_sets)).encode()
            )

    def replacing(
        self, zones: Collection[str], replacements: "DeployedModels"
    ) -> "DeployedModels":
        """Return a copy with the models for `zones` taken from `replacements`."""
        is_replaced = col("zone").isin(*zones)
        return DeployedModels(
            self.features.filter(~is_replaced).unionByName(
                replacements.features.filter(is_replaced)
            ),
            self.layers.filter(~is_replaced).unionByName(
                replacements.layers.filter(is_replaced)
            ),
            {
                zone: (replacements if zone in zones else self).feature_set(zone)
                for zone in ZONES
            },
        )

    def feature_set(self, zone: str) -> FeatureSet:
        """Return the feature set used by a zone's model."""
        return self.feature_sets.get(zone, FeatureSet.POWER)

    def sizes(self) -> dict[str, tuple[int, ...]]:
        """Return the input and layer sizes for each zone that has both features and layers, without reading weights."""
        zone_layers = self.layers.select("zone", "layer").union(
            self.features.select("zone", lit(0))
        )
        counts = sorted(
            zone_layers.filter(col("zone").isin(*ZONES))
            .groupBy("zone", "layer")
            .count()
            .collect()
        )
        sizes = {}
        for zone, rows in groupby(counts, lambda row: row.zone):
            _, layer_indices, layer_sizes = zip(*rows)
            if layer_indices[0] == 0 and len(layer_sizes) > 1:
                if layer_indices[-1] >= len(layer_sizes) or layer_sizes[-1] != 1:
                    raise InvalidNetworkError(
                        f"the layers of {zone} must count from 1 without gaps and end in one unit"
                    )
                sizes[zone] = layer_sizes
        return sizes

    def forecast(self, series: ModelInput) -> DataFrame:
        """Return the `forecast` in MW for each `zone` and `ts` in the series, or null where an input is missing."""
        return self._outputs(
            partial(self._inputs, series), series.time_count, series.by
        )

    def predict(self, examples: Examples, prediction_column: str) -> DataFrame:
        """Return the examples' labels with predictions in `prediction_column`, or null where there is no prediction.

        As in `forecast`, tasks read weights and scalers from their tables, so no process holds a whole network.
        """
        outputs = self._outputs(
            examples.standardized_cells, examples.features.rows.count
        )
        predictions = examples.labels.join(
            outputs.withColumnRenamed("forecast", prediction_column),
            ["zone", "ts"],
            "left",
        )
        return predictions.select(*examples.labels.columns, prediction_column)

    def scalers(self) -> DataFrame:
        """Return the scalers in the model directory's schema, with each zone's features indexed in name order."""
        numbered = number_rows_by_group(
            self.features.drop("weights"), ["zone"], ["feature"]
        ).drop("group_size")
        return numbered.withColumns(
            {
                "position": col("position").cast("int"),
                "value_count": lit(None).cast("bigint"),
            }
        )

    def networks(self) -> dict[str, Network]:
        """Collect each zone's full network for further training, with its inputs sorted by feature name."""

        def build_network(table: pa.Table) -> Network:
            inputs = table.filter(pc.field("feature").is_valid()).sort_by("feature")
            (_, biases), *remaining_layers = parse_layers(
                table.filter(pc.field("layer").is_valid())
            )
            return Network.of(
                [(as_matrix(inputs["weights"]), biases), *remaining_layers]
            ).narrowed()

        parameters = self.features.drop("mean", "std").unionByName(
            self.layers, allowMissingColumns=True
        )
        return {
            zone: build_network(table)
            for zone, table in collect_by_zone(parameters, _weight_bytes())
        }

    def _outputs(
        self,
        join_values: Callable[[DataFrame], DataFrame],
        count_timestamps: Callable[[], int],
        group_by: Sequence[str] = (),
    ) -> DataFrame:
        """Compute `forecast` per `group_by`, `zone` and `ts`. `join_values` adds each feature's `value` per `ts`."""
        keys = [*group_by, "ts"]
        columns = [*group_by, "zone", "ts", "forecast"]
        num_timestamps, sizes = run_concurrently(
            self.features.sparkSession, count_timestamps, self.sizes
        )
        features, layers = (
            df.filter(col("zone").isin(*sizes)) for df in (self.features, self.layers)
        )
        if not sizes:
            return (
                join_values(features)
                .withColumnRenamed("value", "forecast")
                .select(columns)
            )
        if (
            max(layer_sizes[1] for layer_sizes in sizes.values())
            <= MAX_NARROW_LAYER_UNITS
        ):
            sums = summed_products(join_values(features), keys)
        else:
            sums = partial_products(
                join_values(features.drop("weights")),
                features,
                keys,
                num_timestamps,
                sizes,
            )
        return predict_from_sums(sums, layers, keys, num_timestamps, sizes).select(
            columns
        )

    def _inputs(self, series: ModelInput, features: DataFrame) -> DataFrame:
        """Return one row per feature and timestamp, with the input `value` for that zone's model."""
        parts = [
            series.inputs(features.filter(col("zone").isin(zones)), feature_set).drop(
                "filled"
            )
            for feature_set in FeatureSet
            if (
                zones := [
                    zone for zone in ZONES if self.feature_set(zone) == feature_set
                ]
            )
        ]
        return reduce(DataFrame.union, parts)


def parse_layers(units: pa.Table) -> list[Layer]:
    """Convert one zone's rows of the layer table to weights and biases. The first layer has only biases."""
    units = units.sort_by([("layer", "ascending"), ("unit", "ascending")])
    layers = (
        units.filter(pc.field("layer") == layer_index)
        for layer_index in units["layer"].unique()
    )
    return [
        (as_matrix(layer["weights"]).T, layer["bias"].to_numpy()) for layer in layers
    ]


def pivot_by_zone(forecasts: DataFrame) -> DataFrame:
    """Pivot the output of `DeployedModels.forecast` to one column per zone."""
    keys = [name for name in forecasts.columns if name not in ("zone", "forecast")]
    return forecasts.groupBy(*keys).agg(
        *(
            F.max(when(col("zone") == zone, col("forecast"))).alias(column)
            for zone, column in FORECAST_COLUMNS.items()
        )
    )


def _weight_bytes() -> Column:
    return 8 * (size("weights") + 1)
