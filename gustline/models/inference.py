"""Distributed inference from model tables, without loading a whole network into memory.

The first layer is a tiled matrix multiplication (see `products`). For the remaining layers, each zone's timestamps are
hashed into a few partitions, identified by the `lane` column. Each task reads one sorted stream: the partial sums of
its timestamps, followed by the zone's layers in order. It holds only its activations and one layer at a time, and no
weights pass through the driver.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gustline.models.network import as_matrix, elu, has_elu
from gustline.models.products import (
    to_weight_matrix,
    explode_blocks,
    hash_block_id,
    split_batches_by_key,
    zone_block_id,
)
from gustline.schemas import DOUBLE, TEXT, schema

# Activation memory per partition: seven months of 15-minute data at 1,600 units. Layers are sent once per partition.
LANE_BYTES = 256 << 20

# Memory overhead per timestamp, on top of its activations.
_KEY_BYTES = 256
_TIMESTAMPS_PER_BATCH = 1024

# Sending a layer to a task takes about as long as applying it to this many timestamps.
_MIN_TIMESTAMPS_PER_LANE = 2048

# Layer number assigned to the partial sums so that they sort before all real layers.
_SUMS = 0


def predict_from_sums(
    sums: DataFrame,
    layers: DataFrame,
    keys: Sequence[str],
    num_timestamps: int,
    sizes: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Compute the `forecast` per `zone` and timestamp from the first-layer `sums`. NaN sums give a null forecast.

    `sizes` maps each zone to its input and layer sizes, and `layers` is the layer table for those zones. Partial sums
    are always added in the same order, so a retried task produces identical results.
    """
    zones = list(sizes)
    num_lanes = _lane_count(
        num_timestamps, sizes, sums.sparkSession.sparkContext.defaultParallelism
    )
    output_schema = StructType(
        [*sums.select(*keys).schema, *schema(zone=TEXT, forecast=DOUBLE)]
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        time_keys, activations = None, []
        for layer, group in groupby(
            split_batches_by_key("layer", batches), itemgetter(0)
        ):
            layer_batches = map(itemgetter(1), group)
            if layer == _SUMS:
                time_keys, activations = _accumulate_partial_sums(layer_batches, keys)
            elif activations:
                layer_table = pa.Table.from_batches(layer_batches)
                zone = zones[layer_table["lane"][0].as_py() // num_lanes]
                _apply_layer(activations, layer_table, sizes[zone], layer, zone)
        if activations:
            forecasts = pa.array(np.concatenate(activations)[:, 0], from_pandas=True)
            columns = *time_keys.columns, pa.repeat(zone, len(forecasts)), forecasts
            yield from pa.table(columns, output_schema.names).to_batches()

    sum_rows = sums.withColumnsRenamed({"part": "unit", "sums": "weights"})
    sum_rows = sum_rows.withColumns(
        {"block": hash_block_id(keys, num_lanes), "layer": lit(_SUMS)}
    )
    combined = sum_rows.unionByName(
        layers.withColumn("block", explode_blocks(num_lanes)), allowMissingColumns=True
    )
    combined = combined.withColumn(
        "lane", zone_block_id(zones, num_lanes, col("block"))
    ).drop("zone", "block")
    ordered = combined.repartitionById(
        len(zones) * num_lanes, "lane"
    ).sortWithinPartitions("layer", "unit", *keys)
    return ordered.mapInArrow(predict_partition, output_schema)


def _lane_count(
    num_timestamps: int, sizes: Mapping[str, Sequence[int]], num_cores: int
) -> int:
    """Return the partitions per zone: enough to fit the activations, or more to use idle cores on large inputs."""
    max_units = max(max(zone_sizes[1:]) for zone_sizes in sizes.values())
    min_lanes = math.ceil(num_timestamps * (8 * max_units + _KEY_BYTES) / LANE_BYTES)
    return max(
        1,
        min_lanes,
        min(
            math.ceil(num_cores / len(sizes)),
            num_timestamps // _MIN_TIMESTAMPS_PER_LANE,
        ),
    )


def _accumulate_partial_sums(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> tuple[pa.Table, list[np.ndarray]]:
    """Add up a partition's partial sums in input order, returning the timestamp keys and their batched totals."""
    totals: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for time_key, sums in zip(
            zip(*(batch[key].to_pylist() for key in keys)), as_matrix(batch["weights"])
        ):
            totals[time_key] = totals.get(time_key, 0) + sums
    time_keys = list(totals)
    offsets = range(0, len(time_keys), _TIMESTAMPS_PER_BATCH)
    activations = [
        np.stack(
            [
                totals.pop(time_key)
                for time_key in time_keys[i : i + _TIMESTAMPS_PER_BATCH]
            ]
        )
        for i in offsets
    ]
    return (
        pa.table(list(map(list, zip(*time_keys))), schema=batch.select(keys).schema),
        activations,
    )


def _apply_layer(
    activations: list[np.ndarray],
    layer_table: pa.Table,
    sizes: Sequence[int],
    layer: int,
    zone: str,
) -> None:
    """Apply a layer to each batch of activations in place. The first layer's weights have already been applied."""
    biases = layer_table["bias"].to_numpy()
    weights = (
        to_weight_matrix(
            layer_table["weights"], sizes[layer - 1], f"layer {layer} of {zone}"
        ).T
        if layer > 1
        else None
    )
    for index, batch in enumerate(activations):
        batch = batch if weights is None else batch @ weights
        batch += biases
        activations[index] = elu(batch) if has_elu(layer - 1, sizes) else batch
