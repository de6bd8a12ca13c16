"""Distributed matrix multiplication for a network's first layer.

A zone's inputs are a (timestamps, features) matrix in long format, and its weights are a (features, units) matrix. Both
grow with the number of stations, so neither is broadcast or collected. They are partitioned into **tiles**, each
covering a block of timestamps and a block of features. A task receives a few tiles of the same feature block and one
copy of its weights, and multiplies one tile at a time. Cells are shuffled as compressed Arrow IPC payloads, since
individual rows would each repeat the feature name.

For layers with very few units, shuffling the cells isn't worthwhile, so they are aggregated map-side.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from gustline.functions.names import translate
from gustline.models.network import InvalidNetworkError, as_matrix, as_vectors
from gustline.schemas import BINARY, INT, TEXT, VECTOR, schema

# A tile is about 100 MB in long format. With the production network's 1,600 units, its weights add 26 MB.
TIMESTAMPS_PER_TILE = 1024
TILE_FEATURES = 2048

# Maximum number of time blocks that share a copy of the weights, provided enough tasks remain to use all cores.
TILES_PER_TASK = 4
_MIN_TASKS = 32

MAX_NARROW_LAYER_UNITS = 8

_BATCHES_PER_CHUNK = 64
_PACKED_TILE_SCHEMA = schema(tile=INT, pack=BINARY)


def partial_products(
    cells: DataFrame,
    weights: DataFrame,
    keys: Sequence[str],
    num_timestamps: int,
    sizes: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Compute the weighted `sums`, one per unit, for each `zone`, timestamp and feature block (`part`).

    `cells` has `zone`, the timestamp `keys`, `feature` and `value`. `num_timestamps` may be an estimate. Each zone's
    `sizes` start with its feature and unit counts. A missing cell contributes nothing, while a null value makes all
    sums for its timestamp NaN.
    """
    zones = list(sizes)
    time_blocks = max(1, math.ceil(num_timestamps / TIMESTAMPS_PER_TILE))
    feature_blocks = math.ceil(
        max(zone_sizes[0] for zone_sizes in sizes.values()) / TILE_FEATURES
    )
    min_tasks = max(_MIN_TASKS, cells.sparkSession.sparkContext.defaultParallelism)
    tiles_per_task = min(
        TILES_PER_TASK, max(1, len(zones) * feature_blocks * time_blocks // min_tasks)
    )
    num_replicas = math.ceil(time_blocks / tiles_per_task)

    def get_tile_id(time_block: Column) -> Column:
        offset = (
            zone_block_id(
                zones, feature_blocks, hash_block_id(["feature"], feature_blocks)
            )
            * num_replicas
            * tiles_per_task
        )
        return (offset + time_block).alias("tile")

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        zone_index, feature_block_id = divmod(
            table["tile"][0].as_py() // (num_replicas * tiles_per_task), feature_blocks
        )
        zone = zones[zone_index]
        weight_rows = table.filter(pc.field("pack").is_null()).sort_by("feature")
        weight_matrix = to_weight_matrix(
            weight_rows["weights"], sizes[zone][1], f"layer 1 of {zone}"
        )
        for tile_cells in _unpack_tiles(
            table.select(_PACKED_TILE_SCHEMA.names).drop_null()
        ):
            time_keys, values = _to_dense_matrix(
                tile_cells, keys, weight_rows["feature"]
            )
            sums = as_vectors(values @ weight_matrix)
            id_columns = pa.repeat(zone, len(sums)), np.full(
                len(sums), feature_block_id, np.int32
            )
            yield from pa.table(
                [*time_keys.columns, *id_columns, sums], [*keys, "zone", "part", "sums"]
            ).to_batches()

    packed_tiles = cells.select(
        get_tile_id(hash_block_id(keys, time_blocks)), *keys, "feature", "value"
    ).mapInArrow(_pack_tiles, _PACKED_TILE_SCHEMA)
    replicated_weights = weights.withColumn("copy", explode_blocks(num_replicas))
    replicated_weights = replicated_weights.select(
        get_tile_id(col("copy") * tiles_per_task), "feature", "weights"
    )
    # Give packed tiles empty weights, not null: converting a run of null arrays to Arrow takes quadratic time.
    tiles = packed_tiles.withColumn("weights", array()).unionByName(
        replicated_weights, allowMissingColumns=True
    )
    output_schema = StructType(
        [*cells.select(*keys).schema, *schema(zone=TEXT, part=INT, sums=VECTOR)]
    )
    partition_id = floor(col("tile") / tiles_per_task).cast("int")
    return tiles.repartitionById(
        len(zones) * feature_blocks * num_replicas, partition_id
    ).mapInArrow(multiply_tiles, output_schema)


def summed_products(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute single-block `partial_products` from cells with `weights` for up to `MAX_NARROW_LAYER_UNITS` units."""
    value = coalesce("value", lit(math.nan))
    sums = array(
        *(F.sum(value * get("weights", unit)) for unit in range(MAX_NARROW_LAYER_UNITS))
    )
    return cells.groupBy(*keys, "zone").agg(
        lit(0).alias("part"), array_compact(sums).alias("sums")
    )


def hash_block_id(keys: Sequence[str], num_blocks: int) -> Column:
    """Return a row's block ID. Hashing keeps blocks balanced regardless of gaps in the timestamps."""
    return pmod(xxhash64(*keys), lit(num_blocks)).cast("int")


def explode_blocks(num_blocks: int) -> Column:
    """Return a generator expression that replicates a row once per block."""
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def zone_block_id(zones: Sequence[str], num_blocks: int, block_id: Column) -> Column:
    """Combine a row's `zone` and block ID into a single integer ID."""
    return (
        translate(
            col("zone"), {zone: index * num_blocks for index, zone in enumerate(zones)}
        )
        + block_id
    )


def to_weight_matrix(
    weights: pa.ChunkedArray, expected_length: int, layer_name: str
) -> np.ndarray:
    """Convert weight arrays to matrix rows, validating that each has the expected length."""
    if not pc.all(
        pc.equal(pc.list_value_length(weights), expected_length),
        skip_nulls=False,
        min_count=0,
    ).as_py():
        raise InvalidNetworkError(
            f"the rows of {layer_name} must have {expected_length} weights each"
        )
    return as_matrix(weights).reshape(len(weights), expected_length)


def split_batches_by_key(
    key_column: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the integer key changes, yielding (key, slice) pairs."""
    for batch in batches:
        values = batch[key_column].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(values)) + 1, len(batch)]
        ):
            yield int(values[start]), batch[start:end]


def _pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of batches into one compressed payload (`pack`) per `tile`."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        tile_ids, payloads = [], []
        for tile_id, cells in split_batches_by_key(
            "tile",
            pa.Table.from_batches(chunk).combine_chunks().sort_by("tile").to_batches(),
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, cells.schema, options=options) as writer:
                writer.write_batch(cells)
            tile_ids.append(tile_id)
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            [pa.array(tile_ids, pa.int32()), pa.array(payloads, pa.binary())],
            _PACKED_TILE_SCHEMA.names,
        )


def _unpack_tiles(packed_tiles: pa.Table) -> Iterator[pa.Table]:
    """Deserialize the payloads, yielding one table of cells per tile in tile order."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for tile_id in sorted(packed_tiles["tile"].unique().to_pylist()):
        payloads = packed_tiles.filter(pc.field("tile") == tile_id)["pack"]
        yield pa.concat_tables(
            pa.ipc.open_stream(payload.as_py(), options=options).read_all()
            for payload in payloads
        )


def _to_dense_matrix(
    cells: pa.Table, keys: Sequence[str], features: pa.ChunkedArray
) -> tuple[pa.Table, np.ndarray]:
    """Pivot cells, returning the sorted distinct timestamp keys and a dense (timestamps, features) matrix."""
    row_ids = np.zeros(len(cells), np.int64)
    for key in keys:
        codes = (
            cells[key]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        row_ids = (
            pa.array(row_ids * len(cells) + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    values = np.zeros((row_ids.max(initial=-1) + 1, len(features)))
    values[
        row_ids, pc.index_in(cells["feature"], features.combine_chunks()).to_numpy()
    ] = cells["value"].to_numpy()
    cell_index_by_row = np.zeros(len(values), np.int64)
    cell_index_by_row[row_ids] = np.arange(len(cells))
    time_keys = cells.select(keys).take(cell_index_by_row)
    order = pc.sort_indices(time_keys, [(key, "ascending") for key in keys])
    return time_keys.take(order), values[order]
