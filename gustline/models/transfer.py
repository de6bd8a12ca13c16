"""Model transfer between tables, the driver and the executors.

Model size grows with the number of stations. Large models are transferred in chunks, so that no broadcast or collected
result is much larger than `MAX_CHUNK_BYTES`.
"""

import math
from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

# Large enough for one full-size network.
MAX_CHUNK_BYTES = 512 << 20


class SharedArrays:
    """Named flat arrays, broadcast in chunks. Each executor fetches the ones it needs only once."""

    def __init__(
        self, spark: SparkSession, arrays: Iterable[tuple[Hashable, np.ndarray]]
    ):
        self._broadcasts: list[Broadcast] = []
        self._holders: dict[Hashable, list[int]] = {}
        pending: dict[Hashable, np.ndarray] = {}
        for name, array in arrays:
            for chunk in np.array_split(
                array, max(1, math.ceil(array.nbytes / MAX_CHUNK_BYTES))
            ):
                if (
                    name in pending
                    or sum(other.nbytes for other in pending.values()) + chunk.nbytes
                    > MAX_CHUNK_BYTES
                ):
                    self._broadcasts.append(spark.sparkContext.broadcast(pending))
                    pending = {}
                pending[name] = chunk
                self._holders.setdefault(name, []).append(len(self._broadcasts))
        self._broadcasts.append(spark.sparkContext.broadcast(pending))

    def __getitem__(self, name: Hashable) -> np.ndarray:
        chunks = [self._broadcasts[index].value[name] for index in self._holders[name]]
        return chunks[0] if len(chunks) == 1 else np.concatenate(chunks)

    def destroy(self) -> None:
        """Destroy the broadcasts on the driver and all executors."""
        for broadcast in self._broadcasts:
            broadcast.destroy()


def collect_by_zone(df: DataFrame, row_bytes: Column) -> Iterator[tuple[str, pa.Table]]:
    """Yield each zone's rows of a model table. Zones are collected lazily unless the whole table fits in one chunk."""
    bytes_by_zone = dict(sorted(df.groupBy("zone").agg(F.sum(row_bytes)).collect()))
    if sum(bytes_by_zone.values()) <= MAX_CHUNK_BYTES:
        table = df.toArrow()
        yield from (
            (zone, table.filter(pc.field("zone") == zone)) for zone in bytes_by_zone
        )
        return
    for zone, zone_bytes in bytes_by_zone.items():
        zone_df, num_chunks = df.filter(col("zone") == zone), math.ceil(
            zone_bytes / MAX_CHUNK_BYTES
        )
        chunk_id = pmod(xxhash64(*df.columns), lit(num_chunks))
        yield zone, pa.concat_tables(
            zone_df.filter(chunk_id == index).toArrow() for index in range(num_chunks)
        )
