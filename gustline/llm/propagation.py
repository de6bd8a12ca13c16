"""Balanced label propagation: split a graph into partitions of nearly equal size with a small edge cut.

Each connected component starts in a single partition where the balance constraint allows; the rest are split by node
hash. In each pass, every linked node counts its neighbours' partitions and proposes a move to the most frequent one.
Proposals are aggregated into a fixed number of batches, which are admitted as far as partition capacity allows.
Isolated nodes do not affect the cut, so they are assigned last to even out the partition sizes.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gustline.llm.components import connected_components
from gustline.llm.lookups import lookup
from gustline.session import create_local_dataframe
from gustline.storage.scratch import materialize

_BUCKETS_PER_PARTITION = 256
_BATCHES = 1 << 16


@dataclass(frozen=True)
class BalanceConfig:
    """Graph partitioning settings. No move takes a partition further than `tolerance` from the mean size.

    Propagation stops once a pass in each direction has failed to reduce the edge cut, or after `max_passes` if set.
    """

    parts: int
    tolerance: float = 0.01
    max_passes: int | None = None
    seed: int = 0


def partition_graph(
    nodes: DataFrame, edges: DataFrame, config: BalanceConfig
) -> DataFrame:
    """Return each `node` with its partition (`part`) and its number of `cut` edges.

    `nodes` has a unique long `node` id and a `size`. `edges` has the endpoint columns `a` and `b`.
    """
    both_directions = array(
        *(
            struct(col(x).alias("node"), col(y).alias("neighbour"))
            for x, y in ("ab", "ba")
        )
    )
    arcs = materialize(
        edges.filter(col("a") != col("b")).select(inline(both_directions)).distinct(),
        "arcs",
    )
    nodes = nodes.join(connected_components(arcs.toDF("a", "b")), "node", "left")
    component_cols = coalesce("component", "node").alias("group"), col(
        "component"
    ).isNotNull().alias("linked")
    initial = _build_initial_assignment(
        materialize(nodes.select("node", "size", *component_cols), "nodes"), config
    )

    isolated_sizes = {
        bucket: size for bucket, size in initial.sizes.items() if not bucket.linked
    }
    if len(isolated_sizes) == len(initial.sizes):
        return initial.placed(linked=False).select(
            "node", "part", lit(0).cast("long").alias("cut")
        )
    loads = initial.loads(config, initial.sizes.keys() - isolated_sizes.keys())
    assigned, new_loads = _propagate_labels(
        initial.placed(linked=True), arcs, loads, sum(isolated_sizes.values()), config
    )
    rebalanced = (
        initial
        if np.array_equal(loads, new_loads)
        else initial._replace(places=_balance_buckets(isolated_sizes, new_loads))
    )
    return assigned.drop("size").union(
        rebalanced.placed(linked=False).select("node", "part", lit(0))
    )


def _salted_hash_mod(num_buckets: int, *salt: int, of: str = "node") -> Column:
    return pmod(xxhash64(*map(lit, salt), of), lit(num_buckets)).cast("int")


class _Bucket(NamedTuple):
    linked: bool
    number: int


class _BucketAssignment(NamedTuple):
    """The `nodes` with their bucket (column `parcel`), and each bucket's size (`sizes`) and partition (`places`)."""

    nodes: DataFrame
    sizes: dict[_Bucket, int]
    places: dict[_Bucket, int]

    def loads(self, config: BalanceConfig, buckets: Iterable[_Bucket]) -> np.ndarray:
        loads = np.zeros(config.parts)
        for bucket in buckets:
            loads[self.places[bucket]] += self.sizes[bucket]
        return loads

    def imbalance(self, config: BalanceConfig) -> float:
        loads = self.loads(config, self.sizes)
        return np.abs(loads - loads.mean()).max() / (loads.mean() or 1)

    def placed(self, linked: bool) -> DataFrame:
        rows = [
            (*bucket, partition)
            for bucket, partition in self.places.items()
            if bucket.linked == linked
        ]
        bucket_partitions = create_local_dataframe(
            self.nodes.sparkSession,
            rows,
            StructType.fromDDL("linked boolean, parcel int, part int"),
        )
        return self.nodes.join(
            broadcast(bucket_partitions), ["linked", "parcel"]
        ).select("node", "size", "part")


def _build_initial_assignment(
    nodes: DataFrame, config: BalanceConfig
) -> _BucketAssignment:
    """Hash components into a fixed number of buckets and balance them, splitting components only as needed.

    A component larger than the mean bucket gets a dedicated bucket. There are always fewer of these than hash buckets.
    """
    num_buckets = config.parts * _BUCKETS_PER_PARTITION
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    components = nodes.groupBy("group", "linked").agg(F.sum("size").alias("size"))
    large_components = dict(
        enumerate(
            sorted(components.filter(col("size") > total_size / num_buckets).collect()),
            start=num_buckets,
        )
    )
    splittable_ids = {
        bucket_id
        for bucket_id, component in large_components.items()
        if component.linked
    }

    def assign_buckets(split_ids: set[int]) -> _BucketAssignment:
        dedicated = [
            (component.group, bucket_id, bucket_id in split_ids)
            for bucket_id, component in large_components.items()
        ]
        dedicated = create_local_dataframe(
            nodes.sparkSession,
            dedicated,
            StructType.fromDDL("group long, own int, scattered boolean"),
        )
        component_bucket = coalesce(
            "own", _salted_hash_mod(num_buckets, config.seed, of="group")
        )
        bucket = when(
            col("scattered"), _salted_hash_mod(num_buckets, config.seed)
        ).otherwise(component_bucket)
        bucketed = nodes.join(broadcast(dedicated), "group", "left").withColumn(
            "parcel", bucket
        )
        sizes = {
            _Bucket(*key): size
            for *key, size in bucketed.groupBy("linked", "parcel").sum("size").collect()
        }
        return _BucketAssignment(
            bucketed, sizes, _balance_buckets(sizes, np.zeros(config.parts))
        )

    capacity = total_size / config.parts * (1 + config.tolerance)
    split_ids = {
        bucket_id
        for bucket_id in splittable_ids
        if large_components[bucket_id].size > capacity
    }
    assignment, max_imbalance, num_to_split = (
        assign_buckets(split_ids),
        config.tolerance,
        1,
    )
    if assignment.imbalance(config) > max_imbalance:
        max_imbalance = max(
            max_imbalance, assign_buckets(splittable_ids).imbalance(config)
        )
    while assignment.imbalance(config) > max_imbalance:
        loads = assignment.loads(config, assignment.sizes)
        split_priority = {
            n: (-loads[assignment.places[True, n]], large_components[n].size, n)
            for n in splittable_ids - split_ids
        }
        split_ids |= set(sorted(split_priority, key=split_priority.get)[:num_to_split])
        assignment, num_to_split = assign_buckets(split_ids), 2 * num_to_split
    return assignment


def _balance_buckets(
    sizes: dict[_Bucket, int], loads: np.ndarray
) -> dict[_Bucket, int]:
    """Greedily assign each bucket, largest first, to the least loaded partition."""
    load_heap = sorted(
        (load, partition) for partition, load in enumerate(loads.tolist())
    )
    bucket_partitions = {}
    for bucket in sorted(sizes, key=lambda b: (-sizes[b], b)):
        load, bucket_partitions[bucket] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[bucket], bucket_partitions[bucket]))
    return bucket_partitions


def _propagate_labels(
    assigned: DataFrame,
    arcs: DataFrame,
    loads: np.ndarray,
    isolated_size: int,
    config: BalanceConfig,
) -> tuple[DataFrame, np.ndarray]:
    """Run label propagation and return the assignment with the smallest edge cut seen, with its partition loads."""
    mean_load = (loads.sum() + isolated_size) / config.parts
    load_bounds = mean_load * (1 - config.tolerance), mean_load * (1 + config.tolerance)
    batch_keys = ["part", "wanted", "batch"]
    best = (assigned, loads)
    best_cut = np.inf
    stalled_passes = 0
    for pass_index in count():
        batch = _salted_hash_mod(
            max(1, _BATCHES // config.parts**2), config.seed, pass_index
        )
        proposals = materialize(
            _propose_moves(assigned, arcs, pass_index).withColumn("batch", batch),
            "requests",
        )
        batches = (
            proposals.groupBy(batch_keys)
            .agg(*(F.sum(name).alias(name) for name in ("size", "gain", "cut")))
            .collect()
        )

        cut = sum(row.cut for row in batches)
        stalled_passes += 1
        if cut < best_cut:
            best = (proposals.select("node", "size", "part", "cut"), loads)
            best_cut = cut
            stalled_passes = 0
        if cut == 0 or stalled_passes == 2 or pass_index == config.max_passes:
            break

        admitted, loads = admit(
            [row for row in batches if row.gain > 0], loads, *load_bounds, isolated_size
        )
        schema = StructType.fromDDL("part int, wanted int, batch int, granted int")
        admitted = create_local_dataframe(
            assigned.sparkSession, [(*row[:3], row.wanted) for row in admitted], schema
        )
        assigned = proposals.join(broadcast(admitted), batch_keys, "left")
        assigned = assigned.select(
            "node", "size", coalesce("granted", "part").alias("part")
        )
    return best


def _propose_moves(assigned: DataFrame, arcs: DataFrame, pass_index: int) -> DataFrame:
    """Return each node's `cut` edge count, target partition (`wanted`) and the cut reduction from moving (`gain`).

    Passes alternate between following neighbours with lower and higher ids, so two nodes never just swap partitions.
    """
    neighbour_partitions = lookup(
        arcs,
        assigned.select(col("node").alias("neighbour"), col("part").alias("wanted")),
        ["neighbour"],
    )
    can_follow = (
        col("neighbour") > col("node")
        if pass_index % 2
        else col("neighbour") < col("node")
    )
    votes = neighbour_partitions.groupBy("node", "wanted").agg(
        F.count("*").alias("votes"), bool_or(can_follow).alias("leads")
    )

    is_same_partition = col("wanted") == col("part")
    candidate = struct("votes", xxhash64("node", "wanted"), "wanted")
    vote_totals = (
        votes.join(assigned, "node")
        .groupBy("node", "size", "part")
        .agg(
            F.sum(when(is_same_partition, col("votes")).otherwise(0)).alias("kept"),
            F.sum(when(is_same_partition, 0).otherwise(col("votes"))).alias("cut"),
            F.max(when(col("leads") & ~is_same_partition, candidate)).alias("best"),
        )
    )
    gain = greatest(col("best.votes") - col("kept"), lit(0))
    target_partition = when(gain > 0, col("best.wanted")).otherwise(col("part"))
    return vote_totals.select(
        "node",
        "size",
        "part",
        "cut",
        gain.alias("gain"),
        target_partition.alias("wanted"),
    )


def admit(
    batches: list[Row],
    loads: np.ndarray,
    min_load: float,
    max_load: float,
    isolated_size: int,
) -> tuple[list[Row], np.ndarray]:
    """Return the move batches that satisfy the balance constraints, and the resulting partition loads.

    All batches are applied first, so that moves in opposite directions offset each other. Those with the lowest gain
    per size are then reverted until no partition has grown past `max_load`, and the total deficit below `min_load` is
    at most the larger of the previous deficit and what the isolated nodes can fill.
    """
    batches = sorted(
        batches, key=lambda row: (-row.gain / row.size, row.part, row.wanted, row.batch)
    )
    new_loads = loads.copy()
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for index, row in enumerate(batches):
        new_loads[row.part] -= row.size
        new_loads[row.wanted] += row.size
        incoming[row.wanted].append(index)
        outgoing[row.part].append(index)

    upper_bounds = np.maximum(loads, max_load)
    lower_bounds = np.minimum(loads, min_load)
    max_deficit = max(isolated_size, (min_load - lower_bounds).sum())
    reverted = set()
    while True:
        if (new_loads > upper_bounds).any():
            index = incoming[(new_loads - upper_bounds).argmax()].pop()
        elif (min_load - np.minimum(new_loads, min_load)).sum() > max_deficit and (
            new_loads < lower_bounds
        ).any():
            index = outgoing[(lower_bounds - new_loads).argmax()].pop()
        else:
            return [
                row for index, row in enumerate(batches) if index not in reverted
            ], new_loads
        if index not in reverted:
            reverted.add(index)
            new_loads[batches[index].part] += batches[index].size
            new_loads[batches[index].wanted] -= batches[index].size
