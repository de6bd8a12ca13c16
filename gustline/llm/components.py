"""Connected components by iterative graph contraction, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from gustline.llm.lookups import lookup
from gustline.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in an edge list (long columns `a` and `b`) with its `component`, identified by a member node.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. Alternate iterations use a new
    random ranking, which shrinks any graph by a constant factor, so the iteration count is logarithmic even for chains.
    """
    edges = _materialize_distinct_edges(edges)
    merge_history = []
    while not edges.isEmpty():
        merges = _compute_merges(edges, len(merge_history))
        for endpoint in ("a", "b"):
            edges = (
                lookup(edges, merges.toDF(endpoint, "merged"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = _materialize_distinct_edges(edges)
        merge_history.append(merges)

    components = (
        merge_history.pop() if merge_history else edges.toDF("node", "component")
    )
    for merges in reversed(merge_history):
        resolved = lookup(
            merges, components.toDF("component", "final"), ["component"], "left"
        )
        components = materialize(
            resolved.select("node", coalesce("final", "component").alias("component")),
            "merged",
        )
    return components


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(normalized.filter(col("a") < col("b")).distinct(), "links")


def _compute_merges(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = array("a", "b")
    candidates = edges.withColumn("node", explode(endpoints)).select(
        "node", explode(endpoints).alias("choice")
    )
    sort_key = xxhash64(lit(iteration), "choice") if iteration % 2 else col("choice")
    return materialize(
        candidates.groupBy("node").agg(min_by("choice", sort_key).alias("component")),
        "merges",
    )
