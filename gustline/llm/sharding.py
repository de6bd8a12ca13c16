"""Partition documents into shards of roughly equal byte size, co-locating linked documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from gustline.llm.lookups import broadcast_if_small, lookup
from gustline.llm.propagation import BalanceConfig, partition_graph
from gustline.llm.text import (
    document_key,
    pack_columns,
    materialize_with_row_id,
    whole_text,
)
from gustline.operators.ordering import number_rows, number_rows_by_group
from gustline.storage.scratch import materialize

# Per-record overhead in bytes, excluding the text.
RECORD_BYTES = 8

# Rows with the same ID form a single graph node, up to this row count and this fraction of a shard.
_NODE_ROWS, _NODE_SHARE = 1024, 0.1


def assign_shards(
    docs: DataFrame, config: BalanceConfig, links: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id`, `size` in bytes, `text_crc32`, `shard`, zero-based `slot` and `cut_links` for each input row.

    `links` holds pairs of IDs, `a` and `b`, to co-locate; unknown IDs are ignored. By default, identical texts are
    linked. A group is split only when needed to balance the shards, and `cut_links` counts a document's cross-shard
    links. Slots within a shard follow a seeded random order, which also spreads out duplicates of a document.

    Null text is treated as empty, and a text larger than the shard capacity produces an oversized shard. Rows with the
    same ID, including null, go to one shard. If that group is too large, each row is assigned independently and
    `links` apply only to the first.
    """
    return _assign_shard_slots(docs, config, links).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "cut_links"
    )


def write_shards(
    docs: DataFrame, path: str, config: BalanceConfig, links: DataFrame | None = None
) -> None:
    """Write `slot` and `document` as Parquet to a new directory, partitioned by shard and sorted by slot.

    `document` is a struct of all input columns; rows with the same ID and text are treated as duplicates.
    The number of tasks writing each shard scales with its size.
    """
    unique_docs = pack_columns(docs, key=document_key()).dropDuplicates(["key"])
    sharded_docs = (
        _assign_shard_slots(docs, config, links)
        .join(unique_docs, "key")
        .select("shard", "slot", col("row").alias("document"))
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_shard_slots(
    docs: DataFrame, config: BalanceConfig, links: DataFrame | None
) -> DataFrame:
    records = docs.select(
        "doc_id",
        document_key().alias("key"),
        xxhash64(col("doc_id").cast("long")).alias("node"),
        (octet_length(whole_text()).cast("long") + RECORD_BYTES).alias("size"),
        crc32(whole_text()).alias("text_crc32"),
    )
    records = _split_oversized_nodes(
        materialize_with_row_id(records, "records"), config
    )
    nodes = records.groupBy("node").agg(F.sum("size").alias("size"))
    links = (
        _duplicate_text_links(records)
        if links is None
        else _filter_known_links(links, nodes)
    )
    shards = materialize(
        partition_graph(nodes, links, config).toDF("node", "shard", "cut_links"),
        "shards",
    )

    node_row_number = row_number().over(Window.partitionBy("node").orderBy("key"))
    sort_keys = [
        "shard",
        xxhash64(lit(config.seed), "node", "repeat"),
        "node",
        "repeat",
    ]
    assigned = (
        records.drop("serial")
        .join(broadcast_if_small(shards), "node")
        .withColumn("repeat", node_row_number)
    )
    numbered = number_rows(assigned, sort_keys).rows
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return numbered.join(broadcast(shard_offsets), "shard").withColumn(
        "slot", col("position") - col("first")
    )


def _split_oversized_nodes(records: DataFrame, config: BalanceConfig) -> DataFrame:
    """Split nodes that exceed the row count or size limit into one node per row."""
    mean_shard_bytes = (records.agg(F.sum("size")).first()[0] or 0) / config.parts
    is_oversized = (count("*") > _NODE_ROWS) | (
        (count("*") > 1) & (F.sum("size") > _NODE_SHARE * mean_shard_bytes)
    )
    oversized_nodes = materialize(
        records.groupBy("node").agg(is_oversized.alias("crowded")).filter("crowded"),
        "crowded-nodes",
    )
    if oversized_nodes.isEmpty():
        return records
    flagged = lookup(records, oversized_nodes, ["node"], "left")
    numbered = number_rows_by_group(
        flagged.filter("crowded"), ["node"], ["key", "serial"]
    )
    salted_node = when(col("position") > 0, xxhash64("node", "position")).otherwise(
        col("node")
    )
    parts = flagged.filter("crowded IS NULL"), numbered.withColumn("node", salted_node)
    return materialize(
        DataFrame.union(*(part.select(records.columns) for part in parts)), "records"
    )


def _duplicate_text_links(records: DataFrame) -> DataFrame:
    """Link each duplicate text to the lowest node ID in its group, rather than generating all pairs."""
    text_hashes = records.select("key.digest", "text_crc32", col("node").alias("b"))
    groups = text_hashes.groupBy("digest", "text_crc32").agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    duplicate_groups = materialize(
        groups.filter(col("a") < col("last")).drop("last"), "copied-texts"
    )
    return lookup(text_hashes, duplicate_groups, ["digest", "text_crc32"]).select(
        "a", "b"
    )


def _filter_known_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    known_nodes = materialize(nodes.select("node"), "known-nodes")
    links = links.select(
        *(xxhash64(col(endpoint).cast("long")).alias(endpoint) for endpoint in "ab")
    )
    return lookup(
        lookup(links, known_nodes.toDF("a"), ["a"]), known_nodes.toDF("b"), ["b"]
    )
