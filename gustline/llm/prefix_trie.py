"""A prefix trie over conversations, for finding shared prefixes and the number of words a prefix cache would save.

Each conversation is pivoted into positional turn columns, with one **block** of turns per row. `ROLLUP` over these
columns aggregates all prefixes at once, and `grouping_id` gives their depth. Later blocks are also keyed by the node
at which the previous block ended. That key is a cumulative hash, so one query handles conversations of any length.

No tree traversal is needed. A conversation **owns** the nodes where it has the lowest `conv_id`. These form a suffix of
its path, starting at its branch point (**fork**). A first rollup finds the forks. Every node or subtree metric is then
an aggregate over the node's members, which a second rollup computes. Both use partial aggregation before the shuffle,
so a hot key, such as a first turn shared by a third of the conversations, costs one row per task.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    first,
    get,
    greatest,
    lit,
    lower,
    lpad,
    md5,
    min_by,
    octet_length,
    regexp_count,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from gustline.llm.lookups import lookup
from gustline.llm.text import WORD_PATTERN, materialize_with_row_id, whole_text
from gustline.operators.ordering import number_rows
from gustline.storage.scratch import materialize

BLOCK_TURNS = 8

# Blocks are chained in runs of this size, so that a very long conversation does not end up in a single task.
_RUN_BLOCKS = 4096

_ROLLUP_SQL = """
SELECT * FROM (
    SELECT block, entry, array({turns}) AS turns, {width} - bit_count(grouping_id()) AS level, {measures}
    FROM {{blocks}}
    GROUP BY block, entry, ROLLUP({turns})
)
WHERE get(turns, level - 1) IS NOT NULL OR (block = 0 AND level = 0)
"""


class Trie(NamedTuple):
    """The result of `build_prefix_trie`: `nodes` has one row per node; `ends` maps each `conv_id` to its last `node_id`.

    `overlaps` supports training on each prefix once. The first `shared_turns` of a conversation's `n_turns`, totaling
    `shared_words`, are shared with a lower `conv_id`, so they need no loss computation or new cache entry. `owns_leaf`
    marks the lowest `conv_id` ending at each leaf; these conversations alone cover the whole trie.
    """

    nodes: DataFrame
    ends: DataFrame
    overlaps: DataFrame


def build_prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> Trie:
    """Build a prefix trie from `conv_id`, `turn`, `role` and `text` rows, with turns ordered by `number_turns`.

    Each distinct prefix of turns is a node, and its members are the conversations that start with that prefix. A node
    has a `node_id`, `parent_id`, `depth`, and the `turn_id` of its last turn. The root has depth 0 and a null parent
    and turn. Additional columns:

    - `conv_id` and `parent_conv_id`: the lowest member id of the node and of its parent.
    - `n_convs` and `n_children`: the member and child counts.
    - `n_leaves`: the number of leaves in its subtree, which includes the node itself.
    - `saved_tokens`: the sum over that subtree of each node's last-turn word count times (`n_convs` - 1).

    Empty input produces no nodes, not even a root. Prefixes are identified by 128-bit hashes. Cost scales with the total
    number of turns, regardless of skew across conversations. `block_turns` affects only the query plan and node ids.
    """
    return build_trie_from_turns(number_turns(conversations), block_turns)


def turn_id() -> Column:
    """Hash `role` and `text` into a turn id, which is also the join key for looking up a node's text."""
    role = whole_text("role")
    return unhex(md5(concat_ws(":", octet_length(role), role, whole_text())))


def number_turns(conversations: DataFrame) -> DataFrame:
    """Materialize each row's `conv_id`, 1-based `depth` in its conversation, `turn_id` and word count (`words`).

    Turns are ordered by `turn` (nulls first), then role and text. Null roles and texts are treated as empty, duplicate
    rows count as separate turns, and rows with a null `conv_id` are dropped. Texts of any length are hashed map-side.
    Only texts needed as tiebreakers are shuffled, unless there are too many ties to broadcast.
    """
    rows = conversations.filter(col("conv_id").isNotNull()).select(
        struct("conv_id", "turn").alias("place"),
        whole_text("role").alias("role"),
        whole_text().alias("text"),
    )
    ties = materialize(rows.groupBy("place").count().filter("count > 1"), "tied-turns")
    turns = lookup(rows, ties, ["place"], "left").select(
        "place.*",
        when(col("count").isNotNull(), struct("role", "text")).alias("tie"),
        turn_id().alias("turn_id"),
        regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("words"),
    )
    numbered = number_rows(
        materialize_with_row_id(turns, "turns"), ["conv_id", "turn", "tie", "serial"]
    ).rows
    offsets = materialize(
        numbered.groupBy("conv_id").agg(F.min("position").alias("first")), "first-turns"
    )
    depth = (col("position") - col("first") + 1).alias("depth")
    return materialize(
        lookup(numbered, offsets, ["conv_id"]).select(
            "conv_id", depth, "turn_id", "words"
        ),
        "turns",
    )


def build_trie_from_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> Trie:
    """Build a prefix trie from rows with the `number_turns` schema. A depth-0 row only registers its conversation."""
    blocks = materialize(
        _with_entry_nodes(_group_turns_into_blocks(turns, block_turns)), "turn-blocks"
    )
    ends = blocks.groupBy("conv_id").agg(
        F.max("length").alias("length"), _accumulate_deltas(col("step")).alias("end")
    )
    members = materialize(
        ends.join(_find_branch_points(blocks, block_turns), "conv_id", "left"),
        "members",
    )

    # Every member except the owner shares its words up to its fork. Words above the node don't count for its subtree.
    shared_words = "coalesce(words_to_fork, end.words)"
    fork_counts = ", ".join(
        f"count_if(fork = block * {block_turns} + {level + 1})"
        for level in range(block_turns + 1)
    )
    prefixes = _aggregate_prefixes(
        lookup(blocks.drop("length"), members, ["conv_id"]),
        block_turns,
        owner_fork="min(fork)",
        owner_parent="min_by(parent_conv_id, fork)",
        owner_length="min_by(length, fork)",
        forks=f"array({fork_counts})",
        n_leaves="count_if(owns_leaf)",
        shared=f"sum({shared_words}) - min({shared_words})",
    )
    depth = col("depth")
    n_non_owners = col("n_convs") - 1
    nodes = prefixes.select(
        _format_node_id(col("node")).alias("node_id"),
        _format_node_id(col("parent")).alias("parent_id"),
        "depth",
        get("turns", col("level") - 1)["turn_id"].alias("turn_id"),
        col("owner").alias("conv_id"),
        when(col("owner_fork") < depth, col("owner"))
        .otherwise(col("owner_parent"))
        .alias("parent_conv_id"),
        "n_convs",
        (get("forks", col("level")) + (col("owner_length") > depth).cast("long")).alias(
            "n_children"
        ),
        "n_leaves",
        (col("shared") - n_non_owners * coalesce("parent.words", lit(0))).alias(
            "saved_tokens"
        ),
    )
    overlaps = members.select(
        "conv_id",
        col("length").alias("n_turns"),
        greatest(coalesce(col("fork") - 1, "length"), lit(0)).alias("shared_turns"),
        expr(shared_words).alias("shared_words"),
        coalesce("owns_leaf", lit(False)).alias("owns_leaf"),
    )
    return Trie(
        nodes,
        members.select("conv_id", _format_node_id(col("end")).alias("node_id")),
        overlaps,
    )


def _turn_columns(block_turns: int) -> list[str]:
    return [f"turn_{index}" for index in range(block_turns)]


def _group_turns_into_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Pivot turns into one row per `conv_id` and `block`, with the block's delta (`step`) and cumulative `length`."""
    offset = col("depth") - 1
    names = _turn_columns(block_turns)
    columns = (
        first(
            when(offset % block_turns == index, struct("turn_id", "words")),
            ignorenulls=True,
        ).alias(name)
        for index, name in enumerate(names)
    )
    grouped = turns.groupBy(
        "conv_id", expr(f"greatest(depth - 1, 0) div {block_turns}").alias("block")
    )
    blocks = grouped.agg(F.max("depth").alias("length"), *columns)
    return materialize(
        blocks.withColumn("step", _prefix_delta(array_compact(array(*names)))),
        "turn-blocks",
    )


def _with_entry_nodes(blocks: DataFrame) -> DataFrame:
    """Add each block's `entry` node by accumulating the deltas of all preceding blocks."""

    def accumulate_preceding(window: WindowSpec) -> Column:
        return _accumulate_deltas(
            col("step"),
            lambda total: total.over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )

    blocks = blocks.withColumn("run", expr(f"block div {_RUN_BLOCKS}"))
    runs = blocks.groupBy("conv_id", "run").agg(
        _accumulate_deltas(col("step")).alias("step")
    )
    runs = runs.select(
        "conv_id",
        "run",
        accumulate_preceding(Window.partitionBy("conv_id").orderBy("run")).alias(
            "start"
        ),
    )
    within_run = blocks.withColumn(
        "entry",
        accumulate_preceding(Window.partitionBy("conv_id", "run").orderBy("block")),
    )
    joined = lookup(
        within_run,
        materialize(runs.filter("run > 0"), "later-runs"),
        ["conv_id", "run"],
        "left",
    )
    entry = when(col("run") > 0, _apply_delta(col("start"), col("entry"))).otherwise(
        col("entry")
    )
    return joined.withColumn("entry", entry).drop("run", "start")


def _aggregate_prefixes(
    blocks: DataFrame, block_turns: int, **measures: str
) -> DataFrame:
    """Return each `node` with its `parent`, `depth`, `owner`, `n_convs` and the given SQL aggregates over its members."""
    measures = {"owner": "min(conv_id)", "n_convs": "count(*)", **measures}
    measures_sql = ", ".join(
        f"{measure} AS {name}" for name, measure in measures.items()
    )
    query = _ROLLUP_SQL.format(
        turns=", ".join(_turn_columns(block_turns)),
        width=block_turns,
        measures=measures_sql,
    )
    level = col("level")
    depth = col("block") * block_turns + col("level")

    def get_node_after(n_turns: Column) -> Column:
        return _apply_delta(col("entry"), _prefix_delta(F.slice("turns", 1, n_turns)))

    columns = {
        "depth": depth,
        "node": get_node_after(level),
        "parent": when(depth > 0, get_node_after(level - 1)),
    }
    return blocks.sparkSession.sql(query, blocks=blocks).withColumns(columns)


def _find_branch_points(blocks: DataFrame, block_turns: int) -> DataFrame:
    """Return `fork` depth, `parent_conv_id`, `words_to_fork` and `owns_leaf` for each conversation that owns a node."""
    lengths = materialize(
        blocks.groupBy("conv_id").agg(F.max("length").alias("length")), "lengths"
    )
    nodes = _aggregate_prefixes(
        lookup(blocks.drop("length"), lengths, ["conv_id"]),
        block_turns,
        longest="max(length)",
    )
    nodes = materialize(
        nodes.select("node", "parent", "depth", "owner", "n_convs", "longest"),
        "prefixes",
    )
    forks = nodes.groupBy(col("owner").alias("conv_id")).agg(
        F.min("depth").alias("fork"),
        min_by("parent", "depth").alias("node"),
        bool_or(col("longest") == col("depth")).alias("owns_leaf"),
    )
    shared_nodes = nodes.filter("n_convs > 1").select(
        "node", col("owner").alias("parent_conv_id")
    )
    words_to_fork = coalesce("node.words", lit(0))
    return (
        lookup(forks, shared_nodes, ["node"], "left")
        .withColumn("words_to_fork", words_to_fork)
        .drop("node")
    )


def _node_key(high: Column, low: Column, word_count: Column) -> Column:
    """Build the struct for a node or delta: two 64-bit hash halves and a word count. All are 0 for the root."""
    return struct(high.alias("high"), low.alias("low"), word_count.alias("words"))


def _prefix_delta(turns: Column) -> Column:
    """Compute the hash and word count delta for the leading `turns` of a row's block."""
    zero = lit(0).cast("long")
    halves = (
        when(size(turns) > 0, xxhash64(lit(half), "block", turns)).otherwise(zero)
        for half in (0, 1)
    )
    return _node_key(
        *halves, aggregate(turns, zero, lambda acc, turn: acc + turn.words)
    )


def _apply_delta(node: Column, delta: Column) -> Column:
    return _node_key(
        node.high.bitwiseXOR(delta.high),
        node.low.bitwiseXOR(delta.low),
        node.words + delta.words,
    )


def _accumulate_deltas(
    deltas: Column, apply_window: Callable[[Column], Column] = lambda total: total
) -> Column:
    """Aggregate `deltas` into the node reached from the root, optionally over a window."""
    totals = bit_xor(deltas.high), bit_xor(deltas.low), F.sum(deltas.words)
    return _node_key(*(coalesce(apply_window(total), lit(0)) for total in totals))


def _format_node_id(node: Column) -> Column:
    return lower(
        concat(lpad(F.hex(node.high), 16, "0"), lpad(F.hex(node.low), 16, "0"))
    )
