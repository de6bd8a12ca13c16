"""Find all 64-bit fingerprints within a Hamming radius of each other, using a hierarchical index in Gray-code order.

When sorted by Gray rank, adjacent fingerprints share many bits. The sorted list is split into pages, and the bits
common to each page's members form the index's upper nodes. Spark pairs the pages whose nodes are within the radius,
and tasks then traverse the trees inside those pages (`gray_tree`).

A single ordering would leave most page pairs to be searched. The bits are therefore split into blocks, several of which
must be equal in nearby fingerprints, and one index is built for each combination of leading blocks. Only fingerprints
with the same leading blocks, a **cell**, need to be compared. A large cell simply spans more pages.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bitwise_not,
    col,
    collect_list,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from gustline.llm.gray_tree import find_pairs_within_radius, union_sets
from gustline.operators.ordering import number_rows
from gustline.operators.partitioning import task_count
from gustline.storage.scratch import materialize

PAGE_SIZE = 2048

# Number of consecutive pages in a section, their parent node in the index.
SECTION_PAGES = 1024


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as the graph of all pairs within the Hamming radius.

    `fingerprints` must be materialized, with distinct longs in a `fingerprint` column. Each page pair yields at most
    one edge per member, however many pairs are within the radius.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    entries = _build_index_entries(
        fingerprints,
        radius,
        _choose_leading_block_count(fingerprints.count(), radius, page_size),
    )
    entries = number_rows(entries, ["ordering", "rank"]).rows.withColumn(
        "page", expr(f"position div {page_size}")
    )

    members = sort_array(collect_list(struct("rank", "code", "fingerprint"))).alias(
        "members"
    )
    pages = entries.groupBy("ordering", "page").agg(members)
    pages = pages.select("ordering", "page", "members.code", "members.fingerprint")
    pairs = _find_candidate_page_pairs(entries, radius)
    for side in ("left", "right"):
        pairs = pairs.join(
            pages.toDF("ordering", side, f"{side}_codes", f"{side}_fingerprints"),
            ["ordering", side],
        )
    pairs = pairs.repartition(
        task_count(pairs.sparkSession), "ordering", "left", "right"
    )
    return pairs.mapInArrow(
        lambda batches: _search_page_pairs(batches, radius), "a long, b long"
    )


def _choose_leading_block_count(
    fingerprint_count: int, radius: int, page_size: int
) -> int:
    """Return the fewest leading blocks, up to 4, that make the average cell fit in a page. Only affects performance."""
    return next(
        (
            n
            for n in range(1, 4)
            if fingerprint_count >> (64 * n // (radius + n)) <= page_size
        ),
        4,
    )


def _build_index_entries(
    fingerprints: DataFrame, radius: int, leading_block_count: int
) -> DataFrame:
    """Return one row per fingerprint and block ordering, with the permuted `code` and its Gray `rank`."""
    block_count = radius + leading_block_count
    blocks = [
        range(*bounds)
        for bounds in pairwise(64 * n // block_count for n in range(block_count + 1))
    ]
    orderings = [
        struct(
            lit(ordering_id).alias("ordering"),
            lit(64 - sum(map(len, leading_blocks))).alias("free_bits"),
            _permute_blocks(
                [
                    *leading_blocks,
                    *(block for block in blocks if block not in leading_blocks),
                ]
            ).alias("code"),
        )
        for ordering_id, leading_blocks in enumerate(
            combinations(blocks, leading_block_count)
        )
    ]
    entries = fingerprints.select("fingerprint", inline(array(*orderings))).withColumn(
        "rank", col("code")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return entries


def _permute_blocks(blocks: list[range]) -> Column:
    """Rearrange the fingerprint's bit blocks into the given order, most significant first."""
    shifted_blocks, bit_offset = [], 64
    for block in blocks:
        bit_offset -= len(block)
        bits = shiftrightunsigned(
            shiftleft("fingerprint", 64 - block.stop), 64 - len(block)
        )
        shifted_blocks.append(shiftleft(bits, bit_offset))
    return reduce(lambda code, bits: code.bitwiseOR(bits), shifted_blocks)


def _find_candidate_page_pairs(entries: DataFrame, radius: int) -> DataFrame:
    """Find the `left` and `right` pages that hold parts of the same cell whose common bits are within the radius.

    Sections are paired first, using the bits common to all their pages. Pages are then joined only within those pairs,
    with the section in the join key, so a skewed cell is pruned in bulk and the remaining work is spread across tasks.
    """
    cell = expr("shiftrightunsigned(code, free_bits)").alias("cell")
    keys = ["ordering", "free_bits", "cell"]
    section = expr(f"page div {SECTION_PAGES}").alias("section")
    common_bits = bit_and("code").alias("ones"), bit_and(bitwise_not("code")).alias(
        "zeros"
    )
    pages = materialize(
        entries.groupBy(*keys[:2], cell, section, "page").agg(*common_bits),
        "page-nodes",
    )
    sections = pages.groupBy(*keys, "section").agg(
        *(bit_and(bits).alias(bits) for bits in ("ones", "zeros"))
    )

    def prefix_columns(side: str, nodes: DataFrame) -> DataFrame:
        return nodes.toDF(
            *(name if name in keys else f"{side}_{name}" for name in nodes.columns)
        )

    within_radius = (
        expr("bit_count(left_ones & right_zeros | left_zeros & right_ones)") <= radius
    )
    section_pairs = (
        prefix_columns("left", sections)
        .join(prefix_columns("right", sections), keys)
        .filter(within_radius)
        .filter("left_section <= right_section")
    )
    pairs = section_pairs.select(*keys, "left_section", "right_section")
    for side in ("left", "right"):
        pairs = pairs.join(
            prefix_columns(side, pages).hint("merge"), [*keys, f"{side}_section"]
        )
    page_pairs = pairs.filter(within_radius).filter("left_page <= right_page")
    return page_pairs.selectExpr(
        *keys[:2], "left_page AS left", "right_page AS right"
    ).distinct()


def _search_page_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            sides = ("left", "right")
            codes = [
                pair[f"{side}_codes"].values.to_numpy().view(np.uint64)
                for side in sides
            ]
            fingerprints = np.concatenate(
                [pair[f"{side}_fingerprints"].values.to_numpy() for side in sides]
            )
            members, member_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(members))
            for i, j in find_pairs_within_radius(
                *codes, radius, equal_bits=(1 << 64) - (1 << pair["free_bits"].as_py())
            ):
                union_sets(roots, member_indices[i], member_indices[len(codes[0]) + j])
            is_non_root = roots != np.arange(len(members))
            yield pa.record_batch(
                [members[roots[is_non_root]], members[is_non_root]], ["a", "b"]
            )
