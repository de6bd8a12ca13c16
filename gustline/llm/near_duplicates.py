"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from gustline.llm.components import connected_components
from gustline.llm.gray_index import find_spanning_edges
from gustline.llm.lookups import broadcast_if_small, lookup
from gustline.llm.text import document_key, map_rows, pack_columns, whole_text
from gustline.storage.scratch import materialize

# Matches the seed of Spark's `xxhash64`, so fingerprints can be reproduced in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (long) and `component_id` (the group's lowest id) for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits; groups are connected components.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    Null and empty texts have fingerprint 0. Rows with a null id are linked normally but never supply the group's id.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, with all its columns. Ties are broken arbitrarily."""
    duplicates = _assign_groups(docs, shingle_words, max_distance).filter(
        col("members") > 1
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("stays")
    duplicate_keys = broadcast_if_small(
        materialize(
            duplicates.select("key", "component", is_canonical).distinct(), "copies"
        )
    )

    rows = pack_columns(docs, key=document_key())
    unique_rows = rows.join(duplicate_keys, "key", "left_anti")
    canonical_rows = rows.join(duplicate_keys.filter("stays"), "key").dropDuplicates(
        ["component"]
    )
    return unique_rows.select("row.*").union(canonical_rows.select("row.*"))


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the word shingle hashes.

    Only ASCII letters are lowercased. Repeated shingles count each time; a text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    compute_fingerprint = partial(simhash, shingle_words=shingle_words)
    id_columns = ["doc_id", document_key().alias("key")]
    text = whole_text().cast("binary")
    rows = map_rows(
        docs,
        id_columns,
        [text],
        lambda content: (compute_fingerprint(content),),
        "fingerprint long",
    )
    rows = materialize(rows, "fingerprints")

    fingerprints = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    fingerprints = materialize(fingerprints, "distinct-fingerprints")
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")

    labeled = fingerprints.join(broadcast_if_small(components), "fingerprint", "left")
    totals = labeled.filter(col("component").isNotNull()).groupBy("component")
    totals = materialize(
        totals.agg(F.min("first_id").alias("least_id"), F.sum("copies").alias("total")),
        "components",
    )
    labeled = labeled.withColumn("component", coalesce("component", "fingerprint"))
    groups = lookup(labeled, totals, ["component"], "left").select(
        "fingerprint",
        "component",
        coalesce("least_id", "first_id").alias("component_id"),
        coalesce("total", "copies").alias("members"),
    )
    return lookup(rows, materialize(groups, "groups"), ["fingerprint"])
