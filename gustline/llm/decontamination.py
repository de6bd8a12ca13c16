"""Detect benchmark items in documents, using only built-in Spark functions.

A **window** is a run of a document's word shingles with the same length as some benchmark item. Each window gets a
SimHash, a multi-index over bit blocks finds every item of that length within the Hamming radius, and the candidates are
verified by the weighted Jaccard similarity of their shingles. No radius captures every edited copy, so a second search
on each item's rarest shingles adds the few matching windows outside the radius.

Most of a corpus shares no shingles with a benchmark. Spans with too few shared shingles for any window to pass
verification aren't fingerprinted. This doesn't affect the results and avoids shuffling the corpus's shingles.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log1p,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from gustline.llm.hamming import BitCounters, index_keys, probe_keys
from gustline.llm.lookups import broadcast_if_small, lookup
from gustline.llm.text import document_key, pack_columns, multilingual_terms, whole_text
from gustline.storage.scratch import materialize

# Weights are scaled to integers so that their sums don't depend on row order.
_WEIGHT_SCALE = 1000
_SPAN_KEY = ["key", "length", "first"]
_PAIR_KEY = [*_SPAN_KEY, "item"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    A shingle is `shingle_words` case-insensitive alphanumeric words; in unspaced scripts each letter is a word. The
    `radius` divides the work between the two searches without affecting what is flagged. A benchmark with more than
    `shingles_per_scan` distinct shingles is broadcast in batches, each requiring one scan of the corpus.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    shingles_per_scan: int = 4_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row for each document and each benchmark item (`item_id`, `text`) it contains.

    The columns are `doc_id`, `item_id`, the `similarity` and `first_word` of the best window (earliest on ties), and
    whether any matching window was `within_radius`. Shingles are IDF-weighted across items, so a shared template alone
    doesn't cause a match; shingles absent from the item get the maximum weight. A window that extends past the end of
    its text is padded with such non-matching shingles.

    An item shorter than a shingle is treated as one shingle and must match exactly. Each such length costs a scan.
    Texts and items that are null or have no words match nothing. Duplicate rows on either side count once, and null
    ids are preserved. Processing time is linear in the length of a text, however repetitive it is.
    """
    leaks = _compute_leaks(docs, benchmark, config)
    return leaks.select(
        col("key.id").alias("doc_id"),
        "item_id",
        "similarity",
        "first_word",
        "within_radius",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match's `item_id` and `similarity` for each input row."""
    best_item = min_by("item_id", struct(-col("similarity"), "item_id")).alias(
        "item_id"
    )
    leaks = _compute_leaks(docs, benchmark, config).groupBy("key")
    leaks = materialize(
        leaks.agg(
            count("*").alias("items"), best_item, F.max("similarity").alias("best")
        ),
        "leaks",
    )
    joined = docs.select("doc_id", document_key().alias("key")).join(
        broadcast_if_small(leaks), "key", "left"
    )
    return joined.select(
        "doc_id",
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated_keys = materialize(
        _compute_leaks(docs, benchmark, config).select("key").distinct(), "leaks"
    )
    return (
        pack_columns(docs, key=document_key())
        .join(broadcast_if_small(contaminated_keys), "key", "left_anti")
        .select("row.*")
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = benchmark.select(
        "item_id", multilingual_terms(whole_text()).alias("terms")
    ).distinct()
    width = least(size("terms"), lit(config.shingle_words))
    items = materialize(
        items.withColumns({"item": xxhash64("terms"), "width": width}), "items"
    )
    widths = [
        row.width for row in items.select("width").distinct().collect() if row.width
    ] or [config.shingle_words]
    texts = docs.select(document_key().alias("key"), whole_text().alias("text"))

    def find_matches(width: int) -> DataFrame:
        items_for_width = (
            items.filter(col("width") == width).select("item", "terms").distinct()
        )
        return _find_matching_windows(
            texts, items_for_width, replace(config, shingle_words=width)
        )

    window_start = col("first") + col("offset")
    verified = (
        reduce(DataFrame.union, map(find_matches, widths))
        .groupBy("key", "item")
        .agg(
            F.max("similarity").alias("similarity"),
            min_by(window_start, struct(-col("similarity"), window_start)).alias(
                "first_word"
            ),
            bool_or("within_radius").alias("within_radius"),
        )
    )
    return lookup(verified, items.select("item", "item_id"), ["item"])


def _find_matching_windows(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find the windows that meet the similarity threshold for items with at least one shingle.

    The search outside the radius skips document-item pairs that already have an exact match.
    """
    item_shingles = _explode_shingles(items, config).groupBy(
        "item", "length", "shingle"
    )
    item_shingles = materialize(
        item_shingles.agg(count("*").alias("in_item")), "item-shingles"
    )
    item_count, max_length = item_shingles.agg(
        count_distinct("item"), F.max("length")
    ).first()
    spans = _extract_span_shingles(
        texts, _find_candidate_spans(texts, item_shingles, config), config
    )
    weighted_shingles = _with_idf_weights(item_shingles, item_count)

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        windows = _compute_window_similarities(
            pairs.join(spans, _SPAN_KEY), weighted_shingles, item_count
        )
        return windows.filter(col("similarity") >= config.min_similarity)

    window_key = [*_PAIR_KEY, "offset"]
    simhash_hits = materialize(
        _find_windows_within_radius(
            spans, item_shingles, BitCounters(max_length or 1), config.radius
        ),
        "close",
    )
    within_radius = materialize(
        verify_candidates(simhash_hits.select(_PAIR_KEY).distinct()).join(
            simhash_hits, window_key, "left_semi"
        ),
        "within-radius",
    )
    exact_matches = (
        within_radius.filter(col("similarity") == 1).select("key", "item").distinct()
    )
    remaining_pairs = _find_candidate_items(spans, weighted_shingles, config).join(
        exact_matches, ["key", "item"], "left_anti"
    )
    outside_radius = verify_candidates(remaining_pairs).join(
        simhash_hits, window_key, "left_anti"
    )
    return within_radius.withColumn("within_radius", lit(True)).unionByName(
        outside_radius.withColumn("within_radius", lit(False))
    )


def _hash_shingle_at(position: Column, config: LeakSearchConfig) -> Column:
    return xxhash64(
        *(get("terms", position + offset) for offset in range(config.shingle_words))
    )


def _explode_shingles(rows: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Explode `terms` into one row per `shingle`, with its `position` and the total shingle count as `length`."""
    length = size("terms") - (config.shingle_words - 1)
    # Use explode_outer: with explode, the optimizer infers a filter that would tokenize each text twice.
    positions = explode_outer(when(length > 0, sequence(lit(0), length - 1)))
    rows = rows.withColumn("position", positions).filter(col("position").isNotNull())
    return rows.withColumns(
        {"shingle": _hash_shingle_at(col("position"), config), "length": length}
    ).drop("terms")


def _find_candidate_spans(
    texts: DataFrame, item_shingles: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find the spans that may contain a leak. Each covers `length` windows of that length, starting at shingle `first`.

    Shingles absent from an item have the maximum weight, so a window's similarity is at most the fraction of its
    shingles that occur in items of the same length.
    """
    benchmark_shingles = materialize(
        item_shingles.select("shingle", "length").distinct(), "known-shingles"
    )
    batch_count = max(
        1, math.ceil(benchmark_shingles.count() / config.shingles_per_scan)
    )
    doc_shingles = _explode_shingles(
        texts.select("key", multilingual_terms(col("text")).alias("terms")), config
    ).drop("length")
    span_start = col("position") - col("position") % col("length")

    def count_hits(batch: int) -> DataFrame:
        hits = doc_shingles.join(
            broadcast(
                benchmark_shingles.filter(pmod("shingle", lit(batch_count)) == batch)
            ),
            "shingle",
        )
        hits = hits.withColumn(
            "first", explode(array(span_start, span_start - col("length")))
        ).filter(col("first") >= 0)
        return materialize(hits.groupBy(_SPAN_KEY).count(), "hits")

    totals = (
        reduce(DataFrame.union, map(count_hits, range(batch_count)))
        .groupBy(_SPAN_KEY)
        .agg(F.sum("count").alias("hits"))
    )
    return materialize(
        totals.filter(col("hits") / col("length") >= config.min_similarity).drop(
            "hits"
        ),
        "suspects",
    )


def _extract_span_shingles(
    texts: DataFrame, candidate_spans: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each candidate span with all the `shingles` its windows cover.

    A text's spans of the same length are extracted together to avoid copying its terms for each span.
    """
    candidate_keys = broadcast_if_small(
        materialize(candidate_spans.select("key").distinct(), "suspect-documents")
    )
    span_starts = (
        candidate_spans.repartition("key")
        .groupBy("key", "length")
        .agg(collect_list("first").alias("firsts"))
    )
    span_starts = span_starts.groupBy("key").agg(
        collect_list(struct("length", "firsts")).alias("places")
    )
    candidate_docs = (
        texts.join(candidate_keys, "key", "left_semi")
        .distinct()
        .join(span_starts, "key")
    )
    tokenized = candidate_docs.select(
        "key", "places", multilingual_terms(col("text")).alias("terms")
    )
    tokenized = tokenized.select("key", "terms", inline("places"))

    def hash_or_pad(position: Column) -> Column:
        in_bounds = position + config.shingle_words <= size("terms")
        return when(in_bounds, _hash_shingle_at(position, config)).otherwise(
            xxhash64(position)
        )

    def build_span(start: Column) -> Column:
        positions = sequence(start, start + 2 * col("length") - 2)
        return struct(
            start.alias("first"), transform(positions, hash_or_pad).alias("shingles")
        )

    return materialize(
        tokenized.select("key", "length", inline(transform("firsts", build_span))),
        "stretches",
    )


def _find_windows_within_radius(
    spans: DataFrame, item_shingles: DataFrame, counters: BitCounters, radius: int
) -> DataFrame:
    """Pair each window (a span and an `offset`) with every `item` of the same length within the Hamming radius."""
    bit_sums = [
        F.sum(bits * col("in_item")) for bits in counters.spread(col("shingle"))
    ]
    item_simhashes = item_shingles.groupBy("item", "length").agg(
        counters.majority(bit_sums, col("length")).alias("item_print")
    )
    index = materialize(
        item_simhashes.withColumn(
            "block", explode(index_keys(col("item_print"), radius))
        ),
        "index",
    )

    # Compute a rolling SimHash over each span: one shingle enters the window as another leaves it.
    updates = spans.select("*", posexplode("shingles").alias("last", "entering"))
    updates = updates.withColumn("offset", col("last") - col("length") + 1)
    leaving = coalesce(get("shingles", col("offset") - 1), lit(0)).alias("leaving")
    updates = updates.select(*_SPAN_KEY, "offset", "entering", leaving)
    cumulative_window = (
        Window.partitionBy(_SPAN_KEY)
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bit_changes = zip(counters.spread(col("entering")), counters.spread(col("leaving")))
    bit_sums = [
        F.sum(added - removed).over(cumulative_window) for added, removed in bit_changes
    ]
    windows = updates.select(
        *_SPAN_KEY, "offset", counters.majority(bit_sums, col("length")).alias("print")
    )
    windows = materialize(windows.filter(col("offset") >= 0), "windows")

    candidates = lookup(
        windows.withColumn("block", explode(probe_keys(col("print")))),
        index,
        ["length", "block"],
    )
    within_radius = candidates.filter(
        bit_count(col("print").bitwiseXOR(col("item_print"))) <= radius
    )
    return within_radius.select(*_SPAN_KEY, "offset", "item").distinct()


def _find_candidate_items(
    spans: DataFrame, weighted_shingles: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Pair each span with every `item` that one of its windows may match, using prefix filtering.

    An item's most common shingles are skipped while their combined weight is too low to reach the similarity threshold.
    Only the rest are looked up, so a template doesn't pair a span with every item that shares it.
    """
    item_window = Window.partitionBy("item")
    weight_sum = F.sum(col("weight") * col("in_item"))
    ranked = weighted_shingles.withColumn(
        "share",
        weight_sum.over(item_window.orderBy("weight", "shingle"))
        / weight_sum.over(item_window),
    )
    rare_shingles = ranked.filter(col("share") >= config.min_similarity).select(
        "length", "shingle", "item"
    )
    span_shingles = spans.select(
        *_SPAN_KEY, explode(array_distinct("shingles")).alias("shingle")
    )
    return (
        lookup(
            span_shingles, materialize(rare_shingles, "rarest"), ["length", "shingle"]
        )
        .select(*_SPAN_KEY, "item")
        .distinct()
    )


def _idf_weight(item_frequency: Column, item_count: int) -> Column:
    return ceil(log1p(item_count / item_frequency) * _WEIGHT_SCALE)


def _with_idf_weights(item_shingles: DataFrame, item_count: int) -> DataFrame:
    weights = item_shingles.groupBy("shingle").agg(
        _idf_weight(count("*"), item_count).alias("weight")
    )
    return materialize(
        lookup(item_shingles, materialize(weights, "weights"), ["shingle"]),
        "weighted-shingles",
    )


def _compute_window_similarities(
    pairs: DataFrame, weighted_shingles: DataFrame, item_count: int
) -> DataFrame:
    """Compute the weighted Jaccard `similarity` of the window at every `offset` for each span-item pair.

    Uses running sums over the span. Each shingle occurrence falls in a range of windows, and counts towards the
    intersection once the window has fewer earlier occurrences of that shingle than the item has in total.
    """
    item_weights = weighted_shingles.groupBy("item").agg(
        F.sum(col("weight") * col("in_item")).alias("item_weight")
    )
    occurrences = pairs.select(
        *_PAIR_KEY, posexplode("shingles").alias("place", "shingle")
    )
    occurrences = lookup(
        occurrences, weighted_shingles.drop("length"), ["item", "shingle"]
    ).repartition(*_PAIR_KEY)

    position = col("place")
    weight = col("weight")
    max_weight = _idf_weight(lit(1), item_count)
    slot = row_number().over(
        Window.partitionBy(*_PAIR_KEY, "shingle").orderBy(position)
    ) % col("in_item")
    previous_in_slot = lag(position, default=-1).over(
        Window.partitionBy(*_PAIR_KEY, "shingle", "turn").orderBy(position)
    )
    occurrences = occurrences.withColumn("turn", slot).withColumn(
        "rival", previous_in_slot
    )

    # A window's weight is `length * max_weight`, minus a discount for each shingle that also occurs in the item.
    def build_delta(
        offset: Column, discount: Column | int = 0, shared: Column | int = 0
    ) -> Column:
        return struct(
            offset.alias("offset"),
            lit(discount).alias("discount"),
            lit(shared).alias("shared"),
        )

    first_offset = greatest(position - col("length") + 1, lit(0))
    deltas = array(
        build_delta(first_offset, discount=max_weight - weight),
        build_delta(greatest(first_offset, col("rival") + 1), shared=weight),
        build_delta(position + 1, weight - max_weight, -weight),
    )
    deltas = occurrences.select(*_PAIR_KEY, inline(deltas)).filter(
        col("offset") < col("length")
    )
    pair_window = Window.partitionBy(_PAIR_KEY).orderBy("offset")
    running_sums = deltas.groupBy(*_PAIR_KEY, "offset").agg(
        *(
            F.sum(F.sum(name)).over(pair_window).alias(name)
            for name in ("discount", "shared")
        ),
        coalesce(lead("offset").over(pair_window), "length").alias("next_change"),
    )
    union_weight = (
        col("item_weight")
        + col("length") * max_weight
        - col("discount")
        - col("shared")
    )
    offsets = explode(sequence("offset", col("next_change") - 1)).alias("offset")
    return lookup(running_sums, item_weights, ["item"]).select(
        *_PAIR_KEY, (col("shared") / union_weight).alias("similarity"), offsets
    )
