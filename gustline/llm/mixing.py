"""Weighted mixing of data sources with word-level precision.

Each source gets a target word count from its weight. It is repeated for as many full epochs as fit, and a sample of its
documents fills the remainder. The sample is planned on the source's histogram of document sizes, so a task sees one row
per distinct size regardless of the number of documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gustline.llm.knapsack import fit_budget
from gustline.llm.lookups import lookup
from gustline.llm.text import pack_columns, materialize_with_row_id, whole_text, words
from gustline.operators.ordering import number_rows, number_rows_by_group
from gustline.storage.scratch import materialize

_GROUP_KEY = ["origin", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target `scale` times the corpus word count, with at most `max_epochs` copies of any document."""

    scale: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources sorted by code point, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    ).rows
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source",
        get(weights, (col("position") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `size` in words, the source's `source_size` and `target`, and `copies` for each input row.

    `weights` has `source` and `weight` columns. Null is a valid source, and sources without a weight get no budget.
    Any budget a source cannot fill within `max_epochs` is redistributed to the others by weight. Documents without
    words are never sampled. Within a source and size, sampling is deterministic given the seed, id and text. Rows are
    sampled individually, with or without an id, so only as many duplicate rows are selected as the target needs.
    Texts are never truncated, and the selection is as close to each source's target as possible.
    """
    ranked = _rank_rows(
        docs.select(
            "doc_id",
            *(column.alias(name) for name, column in _sampling_columns(config).items()),
        )
    )
    planned = lookup(ranked, _compute_quotas(ranked, weights, config), _GROUP_KEY)
    copies = _copy_count(col("position") < col("end"))
    return planned.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies")
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row, with all its columns, as many times as `plan_mix` specifies.

    Rows are selected by comparing their sampling hash to a cutoff, which avoids sorting the texts. Only when a quota
    ends among duplicates with the same id and text are those rows numbered, in arbitrary order, to break the tie.
    """
    rows = pack_columns(docs, **_sampling_columns(config))
    ranked = _rank_rows(rows.drop("row"))
    cutoffs = _compute_cutoffs(ranked, _compute_quotas(ranked, weights, config))
    planned = lookup(rows, cutoffs, _GROUP_KEY, "left")
    copies = _copy_count(col("cut").isNull() | (col("draw") < col("cut")))
    mixed = planned.select(inline(array_repeat("row", copies.cast("int"))))
    if cutoffs.filter(col("taken_at_cut") > 0).isEmpty():
        return mixed
    ties = materialize_with_row_id(
        planned.filter((col("draw") == col("cut")) & (col("taken_at_cut") > 0)), "ties"
    )
    ranked_ties = number_rows_by_group(ties, _GROUP_KEY, ["serial"])
    return mixed.union(
        ranked_ties.filter(col("position") < col("taken_at_cut")).select("row.*")
    )


def _sampling_columns(config: MixConfig) -> dict[str, Column]:
    """Build `origin` (a null-safe join key for the source), `size` (word count) and `draw` (a seeded sampling hash)."""
    size = F.size(words(whole_text())).cast("long")
    return {
        "origin": struct("source"),
        "size": size,
        "draw": xxhash64(lit(config.seed), "doc_id", "text"),
    }


def _copy_count(is_sampled: Column) -> Column:
    return when(col("size") > 0, col("epochs") + is_sampled.cast("int")).otherwise(0)


def _rank_rows(df: DataFrame) -> DataFrame:
    """Add a global row number, `position`, ordered by source, size and sampling hash."""
    return number_rows(
        materialize_with_row_id(df, "sizes"), [*_GROUP_KEY, "draw", "serial"]
    ).rows


def _compute_quotas(
    ranked: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return source totals, full `epochs` and `end` per source and size. Positions below `end` get an extra copy."""
    histogram = ranked.groupBy(_GROUP_KEY).agg(
        count("*").alias("count"), F.min("position").alias("first")
    )
    histogram = materialize(histogram, "size-histogram")

    def fit_source(source: pa.Table) -> pa.Table:
        sizes, counts, start_positions = (
            source[name].to_numpy() for name in ("size", "count", "first")
        )
        n_sampled = np.zeros_like(counts)
        n_sampled[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], source["rest"][0].as_py(), config.seed
        )
        return source.append_column("end", pa.array(start_positions + n_sampled))

    quotas = lookup(
        histogram, _compute_source_targets(histogram, weights, config), ["origin"]
    )
    quotas = quotas.groupBy("origin").applyInArrow(
        fit_source, quotas.withColumn("end", lit(None).cast("long")).schema
    )
    return materialize(
        quotas.select(*_GROUP_KEY, "source_size", "target", "epochs", "end"), "quotas"
    )


def _compute_cutoffs(ranked: DataFrame, quotas: DataFrame) -> DataFrame:
    """Convert quotas to cutoffs: `cut` is the lowest unsampled hash, and `taken_at_cut` counts sampled ties with it."""
    is_sampled = col("position") < col("end")
    boundary = struct("draw", (col("end") - col("position")).alias("rows"))
    cutoffs = (
        lookup(ranked, quotas, _GROUP_KEY)
        .groupBy(*_GROUP_KEY, "epochs")
        .agg(
            F.min(when(~is_sampled, col("draw"))).alias("cut"),
            F.max(when(is_sampled, boundary)).alias("last"),
        )
    )
    n_sampled_ties = when(col("last.draw") == col("cut"), col("last.rows")).otherwise(0)
    return materialize(
        cutoffs.withColumn("taken_at_cut", n_sampled_ties).drop("last"), "cuts"
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target` word count, split into full `epochs` and a remainder (`rest`)."""
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = histogram.groupBy("origin").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = materialize(
        sources.join(source_weights.filter("weight > 0"), "origin", "left").fillna(
            0.0, "weight"
        ),
        "sources",
    )
    size = col("source_size")
    weight = col("weight")

    # Water-filling: raise the words per unit of weight until the uncapped sources use up the remaining budget.
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = level * weight >= config.max_epochs * size
        remaining = config.scale * F.sum(size) - config.max_epochs * F.sum(
            when(is_capped, size).otherwise(0)
        )
        n_capped, next_level = sources.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or n_capped == prev_n_capped:
            break
        level = max(level, next_level)
        prev_n_capped = n_capped

    targets = sources.select(
        "origin",
        size,
        least(level * weight, float(config.max_epochs) * size).alias("target"),
    )
    rounded = "cast(round(target) as bigint)"
    divisor = "greatest(source_size, 1)"
    return targets.selectExpr(
        "*", f"{rounded} div {divisor} AS epochs", f"{rounded} % {divisor} AS rest"
    )
