"""Document fingerprints as bottom-k sketches of word shingles, using only built-in Spark functions.

A **sketch** is the ascending array of a text's smallest distinct shingle hashes. All texts use the same hash function,
so two sketches estimate the similarity of their texts (Broder 1997), the largest hash estimates the distinct shingle
count (Bar-Yossef et al. 2002), and merging sketches gives exactly the sketch of the union. A **fingerprint** is a
serialized sketch, with 16 hexadecimal digits per hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    explode_outer,
    first,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gustline.llm.text import materialize_with_row_id, whole_text, multilingual_words
from gustline.operators.ordering import number_rows

_HASH_RANGE = 1 << 63
_PART_SHINGLES = 512

# Up to this rank, Spark applies a window group limit in each task before the shuffle.
_MAX_SKETCH_SIZE = 1000


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketches of `size` hashes. Relative error is about 1 / sqrt(size), and zero below `size` shingles.

    Methods reference their sketch arguments several times, so pass a column rather than a complex expression.
    """

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not (2 <= self.size <= _MAX_SKETCH_SIZE and self.shingle_words >= 1):
            raise ValueError(
                f"a sketch has 2 to {_MAX_SKETCH_SIZE} hashes, of shingles with at least one word"
            )

    def sketch(self, text: Column) -> Column:
        """Compute a text's sketch. A text shorter than a shingle counts as one shingle, or none if it has no words.

        The text is processed in chunks that are merged incrementally, so nothing much larger than a sketch is sorted.
        """
        empty_sketch = array().cast("array<bigint>")

        def sketch_words(words: Column) -> Column:
            last_position = greatest(F.size(words) - self.shingle_words, lit(0))

            def hash_shingle(position: Column) -> Column:
                shingle = (
                    get(words, position + offset)
                    for offset in range(self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(*shingle), 1)

            def merge_chunk(acc: Column, start: Column) -> Column:
                hashes = transform(
                    sequence(start, least(start + _PART_SHINGLES - 1, last_position)),
                    hash_shingle,
                )
                return self.merge(acc, self._within_reach(hashes, acc))

            chunk_starts = sequence(lit(0), last_position, lit(_PART_SHINGLES))
            return when(
                F.size(words) > 0, aggregate(chunk_starts, empty_sketch, merge_chunk)
            ).otherwise(empty_sketch)

        # Bind the words to a lambda argument so the text is tokenized once rather than at every reference.
        return transform(array(multilingual_words(text)), sketch_words)[0]

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of the union of their shingles."""
        return F.slice(sort_array(array_distinct(concat(*sketches))), 1, self.size)

    def shingle_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = try_divide(
            lit(float((self.size - 1) * _HASH_RANGE)), get(sketch, self.size - 1)
        )
        return greatest(estimate, F.size(sketch).cast("double"))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles. Two empty sketches have similarity 1."""
        union = self._within_reach(array_union(left, right), left, right)
        return coalesce(
            try_divide(F.size(array_intersect(left, right)), F.size(union)), lit(1.0)
        )

    def containment(self, sketch: Column, reference: Column) -> Column:
        """Estimate the fraction of the first text's shingles that occur in the second, or 1 if the first has none.

        Returns null if the second text is so much longer that its sketch's hash range covers none of them.
        """
        fraction = try_divide(
            F.size(array_intersect(sketch, reference)),
            F.size(self._within_reach(sketch, reference)),
        )
        return when(F.size(sketch) > 0, fraction).otherwise(1.0)

    def _within_reach(self, hashes: Column, *sketches: Column) -> Column:
        """Keep the hashes that don't exceed any full sketch's maximum, the range in which membership is exact."""
        max_hash = least(
            lit(_HASH_RANGE - 1), *(get(sketch, self.size - 1) for sketch in sketches)
        )
        return F.filter(hashes, lambda x: x <= max_hash)


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as a hexadecimal string."""
    return lower(array_join(transform(sketch, lambda x: lpad(F.hex(x), 16, "0")), ""))


def to_sketch(fingerprint: Column) -> Column:
    """Parse a fingerprint into a sketch. A null fingerprint gives an empty sketch."""
    hex_hashes = regexp_extract_all(coalesce(fingerprint, lit("")), lit(".{16}"), 0)
    return transform(hex_hashes, lambda x: conv(x, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame,
    sketcher: BottomK = BottomK(),
    versions: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, `fingerprint` and `n_shingles` for each input row, without a shuffle.

    `versions` lists additional text columns to compare against. Each becomes a struct of its own `fingerprint`, its
    `resemblance` to the text, and the text's `containment` in it.

    Duplicate rows and texts that differ only in whitespace have equal fingerprints. Null or blank text has an empty
    fingerprint. Processing a text takes time linear in its word count, and memory for one array of its words.
    """
    aliases = [f"version_{i}" for i in range(len(versions))]
    texts = dict(zip(["own", *aliases], map(whole_text, ["text", *versions])))
    sketched = docs.select(
        struct(*keep).alias("kept"),
        *(sketcher.sketch(texts[alias]).alias(alias) for alias in texts),
    )
    doc_sketch = col("own")

    def compare_version(version_sketch: Column) -> Column:
        return struct(
            to_fingerprint(version_sketch).alias("fingerprint"),
            sketcher.resemblance(doc_sketch, version_sketch).alias("resemblance"),
            sketcher.containment(doc_sketch, version_sketch).alias("containment"),
        )

    comparisons = (
        compare_version(col(alias)).alias(version)
        for alias, version in zip(aliases, versions)
    )
    return sketched.select(
        "kept.*", *_fingerprint_columns(doc_sketch, sketcher), *comparisons
    )


def merge_fingerprints(
    parts: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Group by `keys`, including null keys, and return each group's merged `fingerprint` and `n_shingles`.

    The parts can be the chapters of a book or all documents from a source. Hashes are deduplicated by a shuffle on the
    hash, and each task then emits at most one sketch's worth per key, so a large group never lands in a single task.
    """
    hashes = parts.select(
        struct(*keys).alias("key"),
        explode_outer(to_sketch(col("fingerprint"))).alias("hash"),
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    smallest_hashes = (
        hashes.distinct().withColumn("rank", rank).filter(col("rank") <= sketcher.size)
    )
    merged = smallest_hashes.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", *_fingerprint_columns(col("sketch"), sketcher))


def fingerprint_parts(
    parts: DataFrame, keys: Sequence[str], order_col: str, sketcher: BottomK = BottomK()
) -> DataFrame:
    """Group by `keys`, including null keys, and return the `fingerprint` and `n_shingles` of the space-joined texts.

    A text of any length can be stored as pages or turns and still get the same fingerprint as in a single row. The full
    text is never assembled: each part is sketched in the task that reads it, and only its first and last few words are
    shuffled, to build the shingles that cross part boundaries. The parts of one text may span any number of tasks.

    Parts are sorted by `order_col`, nulls first, with ties broken by their first and then their last words. Duplicate
    rows count as separate parts, and null or blank parts contribute nothing.
    """
    overlap = sketcher.shingle_words - 1
    words = col("words")
    keyed_parts = parts.select(
        struct(*keys).alias("key"),
        col(order_col).alias("place"),
        whole_text().alias("text"),
    )
    summaries = keyed_parts.withColumn("words", multilingual_words(col("text"))).select(
        "key",
        "place",
        F.size(words).alias("n_words"),
        F.slice(words, 1, overlap).alias("head"),
        F.slice(
            words, greatest(F.size(words) - overlap, lit(0)) + 1, lit(overlap)
        ).alias("tail"),
        when(
            F.size(words) > overlap, to_fingerprint(sketcher.sketch(col("text")))
        ).alias("fingerprint"),
    )
    summaries = materialize_with_row_id(summaries, "part-sketches")
    boundaries = _extract_boundary_texts(
        summaries.filter("n_words > 0").drop("fingerprint"), overlap
    )
    boundaries = boundaries.select(
        "key", to_fingerprint(sketcher.sketch(col("text"))).alias("fingerprint")
    )
    merged = merge_fingerprints(
        summaries.select(boundaries.columns).union(boundaries), ["key"], sketcher
    )
    return merged.select("key.*", "fingerprint", "n_shingles")


def _extract_boundary_texts(parts: DataFrame, overlap: int) -> DataFrame:
    """Return the `text` of the shingles that start in each part and end after it, or the full text if shorter than one.

    Every part has at least one word, so these shingles end within the next `overlap` parts. Each part is replicated by
    `step` to supply its head to that many preceding parts, and to mark the following part as having a predecessor.
    """
    step, words = col("step"), col("words")
    numbered = number_rows(parts, ["key", "place", "head", "tail", "serial"]).rows
    replicated = numbered.withColumn("step", explode(sequence(lit(-1), lit(overlap))))
    heads = sort_array(collect_list(when(step > 0, struct("step", "head"))))["head"]
    tail = first(when(step == 0, col("tail")), ignorenulls=True)
    boundaries = replicated.groupBy("key", col("position") - step).agg(
        concat(tail, F.slice(flatten(heads), 1, overlap)).alias("words"),
        bool_or((step < 0) | ((step == 0) & (col("n_words") > overlap))).alias(
            "has_words_before"
        ),
    )
    boundaries = boundaries.filter(
        words.isNotNull() & ((F.size(words) > overlap) | ~col("has_words_before"))
    )
    return boundaries.select("key", array_join(words, " ").alias("text"))


def _fingerprint_columns(sketch: Column, sketcher: BottomK) -> tuple[Column, Column]:
    return to_fingerprint(sketch).alias("fingerprint"), sketcher.shingle_count(
        sketch
    ).alias("n_shingles")
