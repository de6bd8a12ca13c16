"""Remove exact duplicates and verified near-duplicates among documents with the same label.

MinHash LSH only generates candidates. Each text is paired with the leader (smallest digest) of each of its buckets,
which avoids an all-pairs expansion of large buckets. Candidates are then verified on their actual shingles.
Near-duplicates that never become candidates are retained.
"""

import re
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, pmod, struct

from gustline.llm.labelled import with_texts
from gustline.llm.lookups import broadcast_if_small, lookup
from gustline.llm.text import map_rows
from gustline.storage.scratch import materialize

_TERM = re.compile(r"[^\W_]+")
_SHINGLE_WORDS = 5
_MIN_SIMILARITY = 0.8
# Two texts at the similarity threshold have about a 1 in 4,600 chance of sharing no band.
_BANDS, _BAND_SIZE = 16, 4
_MINHASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=_BANDS * _BAND_SIZE, dtype=np.uint64
) | np.uint64(1)
_SHINGLE_BATCH_SIZE = 4096
_PIECES = 1024


def deduplicate_labelled(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the `label`, `key` and row count (`repeats`) of each document retained after deduplication.

    Among exact duplicates, the smallest id is retained. A text is dropped if its five-word shingles have a Jaccard
    similarity of at least 0.8 with those of a text with a smaller digest. Texts under five words form one shingle.
    """
    texts = with_texts(labelled, docs, "doc_id").withColumn("digest", col("key.digest"))
    sketches = map_rows(
        texts,
        ["label", "digest", "key"],
        [col("text")],
        _compute_minhash_bands,
        "bands array<long>",
    )
    sketches = materialize(sketches, "sketches")
    key_counts = sketches.groupBy("label", "digest", "key").agg(
        count("*").alias("repeats")
    )
    canonical = key_counts.groupBy("label", "digest").agg(
        F.min(struct("key", "repeats")).alias("first")
    )
    deduplicated = canonical.join(
        _verify_candidate_pairs(_find_candidate_pairs(sketches), texts),
        ["label", "digest"],
        "left_anti",
    )
    return materialize(deduplicated.select("label", "first.*"), "labels")


def _find_candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Pair each `label` and `digest` with every smaller digest that is the `leader` of one of its LSH buckets."""
    bands = sketches.select("label", "digest", explode("bands").alias("band"))
    buckets = bands.groupBy("label", "band").agg(
        F.min("digest").alias("leader"), F.max("digest").alias("last")
    )
    leaders = materialize(
        buckets.filter(col("leader") < col("last")).drop("last"), "leaders"
    )
    pairs = lookup(bands, leaders, ["label", "band"]).filter(
        col("leader") < col("digest")
    )
    return materialize(pairs.drop("band").distinct(), "pairs")


def _verify_candidate_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `label` and `digest` of texts that are near-duplicates of a bucket leader."""
    candidate_digests = materialize(
        pairs.select(explode(array("digest", "leader")).alias("digest")).distinct(),
        "paired",
    )
    texts = texts.select("digest", "text").join(
        broadcast_if_small(candidate_digests), "digest", "left_semi"
    )
    # Force a sort-merge join: near-duplicates compress so well that the planner would wrongly broadcast them.
    texts = materialize(texts.distinct(), "paired-texts").hint("merge")

    # Salt the join and replicate each leader's text per salt value, so its candidates are spread across tasks.
    pairs = pairs.withColumn("piece", pmod("digest", lit(_PIECES)))
    leaders = (
        pairs.select("leader", "piece")
        .distinct()
        .join(texts.toDF("leader", "other"), "leader")
    )
    text_pairs = pairs.join(texts, "digest").join(
        leaders.hint("merge"), ["leader", "piece"]
    )
    scored = map_rows(
        text_pairs,
        ["label", "digest"],
        [col("text"), col("other")],
        _jaccard_similarity,
        "similarity double",
    )
    return materialize(
        scored.filter(col("similarity") >= _MIN_SIMILARITY).drop("similarity"),
        "near-copies",
    )


def _words(text: str) -> list[str]:
    words = _TERM.findall(text.lower())
    return words + [""] * (_SHINGLE_WORDS - len(words))


def _compute_minhash_bands(text: str) -> tuple[list[int]]:
    hashes = np.fromiter(map(crc32, map(str.encode, _words(text))), np.uint64)
    shingles = np.correlate(hashes, _MINHASH_MULTIPLIERS[:_SHINGLE_WORDS])
    shingles ^= shingles >> np.uint64(32)
    batches = (
        shingles[start : start + _SHINGLE_BATCH_SIZE]
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
    )
    signature = np.min(
        [(_MINHASH_MULTIPLIERS[:, None] * batch).min(axis=1) for batch in batches],
        axis=0,
    )
    return (signature.reshape(_BANDS, _BAND_SIZE).sum(axis=1).view(np.int64).tolist(),)


def _jaccard_similarity(text: str, other: str) -> tuple[float]:
    a, b = (
        set(zip(*(words[start:] for start in range(_SHINGLE_WORDS))))
        for words in map(_words, (text, other))
    )
    intersection_size = len(a & b)
    return (intersection_size / (len(a) + len(b) - intersection_size),)
