"""Queries that run each corpus operator, with its production settings, on the tables in a folder.

The tables are Parquet: `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gustline.llm.decontamination import flag_contaminated
from gustline.llm.fingerprints import fingerprint_documents
from gustline.llm.labelled import is_held_out
from gustline.llm.main_text import extract_main_text
from gustline.llm.mixing import assign_cyclic_weights, plan_mix
from gustline.llm.near_duplicates import find_near_duplicate_groups
from gustline.llm.prefix_trie import build_prefix_trie
from gustline.llm.propagation import BalanceConfig
from gustline.llm.quality_classifier import fit_quality_classifier
from gustline.llm.quality_rules import learn_and_apply_rules
from gustline.llm.ranked_search import rank_documents
from gustline.llm.repeated_spans import remove_repeated_spans
from gustline.llm.secret_scan import SECRET_KINDS, RANDOM_KIND, scan_secrets
from gustline.llm.sharding import assign_shards
from gustline.llm.text_statistics import COUNT_COLUMNS
from gustline.llm.toxicity import fit_toxicity_classifier
from gustline.storage.folder import Folder

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
SHARD_BALANCE = BalanceConfig(parts=24)
MATCHES_PER_ITEM = 50

# Brute-force DuckDB SQL equivalent of `benchmark_matches` that scores every document.
BENCHMARK_MATCHES_SQL = r"""
WITH split AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term, is_item
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM split WHERE NOT is_item GROUP BY doc_id, term
), norms AS (
    SELECT doc_id, 50 + (50 * sum(tf) * count(*) OVER ()) // sum(sum(tf)) OVER () AS norm FROM counts GROUP BY doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM norms) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM split WHERE is_item)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(Folder(spark, folder) / f"{table_name}.parquet")


def read_texts(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small to give every core an input split."""
    df = read_table(spark, folder, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, folder).size(f"{table_name}.parquet")
        < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    return flag_contaminated(
        read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, spans as `kind:start:end`, and a digest of known-format spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_format_spans = F.filter("spans", lambda span: span.kind != RANDOM_KIND)
    return scan_secrets(read_texts(spark, folder)).select(
        "doc_id",
        *(count_spans(kind) for kind in SECRET_KINDS if kind != RANDOM_KIND),
        sha2(format_spans(known_format_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's extracted article text and its length."""
    return extract_main_text(read_texts(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words (`taken`) each document contributes to a mix 1.5 times the size of the corpus."""
    weights = assign_cyclic_weights(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    )
    plan = plan_mix(read_texts(spark, folder), weights).withColumn(
        "taken", col("size") * col("copies")
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label and held-out flag."""
    docs = read_texts(spark, folder)
    return _apply_threshold(
        fit_toxicity_classifier(docs, read_table(spark, folder, "labels")).score(docs),
        MIN_TOXICITY,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and held-out flag."""
    docs = read_texts(spark, folder)
    return _apply_threshold(
        fit_quality_classifier(docs, read_table(spark, folder, "labels")).score(docs),
        MIN_QUALITY,
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen spans removed, and the amount removed."""
    return remove_repeated_spans(read_texts(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by bytes, so `grown_shard` cannot be derived from the id and is always null.
    """
    return build_shard_listing(read_table(spark, folder, "documents"))


def build_shard_listing(docs: DataFrame) -> DataFrame:
    """Build the `document_shards` output for the given documents."""
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARD_BALANCE).select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "cut_links",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_texts(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, whether it passes the quality rules, and the learned rule rejecting it, if any."""
    results = learn_and_apply_rules(
        read_texts(spark, folder), read_table(spark, folder, "labels")
    )
    return results.rows.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the distinct shingle count derived from it."""
    return fingerprint_documents(read_texts(spark, folder))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix with its frequency, continuations and the words saved by sharing it."""
    return build_prefix_trie(read_table(spark, folder, "conversations")).nodes


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item, with their ranks and scores."""
    return rank_documents(
        read_texts(spark, folder),
        read_table(spark, folder, "benchmark"),
        MATCHES_PER_ITEM,
    )


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
