"""Pipeline that turns raw documents into a sharded training corpus.

Each stage takes the previous stage's output and the directory containing the other tables. Its result is materialized
before the next stage starts, so losing an executor recomputes at most part of one stage.

All stages process texts without truncation and treat null text as empty. Empty input produces empty output, and every
stage except the last passes extra columns through, regardless of their names.

`python corpus_pipeline.py <folder> <output>` also writes the documents to their shards.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gustline.llm.decontamination import drop_contaminated
from gustline.llm.mixing import assign_cyclic_weights, mix_documents
from gustline.llm.near_duplicates import drop_near_duplicates
from gustline.llm.quality_classifier import fit_quality_classifier
from gustline.llm.queries import (
    MIN_QUALITY,
    SHARD_BALANCE,
    SOURCE_WEIGHTS,
    read_table,
    read_texts,
    build_shard_listing,
)
from gustline.llm.sharding import write_shards
from gustline.session import build_session
from gustline.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents.

    Identical texts, including empty ones, get the same prediction regardless of id. If there are no usable labels,
    all documents are kept.
    """
    return fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep(
        docs, MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Duplicate rows are kept once, and all texts with no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Matching is by text, so duplicates are dropped together while other texts with the same id are kept. Empty texts
    and empty benchmark items never match.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source reaches its target share of the word count.

    Null is treated as a separate source. Texts with no words are dropped, duplicate rows count individually, and
    tie-breaking is seeded.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row of the mixed corpus.

    Duplicate rows, and rows with a null id, share a shard if the balance constraint allows, but never a slot.
    """
    return build_shard_listing(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    return _apply_stages(spark, sf_dir, STAGES)


def write_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the mixed documents to a new directory, using the same shard and slot assignments as `run`."""
    write_shards(_apply_stages(spark, sf_dir, STAGES[:-1]), output_dir, SHARD_BALANCE)


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_texts(spark, sf_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the shards of a training corpus."
    )
    parser.add_argument("folder", help="folder of the Parquet tables")
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_corpus(build_session(), args.folder, args.output)
