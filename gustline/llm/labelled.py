"""Training label selection and distributed model fitting on a bounded sample."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, crc32, lit, min_by, pmod, xxhash64

from gustline.llm.lookups import broadcast_if_small
from gustline.llm.text import document_key, sanitize_utf8
from gustline.storage.scratch import materialize

_FOLDS = 5


def is_held_out() -> Column:
    """Return true for the 20% of ids held out for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % _FOLDS == 0, lit(False))


def get_training_labels(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return one `doc_id` and binary `label` per document, excluding held-out ids and those with conflicting labels."""
    training = labels.filter(~is_held_out()).select(
        "doc_id", col(label_col).cast("int").alias("label")
    )
    mean_labels = (
        training.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched = mean_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return materialize(matched.withColumn("label", col("label").cast("int")), "labels")


def with_texts(labelled: DataFrame, docs: DataFrame, join_key: str) -> DataFrame:
    """Join each document's `doc_id`, `key` and `text` to a narrow, materialized table.

    `join_key` is `doc_id` or `key`, and must be unique in `labelled`.
    """
    texts = docs.select(
        "doc_id", document_key().alias("key"), sanitize_utf8().alias("text")
    )
    return texts.join(broadcast_if_small(labelled), join_key)


def fit_averaged_model(
    labelled: DataFrame,
    docs: DataFrame,
    join_key: str,
    featurize: Callable[[str], object],
    fit: Callable[[list, np.ndarray], np.ndarray],
    max_rows: int,
    rows_per_task: int,
) -> np.ndarray:
    """Fit a model on a hash-based sample of at most `max_rows` labelled documents and return its parameters.

    `labelled` has one row per `join_key`, which is `doc_id` or `key`. If several texts share an id, only the one with
    the smallest digest is used, so the limit holds even with duplicate ids.

    Each task applies `featurize` to the full text of about `rows_per_task` documents and calls `fit` on the features
    and labels. The resulting parameters are averaged. If there are no rows, `fit` is called on empty input.
    """
    n_rows = labelled.count()
    if n_rows == 0:
        return fit([], np.zeros(0))
    bucket = pmod(xxhash64(join_key), lit(n_rows))
    sampled_labels = materialize(
        labelled.filter(bucket < max_rows).orderBy(bucket, join_key).limit(max_rows),
        "sample",
    )
    n_tasks = math.ceil(min(n_rows, max_rows) / rows_per_task)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        examples = {row["turn"]: (featurize(row["text"]), row["label"]) for row in rows}
        features, labels = zip(*(examples[sort_key] for sort_key in sorted(examples)))
        parameters = fit(list(features), np.array(labels, float)).astype(np.float32)
        yield pa.record_batch(
            [[len(features)], [parameters.tobytes()]], ["examples", "parameters"]
        )

    sample = (
        with_texts(sampled_labels, docs, join_key)
        .groupBy(join_key, "label")
        .agg(min_by("text", "key.digest").alias("text"))
    )
    task_id = pmod(F.hash(join_key), lit(n_tasks)).alias("task")
    sort_key = xxhash64(join_key).alias("turn")
    sample = sample.select(task_id, sort_key, "label", "text").repartitionById(
        n_tasks, "task"
    )
    task_models = sample.groupBy("task").applyInArrow(
        fit_partition, "examples long, parameters binary"
    )
    weighted_sum, n_examples = 0.0, 0
    for row in sorted(task_models.collect()):
        weighted_sum = weighted_sum + row.examples * np.frombuffer(
            row.parameters, np.float32
        )
        n_examples = n_examples + row.examples
    return weighted_sum / n_examples if n_examples else fit([], np.zeros(0))


def sigmoid(logit: float) -> float:
    """Convert a logit to a probability without overflow."""
    return 0.5 * (1 + math.tanh(logit / 2))
