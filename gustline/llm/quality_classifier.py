"""A quality classifier based on learned subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the average
of its embeddings and scored with a two-class softmax. The embeddings and the output layer are trained jointly by
stochastic gradient descent.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from gustline.llm.labelled import fit_averaged_model, sigmoid, get_training_labels
from gustline.llm.text import map_rows, sanitize_utf8

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Special tokens: end of text, and a repeated-word bigram, so that repetition maps to the same feature for every word.
_END, _REPEAT = np.uint32(1), np.uint32(2)


@dataclass(frozen=True)
class SubwordModelConfig:
    """Model and training hyperparameters for the classifier.

    Training uses at most `max_rows` labelled documents. The embedding table has `2 ** hash_bits` rows.
    """

    hash_bits: int = 18
    dimensions: int = 8
    ngrams: range = range(2, 5)
    epochs: int = 6
    learning_rate: float = 1.5
    max_rows: int = 12_000
    rows_per_task: int = 2_000
    seed: int = 0

    def buckets(self, text: str) -> list[np.ndarray]:
        """Return the hash bucket ids of a text's words, bigrams and character n-grams, as three non-empty arrays."""
        tokens = text.encode().split()
        words = np.append(np.fromiter(map(crc32, tokens), np.uint32, len(tokens)), _END)
        previous_words = np.append(_END, words[:-1])
        bigrams = np.where(
            words == previous_words, _REPEAT, previous_words * _HASH_MULTIPLIER + words
        )

        padded_text = b" ".join([b"", *tokens, b" "]).decode()
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
        hashes, ngrams = code_points, []
        for length in range(2, self.ngrams.stop):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
            if length in self.ngrams:
                ngrams.append(hashes)
        return [
            (group * _HASH_MULTIPLIER) >> (32 - self.hash_bits)
            for group in (words, bigrams, np.concatenate([[_END], *ngrams]))
        ]

    def shares(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct bucket ids and their pooling weights. The three feature groups have equal weight."""
        feature_groups = self.buckets(text)
        bucket_ids, inverse = np.unique(
            np.concatenate(feature_groups), return_inverse=True
        )
        weights = np.repeat(
            [1 / (len(feature_groups) * len(group)) for group in feature_groups],
            [len(group) for group in feature_groups],
        )
        return bucket_ids, np.bincount(inverse, weights).astype(np.float32)

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
    ) -> np.ndarray:
        """Train the embeddings and the output layer, and return each bucket's contribution to the class 1 logit.

        Averaging and the output layer are both linear, so scoring needs only these contributions.
        """
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((1 << self.hash_bits, self.dimensions), np.float32)
        output_layer = rng.normal(size=(2, self.dimensions)).astype(np.float32)
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.epochs)]
        )
        for step, index in enumerate(order):
            bucket_ids, weights = examples[index]
            feature_embeddings = embeddings.take(bucket_ids, axis=0)
            doc_embedding = weights @ feature_embeddings
            logit_weights = output_layer[1] - output_layer[0]
            error = (
                self.learning_rate
                * (1 - step / len(order))
                * (float(labels[index]) - sigmoid(logit_weights @ doc_embedding))
            )
            # Normalize the update, or a long text with many small weights would barely change its average embedding.
            embeddings[bucket_ids] = feature_embeddings + np.outer(
                weights * (error / np.linalg.norm(weights)), logit_weights
            )
            output_layer += np.outer([-error, error], doc_embedding) / self.dimensions
        return embeddings @ (output_layer[1] - output_layer[0])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model, with per-bucket `logits` averaged over the training tasks."""

    model: SubwordModelConfig
    logits: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row's `doc_id` and `score`, the probability that its full text has label 1."""
        return self._scored(docs, col("doc_id"))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to the rows scoring at least `min_score`, preserving all input columns."""
        return (
            self._scored(docs, struct("*").alias("row"))
            .filter(col("score") >= min_score)
            .select("row.*")
        )

    def _scored(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        model = self.model
        logits = docs.sparkSession.sparkContext.broadcast(self.logits)

        def score_text(text: str) -> tuple[float]:
            mean_logits = [
                float(logits.value.take(group).sum()) / len(group)
                for group in model.buckets(text)
            ]
            return (sigmoid(sum(mean_logits) / len(mean_logits)),)

        return map_rows(
            docs, [passthrough_col], [sanitize_utf8()], score_text, "score double"
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: SubwordModelConfig = SubwordModelConfig(),
) -> QualityClassifier:
    """Train a classifier on the labels in `label_col`, excluding the held-out set.

    Null and conflicting labels are ignored. Null text is scored as an empty string. With no usable labels, every score
    is 0.5. Each label yields one training example, even if several rows share its id.
    """
    training_labels = get_training_labels(docs, labels, label_col)
    logits = fit_averaged_model(
        training_labels,
        docs,
        "doc_id",
        config.shares,
        config.fit,
        config.max_rows,
        config.rows_per_task,
    )
    return QualityClassifier(config, logits)
