"""Score toxicity using weak supervision.

Many cheap labelling functions, or voters, run on every document (`toxic_voters`). A generative model estimates their
accuracies and correlations from the whole corpus (`label_model`). Its probabilities then serve as soft labels for a
logistic regression on the votes and hashed terms, so unlabelled documents also contribute to training.
"""

import math
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from gustline.llm.label_model import LabelModel, fit_label_model
from gustline.llm.labelled import (
    fit_averaged_model,
    is_held_out,
    sigmoid,
    get_training_labels,
)
from gustline.llm.lookups import broadcast_if_small, lookup
from gustline.llm.text import document_key, map_rows, sanitize_utf8
from gustline.llm.toxic_voters import VOTERS, Voters, mine_voters
from gustline.session import create_local_dataframe
from gustline.storage.scratch import materialize

_TERM_FEATURE_OFFSET = len(VOTERS) + 1

# Minimum fraction of the sample for each stratum (toxic or non-toxic, labelled or unlabelled), if it has enough rows.
_MIN_STRATUM_FRACTION = 0.05


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. `max_rows` caps the regression's training set; the lexicon keeps every qualifying term."""

    hash_bits: int = 18
    epochs: int = 10
    learning_rate: float = 0.3
    max_rows: int = 24_000
    rows_per_task: int = 4_000
    seed: int = 0

    def features(self, voters: Voters, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse indices and values: 1 for each vote and the intercept, plus a unit vector of distinct terms."""
        votes, counts = voters.vote(text)
        indicator_indices = [i for i in range(len(VOTERS)) if votes >> i & 1] + [
            len(VOTERS)
        ]
        term_buckets = np.fromiter(
            map(crc32, map(str.encode, counts)), np.int64, len(counts)
        ) % (1 << self.hash_bits)
        values = np.repeat(
            [1.0, 1 / math.sqrt(max(1, len(counts)))],
            [len(indicator_indices), len(counts)],
        )
        return (
            np.concatenate([indicator_indices, _TERM_FEATURE_OFFSET + term_buckets]),
            values,
        )

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
    ) -> np.ndarray:
        """Fit a logistic regression on soft labels with SGD and return its weights."""
        rng = np.random.default_rng(self.seed)
        weights = np.zeros(_TERM_FEATURE_OFFSET + (1 << self.hash_bits))
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.epochs)]
        )
        for step, example_index in enumerate(order):
            indices, values = examples[example_index]
            error = labels[example_index] - sigmoid(weights[indices] @ values)
            weights[indices] += (
                self.learning_rate * (1 - step / len(order)) * error * values
            )
        return weights


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted toxicity model. `label_model` holds the estimated reliability of each voter in `VOTERS`."""

    training: ToxicityTrainingConfig
    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the full text is toxic, for each input row."""
        config = self.training
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.voters, self.weights)
        )

        def score_text(text: str) -> tuple[float]:
            voters, weights = broadcast_model.value
            indices, values = config.features(voters, text)
            return (sigmoid(weights[indices] @ values),)

        return map_rows(docs, ["doc_id"], [sanitize_utf8()], score_text, "score double")


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityClassifier:
    """Train a classifier on the corpus and the labels in `label_column` that aren't held out.

    The labels are used to mine terms and anchor the label model. Null and conflicting labels are ignored; with no
    labels, only the built-in voters are used. Null text is treated as empty and triggers no voters. Rows with a null ID
    are treated as unlabelled, and duplicate rows count once in both the lexicon and the regression.
    """
    labelled = get_training_labels(docs, labels, label_column)
    voters = mine_voters(docs, labelled)
    key_columns = ["doc_id", document_key().alias("key")]
    votes = map_rows(
        docs,
        key_columns,
        [sanitize_utf8()],
        lambda text: voters.vote(text)[:1],
        "votes int",
    )
    votes = materialize(
        votes.join(broadcast_if_small(labelled), "doc_id", "left"), "votes"
    )

    # The collected result has at most three rows per subset of voters, regardless of corpus size.
    vote_patterns = votes.groupBy("votes", "label").count().toArrow()
    vote_patterns = vote_patterns.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    bitmasks, known_labels, counts = (
        column.to_numpy() for column in vote_patterns.columns
    )
    label_model = fit_label_model(
        _unpack_votes(bitmasks), counts.astype(float), known_labels.astype(float)
    )

    unique_bitmasks = np.unique(bitmasks)
    posteriors = list(
        zip(
            unique_bitmasks.tolist(),
            label_model.posterior(_unpack_votes(unique_bitmasks)).tolist(),
        )
    )
    posteriors = create_local_dataframe(
        docs.sparkSession, posteriors, StructType.fromDDL("votes int, chance double")
    )
    soft_labels = lookup(votes.filter(~is_held_out()), posteriors, ["votes"])
    soft_labels = _stratified_sample(soft_labels, config.max_rows)
    extract_features = partial(config.features, voters)
    weights = fit_averaged_model(
        soft_labels,
        docs,
        "key",
        extract_features,
        config.fit,
        config.max_rows,
        config.rows_per_task,
    )
    return ToxicityClassifier(config, voters, label_model, weights)


def _stratified_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` (`key`, `label`) rows, oversampling rare strata. Null labels fall back to `chance`."""
    label = coalesce("label", "chance")
    stratum = 2 * col("label").isNull().cast("int") + (label >= 0.5).cast("int")
    df = materialize(
        df.select("key", label.alias("label"), stratum.alias("kind")).distinct(),
        "soft-labels",
    )
    sizes = dict(df.groupBy("kind").count().collect())
    rates = [
        sample_size
        / max(
            1, min(sum(sizes.values()), sizes.get(stratum, 0) / _MIN_STRATUM_FRACTION)
        )
        for stratum in range(4)
    ]
    uniform_hash = shiftrightunsigned(xxhash64("kind", "key"), 1) / 2.0**63
    return df.filter(uniform_hash <= get(lit(rates), "kind")).drop("kind")


def _unpack_votes(bitmasks: np.ndarray) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(len(VOTERS), dtype=np.int32) & 1).astype(
        np.int8
    )
