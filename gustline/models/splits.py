"""Exact-size splits of each zone's labels into training rows, validation folds and test rows.

Only the narrow label rows are ranked; feature vectors get their split later through a join on timestamp.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, try_divide, when, xxhash64

from gustline.operators.ordering import number_rows_by_group

TRAIN_FRACTION = Fraction(9, 10)
NUM_FOLDS = 5
SEED = 42

# Fold ID for training rows that are never used for validation.
NO_FOLD = -1

Splitter = Callable[[DataFrame], DataFrame]


def is_train() -> Column:
    """Return whether a row belongs to the training split."""
    return col("split") == "train"


def all_for_training(labels: DataFrame) -> DataFrame:
    """Add `split` and `fold`, assigning every row to the training split."""
    return labels.withColumns({"split": lit("train"), "fold": lit(NO_FOLD)})


def split_by_time(labels: DataFrame) -> DataFrame:
    """Add `position`, `split` and `fold`: each zone's earliest rows are 'train' with `NO_FOLD`, the rest 'test'."""
    split_df = _assign_split(number_rows_by_group(labels, ["zone"], ["ts"]))
    return split_df.withColumn("fold", when(is_train(), NO_FOLD)).drop("group_size")


def split_at_random(labels: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `position`, `split` and `fold` using a pseudorandom order of each zone's rows, determined by `seed`.

    Training rows are divided into equal folds; the remainder gets `NO_FOLD`, and test rows get null.
    Adjacent 15-minute intervals are highly correlated, so test errors are lower than with `split_by_time`.
    """
    shuffled = labels.withColumn(
        "draw", xxhash64(lit(seed).cast("bigint"), "zone", "ts")
    )
    split_df = _assign_split(number_rows_by_group(shuffled, ["zone"], ["draw", "ts"]))
    fold_size = floor(_train_count() / NUM_FOLDS)
    in_fold = col("position") < NUM_FOLDS * fold_size
    fold = when(in_fold, floor(try_divide("position", fold_size))).when(
        is_train(), NO_FOLD
    )
    return split_df.withColumn("fold", fold.cast("int")).drop("draw", "group_size")


def _train_count() -> Column:
    return floor(
        col("group_size") * TRAIN_FRACTION.numerator / TRAIN_FRACTION.denominator
    )


def _assign_split(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.withColumn(
        "split", when(col("position") < _train_count(), "train").otherwise("test")
    )
