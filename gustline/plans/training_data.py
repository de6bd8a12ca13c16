"""Individual steps that prepare the training set for model fitting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from gustline.features.training_set import SeriesKind, TrainingSet, TrainingSetRules
from gustline.functions.numeric import z_score
from gustline.models.examples import Examples, feature_cells, extract_zone_labels
from gustline.models.scaling import training_statistics
from gustline.models.splits import SEED, split_at_random, split_by_time
from gustline.models.store import ModelStore
from gustline.operators.ordering import number_rows
from gustline.session import run_concurrently
from gustline.storage.scratch import materialize
from gustline.storage.warehouse import Warehouse


def trim_training_times(
    spark: SparkSession, warehouse: str, rules: TrainingSetRules = TrainingSetRules()
) -> DataFrame:
    """Report how many series have a value at each training grid timestamp, and whether the timestamp is kept."""
    report = TrainingSet.build(Warehouse(spark, warehouse), rules).verdicts
    return report.select("ts", "series_count", "value_count", "verdict")


def zone_training_rows(
    spark: SparkSession, warehouse: str, models: str | None = None
) -> DataFrame:
    """Return each zone's labels and unscaled feature vectors, and save the feature order to the model store."""
    examples = Examples.of(TrainingSet.build(Warehouse(spark, warehouse)))
    ModelStore(spark, models).feature_order.overwrite(examples.features.columns)
    return examples.rows()


def split_and_folds(spark: SparkSession, warehouse: str, seed: int = SEED) -> DataFrame:
    """Randomly split each zone's labelled timestamps 90/10 and assign five cross-validation folds."""
    labels = extract_zone_labels(
        TrainingSet.build(Warehouse(spark, warehouse)).cells(SeriesKind.TARGET)
    )
    return split_at_random(labels.drop("label"), seed)


def fit_feature_scalers(
    spark: SparkSession, warehouse: str, models: str | None = None
) -> DataFrame:
    """Fit feature means and standard deviations on each zone's earliest 90% of rows, then save and reload them."""
    training_set = TrainingSet.build(Warehouse(spark, warehouse))
    indexed_features, splits = run_concurrently(
        spark,
        lambda: number_rows(training_set.series(SeriesKind.FEATURE), ["series"]),
        lambda: _materialize_splits(training_set),
    )
    feature_order = indexed_features.rows.select("series", col("position").cast("int"))
    scalers = (
        _fit_scalers(training_set, splits)
        .join(feature_order, "series")
        .withColumnRenamed("series", "feature")
    )
    return ModelStore(spark, models).save_scalers(scalers)


def standardize_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Convert feature values to z-scores using each zone's time-based training split. Undefined scores are 0."""
    training_set = TrainingSet.build(Warehouse(spark, warehouse))
    splits = _materialize_splits(training_set)
    cells = feature_cells(
        training_set.joined_with(
            materialize(_fit_scalers(training_set, splits), "scalers")
        )
    )
    scaled_value = z_score(col("value"), col("mean"), col("std"))
    return cells.join(splits, ["zone", "ts"]).select(
        "zone",
        "ts",
        col("series").alias("feature"),
        "split",
        scaled_value.alias("value"),
    )


def station_zone_correlation(
    spark: SparkSession, warehouse: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` stations per zone, ranked by the correlation of station power with zone generation."""
    training_set = TrainingSet.build(Warehouse(spark, warehouse))
    labels = materialize(
        extract_zone_labels(training_set.cells(SeriesKind.TARGET)), "labels"
    )
    pairs = feature_cells(training_set).dropna().join(labels, "ts")

    both_non_constant = (F.min("value") < F.max("value")) & (
        F.min("label") < F.max("label")
    )
    # Avoid `corr`, which fails on a constant series in ANSI mode.
    correlation = try_divide(
        covar_pop("value", "label"), stddev_pop("value") * stddev_pop("label")
    )
    correlations = pairs.groupBy("zone", col("series").alias("feature")).agg(
        count("*").alias("pairs"),
        when(both_non_constant, correlation).alias("correlation"),
    )
    # Round to 12 decimals so that floating-point summation order doesn't break ties. Spark applies
    # the limit in each task before the shuffle, so the window receives only the top rows.
    rank_window = Window.partitionBy("zone").orderBy(
        F.round("correlation", 12).desc(), "feature"
    )
    ranked = correlations.dropna().withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= top_n).select(
        "zone", "place", "feature", "pairs", "correlation"
    )


def _materialize_splits(training_set: TrainingSet) -> DataFrame:
    labels = extract_zone_labels(training_set.cells(SeriesKind.TARGET))
    return materialize(split_by_time(labels).select("zone", "ts", "split"), "splits")


def _fit_scalers(training_set: TrainingSet, splits: DataFrame) -> DataFrame:
    return training_statistics(feature_cells(training_set).join(splits, "ts"), "series")
