"""Pair actual generation with its published day-ahead forecast.

The two tables are unioned and aggregated instead of joined. This needs only one shuffle, and the same
aggregation can incrementally merge new rows into previously aggregated pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gustline.operators.revisions import revision_struct
from gustline.schemas import GENERATION, GENERATION_FORECAST, MARKET_SERIES

PAIR_KEY = [*MARKET_SERIES, "datetime"]


def union_revisions(generation: DataFrame, generation_forecast: DataFrame) -> DataFrame:
    """Union both tables or streams into rows with either an `actual` or a `forecast` revision, dropping null keys."""
    actual = generation.select(
        *PAIR_KEY, revision_struct(GENERATION.measure).alias("actual")
    )
    forecast = generation_forecast.select(
        *PAIR_KEY, revision_struct(GENERATION_FORECAST.measure).alias("forecast")
    )
    return actual.unionByName(forecast, allowMissingColumns=True).dropna(
        subset=PAIR_KEY
    )


def latest_pairs(revisions: DataFrame) -> DataFrame:
    """Return the latest `actual` and `forecast` revision for each series and timestamp."""
    return revisions.groupBy(PAIR_KEY).agg(
        F.max("actual").alias("actual"), F.max("forecast").alias("forecast")
    )


def compute_forecast_errors(pairs: DataFrame) -> DataFrame:
    """Compute `error` (forecast minus actual) for pairs where both values are non-null."""
    error = col("forecast.value") - col("actual.value")
    return pairs.select(*PAIR_KEY, error.alias("error")).filter(
        col("error").isNotNull()
    )
