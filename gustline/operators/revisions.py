"""Deduplicate market rows that were published more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def revision_struct(value: Column | str) -> Column:
    """Build a struct for selecting a revision with `max`: latest `updatetime`, then greatest value, nulls lowest."""
    return struct(
        "updatetime", (col(value) if isinstance(value, str) else value).alias("value")
    )


def latest_revisions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the latest revision's `value` for each key, even if null. Rows with a null key column are dropped.

    Partial aggregation reduces duplicates to one row per key in each task before the shuffle.
    """
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.max(revision_struct(value_col))["value"].alias("value"))
    )
