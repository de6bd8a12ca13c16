"""As-of (point-in-time) join of facts to a slowly changing dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, isnull, lead, sequence, struct

from gustline.functions.times import DAY, slot


def asof_join(
    facts: DataFrame,
    changes: DataFrame,
    join_keys: Sequence[str],
    bucket_seconds: int = 32 * DAY,
) -> DataFrame:
    """Join each fact to the change with the latest `valid_from` at or before its `ts`.

    `changes` has one row per key and `valid_from`; facts before the first change get nulls. Superseded
    versions are replicated across the time buckets in which they were valid. Each fact is therefore compared
    only with the few versions in its bucket and the current version, regardless of history length.
    """
    window = Window.partitionBy(*join_keys).orderBy("valid_from")
    attributes = struct(
        *(name for name in changes.columns if name not in (*join_keys, "valid_from"))
    )
    valid_to = lead("valid_from").over(window)
    versions = changes.select(
        *join_keys, "valid_from", valid_to.alias("until"), attributes.alias("change")
    )

    buckets = sequence(
        slot(col("valid_from"), bucket_seconds), slot(col("until"), bucket_seconds)
    )
    past_versions = versions.withColumn("bucket", explode(buckets)).alias("past")
    current_versions = versions.filter(isnull("until")).alias("current")

    def build_join_conditions(alias: str) -> list[Column]:
        key_conditions = [
            col(f"fact.{key}") == col(f"{alias}.{key}") for key in join_keys
        ]
        return [*key_conditions, col(f"{alias}.valid_from") <= col("ts")]

    past_conditions = [
        col("bucket") == slot(col("ts"), bucket_seconds),
        col("ts") < col("past.until"),
    ]
    joined = facts.alias("fact").join(
        past_versions, build_join_conditions("past") + past_conditions, "left"
    )
    joined = joined.join(current_versions, build_join_conditions("current"), "left")
    enriched = joined.select(
        "fact.*", coalesce("past.change", "current.change").alias("change")
    )
    return enriched.select(*facts.columns, "change.*")
