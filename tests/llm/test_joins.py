from pyspark.sql.functions import col, spark_partition_id, when

from gustline.llm import lookups
from gustline.llm.components import connected_components
from gustline.llm.lookups import drop_first_per_key, lookup
from tests.builders import create_df
from tests.compare import assert_same_rows


def test_lookup_spreads_hot_key_across_partitions(spark, nothing_is_small):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(60_000).withColumn(
        "key", when(col("id") % 2 == 0, 1).otherwise(col("id"))
    )
    lookup_df = session.range(0, 40_000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )

    joined_df = lookup(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 15_000
    )


def test_key_with_low_share_but_high_row_count_is_split(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(lookups, "_PIECES", 2)
    monkeypatch.setattr(lookups, "_PIECE_ROWS", 2000)
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 64,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    df = session.range(0, 200_000, 1, 8).withColumn(
        "key", when(col("id") % 4 == 0, 0).otherwise(col("id"))
    )
    for result_df in lookup(
        df, session.range(9).toDF("key"), ["key"], "left"
    ), drop_first_per_key(df, ["key"], ["id"]):
        assert (
            max(
                row["count"]
                for row in result_df.groupBy(spark_partition_id()).count().collect()
            )
            < 15_000
        )


def test_drop_first_per_key_handles_rare_and_hot_keys(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 9000)
    )
    remaining_df = drop_first_per_key(df, ["key"], ["id"])
    assert_same_rows(
        remaining_df.select("id"), df.filter("id > 0 AND id != key").select("id")
    )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-1, -n) for n in range(2, 200)] * 2
        + [(500, 500), (700, 600)]
    )
    components = {}
    for node, component in connected_components(
        create_df(spark, "a long, b long", edges)
    ).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(-199, 0)),
        list(range(61)),
        [600, 700],
    ]
    assert all(component in members for component, members in components.items())


def test_lookup_supports_unhashable_non_key_columns(spark, nothing_is_small):
    df = spark.range(10).selectExpr(
        "id AS key", "struct(map('a', id) AS tags) AS row", "parse_json('1') AS extra"
    )
    assert lookup(df, spark.range(5).toDF("key"), ["key"]).count() == 5
