"""Tests for the shuffle, sort and memory limits of steps that scale with the number of stations and areas."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, sqrt

from gustline.features.feature_sets import FeatureSet
from gustline.features.training_set import TrainingSet
from gustline.features.wind import load_hourly_wind
from gustline.functions.times import QUARTER_HOUR, slot_start
from gustline.models.products import partial_products
from gustline.operators import grids
from gustline.operators.filling import linear
from gustline.operators.matrix import collect_ordered_list
from gustline.schemas import LONG, PRICES, schema
from gustline.session import ARROW_BATCH_BYTES_KEY, SETTINGS
from gustline.sources import market_files
from gustline.storage.scratch import materialize
from gustline.storage.table import Table
from gustline.storage.warehouse import Warehouse
from tests.builders import TODAY, create_df, make_market_file, make_market_line
from tests.costs import measured


def test_assemble_vectors_does_not_shuffle_individual_cells(spark, monkeypatch):
    monkeypatch.setattr(grids, "GATHERED_CELLS", 1000)
    hour = floor(col("id") / 20)
    points_df = spark.range(4000).filter("id % 7 > 0 AND id NOT BETWEEN 1000 AND 1600")
    points_df = points_df.withColumns(
        {"column": col("id") % 20, "ts": slot_start(4 * hour, QUARTER_HOUR)}
    )
    points_df = points_df.withColumn("value", sqrt("id"))
    spans_df = materialize(
        grids.QuarterHourGrid.covering(points_df).spans(points_df, ["column"]), "spans"
    )
    with measured(spark) as costs:
        rows = grids.assemble_vectors(spans_df, linear(4), 20, 797).collect()
    expected = (
        grids.explode_spans(spans_df)
        .groupBy("position")
        .agg(collect_ordered_list(linear(4), ["column"]))
        .collect()
    )
    assert len(rows) == 797 and dict(rows) == dict(expected)
    assert 0 < costs.shuffled_rows < 20 * 797 / 4


def test_direction_feature_sets_need_no_extra_shuffle(spark, odd_warehouse):
    tables = Warehouse(spark, odd_warehouse)
    winds = TrainingSet.build(tables).beside_directions(load_hourly_wind(tables))
    for feature_set in (FeatureSet.COMPONENTS, FeatureSet.SECTORS):
        matrix = TrainingSet.matrix_with_direction(winds, feature_set)
        with measured(spark) as costs:
            widths = {len(row["values"]) for row in matrix.rows.collect()}
        assert widths == {matrix.columns.count()} and costs.shuffled_rows == 0


@pytest.fixture
def many_files(spark, monkeypatch):
    """Return 40 market files in a single partition, in a session without the library's settings."""
    session = spark.newSession()
    session.conf.unset(ARROW_BATCH_BYTES_KEY)
    file = make_market_file(
        1, f"2020_6_{PRICES.name}.csv", TODAY, [make_market_line(PRICES, TODAY, 1)] * 50
    )
    monkeypatch.setitem(SETTINGS, ARROW_BATCH_BYTES_KEY, str(2 * len(file["content"])))
    file_schema = "file_id bigint, folder string, file_name string, received_at timestamp_ntz, content binary"
    rows = [
        (file_id, file["folder"], file["file_name"], TODAY, file["content"])
        for file_id in range(40)
    ]
    return create_df(session, file_schema, rows).coalesce(1)


def test_market_files_are_decoded_in_small_batches_regardless_of_session_config(
    many_files, monkeypatch
):
    def decode_with_batch_limit(contents: pa.Array) -> pa.Array:
        if len(contents) > 3:
            raise MemoryError(f"{len(contents)} files at once")
        return pa.array([content.as_py().decode("utf-16") for content in contents])

    monkeypatch.setattr(market_files, "_decoded", decode_with_batch_limit)
    assert (
        market_files.materialize_lines(
            market_files.parse_market_files(many_files)
        ).count()
        == 40 * 51
    )
    assert many_files.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


@pytest.mark.parametrize("parts", [9, 40])
def test_partitioned_overwrite_does_not_sort(spark, tmp_path, parts):
    table = Table(spark, str(tmp_path), schema(id=LONG), {"part": col("id") % parts})
    table.overwrite(spark.range(1000, numPartitions=1))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert len(table.partitions()) == parts and sorted(
        row.id for row in table.read().collect()
    ) == list(range(1000))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_wide_layer_cells_are_shuffled_in_batches(spark, monkeypatch):
    monkeypatch.setattr("gustline.models.products.TILE_FEATURES", 2)
    num_timestamps = 3000
    num_features = 100
    num_units = 16
    weights = np.random.default_rng(0).standard_normal((num_features, num_units))
    rows = [
        ("AMP", f"station_{number}_vw", feature_weights)
        for number, feature_weights in enumerate(weights)
    ]
    cells_df = spark.range(num_timestamps * num_features, numPartitions=2).selectExpr(
        "'AMP' AS zone",
        f"id % {num_timestamps} AS ts",
        f"concat('station_', id DIV {num_timestamps}, '_vw') AS feature",
        "id * id % 701 / 100 AS value",
    )
    layer_df = create_df(
        spark, "zone string, feature string, weights array<double>", rows
    )
    with measured(spark) as costs:
        partial_sums = sorted(
            partial_products(
                cells_df,
                layer_df,
                ["ts"],
                num_timestamps,
                {"AMP": (num_features, num_units)},
            ).collect()
        )
    values = (np.arange(num_timestamps * num_features) ** 2 % 701 / 100).reshape(
        num_features, num_timestamps
    )
    totals = np.reshape(
        [row.sums for row in partial_sums], (num_timestamps, -1, num_units)
    ).sum(axis=1)
    np.testing.assert_allclose(totals, values.T @ weights, atol=1e-9)
    assert (
        costs.shuffled_rows <= num_features + 2 * 150
        and costs.shuffled_bytes < 8 * num_timestamps * num_features
    )
