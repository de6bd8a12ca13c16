"""Tests for assembling time-ordered wide rows from sparse values. All weather and generation data is synthetic."""

import math
from itertools import groupby
from pathlib import Path

import pandas as pd
from pyspark.sql.functions import col, lit, sequence, sqrt, transform, when

from gustline.functions.times import QUARTER_HOUR, slot_start
from gustline.operators import grids
from gustline.operators.matrix import Matrix
from gustline.plans.sql import statement
from tests.builders import HOUR, forecast, create_df, write_tables
from tests.compare import assert_same_rows


def test_assemble_vectors_orders_rows_and_distinguishes_null_from_nan(
    spark, monkeypatch
):
    monkeypatch.setattr(grids, "_GATHERED_TIMES", 7)
    spans = [
        (0, 0, 99, math.nan),
        (1, 0, 99, None),
        (2, 0, 49, -0.0),
        (2, 50, 99, math.inf),
    ]
    vectors_df = grids.assemble_vectors(
        create_df(spark, "column long, first long, last long, own double", spans),
        col("own"),
        3,
        100,
    )
    expected = [(i, [math.nan, None, -0.0 if i < 50 else math.inf]) for i in range(100)]
    assert repr(list(map(tuple, vectors_df.collect()))) == repr(expected)


def test_cells_by_series_returns_same_cells_clustered_by_series(spark):
    width = 1500
    values = transform(
        sequence(lit(1), lit(width)), lambda i: when(i % 9 > 0, sqrt("id") + i)
    )
    ts = slot_start(col("id"), QUARTER_HOUR)
    vectors_df = spark.range(70, numPartitions=1).select(
        ts.alias("ts"), values.alias("values")
    )
    matrix = Matrix(
        vectors_df,
        spark.range(width).selectExpr("id AS position", "string(id) AS series"),
    )
    cells = matrix.cells_by_series().toArrow()
    assert len(list(groupby(cells["series"].to_pylist()))) == 2 * width
    assert_same_rows(cells, matrix.cells())
