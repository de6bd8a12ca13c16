"""Tests for reading and writing the supported file formats. The malformed files are synthetic."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from gustline.plans import series
from gustline.plans.sql import statement
from gustline.schemas import FORECASTS
from gustline.sources.capacity import parse_capacity, read_capacity_lines
from gustline.sources.landing import land_files, read_landing
from gustline.storage.warehouse import Warehouse
from tests.builders import forecast
from tests.compare import assert_same_rows


def read_with_pandas(csv_dir: str | Path, **options) -> pd.DataFrame:
    files = sorted(Path(csv_dir).glob("*.csv"))
    return pd.concat(
        pd.read_csv(file, index_col=0, float_precision="round_trip", **options)
        for file in files
    )


def test_files_round_trip_through_landing_zone(spark, odd_warehouse, tmp_path):
    files_df = Warehouse(spark, odd_warehouse).received("run_archives")
    land_files(files_df, str(tmp_path / "the länding"))
    assert_same_rows(read_landing(spark, str(tmp_path / "the länding")), files_df)


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    for name in ("wanted", "unwanted"):
        (tmp_path / name).write_text(name)
    files_df = read_landing(spark, str(tmp_path))
    (tmp_path / "unwanted").unlink()
    assert [
        row.content for row in files_df.where(col("file_name") == "wanted").collect()
    ] == [b"wanted"]


def test_parses_capacity_file(spark, tmp_path):
    (tmp_path / "capacity.csv").write_bytes(
        b"datum;50HzT;AMP;TBW;TEN\r\n\r\n2020-05-01 00:00:00;1.5;;3;4\r\n"
    )
    capacity_df = parse_capacity(
        read_capacity_lines(spark, str(tmp_path / "capacity.csv"))
    )
    assert capacity_df.collect() == [(3, datetime(2020, 5, 1), 1.5, None, 3.0, 4.0)]
