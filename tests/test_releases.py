"""Tests for model selection, publishing and scoring, and the scheduled pipeline that uses the models."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from gustline.plans import scoring
from gustline.plans.rehearsals import prepare_sandbox
from gustline.plans.sql import statement
from gustline.schemas import MARKET_DATASETS
from gustline.storage.warehouse import Warehouse
from tests.builders import HOUR, INPUT_SCHEMAS, read_rows, write_tables


def copy_warehouse_with_overrides(
    warehouse: str, target_dir: Path, **overrides: list[dict]
) -> str:
    return write_tables(
        target_dir,
        **{name: read_rows(warehouse, name) for name in INPUT_SCHEMAS} | overrides
    )


@pytest.mark.parametrize(
    "names", [{"forcasts": "a.b"}, {"prices": "../b"}, {"prices": "stations"}]
)
def test_invalid_table_names_are_rejected(spark, tmp_path, names):
    with pytest.raises(ValueError, match="table names"):
        Warehouse(spark, str(tmp_path), names)
