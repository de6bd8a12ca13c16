"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point columns."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run DuckDB SQL over the Parquet files in a folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _sort_rows(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def assert_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that `actual` has exactly the expected rows. Extra keys are ignored and missing keys are treated as null."""
    result = actual.toArrow()
    assert_same_rows(
        result,
        pa.Table.from_pylist(
            expected, pa.schema([(f.name, f.type) for f in result.schema])
        ),
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    exact_keys = {
        field.name: table[field.name]
        for field in sortable_fields
        if not pa.types.is_floating(field.type)
    }
    float_keys = {
        field.name: table[field.name].cast(pa.float32())
        for field in sortable_fields
        if field.name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: the nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: the lengths differ"
        _assert_same_column(name, actual.flatten(), expected.flatten())
        return
    assert (
        actual.type == expected.type
    ), f"{name}: {actual.type} instead of {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name}: {actual.diff(expected)[:500]}"
