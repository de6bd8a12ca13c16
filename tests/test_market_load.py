from collections import Counter
from datetime import datetime

import pytest

from gustline.jobs import market_load
from gustline.plans import deliveries, rehearsals
from gustline.plans.rehearsals import DRY_RUN_TIME
from gustline.schemas import (
    GENERATION,
    GENERATION_FORECAST,
    MARKET_DATASETS,
    MARKET_SERIES,
    PRICES,
)
from gustline.sources.market_files import FAULT_TYPES
from tests import brute_force
from tests.builders import read_rows
from tests.compare import assert_rows
from tests.stops import stopped_before_publishing


def test_valid_lines_are_read_with_line_numbers(spark, warehouse):
    expected = [
        brute_force.normalize_market_row(row, file["dataset"])
        | {"file_id": file["file_id"], "line_no": line_no}
        for file in brute_force.market_files(warehouse)
        for line_no, row in file["rows"].items()
    ]
    assert_rows(rehearsals.read_market_files(spark, warehouse), expected)


def test_validation_counts_invalid_lines_and_reports_unrecognized_files(
    spark, warehouse, tmp_path
):
    files = brute_force.market_files(warehouse)
    for file in files:
        file |= {
            fault: Counter(file["faults"].values())[fault] for fault in FAULT_TYPES
        }
        file |= {
            "data_lines": len(file["rows"]) + len(file["faults"]),
            "delivery_sound": file["sound"],
        }
    assert_rows(
        deliveries.validate_market_files(spark, warehouse, str(tmp_path)), files
    )

    unrecognized_files = spark.read.csv(
        str(tmp_path / "stray_files" / "000001"), header=True
    ).collect()
    all_file_ids = {row["file_id"] for row in read_rows(warehouse, "market_files")}
    assert {int(row.file_id) for row in unrecognized_files} == all_file_ids - {
        file["file_id"] for file in files
    }


@pytest.mark.parametrize(
    "query, dataset",
    [
        (rehearsals.ingest_generation_month, GENERATION),
        (rehearsals.ingest_generation_forecast_month, GENERATION_FORECAST),
        (rehearsals.ingest_prices_month, PRICES),
    ],
    ids=["newest delivery refused", "delivered too late", "emptied by headers"],
)
def test_monthly_load(spark, odd_warehouse, query, dataset):
    files = brute_force.market_files(odd_warehouse)
    due_files = [
        file
        for file in files
        if file["month"] == (2020, 6) and file["delivered_at"] <= DRY_RUN_TIME
    ]
    result = query(spark, odd_warehouse)
    assert result.schema == dataset.schema
    assert_rows(
        result, brute_force.market_table_after_load(odd_warehouse, due_files, dataset)
    )


def test_backfill_summary(spark, warehouse):
    files = brute_force.market_files(warehouse)
    expected = []
    for dataset in MARKET_DATASETS:
        latest_deliveries = brute_force.get_latest_deliveries(files, dataset)
        rows_by_month = {}
        for row in brute_force.market_table_after_load(warehouse, files, dataset):
            rows_by_month.setdefault((row["year"], row["month"]), []).append(row)
        for (year, month), rows in rows_by_month.items():
            values = [
                row[dataset.measure] for row in rows if row[dataset.measure] is not None
            ]
            expected.append(
                {
                    "table_name": dataset.table,
                    "year": year,
                    "month": month,
                    "delivered_at": latest_deliveries.get((year, month), [None])[0],
                    "row_count": len(rows),
                    "value_sum": sum(values) if values else None,
                    "last_update": max(
                        filter(None, (row["updatetime"] for row in rows)), default=None
                    ),
                }
            )
    assert_rows(rehearsals.backfill_market_months(spark, warehouse), expected)


def test_restatement_changes(spark, warehouse):
    key_columns = ["year", "month", *MARKET_SERIES, "datetime"]

    def get_latest_values(rows: list[dict]) -> dict:
        def sort_key(row: dict) -> tuple:
            value = row[GENERATION.measure]
            return row["updatetime"] or datetime.min, value is not None, value or 0

        by_key = {
            tuple(row[name] for name in key_columns): row[GENERATION.measure]
            for row in sorted(rows, key=sort_key)
        }
        return {key: value for key, value in by_key.items() if None not in key}

    latest_deliveries = brute_force.get_latest_deliveries(
        brute_force.market_files(warehouse), GENERATION
    )
    old = get_latest_values(
        [
            row
            for row in read_rows(warehouse, "generation")
            if (row["year"], row["month"]) in latest_deliveries
        ]
    )
    new = get_latest_values(
        [row for _, rows in latest_deliveries.values() for row in rows]
    )
    expected = [
        dict(
            zip(key_columns, key),
            change=(
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            ),
            old_value=old.get(key),
            new_value=new.get(key),
        )
        for key in old | new
        if old.get(key, "absent") != new.get(key, "absent")
    ]
    assert {row["change"] for row in expected} == {"added", "removed", "changed"}
    assert_rows(deliveries.restatement_changes(spark, warehouse), expected)


def test_staging_csv_returns_delivered_values(spark, warehouse, tmp_path):
    latest_deliveries = brute_force.get_latest_deliveries(
        brute_force.market_files(warehouse), GENERATION
    )
    result = deliveries.market_staging_csv(spark, warehouse, str(tmp_path))
    assert_rows(result, [row for _, rows in latest_deliveries.values() for row in rows])
    partition_dirs = {
        path.name for path in tmp_path.glob("generation_staging/*/period=*")
    }
    assert partition_dirs == {
        f"period={year}_{month}"
        for (year, month), (_, rows) in latest_deliveries.items()
        if rows
    }


def test_interrupted_backfill_preserves_data_and_can_be_retried(spark, odd_warehouse):
    sandbox, landing = rehearsals.prepare_sandbox(
        spark, odd_warehouse, "market_files", "generation"
    )
    with stopped_before_publishing("generation"):
        market_load.backfill_months(spark, landing, sandbox.path)
    assert_rows(sandbox.read("generation"), read_rows(odd_warehouse, "generation"))

    market_load.backfill_months(spark, landing, sandbox.path)
    files = brute_force.market_files(odd_warehouse)
    for dataset in MARKET_DATASETS:
        assert_rows(
            sandbox.read(dataset.table),
            brute_force.market_table_after_load(odd_warehouse, files, dataset),
        )
    invalid_lines = [
        file | {"line_no": line_no, "fault": fault}
        for file in files
        for line_no, fault in file["faults"].items()
    ]
    assert_rows(
        sandbox.read("quarantined_lines").select("file_id", "line_no", "fault"),
        invalid_lines,
    )
