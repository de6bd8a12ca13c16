import os
from statistics import fmean

import pytest
from gustline.plans import deliveries, rehearsals
from gustline.plans.rehearsals import DRY_RUN_TIME
from gustline.schemas import FORECASTS, MEASURES
from tests import brute_force
from tests.builders import (
    HOUR,
    TODAY,
    make_archive,
    kml,
    read_rows,
    write_tables,
    zip_documents,
)
from tests.compare import assert_rows


def get_expected_hourly_forecasts(warehouse: str) -> list[dict]:
    def is_due(archive: dict) -> bool:
        return (
            archive["run"] in [TODAY + hour * HOUR for hour in range(1, 10)]
            and archive["arrived_at"] <= DRY_RUN_TIME
        )

    return brute_force.forecasts_after_load(warehouse, is_due, lambda lead: lead == 1)


def get_run_stations(warehouse: str, run) -> list[dict]:
    valid_archives = brute_force.get_first_valid_archives(
        brute_force.archives(warehouse)
    )
    return [
        station
        for archive in valid_archives
        if archive["run"] == run
        for station in archive["stations"]
    ]


def test_archives_are_classified_and_counted(spark, warehouse):
    expected = brute_force.archives(warehouse)
    for archive in expected:
        if archive["status"] == "sound":
            archive["placemarks"] = len(archive["stations"])
            archive["missing_values"] = sum(
                row[name] is None for row in archive["rows"] for name in MEASURES
            )
    assert_rows(deliveries.validate_run_archives(spark, warehouse), expected)


def test_only_valid_archives_produce_rows(spark, warehouse):
    result = rehearsals.read_run_archives(spark, warehouse)
    assert result.columns == ["archive_id", *FORECASTS.names]
    assert_rows(
        result,
        [
            archive | row
            for archive in brute_force.archives(warehouse)
            for row in archive.get("rows", [])
        ],
    )


def test_hourly_load(spark, warehouse):
    assert_rows(
        rehearsals.ingest_weather_runs(spark, warehouse),
        get_expected_hourly_forecasts(warehouse),
    )


def test_day_ahead_load(spark, odd_warehouse):
    expected = brute_force.forecasts_after_load(
        odd_warehouse,
        lambda archive: archive["run"] in (TODAY + 6 * HOUR, TODAY + 7 * HOUR)
        and archive["arrived_at"] <= DRY_RUN_TIME,
        lambda lead: lead in (13, 37, *range(1, 1000, 24)),
    )
    assert_rows(rehearsals.ingest_weather_day_ahead(spark, odd_warehouse), expected)


def test_run_is_fully_retained_when_later_runs_have_no_rows(spark, tmp_path):
    runs = [TODAY + hour * HOUR for hour in (4, 5, 6, 7)]
    contents = [
        zip_documents(kml(runs[0], ["A"])),
        zip_documents(kml(runs[1], ["A"])),
        zip_documents(kml(runs[2], [])),
        b"",
    ]
    archives = [
        make_archive(i, "north", runs[i], 1, content)
        for i, content in enumerate(contents)
    ]
    stored_df = rehearsals.ingest_weather_runs(
        spark, write_tables(tmp_path, run_archives=archives)
    )
    assert sorted(row.time_of_prediction for row in stored_df.collect()) == [
        runs[0],
        *[runs[1]] * 3,
    ]


def test_backfill_summary(spark, odd_warehouse):
    existing_runs = {
        row["time_of_prediction"] for row in read_rows(odd_warehouse, "forecasts")
    }
    rows_by_run = {}
    for row in brute_force.forecasts_after_load(
        odd_warehouse, lambda _: True, lambda _: True
    ):
        rows_by_run.setdefault(row["time_of_prediction"], []).append(row)

    def summarize_run(run, rows: list[dict]) -> dict:
        non_null_values = {
            name: [row[name] for row in rows if row[name] is not None]
            for name in rows[0]
        }
        return {
            "run": run,
            "loaded": run not in existing_runs,
            "row_count": len(rows),
            "station_count": len(set(non_null_values["stationid"])),
            "last_valid": max(non_null_values["forecast_timestamp"]),
            "mean_ff": fmean(non_null_values["ff"]),
        }

    expected = [summarize_run(run, rows) for run, rows in rows_by_run.items() if run]
    assert_rows(rehearsals.backfill_weather_runs(spark, odd_warehouse), expected)


def test_station_snapshot_uses_latest_valid_run(spark, warehouse):
    latest_run = max(
        archive["run"]
        for archive in brute_force.get_first_valid_archives(
            brute_force.archives(warehouse)
        )
    )
    assert_rows(
        rehearsals.refresh_station_snapshot(spark, warehouse),
        get_run_stations(warehouse, latest_run),
    )


def test_station_snapshot_is_unchanged_without_valid_archive(spark, tmp_path):
    stations = [{"stationid": "A", "lat": 50.0}]
    warehouse = write_tables(
        tmp_path,
        stations=stations,
        run_archives=[make_archive(1, "north", TODAY, 1, b"")],
    )
    assert_rows(rehearsals.refresh_station_snapshot(spark, warehouse), stations)
