"""Naive in-memory reference implementations of the loads, used to verify the Spark jobs."""

import io
import re
import zipfile
import zlib
from collections.abc import Callable
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from gustline.schemas import DOUBLE, INT, MARKET_DATASETS, MEASURES, TIME, MarketDataset
from tests.builders import read_rows

DECIMAL_PATTERN = re.compile(r"-?\d+(\.\d+)?")


def archives(warehouse: str) -> list[dict]:
    """Return all archives in arrival order, with `run`, `status` and, if valid, forecast `rows` and `stations`."""
    parsed_archives = [
        row | _parse_archive(row) for row in read_rows(warehouse, "run_archives")
    ]
    return sorted(
        parsed_archives, key=lambda row: (row["arrived_at"], row["archive_id"])
    )


def get_first_valid_archives(candidates: list[dict]) -> list[dict]:
    first_by_key = {}
    for row in candidates:
        if row["status"] == "sound":
            first_by_key.setdefault((row["run"], row["folder"]), row)
    return list(first_by_key.values())


def forecasts_after_load(
    warehouse: str,
    should_load: Callable[[dict], bool],
    is_retained_lead: Callable[[int], bool],
) -> list[dict]:
    rows = read_rows(warehouse, "forecasts")
    existing_runs = {row["time_of_prediction"] for row in rows}
    for archive in get_first_valid_archives(
        [
            row
            for row in archives(warehouse)
            if row["run"] not in existing_runs and should_load(row)
        ]
    ):
        rows += archive["rows"]
    latest_run = max(
        row["time_of_prediction"] for row in rows if row["time_of_prediction"]
    )

    def should_retain(row: dict) -> bool:
        run = row["time_of_prediction"]
        valid_time = row["forecast_timestamp"]
        return (
            None in (run, valid_time)
            or run == latest_run
            or is_retained_lead(int((valid_time - run) / timedelta(hours=1)))
        )

    return list(filter(should_retain, rows))


def market_files(warehouse: str) -> list[dict]:
    """Return each file with a recognized name, with its `dataset`, `month`, valid `rows` and `faults` by line number."""
    files = []
    for row in read_rows(warehouse, "market_files"):
        for dataset in MARKET_DATASETS:
            if name_match := re.fullmatch(
                rf"(\d{{4}})_([1-9]\d?)_{dataset.name}\.csv", row["file_name"]
            ):
                month = int(name_match[1]), int(name_match[2])
                lines = re.split(r"\r?\n", row["content"].decode("utf-16", "replace"))
                parsed_lines = {
                    n: _parse_line(line, dataset, month)
                    for n, line in enumerate(lines, start=1)
                    if n > 1 and line
                }
                valid_rows = {
                    n: line
                    for n, line in parsed_lines.items()
                    if isinstance(line, dict)
                }
                errors = {
                    n: line for n, line in parsed_lines.items() if n not in valid_rows
                }
                files.append(
                    row
                    | {
                        "dataset": dataset,
                        "month": month,
                        "rows": valid_rows,
                        "faults": errors,
                    }
                )
    rejected_deliveries = {
        (file["file_name"], file["delivered_at"]) for file in files if file["faults"]
    }
    return [
        file
        | {
            "sound": (file["file_name"], file["delivered_at"])
            not in rejected_deliveries
        }
        for file in files
    ]


def get_latest_deliveries(
    files: list[dict], dataset: MarketDataset
) -> dict[tuple, tuple[datetime, list[dict]]]:
    """Return the timestamp and rows of the latest valid delivery for each month."""
    latest_by_month = {}
    for file in sorted(files, key=lambda file: file["delivered_at"], reverse=True):
        if file["sound"] and file["dataset"] == dataset:
            delivered_at, rows = latest_by_month.setdefault(
                file["month"], (file["delivered_at"], [])
            )
            if delivered_at == file["delivered_at"]:
                rows += file["rows"].values()
    return latest_by_month


def market_table_after_load(
    warehouse: str, files: list[dict], dataset: MarketDataset
) -> list[dict]:
    latest_by_month = get_latest_deliveries(files, dataset)
    retained_rows = [
        row
        for row in read_rows(warehouse, dataset.table)
        if (row["year"], row["month"]) not in latest_by_month
    ]
    return retained_rows + [row for _, rows in latest_by_month.values() for row in rows]


def normalize_market_row(row: dict, dataset: MarketDataset) -> dict:
    return row | {"table_name": dataset.table, "value": row[dataset.measure]}


def _parse_archive(row: dict) -> dict:
    try:
        run = datetime.strptime(
            re.fullmatch(r"MOSMIX_S_(\d{10})_240\.kmz", row["file_name"])[1], "%Y%m%d%H"
        )
    except (TypeError, ValueError):
        return {"run": None, "status": "bad_name"}
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(row["content"]))
        (name,) = zip_file.namelist()
        document = minidom.parseString(zip_file.read(name))
    except (zipfile.BadZipFile, zlib.error, ValueError, ExpatError):
        return {"run": run, "status": "unreadable"}
    try:
        return {"run": run, "status": "sound"} | _parse_document(document, run)
    except (AttributeError, TypeError, ValueError):
        return {"run": run, "status": "bad_content"}


def _parse_document(document: minidom.Document, run: datetime) -> dict:
    def get_texts(parent, tag: str) -> list[str]:
        return [element.firstChild.data for element in parent.getElementsByTagName(tag)]

    steps = [
        datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.000Z")
        for text in get_texts(document, "dwd:TimeStep")
    ]
    rows, stations = [], []
    for placemark in document.getElementsByTagName("kml:Placemark"):
        (station_id,) = get_texts(placemark, "kml:name")
        long, lat, height = map(
            float, get_texts(placemark, "kml:coordinates")[0].split(",")
        )
        stations.append(
            {"stationid": station_id, "lat": lat, "long": long, "height": height}
        )
        measures = [
            e.getAttribute("dwd:elementName").lower()
            for e in placemark.getElementsByTagName("dwd:Forecast")
        ]
        if tuple(measures) != MEASURES:
            raise ValueError(measures)
        for step, *tokens in zip(
            steps,
            *(text.split() for text in get_texts(placemark, "dwd:value")),
            strict=True,
        ):
            values = [
                None if token == "-" else float(DECIMAL_PATTERN.fullmatch(token)[0])
                for token in tokens
            ]
            rows.append(
                dict(
                    zip(MEASURES, values),
                    forecast_timestamp=step,
                    time_of_prediction=run,
                    stationid=station_id,
                )
            )
    return {"rows": rows, "stations": stations, "time_steps": len(steps)}


def _parse_line(
    line: str, dataset: MarketDataset, month: tuple[int, int]
) -> dict | str:
    fields = [field.lstrip(" ") for field in line.split("\t")]
    if len(fields) != len(dataset.schema):
        return "wrong_fields"
    parsers = {
        INT: lambda text: int(DECIMAL_PATTERN.fullmatch(text)[0]),
        DOUBLE: lambda text: float(DECIMAL_PATTERN.fullmatch(text)[0]),
        TIME: lambda text: datetime.strptime(
            text, "%Y-%m-%d %H:%M:%S" + ".%f" * ("." in text)
        ),
    }
    try:
        row = {
            column.name: parsers.get(column.dataType, str)(text) if text else None
            for column, text in zip(dataset.schema, fields)
        }
    except (TypeError, ValueError):
        return "unreadable"
    return row if (row["year"], row["month"]) == month else "wrong_month"
