"""Builders for small test inputs. All data is synthetic, including the deliberately corrupted files."""

import io
import math
import random
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline import schemas
from gustline.schemas import (
    GENERATION,
    GENERATION_FORECAST,
    MEASURES,
    PRICES,
    ZONE_MAPCODES,
    ZONES,
    MarketDataset,
)
from gustline.session import create_local_dataframe
from gustline.storage.catalog import STAGING_TABLES, TABLES

HOUR = timedelta(hours=1)
QUARTER_HOUR = timedelta(minutes=15)
TODAY = datetime(2020, 6, 4)

INPUT_TABLES = (
    *STAGING_TABLES,
    "listed_stations",
    "capacity_lines",
    "run_archives",
    "market_files",
)
INPUT_SCHEMAS = {
    **{name: TABLES[name].schema for name in INPUT_TABLES},
    "model_features": schemas.MODEL_FEATURES,
    "model_layers": schemas.MODEL_LAYERS,
}


def create_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as plain Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def forecast(
    station: str | None, run: datetime, lead_hours: float, **overrides
) -> dict:
    row = {
        "stationid": station,
        "time_of_prediction": run,
        "forecast_timestamp": run + lead_hours * HOUR,
    }
    return (
        row
        | {"pppp": 101325.0, "ttt": 288.15, "td": 283.15, "ff": 10.0, "dd": 90.0}
        | overrides
    )


def make_market_row(
    dataset: MarketDataset,
    mapcode: str | None,
    ts: datetime,
    value: float | None,
    **overrides,
) -> dict:
    row = {
        "year": ts.year,
        "month": ts.month,
        "day": ts.day,
        "datetime": ts,
        "updatetime": ts + HOUR,
    }
    labels = {
        "resolutioncode": "PT15M",
        "areatypecode": "CTA",
        "productiontype": "Wind Onshore",
        "currency": "EUR",
    }
    return row | labels | {"mapcode": mapcode, dataset.measure: value} | overrides


def kml(
    run: datetime, stations: Sequence[str], steps: int = 3, speed: float = 5.0
) -> str:
    def render_series(measure: str) -> str:
        base = {"pppp": 101000, "ttt": 285, "td": 280, "ff": speed}.get(measure, -2)
        tokens = [
            "-" if measure == "tx" and step else f"{base + step / 4:.2f}"
            for step in range(steps)
        ]
        value = f"<dwd:value>  {'   '.join(tokens)}\n</dwd:value>"
        return (
            f'<dwd:Forecast dwd:elementName="{measure.title()}">{value}</dwd:Forecast>'
        )

    valid_times = (run + (step + 1) * HOUR for step in range(steps))
    time_steps = "".join(
        f"<dwd:TimeStep>{valid_time.isoformat()}.000Z</dwd:TimeStep>"
        for valid_time in valid_times
    )
    placemarks = "".join(
        f"<kml:Placemark><kml:name>{escape(station)}</kml:name>"
        f"<kml:ExtendedData>{''.join(map(render_series, MEASURES))}</kml:ExtendedData>"
        f"<kml:Point><kml:coordinates>8.5,50.{run.hour},-3</kml:coordinates></kml:Point></kml:Placemark>"
        for station in stations
    )
    return (
        '<kml:kml xmlns:dwd="urn:example:point-forecast" xmlns:kml="urn:example:kml"><kml:Document>'
        f"<kml:ExtendedData><dwd:ProductDefinition><dwd:ForecastTimeSteps>{time_steps}</dwd:ForecastTimeSteps>"
        f"</dwd:ProductDefinition></kml:ExtendedData>{placemarks}</kml:Document></kml:kml>"
    )


def zip_documents(*documents: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, document in enumerate(documents):
            archive.writestr(f"{index}.kml", document)
    return buffer.getvalue()


def make_archive(
    archive_id: int,
    folder: str,
    run: datetime,
    delay_hours: float,
    content: bytes,
    **overrides,
) -> dict:
    row = {
        "archive_id": archive_id,
        "folder": folder,
        "arrived_at": run + delay_hours * HOUR,
        "content": content,
    }
    return row | {"file_name": f"MOSMIX_S_{run:%Y%m%d%H}_240.kmz"} | overrides


def make_market_line(
    dataset: MarketDataset, ts: datetime, value: object, **overrides
) -> str:
    row = make_market_row(
        dataset, "DE_Amprion", ts, value, areaname='Süd, "Ost" ', **overrides
    )
    return "\t".join(
        "" if row.get(name) is None else str(row[name]) for name in dataset.schema.names
    )


def make_market_file(
    file_id: int,
    file_name: str,
    delivered_at: datetime,
    lines: Sequence[str],
    folder: str = "desk",
    codec: str = "utf-16-le",
) -> dict:
    content = "\r\n".join(["\N{BYTE ORDER MARK}any\theader", *lines]).encode(codec)
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name,
        "delivered_at": delivered_at,
        "content": content,
    }


def make_dirty_tables() -> dict[str, list[dict]]:
    """Generate a few days of data for every input table, with realistic nulls, duplicates, gaps and misspellings."""
    rng = random.Random(7)
    stations = ["00417", "A", "A-B", 'x,"y"\r\n ', "ÄÖÜßé", "CALM", "-", "", "OTHER"]
    # Three time ranges, far enough apart to leave entire time blocks empty. The first spans a DST transition.
    hours = [
        start + hour * HOUR
        for start, count in (
            (datetime(2020, 3, 8), 12),
            (datetime(2020, 5, 9, 18), 12),
            (TODAY - 52 * HOUR, 56),
        )
        for hour in range(count)
    ]
    return {
        "forecasts": _add_duplicates_and_nulls(
            rng, _make_dirty_forecasts(rng, stations, hours)
        ),
        "stations": [
            {"stationid": "GONE", "lat": 1.0},
            {"stationid": "GONE", "lat": 1.0},
            {},
        ],
        "listed_stations": [
            {"stationid": name}
            for name in [*stations[:-1], "A", "a", None, "NONE", "LATE"]
        ],
        "generation": _add_duplicates_and_nulls(
            rng, _make_dirty_market_rows(rng, GENERATION, hours)
        ),
        "generation_forecast": _add_duplicates_and_nulls(
            rng, _make_dirty_market_rows(rng, GENERATION_FORECAST, hours)
        ),
        "prices": _add_duplicates_and_nulls(
            rng, _make_dirty_market_rows(rng, PRICES, hours)
        ),
        "capacity_lines": _make_dirty_capacity_lines(),
        "run_archives": _make_dirty_archives(),
        "market_files": _make_dirty_market_files(),
        **_make_dirty_models(rng, [*stations[1:], "GONE"]),
    }


def _simulate_wind_speed(ts: datetime) -> float:
    return 7 + 4.5 * math.sin((ts - TODAY) / HOUR / 3)


def _add_duplicates_and_nulls(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.sample(rows, len(rows) // 10)
    return (
        rows
        + duplicates
        + [
            row | {rng.choice(list(row)): None}
            for row in rng.sample(rows, len(rows) // 8)
        ]
    )


def _make_dirty_forecasts(
    rng: random.Random, stations: list[str], runs: list[datetime]
) -> list[dict]:
    rows = [
        forecast("LATE", runs[-9], 1.4, dd=None),
        forecast("A", runs[-3] + 2 * QUARTER_HOUR, 1),
    ]
    for run in runs:
        for station in stations:
            leads = (
                list(range(1, 9)) if run == runs[-1] else [1] * (rng.random() > 0.02)
            )
            leads += rng.sample([-23, 0, 0.9, 1.75, 1.8, 2, 13, 25, 37, 49, 61], 2)
            for lead in leads:
                speed = (
                    1.0
                    if station == "CALM"
                    else _simulate_wind_speed(run + lead * HOUR) + rng.random()
                )
                rows.append(
                    forecast(station, run, lead, ff=speed, dd=rng.randrange(0, 361, 15))
                )
    edge_cases = [{"ff": ff} for ff in (3.0, 32.0, 999.9, 99.995, 1.005, -2.675)] + [
        {"pppp": 0.0}
    ]
    return rows + [rng.choice(rows) | edge_case for edge_case in edge_cases * 2]


def _make_dirty_market_rows(
    rng: random.Random, dataset: MarketDataset, hours: list[datetime]
) -> list[dict]:
    rows = [
        make_market_row(
            dataset, "DE_50HzT", datetime(2018, 1, 1) - step * QUARTER_HOUR, 5.0
        )
        for step in (0, 1)
    ]
    for ts in (
        hour + quarter * QUARTER_HOUR
        for hour in hours
        for quarter in range(4)
        if rng.random() > 0.03
    ):
        for scale, mapcode in enumerate(
            [*ZONE_MAPCODES.values(), "DEX", "DE", "de_x"], start=1
        ):
            if rng.random() > 0.04 and not (
                mapcode == "DE_TransnetBW" and ts < hours[2]
            ):
                rows.append(
                    make_market_row(
                        dataset,
                        mapcode,
                        ts,
                        scale * _simulate_wind_speed(ts + HOUR) ** 2 + rng.random(),
                    )
                )
        for resolution in ("PT15M", "PT30M", "PT60M"):
            if ts.minute % int(resolution[2:4]) == 0:
                labels = {"resolutioncode": resolution, "areatypecode": "BZN"}
                labels["currency"] = rng.choice(["EUR", "XTS"])
                rows.append(
                    make_market_row(dataset, "FR", ts, rng.uniform(-5, 50), **labels)
                )
    corrections = [
        row | {dataset.measure: row[dataset.measure] - 1}
        for row in rng.sample(rows, 60)
    ]
    return (
        rows
        + corrections[:30]
        + [row | {"updatetime": TODAY + 9 * HOUR} for row in corrections[30:]]
    )


def _make_dirty_capacity_lines() -> list[dict]:
    lines = [
        "datum;50HzT;AMP;TBW;TEN",
        "2018-01-01 00:00:00;0;10;10;10",
        "2020-02-30 00:00:00;1;1;1;1",
        "2020-06-03 00:15:00;900;;50;70",
        "2020-03-08 02:30:00;100.5;200;300;400",
        "# a remark; with; four; semi; colons",
        "2020-06-03 00:15:00;110;220;;60",
        "2020-06-03 12:00:00; 1;1;1;1",
        "",
    ]
    return [
        {"line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_dirty_archives() -> list[dict]:
    def make_valid_kmz(hour: int, *stations: str, **options) -> bytes:
        return zip_documents(kml(TODAY + hour * HOUR, stations, **options))

    def make_corrupt_kmz(hour: int, old: str, new: str) -> bytes:
        return zip_documents(
            kml(TODAY + hour * HOUR, ["A", "00417"])[::-1].replace(
                old[::-1], new[::-1], 1
            )[::-1]
        )

    arrivals = [
        ("north", 3, 1, make_valid_kmz(3, "A")),
        ("north", 6, 0.5, make_valid_kmz(6, "A")[:200]),
        ("north", 6, 1, make_valid_kmz(6, "A", speed=9)),
        ("north", 6, 1, make_valid_kmz(6, "A", "00417", "A", steps=38)),
        ("north", 7, 0.1, b""),
        ("north", 7, 0.2, make_corrupt_kmz(7, "</kml:kml>", "")),
        ("north", 7, 0.3, make_corrupt_kmz(7, "5.25", "NaN")),
        ("north", 7, 0.4, make_corrupt_kmz(7, "5.25", "")),
        ("north", 7, 0.5, make_corrupt_kmz(7, '"Sund1"', '"Other"')),
        ("north", 7, 0.6, make_corrupt_kmz(7, ",-3<", "<")),
        ("north", 7, 0.7, make_corrupt_kmz(7, ">00417<", "><")),
        ("north", 7, 0.8, make_corrupt_kmz(7, "00.000Z", "noon")),
        (
            "north",
            7,
            0.9,
            zip_documents(kml(TODAY, ["A"]).replace("5.25", "junk")[:-5]),
        ),
        ("north", 7, 1.0, zip_documents(kml(TODAY, ["A"]), kml(TODAY, ["A"]))),
        ("north", 8, 1, make_valid_kmz(8, "OTHER")),
        ("north", 9, 0.5, make_valid_kmz(9, "A", "ÄÖÜßé", steps=4)),
        ("_south/a b:c", 9, 3.5, make_valid_kmz(9, "A-B", speed=7)),
        ("_south/a b:c", 6, 6, make_valid_kmz(6, "A-B", steps=40)),
        ("_south/a b:c", 5, 7.6, make_valid_kmz(5, "A-B")),
        ("north", 4, 11.9, make_valid_kmz(4, "A")),
        ("_south/a b:c", 4, 12, make_valid_kmz(4, "00417")),
    ]
    rows = [
        make_archive(50 - index, folder, TODAY + hour * HOUR, delay, content)
        for index, (folder, hour, delay, content) in enumerate(arrivals)
    ]
    invalid_names = [
        "MOSMIX_S_2020063110_240.kmz",
        "MOSMIX_S_2020060424_240.kmz",
        "mosmix_s_2020060410_240.kmz",
        ".a/b+%",
    ]
    rows.append(make_archive(99, "_ö" * 60, TODAY, 9, b"x", file_name="ü._" * 90))
    return rows + [
        make_archive(-n, "north", TODAY, 9, make_valid_kmz(10, "A"), file_name=name)
        for n, name in enumerate(invalid_names)
    ]


def _make_dirty_market_files() -> list[dict]:
    june = datetime(2020, 6, 3)
    may = datetime(2020, 5, 10)
    actual_name, day_ahead_name, prices_name = (
        f"2020_6_{dataset.name}.csv" for dataset in schemas.MARKET_DATASETS
    )
    valid_lines = [
        make_market_line(GENERATION, june, " 1.50", actualconsumption=" "),
        "",
        make_market_line(GENERATION, june, -2, updatetime="2020-06-03 09:00:00.250"),
        make_market_line(GENERATION, june + QUARTER_HOUR, None),
        make_market_line(GENERATION, june + 99 * HOUR, 7),
        make_market_line(GENERATION, june, 3, productiontype=None),
    ]
    invalid_lines = [
        *(
            make_market_line(GENERATION, june, value)
            for value in ("1,5", "NaN", "1e3", "1.5 ")
        ),
        make_market_line(GENERATION, june, 1, day="3.0"),
        make_market_line(GENERATION, june, 1, updatetime="2020-06-31 00:00:00"),
        make_market_line(GENERATION, june, 1, updatetime="2020-06-03"),
        make_market_line(GENERATION, june, 1, year=None),
        make_market_line(GENERATION, may, 1),
        make_market_line(GENERATION, may, "x") + "\t",
        " ",
    ]
    file_to_truncate = make_market_file(
        11, prices_name, TODAY + 2 * HOUR, [make_market_line(PRICES, june, 5)]
    )
    return [
        make_market_file(1, actual_name, TODAY - HOUR, valid_lines[:1]),
        make_market_file(2, actual_name, TODAY, [*valid_lines, ""]),
        make_market_file(
            3, actual_name, TODAY, valid_lines[:1], folder="other", codec="utf-16-be"
        ),
        make_market_file(4, actual_name, TODAY + HOUR, valid_lines[2:]),
        make_market_file(
            5, actual_name, TODAY + HOUR, valid_lines + invalid_lines, folder="other"
        ),
        make_market_file(6, f"2020_5_{GENERATION.name}.csv", datetime(2020, 5, 30), []),
        make_market_file(
            7,
            day_ahead_name,
            TODAY + 13 * HOUR,
            [make_market_line(GENERATION_FORECAST, june, 4)],
        ),
        make_market_file(8, prices_name, TODAY, []),
        make_market_file(9, f"2020_06_{PRICES.name}.csv", TODAY, invalid_lines),
        make_market_file(
            10, f"{prices_name}.tmp", datetime(2019, 12, 31), invalid_lines
        )
        | {"content": b"\xff"},
        file_to_truncate | {"content": file_to_truncate["content"][:-3]},
        make_market_file(12, f"2020_3_{PRICES.name}.csv", TODAY, []) | {"content": b""},
        make_market_file(13, actual_name, TODAY - 2 * HOUR, invalid_lines[:1]),
    ]


def _make_dirty_models(
    rng: random.Random, stations: list[str]
) -> dict[str, list[dict]]:
    def sample_weights(count: int) -> list[float]:
        return [rng.uniform(-0.6, 0.6) for _ in range(count)]

    features, layers = [], []
    for zone, layer_sizes in zip(ZONES, ([3, 3, 3, 1], [11, 2, 1], [2, 1], [1])):
        scalers = [
            (200.0, 0.0),
            (None, 100.0),
            (200.0, None),
            (150.0, -90.0),
            *[(250.5, 210.25)] * len(stations),
        ]
        for station, (mean, std) in zip(rng.sample(stations, len(stations)), scalers):
            scaler = {
                "zone": zone,
                "feature": f"{station}_vw",
                "mean": mean,
                "std": std,
            }
            features.append(scaler | {"weights": sample_weights(layer_sizes[0])})
        for layer, (num_inputs, num_units) in enumerate(
            zip([0, *layer_sizes], layer_sizes), start=1
        ):
            for unit, bias in enumerate(sample_weights(num_units), start=1):
                layers.append(
                    {
                        "zone": zone,
                        "layer": layer,
                        "unit": unit,
                        "bias": bias,
                        "weights": sample_weights(num_inputs),
                    }
                )
    return {"model_features": features, "model_layers": layers}
