"""Shared definitions of table schemas, grid zones and market datasets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = (
    TimestampNTZType()
)  # All timestamps in the library are UTC, stored without a time zone.
VECTOR = ArrayType(DOUBLE)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types don't match the table schema."""


def enforce_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Reorder columns to match the schema without casting. Raise on missing, extra or mistyped columns."""
    actual = {field.simpleString() for field in df.schema}
    expected = {field.simpleString() for field in expected_schema}
    if actual != expected:
        raise SchemaMismatchError(
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df.select(expected_schema.names)


# The four grid zones and their map codes in the published generation data.
ZONE_MAPCODES = {
    "50HzT": "DE_50HzT",
    "AMP": "DE_Amprion",
    "TBW": "DE_TransnetBW",
    "TEN": "DE_TenneT_GER",
}
ZONES = tuple(ZONE_MAPCODES)

# Each zone's column in the predictions table, in table order.
FORECAST_COLUMNS = {
    "50HzT": "de_50hzt_fc",
    "TBW": "de_tbw_fc",
    "AMP": "de_amp_fc",
    "TEN": "de_ten_fc",
}

# Weather measures, in the order used by the archives and the forecast table.
MEASURES = tuple(
    "pppp tx ttt td tn t5cm dd ff fx1 fx3 fxh fxh25 fxh40 fxh55 n neff nh nm nl n05 vv wwm wwm6 wwmh "
    "ww w1w2 rr1c rrs1c rr3c rrs3c r602 r650 rh00 rh02 rh10 rh50 rd02 rd50 rad1h sund1".split()
)

FORECASTS = schema(
    forecast_timestamp=TIME,
    time_of_prediction=TIME,
    stationid=TEXT,
    **dict.fromkeys(MEASURES, DOUBLE),
)
STATIONS = schema(stationid=TEXT, lat=DOUBLE, long=DOUBLE, height=DOUBLE)
LISTED_STATIONS = schema(stationid=TEXT)
WIND_SPEEDS = schema(
    forecasttime=TIME, time_of_prediction=TIME, stationid=TEXT, ff=DecimalType(4, 2)
)

_MARKET_INTERVAL_FIELDS = {
    "year": INT,
    "month": INT,
    "day": INT,
    "datetime": TIME,
    "resolutioncode": TEXT,
    "areacode": TEXT,
    "areatypecode": TEXT,
    "areaname": TEXT,
    "mapcode": TEXT,
}

# Unified schema for all three market tables. `value` holds the table-specific measure.
MARKET_ROWS = schema(
    table_name=TEXT,
    **_MARKET_INTERVAL_FIELDS,
    productiontype=TEXT,
    value=DOUBLE,
    actualconsumption=DOUBLE,
    currency=TEXT,
    updatetime=TIME,
)


@dataclass(frozen=True)
class MarketDataset:
    """A published market dataset: the name used in its file names, its table, measure column and schema."""

    name: str
    table: str
    measure: str
    schema: StructType


GENERATION = MarketDataset(
    "AggregatedGenerationPerType",
    "generation",
    "actualgenerationoutput",
    schema(
        **_MARKET_INTERVAL_FIELDS,
        productiontype=TEXT,
        actualgenerationoutput=DOUBLE,
        actualconsumption=DOUBLE,
        updatetime=TIME,
    ),
)
GENERATION_FORECAST = MarketDataset(
    "DayAheadGenerationForecastWindSolar",
    "generation_forecast",
    "aggregatedgenerationforecast",
    schema(
        **_MARKET_INTERVAL_FIELDS,
        productiontype=TEXT,
        aggregatedgenerationforecast=DOUBLE,
        updatetime=TIME,
    ),
)
PRICES = MarketDataset(
    "DayAheadPrices",
    "prices",
    "price",
    schema(**_MARKET_INTERVAL_FIELDS, price=DOUBLE, currency=TEXT, updatetime=TIME),
)
MARKET_DATASETS = (GENERATION, GENERATION_FORECAST, PRICES)

# Key columns that identify a series in the two generation tables.
MARKET_SERIES = ["mapcode", "areatypecode", "resolutioncode", "productiontype"]

CAPACITY_LINES = schema(line_no=LONG, line=TEXT)
MODEL_FEATURES = schema(
    zone=TEXT, feature=TEXT, mean=DOUBLE, std=DOUBLE, weights=VECTOR
)
MODEL_LAYERS = schema(zone=TEXT, layer=INT, unit=INT, bias=DOUBLE, weights=VECTOR)
PREDICTIONS = schema(
    ts=TIME, **dict.fromkeys(FORECAST_COLUMNS.values(), DOUBLE), time_of_forecast=TIME
)

# The two landing areas stored as tables, one row per received file.
RUN_ARCHIVES = schema(
    archive_id=LONG, folder=TEXT, file_name=TEXT, arrived_at=TIME, content=BINARY
)
MARKET_FILES = schema(
    file_id=LONG, folder=TEXT, file_name=TEXT, delivered_at=TIME, content=BINARY
)

# Records rejected during ingestion, with the rejection reason.
QUARANTINED_ARCHIVES = schema(
    file_id=LONG,
    folder=TEXT,
    file_name=TEXT,
    received_at=TIME,
    status=TEXT,
    problem=TEXT,
)
QUARANTINED_LINES = schema(
    file_id=LONG, file_name=TEXT, received_at=TIME, line_no=LONG, fault=TEXT, text=TEXT
)
REJECTED_WIND_SPEEDS = schema(
    forecasttime=TIME, time_of_prediction=TIME, stationid=TEXT, ff=DOUBLE, reason=TEXT
)

_MONTH_FILE_FIELDS = {
    "file_id": LONG,
    "file_name": TEXT,
    "received_at": TIME,
    "file_year": INT,
    "file_month": INT,
}

# All market file lines, valid or invalid, with source file metadata.
MARKET_LINES = schema(
    **_MONTH_FILE_FIELDS,
    line_no=LONG,
    fault=TEXT,
    text=TEXT,
    **{field.name: field.dataType for field in MARKET_ROWS},
)

DELIVERED_FILES = schema(**_MONTH_FILE_FIELDS, table_name=TEXT, faults=LONG, batch=TEXT)

# The subset of forecast columns used to derive model features.
RUN_WEATHER = schema(
    forecast_timestamp=TIME,
    time_of_prediction=TIME,
    stationid=TEXT,
    **dict.fromkeys(["pppp", "ttt", "td", "dd", "ff"], DOUBLE),
)
RUNS = schema(run=TIME)
RUN_FORECASTS = schema(
    run=TIME, ts=TIME, **dict.fromkeys(FORECAST_COLUMNS.values(), DOUBLE)
)
ADMISSIONS = schema(
    file_id=LONG,
    folder=TEXT,
    received_at=TIME,
    run=TIME,
    age_hours=LONG,
    verdict=TEXT,
    placemarks=LONG,
    rows_loaded=LONG,
    batch=TEXT,
    displaced_by=TEXT,
)
HOURLY_POWER = schema(stationid=TEXT, ts=TIME, row_count=LONG, vw=DOUBLE)
LATEST_WIND = schema(
    stationid=TEXT,
    forecast_timestamp=TIME,
    time_of_prediction=TIME,
    ff=DOUBLE,
    dd=DOUBLE,
)

_SERIES_FIELDS = dict.fromkeys(MARKET_SERIES, TEXT)
_REVISION = schema(updatetime=TIME, value=DOUBLE)
DAY_AHEAD_PAIRS = schema(
    **_SERIES_FIELDS, datetime=TIME, actual=_REVISION, forecast=_REVISION
)
DAILY_ERRORS = schema(
    **_SERIES_FIELDS, utc_date=DATE, pairs=LONG, mae=DOUBLE, mse=DOUBLE
)
