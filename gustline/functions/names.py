"""Format and parse the names of delivered files, feature series and zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    day,
    explode,
    format_string,
    hour,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    try_element_at,
    when,
)

from gustline.schemas import MARKET_DATASETS, ZONE_MAPCODES, ZONES

# Weather archive names contain the year, month, day and hour of the run.
_RUN_FILE_FORMAT = "MOSMIX_S_%04d%02d%02d%02d_240.kmz"
_RUN_FILE_PATTERN = r"\AMOSMIX_S_(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)_240\.kmz\z"

# Market file names contain the year, unpadded month and dataset.
_MONTH_FILE_FORMAT = "%04d_%d_%s.csv"
_MONTH_FILE_PATTERN = (
    rf"\A(\d{{4}})_([1-9]|1[0-2])_({'|'.join(d.name for d in MARKET_DATASETS)})\.csv\z"
)

POWER_SUFFIX = "_vw"
DIRECTION_SUFFIX = "_dd"


def format_run_file_name(run_time: Column) -> Column:
    """Build the archive file name for a weather run."""
    return format_string(
        _RUN_FILE_FORMAT,
        F.year(run_time),
        F.month(run_time),
        day(run_time),
        hour(run_time),
    )


def parse_run_file_name(file_name: Column) -> Column:
    """Parse the run timestamp from an archive name, or return null if the name or timestamp is invalid."""
    timestamp_str = regexp_replace(file_name, _RUN_FILE_PATTERN, "$1-$2-$3 $4:00:00")
    return when(
        file_name.rlike(_RUN_FILE_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def format_month_file_name(year: Column, month: Column, dataset: Column) -> Column:
    """Build the file name for one month of a market dataset."""
    return format_string(_MONTH_FILE_FORMAT, year, month, dataset)


def is_month_file(file_name: Column) -> Column:
    """Check whether the name matches the market file pattern. Other files in that landing area are unexpected."""
    return file_name.rlike(_MONTH_FILE_PATTERN)


def parse_month_file_name(file_name: Column) -> dict[str, Column]:
    """Parse `table_name`, `file_year` and `file_month` from a market file name."""
    year, month, dataset_name = (
        regexp_extract(file_name, _MONTH_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "table_name": translate(
            dataset_name, {dataset.name: dataset.table for dataset in MARKET_DATASETS}
        ),
        "file_year": year.try_cast("int"),
        "file_month": month.try_cast("int"),
    }


def series_name(suffix: str) -> Column:
    """Build a series name from `stationid` and a measure suffix."""
    return concat(col("stationid"), lit(suffix))


def extract_station_id(series: Column, suffix: str) -> Column:
    """Extract the station ID from a series name by stripping the suffix."""
    return left(series, length(series) - len(suffix))


def mapcode_to_zone(mapcode: Column) -> Column:
    """Return the zone for a map code, or null for any other area."""
    return translate(mapcode, {code: zone for zone, code in ZONE_MAPCODES.items()})


def explode_zones() -> Column:
    """Explode each row into four, one per zone."""
    return explode(lit(list(ZONES)))


def translate(key: Column, mapping: dict) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), key
    )
