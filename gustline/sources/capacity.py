"""The hand-kept file of installed onshore wind capacity: `datum;50HzT;AMP;TBW;TEN`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, posexplode, split

from gustline.schemas import DOUBLE, ZONES
from gustline.sources.market_files import TYPE_PATTERNS

_SCHEMA = ", ".join(["datum timestamp_ntz", *(f"`{zone}` double" for zone in ZONES)])
_CSV_OPTIONS = {"sep": ";", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
_DATA_LINE_PATTERN = rf"\A\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(?:;(?:{TYPE_PATTERNS[DOUBLE]})?){{{len(ZONES)}}}\z"


def read_capacity_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the file as numbered lines matching the `capacity_lines` table schema."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(posexplode(split("value", r"\r?\n")).alias("index", "line"))
    return lines.select((col("index") + 1).cast("bigint").alias("line_no"), "line")


def parse_capacity(lines: DataFrame) -> DataFrame:
    """Parse data lines into `line_no`, `datum` and one MW column per zone, skipping the header and comments."""
    data_lines = lines.filter(col("line").rlike(_DATA_LINE_PATTERN))
    parsed = data_lines.select(
        "line_no", from_csv("line", _SCHEMA, _CSV_OPTIONS).alias("cells")
    )
    return parsed.select("line_no", "cells.*").dropna(subset=["datum"])
