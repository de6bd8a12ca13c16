"""Parse received UTF-16 tab-separated market files into typed, validated rows.

Spark's CSV reader provides neither line numbers nor rejection reasons, and both are needed to audit a
delivery. Each file is therefore decoded in full, then split and cast with built-in functions.
"""

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode_outer,
    floor,
    get,
    lit,
    ltrim,
    nullif,
    posexplode,
    rtrim,
    size,
    split,
    struct,
    when,
)

from gustline.functions.names import is_month_file, parse_month_file_name, translate
from gustline.functions.numeric import finite
from gustline.functions.times import is_any_of, time_literal
from gustline.operators.partitioning import task_count
from gustline.schemas import (
    DOUBLE,
    INT,
    MARKET_DATASETS,
    MARKET_LINES,
    MARKET_ROWS,
    TIME,
    MarketDataset,
)
from gustline.session import small_arrow_batches
from gustline.storage.scratch import materialize

# A delivery is the set of files, across all folders, that share this key. It is loaded atomically.
DELIVERY_KEY = ["file_name", "received_at"]

# Identifies the table and month that a file restates.
MONTH_KEY = ["table_name", "file_year", "file_month"]

# Validation faults in order of precedence. A data line is assigned the first one that applies.
FAULT_TYPES = ("wrong_fields", "unreadable", "wrong_month")

# Accepted number and timestamp formats. A cast alone would also accept 'NaN', '1e3' or a bare date.
TYPE_PATTERNS = {
    INT: r"[-+]?\d+",
    DOUBLE: r"[-+]?(?:\d+\.?\d*|\.\d+)",
    TIME: r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{3})?",
}

_FIELDS = [field for field in MARKET_ROWS if field.name != "table_name"]
_LINES_PER_CHUNK = 2048


def parse_market_files(files: DataFrame) -> DataFrame:
    """Parse each market file's header and non-empty lines into `MARKET_LINES` rows, skipping unrecognized files.

    Invalid lines have `fault` set and retain their raw `text`. The header is kept as line 1 so that files
    with no data still appear in the output.
    """
    split_df = _split_into_lines(files).withColumn("fields", split("text", "\t"))
    text_df = split_df.withColumns(
        {f"{field.name}_text": _field_text(field.name) for field in _FIELDS}
    )
    typed_df = text_df.withColumns(
        {
            field.name: _cast_field(col(f"{field.name}_text"), field.dataType)
            for field in _FIELDS
        }
    )

    expected_field_count = translate(
        col("table_name"), {d.table: len(d.schema) for d in MARKET_DATASETS}
    )
    cast_failures = [
        col(f"{field.name}_text").isNotNull() & col(field.name).isNull()
        for field in _FIELDS
        if field.dataType in TYPE_PATTERNS
    ]
    matches_file_month = col("year").eqNullSafe(col("file_year")) & col(
        "month"
    ).eqNullSafe(col("file_month"))
    fault = (
        when(col("line_no") == 1, lit(None))
        .when(size("fields") != expected_field_count, "wrong_fields")
        .when(reduce(or_, cast_failures), "unreadable")
        .when(~matches_file_month, "wrong_month")
    )
    # The generator blocks predicate pushdown. A pushed-down `fault` filter would re-split the line for every field check.
    validated_df = typed_df.withColumn("fault", explode_outer(array(fault)))
    return validated_df.withColumn(
        "text", when(col("fault").isNotNull(), col("text"))
    ).select(MARKET_LINES.names)


def materialize_lines(lines: DataFrame, label: str = "market-lines") -> DataFrame:
    """Materialize parsed lines or derived rows. Small Arrow batches limit how many files a task decodes at once."""
    with small_arrow_batches(lines.sparkSession):
        return materialize(lines, label)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that passed validation."""
    return lines.filter((col("line_no") > 1) & col("fault").isNull())


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that failed validation."""
    return lines.filter(col("fault").isNotNull())


def stray_files(files: DataFrame) -> DataFrame:
    """Return the received files that don't match the market file naming pattern, without their content."""
    return files.filter(~is_month_file(col("file_name"))).drop("content")


def latest_valid_deliveries(lines: DataFrame) -> DataFrame:
    """Return the latest delivery with no invalid lines in any of its files, for each dataset and month."""
    group_cols = ["file_name", *MONTH_KEY]
    deliveries = lines.groupBy(*group_cols, "received_at").agg(
        count("fault").alias("faults")
    )
    return (
        deliveries.filter(col("faults") == 0)
        .groupBy(*group_cols)
        .agg(F.max("received_at").alias("received_at"))
    )


def is_in_deliveries(deliveries: list[Row]) -> Column:
    """Build a predicate matching files or lines in `deliveries`, given as rows with the `DELIVERY_KEY` columns."""
    keys = [
        struct(
            lit(row.file_name).alias("file_name"),
            time_literal(row.received_at).alias("received_at"),
        )
        for row in deliveries
    ]
    # The separate timestamp predicate can be pushed down to Parquet for file skipping.
    return is_any_of(
        col("received_at"), {row.received_at for row in deliveries}
    ) & struct(DELIVERY_KEY).isin(keys)


def to_table_rows(rows: DataFrame, dataset: MarketDataset) -> DataFrame:
    """Filter `MARKET_ROWS` rows to one dataset and convert them to its table schema."""
    dataset_df = rows.filter(col("table_name") == dataset.table)
    return dataset_df.withColumnRenamed("value", dataset.measure).select(
        dataset.schema.names
    )


def to_market_rows(rows: DataFrame, dataset: MarketDataset) -> DataFrame:
    """Convert a dataset's table rows to the `MARKET_ROWS` schema shared by all three datasets."""
    renamed_df = rows.withColumnRenamed(dataset.measure, "value").withColumn(
        "table_name", lit(dataset.table)
    )
    missing_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in MARKET_ROWS
        if f.name not in renamed_df.columns
    }
    return renamed_df.withColumns(missing_cols).select(MARKET_ROWS.names)


def _decoded(contents: pa.Array) -> pa.Array:
    """Decode UTF-16. A truncated character becomes U+FFFD (an invalid line); Spark's `decode` would fail the job."""
    return pa.array(
        [content.as_py().decode("utf-16", "replace") for content in contents],
        pa.string(),
    )


def _split_into_lines(files: DataFrame) -> DataFrame:
    spark = files.sparkSession
    market_files = files.filter(is_month_file(col("file_name"))).withColumns(
        parse_month_file_name(col("file_name"))
    )
    text = arrow_udf(_decoded, "string")("content")
    lines = market_files.select(
        "*", posexplode(split(text, "\n")).alias("index", "raw")
    )
    lines = lines.select(
        "file_id",
        *DELIVERY_KEY,
        *MONTH_KEY,
        (col("index") + 1).cast("bigint").alias("line_no"),
        rtrim("raw", lit("\r")).alias("text"),
    ).filter((col("line_no") == 1) | (col("text") != ""))
    # A file must be decoded in one piece, but parsing costs far more, so spread large files across tasks in chunks.
    return lines.repartition(
        task_count(spark), "file_id", floor(col("line_no") / _LINES_PER_CHUNK)
    )


def _field_text(name: str) -> Column:
    """Extract a field's raw text by its position in each dataset; null if empty or absent from the dataset."""
    tables_by_index = {}
    for dataset in MARKET_DATASETS:
        col_name = dataset.measure if name == "value" else name
        if col_name in dataset.schema.names:
            tables_by_index.setdefault(dataset.schema.names.index(col_name), []).append(
                dataset.table
            )
    cases = [
        when(col("table_name").isin(tables), get("fields", i))
        for i, tables in tables_by_index.items()
    ]
    return nullif(ltrim(coalesce(*cases)), lit(""))


def _cast_field(text: Column, data_type) -> Column:
    if data_type not in TYPE_PATTERNS:
        return text
    value = when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
    return finite(value) if data_type == DOUBLE else value
