"""Read and write landing areas, the folders where weather archives and market files are delivered.

Each feed has its own subfolder. Because a feed can redeliver the same file name, the percent-encoded
name may have a receipt prefix:

    <landing>/<folder>/2020-06-04T09-40-51.000000~17~<name>

The prefix contains the UTC arrival time and a file ID. Without it, the arrival time is the file's
modification time and the ID is a hash of that time and the path. In both cases the file is read as a
*received file*: a row of `file_id`, `folder`, `file_name`, `received_at` and `content`.

A folder or file name too long for one path segment continues in the next segment, prefixed with `%~`.
"""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
)

from gustline.functions.times import EPOCH, time_literal
from gustline.session import small_arrow_batches
from gustline.storage.folder import Folder

ALL_FILES = 2**31 - 1

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark doesn't list zero-byte files, so an empty file is written as one byte with a marker after its ID.
_EMPTY_FILE_MARKER = "e"
_PATH_SEGMENT_LENGTH = 200
_CONTINUATION_MARKER = "/%~"
_RECEIPT_PATTERN = rf"\A(\d{{4}}-\d\d-\d\dT\d\d)-(\d\d)-(\d\d\.\d{{6}})~(-?\d{{1,19}})({_EMPTY_FILE_MARKER}?)~(.*)\z"


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Read the received files. Filters on columns other than `content` apply before any file is opened."""
    files = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(landing, recursiveFileLookup=True)
    )
    return _parse_file_metadata(files, landing)


def stream_landing(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the received files in order of modification time.

    Each path is processed only once, so redelivered files need a receipt prefix.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        landing,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch or ALL_FILES,
    )
    return _parse_file_metadata(files, landing)


def land_files(files: DataFrame, landing: str) -> None:
    """Write received files to a landing area with receipt prefixes. Writes run on the executors."""
    landing_folder = Folder(files.sparkSession, landing)
    landing_folder.create()
    uri = landing_folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                _land_file(file_system, root, file)
            yield batch.select(["file_id"])

    with small_arrow_batches(files.sparkSession):
        files.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
            "append"
        ).save()


def _land_file(file_system: FileSystem, root: str, file: dict) -> None:
    # Spark treats names starting with a dot or underscore as hidden, so escape both in the feed name.
    # The temp file below relies on this to stay hidden until it is renamed.
    feed = quote(file["folder"], safe="").replace("_", "%5F").replace(".", "%2E")
    receipt_prefix = f"{file['received_at']:%Y-%m-%dT%H-%M-%S.%f}~{file['file_id']}"
    empty_marker = "" if file["content"] else _EMPTY_FILE_MARKER
    name = f"{receipt_prefix}{empty_marker}~{quote(file['file_name'], safe='')}"
    path = f"{root}/{_split_long_name(feed)}/{_split_long_name(name)}"
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(file["content"] or b"\0")
    file_system.move(temp_path, path)


def _split_long_name(name: str) -> str:
    return _CONTINUATION_MARKER.join(
        name[start : start + _PATH_SEGMENT_LENGTH]
        for start in range(0, len(name), _PATH_SEGMENT_LENGTH)
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _parse_file_metadata(files: DataFrame, landing: str) -> DataFrame:
    # Deriving the columns from `_metadata` lets Spark push filters on them down to file listing.
    path = replace(
        _percent_decode(col("_metadata.file_path")), lit(_CONTINUATION_MARKER)
    )
    name = substring_index(path, "/", -1)
    modified_micros = unix_micros("_metadata.file_modification_time")
    has_receipt = name.rlike(_RECEIPT_PATTERN)

    def extract_field(template: str) -> Column:
        return when(has_receipt, regexp_replace(name, _RECEIPT_PATTERN, template))

    root_depth = len(
        [
            segment
            for segment in Folder(files.sparkSession, landing).uri.split("/")
            if segment
        ]
    )
    folder = regexp_extract(path, rf"\A(?:[^/]+/+){{{root_depth}}}(.*)/", 1)
    modified_at = (
        time_literal(EPOCH) + expr("INTERVAL '0.000001' SECOND") * modified_micros
    )
    return files.select(
        coalesce(
            extract_field("$4").try_cast("bigint"), xxhash64(path, modified_micros)
        ).alias("file_id"),
        _percent_decode(folder).alias("folder"),
        coalesce(_percent_decode(extract_field("$6")), name).alias("file_name"),
        coalesce(
            extract_field("$1:$2:$3").try_cast("timestamp_ntz"), modified_at
        ).alias("received_at"),
        when(extract_field("$5") == _EMPTY_FILE_MARKER, lit(b""))
        .otherwise(col("content"))
        .alias("content"),
    )
