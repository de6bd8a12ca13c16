"""Helpers for tokenization, document keys and applying Python functions row by row."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{N}]+"

# Code point ranges of scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and ideographs.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

# Python objects use several times more memory than Arrow data, so limit the number of rows converted at once.
_ROWS_PER_BATCH = 256


def whole_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with the Unicode replacement character so Python can decode the text."""
    return make_valid_utf8(whole_text(column))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def multilingual_words(text: Column) -> Column:
    """Tokenize like `words`, but treat each character of an unspaced script as a word."""
    return regexp_extract_all(
        text,
        lit(rf"[^\x20\x09-\x0D{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"),
        0,
    )


def terms(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring differences in case, spacing and punctuation."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def multilingual_terms(text: Column) -> Column:
    """Tokenize like `terms`, but treat each letter of an unspaced script as a term."""
    return regexp_extract_all(
        lower(text),
        lit(rf"[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]"),
        0,
    )


def document_key() -> Column:
    """Return a join key that identifies a document even if its `doc_id` is null or shared with a different text."""
    return struct(col("doc_id").alias("id"), xxhash64(whole_text()).alias("digest"))


def pack_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid name collisions with working columns."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def materialize_with_row_id(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` with a unique `serial` column so a sort can distribute identical rows across tasks."""
    return materialize(df.withColumn("serial", monotonically_increasing_id()), label)


def map_rows(
    df: DataFrame,
    passthrough: Sequence[Column | str],
    inputs: Sequence[Column],
    func: Callable[..., tuple],
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to each row's `inputs`, returning the `passthrough` columns and results typed by `output_ddl`."""
    passthrough_fields = df.select(*passthrough).schema.fields
    output_fields = StructType.fromDDL(output_ddl)
    output_types = to_arrow_schema(output_fields).types
    schema = StructType([*passthrough_fields, *output_fields])
    names = schema.names
    input_offset = len(passthrough_fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                results = zip(
                    *map(
                        func, *(column.to_pylist() for column in columns[input_offset:])
                    )
                )
                yield pa.record_batch(
                    [*columns[:input_offset], *map(pa.array, results, output_types)],
                    names,
                )

    input_columns = [column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    return df.select(*passthrough, *input_columns).mapInArrow(map_batches, schema)
