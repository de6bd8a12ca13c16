"""A Parquet-backed inverted index with integer BM25 scoring.

The index is partitioned by document. Each task converts its input into **segments** of bounded size, so building
requires no shuffle, and even a term that occurs in every document has a short posting list per segment. Postings
store term frequencies rather than scores, so adding documents only appends segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    regexp_extract_all,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.lookups import lookup
from gustline.llm.text import sanitize_utf8
from gustline.storage.editions import VersionedFolder
from gustline.storage.scratch import materialize, scratch_path

SEGMENT_BYTES = 16 << 20

# Terms are delimited by ASCII punctuation, control characters and whitespace. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Fixed per-document overhead, so that empty documents also count toward the segment size.
_DOCUMENT_BYTES = 256

# A segment id is the task id followed by a per-task sequence number of this many bits.
_TASK_BITS = 32

# Wave n contains about 2 ** _WAVE_BITS times as many segments as wave n + 1.
_WAVE_BITS = 4

# Each row holds either the postings of a `term` or segment metadata: the `doc_ids` and `lengths` of all its documents.
_INDEX_SCHEMA = (
    "wave int, segment long, term string, n_docs int, docs array<int>, counts array<int>, "
    "doc_ids array<long>, lengths array<int>"
)


def extract_search_terms(text: Column) -> Column:
    """Return the distinct terms of a text, normalized the same way as in the index."""
    return array_distinct(
        regexp_extract_all(
            translate(text, ascii_uppercase, ascii_lowercase), lit(TERM_PATTERN), 0
        )
    )


class Bm25(NamedTuple):
    """BM25 in integer arithmetic, so that scores don't depend on summation order.

    `n_docs` is the number of documents with at least one term, and `n_terms` is their total term count.
    `saturation` is k1 in tenths, and `length_percent` is b as a percentage.
    """

    n_docs: int
    n_terms: int
    saturation: int = 20
    length_percent: int = 50

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency, scaled by 1000."""
        return floor(1000 * log(float(2 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def norms(self, lengths: list[int]) -> np.ndarray:
        """Return each document's length normalization factor for k1, as a percentage."""
        scaled = [
            self.length_percent * length * self.n_docs // max(self.n_terms, 1)
            for length in lengths
        ]
        return 100 - self.length_percent + np.array(scaled, np.int64)

    def impacts(
        self, idf: int, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return a term's contribution to each document's score, given its term frequencies."""
        term_freqs = term_freqs.astype(np.int64)
        return idf * (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.saturation * norms)
        )


@dataclass(frozen=True)
class InvertedIndex:
    """A snapshot of the index at `path` after `additions` appends, with its `rows` and corpus-wide BM25 `scoring`."""

    path: str
    additions: int
    rows: DataFrame
    scoring: Bm25

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "InvertedIndex":
        """Index every row into a new directory, in scratch storage by default.

        Duplicate rows and rows with a null id are indexed as separate documents. A null text has no terms. Each task
        needs about ten times the segment size in memory, or ten times the longest text if that is larger.
        """
        path = path or scratch_path(docs.sparkSession, "inverted-index")
        _build_index_rows(docs, segment_bytes, first_task=0).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        """Load an index written by `build`, including all completed appends."""
        addition_paths = _get_index_additions(spark, path).complete()
        rows = spark.read.schema(_INDEX_SCHEMA).parquet(path, *addition_paths)
        lengths = rows.select(explode("lengths").alias("length")).where("length > 0")
        corpus_stats = lengths.agg(
            count("*"), coalesce(F.sum("length"), lit(0))
        ).first()
        return cls(path, len(addition_paths), rows, Bm25(*corpus_stats))

    def add(
        self, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "InvertedIndex":
        """Atomically append documents and return a new snapshot that ranks the same as a full rebuild.

        Existing texts aren't reread and segments aren't rewritten, so this snapshot and its searches are unaffected.
        As in `build`, a row with an existing id becomes a separate document. Concurrent writers are not supported.
        """
        spark = docs.sparkSession
        max_segment_id = (
            self.open(spark, self.path).segments().agg(F.max("segment")).first()[0] or 0
        )
        with _get_index_additions(spark, self.path).new() as version_path:
            _build_index_rows(
                docs, segment_bytes, first_task=(max_segment_id >> _TASK_BITS) + 1
            ).write.parquet(version_path)
        return self.open(spark, self.path)

    def segments(self) -> DataFrame:
        """Return one row per `segment` with its ascending `doc_ids` and their `lengths` in terms."""
        return self.rows.where(col("n_docs").isNull()).select(
            "wave", "segment", "doc_ids", "lengths"
        )

    def postings(self) -> DataFrame:
        """Return the ascending document offsets (`docs`) and term frequencies (`counts`) per `segment` and `term`."""
        return self.rows.where(col("term").isNotNull()).select(
            "wave", "segment", "term", "docs", "counts"
        )

    def waves(self) -> list[int]:
        """Return the ids of the waves (random groups of segments), from the smallest wave to the largest."""
        return sorted(
            (row.wave for row in self.segments().select("wave").distinct().collect()),
            reverse=True,
        )

    def weights(self, terms: DataFrame) -> DataFrame:
        """Materialize the IDF `weight` of each input `term`, omitting zero weights and terms not in the index."""
        query_terms = materialize(terms.select("term").distinct(), "wanted-terms")
        matches_by_term = lookup(
            self.rows.select("term", "n_docs"), query_terms, ["term"]
        ).groupBy("term")
        weights = matches_by_term.agg(
            self.scoring.weight(F.sum("n_docs")).alias("weight")
        )
        return materialize(weights.where("weight > 0"), "term-weights")


def _get_index_additions(spark: SparkSession, path: str) -> VersionedFolder:
    # The underscore prefix hides incomplete appends from Parquet readers of the index directory.
    return VersionedFolder(spark, f"{path}/_added")


def _build_index_rows(
    docs: DataFrame, segment_bytes: int, first_task: int
) -> DataFrame:
    """Build the index rows for the documents' segments, numbering tasks from `first_task`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequence_number, segment in enumerate(
            _split_into_segments(batches, segment_bytes)
        ):
            segment_id = (
                first_task + TaskContext.get().partitionId()
            ) << _TASK_BITS | sequence_number
            wave = (
                64 - xxhash.xxh64_intdigest(str(segment_id)).bit_length()
            ) // _WAVE_BITS
            for column_data in _invert_segment(segment):
                n_rows = len(next(iter(column_data.values())))
                column_data |= {
                    "wave": np.full(n_rows, wave),
                    "segment": np.full(n_rows, segment_id),
                }
                columns = [
                    column_data.get(field.name, pa.nulls(n_rows, field.type))
                    for field in arrow_schema
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return docs.select(
        col("doc_id").cast("long"), sanitize_utf8().alias("text")
    ).mapInArrow(index_partition, _INDEX_SCHEMA)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    """Group consecutive rows into segments, flushing each one once its size reaches `segment_bytes`."""
    pending, size = [], 0
    for batch in batches:
        start = 0
        for end, length in enumerate(
            pc.binary_length(batch["text"]).to_pylist(), start=1
        ):
            size += length + _DOCUMENT_BYTES
            if size >= segment_bytes:
                yield pa.Table.from_batches([*pending, batch[start:end]])
                pending, size, start = [], 0, end
        pending.append(batch[start:])
    if size:
        yield pa.Table.from_batches(pending)


def _invert_segment(segment: pa.Table) -> Iterator[dict[str, pa.Array | np.ndarray]]:
    """Yield the columns of the segment's metadata row, then the columns of its postings."""
    segment = segment.sort_by("doc_id")
    terms, doc_offsets = _tokenize(segment["text"].combine_chunks())
    lengths = np.bincount(doc_offsets, minlength=len(segment))
    yield {
        "doc_ids": _to_list_array([len(segment)], segment["doc_id"].combine_chunks()),
        "lengths": [lengths.tolist()],
    }

    pairs, counts = np.unique(
        terms.indices.to_numpy().astype(np.int64) * len(segment) + doc_offsets,
        return_counts=True,
    )
    n_docs = np.bincount(pairs // len(segment))
    postings = {"docs": pairs % len(segment), "counts": counts}
    yield {"term": terms.dictionary, "n_docs": n_docs} | {
        name: _to_list_array(n_docs, pa.array(values, pa.int32()))
        for name, values in postings.items()
    }


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return every term occurrence and the index of its source text. All texts are case-folded in a single pass."""
    _, offsets, data = texts.buffers()
    buffers = [
        None,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(_CASE_FOLD_TABLE)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
    is_term = pc.not_equal(tokens.values, "")
    return (
        tokens.values.filter(is_term).dictionary_encode(),
        tokens.value_parent_indices().filter(is_term).to_numpy(),
    )


def _to_list_array(lengths: np.ndarray | list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
