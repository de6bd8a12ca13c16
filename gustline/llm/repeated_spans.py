"""Remove duplicate passages from a corpus by hashing sliding windows of sentences."""

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit, xxhash64
from xxhash import xxh3_128_digest

from gustline.llm.lookups import drop_first_per_key, broadcast_if_small
from gustline.llm.text import UNSPACED_SCRIPT_RANGES, map_rows, sanitize_utf8
from gustline.storage.scratch import materialize

_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’)\]]*\s)\s*""")
_UNSPACED_CHAR = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]")
_SPACED_WORD = re.compile(r"\s*\S+\s*")
_MAX_DOC_ID = (1 << 63) - 1
_ORDER_KEYS = ["id", "digest"]


@dataclass(frozen=True)
class SpanConfig:
    """Length thresholds for treating a repeated span of sentences as a duplicate passage.

    A span needs at least `sentences` sentences and `min_words` words, which excludes short stock phrases. A sentence
    ends at terminal punctuation or a line break, and each character of an unspaced script counts as a word. Because
    passages can be embedded in other sentences, one end of a span may fall mid-sentence. That partial sentence is
    excluded from the span's range.

    If `max_words` is set, longer sentences are split into chunks. This detects unpunctuated passages but can truncate
    the sentences they are embedded in, so it is better suited to transcripts than to prose.
    """

    sentences: int = 3
    min_words: int = 25
    max_words: int | None = None

    def split(self, text: str) -> list[str]:
        """Split text into sentences that concatenate back to the original."""
        sentences = split_sentences(text)
        return (
            [
                chunk
                for sentence in sentences
                for chunk in _chunk_sentence(sentence, self.max_words)
            ]
            if self.max_words
            else sentences
        )

    def of(self, sentences: list[str]) -> list[tuple[int, int, bytes]]:
        """Return `(start, end, hash)` for the shortest qualifying spans starting and ending at each sentence, in order.

        These spans cover everything that longer spans would. The 128-bit hashes use whitespace-normalized text.
        """
        if _UNSPACED_CHAR.search("".join(sentences)):
            sentences = [
                _UNSPACED_CHAR.sub(r" \g<0> ", sentence) for sentence in sentences
            ]
        tokenized = [sentence.encode().split() for sentence in sentences]
        words = list(chain.from_iterable(tokenized))
        offsets = [0, *accumulate(map(len, tokenized))]
        word_ranges = set()
        for i in range(len(tokenized) - self.sentences + 1):
            start, stop = offsets[i], offsets[i + self.sentences]
            word_ranges.add(
                (
                    start,
                    max(offsets[i + self.sentences - 1] + 1, start + self.min_words),
                )
            )
            word_ranges.add((min(offsets[i + 1] - 1, stop - self.min_words), stop))
        return [
            (
                bisect_left(offsets, start),
                bisect_right(offsets, stop) - 1,
                xxh3_128_digest(b" ".join(words[start:stop])),
            )
            for start, stop in sorted(word_ranges)
            if start >= 0 and stop <= len(words)
        ]


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so they concatenate back to the original."""
    offset = len(text) - len(text.lstrip())
    ends = [match.end() for match in _SENTENCE_END.finditer(text, offset)]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_sentences` and `removed_chars` for each input row.

    The first occurrence of a passage, ordered by ID and then position, is kept and all others are removed. Text with
    nothing to remove is returned unchanged, and null text becomes an empty string. Null IDs sort last, and different
    texts with the same ID are ordered by hash. Duplicate rows count as one document and all get the same result.
    Time and memory are linear in the length of each text.
    """

    def hash_spans(text: str) -> tuple[list[bytes], bool]:
        digests = [digest for _, _, digest in config.of(config.split(text))]
        unique_digests = set(digests)
        return list(unique_digests), len(unique_digests) < len(digests)

    hashed = map_rows(
        docs,
        _order_key_columns(),
        [sanitize_utf8()],
        hash_spans,
        "spans array<binary>, repeats_itself boolean",
    )
    hashed = materialize(hashed, "spans")
    duplicates = drop_first_per_key(
        hashed.select(*_ORDER_KEYS, explode("spans").alias("span")),
        ["span"],
        _ORDER_KEYS,
    )
    duplicates = duplicates.unionByName(
        hashed.filter("repeats_itself").select(_ORDER_KEYS), allowMissingColumns=True
    )
    duplicates_by_doc = materialize(
        duplicates.groupBy(_ORDER_KEYS).agg(collect_set("span").alias("taken")),
        "taken-spans",
    )

    # Only documents with duplicate spans are shuffled for the join and split into sentences again.
    keyed_docs = docs.select("doc_id", "text", *_order_key_columns())
    affected_keys = broadcast_if_small(duplicates_by_doc.select(_ORDER_KEYS))
    affected_docs = keyed_docs.join(affected_keys, _ORDER_KEYS, "left_semi").join(
        duplicates_by_doc, _ORDER_KEYS
    )
    output_ddl = "text string, removed_sentences long, removed_chars long"
    deduplicated = map_rows(
        affected_docs,
        ["doc_id"],
        [sanitize_utf8(), col("taken")],
        lambda *row: _remove_spans(*row, config),
        output_ddl,
    )
    return deduplicated.union(
        keyed_docs.join(affected_keys, _ORDER_KEYS, "left_anti").select(
            "doc_id", sanitize_utf8(), lit(0), lit(0)
        )
    )


def _order_key_columns() -> list[Column]:
    id_nulls_last = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [id_nulls_last.alias("id"), xxhash64("text").alias("digest")]


def _chunk_sentence(sentence: str, max_words: int) -> list[str]:
    """Split after the minimum-hash word in each window of `max_words`, so identical passages share chunk boundaries."""
    words = sentence.split()
    if len(words) <= max_words:
        return [sentence]
    hashes = list(map(crc32, map(str.encode, words)))
    min_index = -1
    boundaries = [0]
    for window_end in range(max_words - 1, len(words) - 1):
        if min_index <= window_end - max_words:
            min_index = hashes.index(
                min(hashes[min_index + 1 : window_end + 1]), min_index + 1
            )
        elif hashes[window_end] < hashes[min_index]:
            min_index = window_end
        else:
            continue
        boundaries.append(min_index + 1)
    spaced_words = _SPACED_WORD.findall(sentence)
    return [
        "".join(spaced_words[start:end])
        for start, end in pairwise([*boundaries, len(words)])
    ]


def _remove_spans(
    text: str, duplicate_digests: list[bytes] | None, config: SpanConfig
) -> tuple[str, int, int]:
    sentences = config.split(text)
    seen = set(duplicate_digests or ())
    removed_indices = set()
    for start, end, digest in config.of(sentences):
        if digest in seen:
            removed_indices.update(range(start, end))
        seen.add(digest)
    if not removed_indices:
        return text, 0, 0

    retained_sentences: list[str] = []
    for i, sentence in enumerate(sentences):
        if i not in removed_indices:
            retained_sentences.append(sentence)
        elif (
            "\n" in sentence
            and retained_sentences
            and "\n" not in retained_sentences[-1]
        ):
            retained_sentences[-1] = retained_sentences[-1].rstrip() + "\n"
    cleaned_text = "".join(retained_sentences).rstrip()
    return cleaned_text, len(removed_indices), len(text) - len(cleaned_text)
