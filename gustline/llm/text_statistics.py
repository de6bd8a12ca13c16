"""Compute per-document text counts and ratios using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gustline.llm.text import WORD_PATTERN, whole_text, words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maps each ratio column to its (numerator, denominator) count columns.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS` and `RATIO_COLUMNS` for each input row.

    `word_chars` counts the code points in words and `n_symbols` counts characters in `#*$%&|<>`. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered by a trigram that occurs
    more than once in the text. All metrics are 0 for null or empty text.
    """
    text = col("text")
    df = docs.select("doc_id", whole_text().alias("text"))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = df.withColumns({"words": words(text), "lines": lines})
    df = df.withColumn("windows", _sorted_trigrams(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": _count_characters(text, "#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
        "n_exclamations": _count_characters(text, "!"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_digits": _count_characters(text, "0-9"),
    }
    doc_counts = df.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )
    ratios = [
        (col(numerator) / greatest(denominator, lit(1))).alias(name)
        for name, (numerator, denominator) in RATIO_COLUMNS.items()
    ]
    return doc_counts.select("doc_id", *COUNT_COLUMNS, *ratios)


def _count_characters(text: Column, char_class: str) -> Column:
    return regexp_count(text, lit(f"[{char_class}]"))


def _sorted_trigrams(words: Column) -> Column:
    """Return every word trigram with its `start` index, sorted so duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        content = concat_ws(" ", *(get(words, start + offset) for offset in range(3)))
        return struct(content.alias("content"), start.alias("start"))

    return when(
        size(words) >= 3,
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        prev_trigram = get(trigrams, index - 1)
        next_trigram = get(trigrams, index + 1)
        return (trigram.content == prev_trigram.content) | (
            trigram.content == next_trigram.content
        )

    word_indices = transform(
        F.filter(trigrams, is_repeated),
        lambda trigram: sequence(trigram.start, trigram.start + 2),
    )
    return coalesce(array_size(array_distinct(flatten(word_indices))), lit(0))
