"""Randomness tests for tokens, with false discovery rate (FDR) control, implemented as Spark expressions.

Each test's null hypothesis is that a token's symbols were drawn independently and uniformly from its encoding's
alphabet. A small p-value indicates structure, as in words, names and paths. A large one is inconclusive for a short
token, so `evidence` also gives the log-likelihood ratio of the token being random rather than human-written.
"""

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    cbrt,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    octet_length,
    position,
    regexp_count,
    replace,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)


class Encoding(NamedTuple):
    """A token encoding. Tokens that fully match the character class `symbols` are tested against `alphabet`."""

    name: str
    symbols: str
    alphabet: str


_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Order matters: a token is assigned the first matching encoding.
ENCODINGS = (
    Encoding("decimal", "0-9", digits),
    Encoding("hex", "0-9a-f", digits + "abcdef"),
    Encoding("upper hex", "0-9A-F", digits + "ABCDEF"),
    Encoding("small letters", "a-z", ascii_lowercase),
    Encoding("capitals", "A-Z", ascii_uppercase),
    Encoding("letters", "A-Za-z", ascii_uppercase + ascii_lowercase),
    Encoding("base32", "A-Z2-7", ascii_uppercase + "234567"),
    Encoding("base36", "0-9a-z", digits + ascii_lowercase),
    Encoding("upper base36", "0-9A-Z", digits + ascii_uppercase),
    Encoding("base62", "0-9A-Za-z", _BASE62),
    Encoding("base64", "0-9A-Za-z+/", _BASE62 + "+/"),
    Encoding("base64url", "0-9A-Za-z_-", _BASE62 + "-_"),
    Encoding("mixed", "0-9A-Za-z+/_-", _BASE62 + "+/-_"),
)

_CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")

# Model of human-written text. Approximate frequencies of a to z in western European languages, per thousand letters:
_LETTER_FREQUENCIES = (
    83,
    16,
    32,
    45,
    146,
    14,
    19,
    31,
    69,
    4,
    6,
    45,
    28,
    76,
    61,
    19,
    6,
    66,
    74,
    68,
    40,
    12,
    11,
    2,
    8,
    5,
)
# Relative digit frequencies, as found in dates and counters:
_DIGIT_FREQUENCIES = tuple(1 / (digit + 2) for digit in range(10))
# Probability that a symbol is in the same class as the previous one. After uppercase, both cases are equally likely.
_SAME_CLASS_PROBABILITY = 0.7

# A token's `surprise` is -log(p) in steps of this size, rounded down, so that a corpus's p-values fit a histogram.
_SURPRISE_STEP = 0.125
_MIN_P_VALUE = 1e-30


def score_randomness(tokens: Column) -> Column:
    """Add `stratum`, `surprise`, `bits` and `evidence` to each struct in an array, based on its `value` string.

    `stratum` is the encoding and a length bucket, since the tests' power depends on both. `surprise` combines the four
    p-values with Simes's method, which allows for their dependence. `bits` is the entropy of a random token of the same
    encoding and length, and `evidence` is the number of extra bits needed to encode this one as human-written text.
    """
    for step in (
        _with_encoding,
        _with_symbols,
        _with_evidence,
        _with_p_values,
        _with_randomness_score,
    ):
        tokens = transform(tokens, step)
    return tokens


def fdr_thresholds(tokens: DataFrame, fdr: float) -> DataFrame:
    """Return, per `stratum`, the minimum `surprise` at which the Benjamini-Hochberg procedure rejects randomness.

    The expected fraction of rejected tokens that are actually random is at most `fdr`. Strata with no rejections are
    omitted. The window functions run over a histogram with a few hundred rows per stratum.
    """
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy(desc("surprise"))) / F.sum(
        "count"
    ).over(window)
    histogram = (
        tokens.groupBy("stratum", "surprise")
        .count()
        .withColumn("share", cumulative_fraction)
    )
    significant = histogram.filter(
        exp(-_SURPRISE_STEP * col("surprise")) <= fdr * col("share")
    )
    return significant.groupBy("stratum").agg(F.min("surprise").alias("surprise"))


def _with_encoding(token: Column) -> Column:
    candidates = [
        when(
            token.value.rlike(f"^[{symbols}]+$"),
            struct(lit(name).alias("name"), lit(alphabet).alias("all")),
        )
        for name, symbols, alphabet in ENCODINGS
    ]
    return token.withField("encoding", coalesce(*candidates))


def _with_symbols(token: Column) -> Column:
    chars = split(token.value, "")
    return token.withField(
        "symbols",
        transform(chars, lambda char: position(char, token.encoding["all"]) - 1),
    )


def _with_evidence(token: Column) -> Column:
    value = token.value
    alphabet = token.encoding["all"]
    n = length(token.value)

    def count_not_in(text: Column, symbols: str) -> Column:
        return length(translate(text, symbols, ""))

    frequency_tables = (_DIGIT_FREQUENCIES, _LETTER_FREQUENCIES, _LETTER_FREQUENCIES)
    symbol_bits = lit(
        [
            math.log2(sum(table) / frequency)
            for table in frequency_tables
            for frequency in table
        ]
    )
    punctuation_bits = log2(count_not_in(alphabet, _BASE62))

    def add_symbol_bits(acc: Column, symbol: Column) -> Column:
        return acc + coalesce(
            get(symbol_bits, position(symbol, lit(_BASE62)) - 1), punctuation_bits
        )

    num_classes = sum(
        (count_not_in(alphabet, char_class) < length(alphabet)).cast("int")
        for char_class in _CHAR_CLASSES
    )
    p_same = lit(_SAME_CLASS_PROBABILITY)
    p_switch = (1 - _SAME_CLASS_PROBABILITY) / (num_classes - 1)
    num_switches = (
        regexp_count(
            value,
            lit(
                "|".join(f"[{re.escape(char_class)}]+" for char_class in _CHAR_CLASSES)
            ),
        )
        - 1
    )
    upper_to_upper, upper_to_lower = (
        regexp_count(value, lit(f"[A-Z](?=[{case}])")) for case in ("A-Z", "a-z")
    )
    case_correction = (
        upper_to_upper * log2(p_same)
        + upper_to_lower * log2(p_switch)
        - (upper_to_upper + upper_to_lower) * log2((p_same + p_switch) / 2)
    )
    transition_bits = (
        log2(num_classes)
        - num_switches * log2(p_switch)
        - (n - 1 - num_switches) * log2(p_same)
    )
    transition_bits += when(alphabet.contains("z"), case_correction).otherwise(0)
    human_bits = aggregate(
        split(value, ""),
        when(num_classes > 1, transition_bits).otherwise(0.0),
        add_symbol_bits,
    )
    random_bits = n * log2(length(alphabet))
    return token.withField("bits", random_bits).withField(
        "evidence", human_bits - random_bits
    )


def _with_p_values(token: Column) -> Column:
    alphabet = token.encoding["all"]
    alphabet_size = length(alphabet).cast("double")
    p_values = (
        _symbol_uniformity_test(token.value, alphabet),
        _class_uniformity_test(token.value, alphabet),
        _runs(token.symbols, alphabet_size),
        _serial_correlation_test(token.symbols, alphabet_size),
    )
    return token.withField("p_values", sort_array(array(*p_values)))


def _with_randomness_score(token: Column) -> Column:
    combined_p = array_min(
        transform(token.p_values, lambda p, rank: p * size(token.p_values) / (rank + 1))
    )
    surprise = floor(-log(greatest(combined_p, lit(_MIN_P_VALUE))) / _SURPRISE_STEP)
    stratum = concat_ws(
        " ", token.encoding["name"], floor(2 * log2(length(token.value)))
    )
    scored = token.withField("stratum", stratum).withField("surprise", surprise)
    return scored.dropFields("encoding", "symbols", "p_values")


def _symbol_uniformity_test(value: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test on the counts of the alphabet's symbols."""
    n = octet_length(value)
    alphabet_size = length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda symbol: n - octet_length(replace(value, symbol))
    )
    sum_of_squares = aggregate(
        counts, lit(0.0), lambda acc, count: acc + F.pow(count, 2)
    )
    return _chi_squared_tail(alphabet_size * sum_of_squares / n - n, alphabet_size - 1)


def _class_uniformity_test(value: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test on digit, uppercase, lowercase and punctuation counts.

    This has more power on short tokens than the per-symbol test.
    """
    n = length(value)

    def class_fraction(text: Column, char_class: str) -> Column:
        return 1 - length(translate(text, char_class, "")) / length(text)

    ratios = array(
        *(
            try_divide(
                F.pow(class_fraction(value, char_class), 2),
                class_fraction(alphabet, char_class),
            )
            for char_class in _CHAR_CLASSES
        )
    )
    num_classes = sum(
        signum(class_fraction(alphabet, char_class)) for char_class in _CHAR_CLASSES
    )
    total = aggregate(array_compact(ratios), lit(0.0), lambda acc, ratio: acc + ratio)
    return when(
        num_classes > 1, _chi_squared_tail(n * (total - 1), num_classes - 1)
    ).otherwise(1.0)


def _runs(symbols: Column, alphabet_size: Column) -> Column:
    """Return the p-value of a runs test on symbols from the lower and upper halves of the alphabet."""
    return _autocorrelation_p_value(
        symbols, lambda symbol: when(2 * symbol < alphabet_size, -1.0).otherwise(1.0)
    )


def _serial_correlation_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the p-value for the correlation between the alphabet indices of consecutive symbols."""
    return _autocorrelation_p_value(
        symbols,
        lambda symbol: (symbol - (alphabet_size - 1) / 2)
        / sqrt((alphabet_size * alphabet_size - 1) / 12),
    )


def _autocorrelation_p_value(
    symbols: Column, standardize: Callable[[Column], Column]
) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation.

    `standardize` must map symbols to scores that have mean 0 and variance 1 in a random token.
    """
    num_pairs = size(symbols) - 1

    def add_product(acc: Column, index: Column) -> Column:
        return acc + standardize(get(symbols, index - 1)) * standardize(
            get(symbols, index)
        )

    z = F.abs(aggregate(sequence(lit(1), num_pairs), lit(0.0), add_product)) / sqrt(
        num_pairs
    )
    return least(2 * _normal_tail(z), lit(1.0))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the chi-squared survival function with the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Compute the standard normal survival function with the Borjesson-Sundberg approximation.

    The relative error stays below 0.3% over the entire tail.
    """

    def tail_probability(z: Column) -> Column:
        upper_tail = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    # Bind the z-score to a lambda argument so that Spark evaluates it once instead of at each use.
    return transform(array(z_score), tail_probability)[0]
