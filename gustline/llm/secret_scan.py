"""Detect passwords, keys and tokens in text using only built-in Spark functions.

Three regex patterns match known secret formats. Any other long token is flagged if it appears random: the tests in
`randomness` find no structure in it compared with all corpus tokens of the same encoding and length, and it is much
more likely to be randomly generated than human-written.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gustline.llm.randomness import score_randomness, fdr_thresholds
from gustline.llm.text import sanitize_utf8
from gustline.storage.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex whose capture `group` holds the secret and ends the match. Secrets under `min_length` are dropped."""

    kind: str
    regex: str
    group: int
    min_length: int


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*(pattern.kind for pattern in KNOWN_PATTERNS), RANDOM_KIND)

_TOKEN_SYMBOL = "[A-Za-z0-9+/_-]"
_SUM_BLOCK_SIZE = 256

# To count as a key, a token needs at least 80 bits and must be 16 times more likely to be random than human-written.
_MIN_KEY_BITS, _MIN_EVIDENCE_BITS = 80, 4


def scan_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return `doc_id` and `spans`, an array of `kind`, `start` and `end` structs, for each input row.

    Spans are sorted by start and then by `SECRET_KINDS` order. Offsets are zero-based, in code points and
    end-exclusive. Spans from known patterns may overlap; a `random` token is omitted if one of them contains it.
    `false_discovery_rate` approximately bounds the fraction of distinct tokens rejected as non-random that are
    actually random. Null and empty texts have no spans.

    Secret values are never stored or shuffled, only their offsets and hashes. Each text is scanned in full, once per
    pattern, regardless of length.
    """
    if min_token_length < 2:
        raise ValueError("a token needs two symbols to be tested")
    token_pattern = SecretPattern(
        RANDOM_KIND,
        f"(?<!{_TOKEN_SYMBOL}){_TOKEN_SYMBOL}{{{min_token_length},}}",
        0,
        min_token_length,
    )
    patterns = (*KNOWN_PATTERNS, token_pattern)
    df = docs.select("doc_id", sanitize_utf8().alias("text"))
    df = df.withColumns(
        {p.kind: regexp_extract_all("text", lit(p.regex), 0) for p in patterns}
    )
    df = df.withColumns(
        {p.kind: _locate_matches(col("text"), col(p.kind), p) for p in patterns}
    )

    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    known_spans = [
        transform(kind, lambda span: span.dropFields("value")).alias(kind)
        for kind in known_kinds
    ]
    tokens = transform(
        score_randomness(col(RANDOM_KIND)),
        lambda span: span.withField("value", xxhash64(span.value)),
    )
    candidates = materialize(
        df.select("doc_id", *known_spans, tokens.alias("tokens")), "secret-candidates"
    )

    distinct_tokens = (
        candidates.select(inline("tokens"))
        .select("value", "stratum", "surprise")
        .distinct()
    )
    thresholds = fdr_thresholds(distinct_tokens, false_discovery_rate).collect()
    threshold_by_stratum = create_map(
        *(lit(value) for row in thresholds for value in row)
    ).cast("map<string, bigint>")

    def is_random(token: Column) -> Column:
        is_unstructured = coalesce(
            token.surprise < threshold_by_stratum[token.stratum], lit(True)
        )
        return (
            is_unstructured
            & (token.bits >= _MIN_KEY_BITS)
            & (token.evidence >= _MIN_EVIDENCE_BITS)
        )

    random_tokens = F.filter("tokens", is_random)
    return candidates.select(
        "doc_id",
        _sort_spans(
            concat(
                *known_kinds, _indices_outside_known_spans(random_tokens, known_kinds)
            )
        ).alias("spans"),
    )


def _locate_matches(text: Column, matches: Column, pattern: SecretPattern) -> Column:
    """Return each secret's `kind`, `start`, `end` and `value`, deriving offsets from the gaps between matches."""
    gaps = F.slice(split(text, pattern.regex), 1, size(matches))
    ends = _running_totals(
        zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
    )
    values = transform(
        matches, lambda match: regexp_extract(match, pattern.regex, pattern.group)
    )

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(
            lit(pattern.kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    spans = F.filter(
        zip_with(values, ends, build_span),
        lambda span: length(span.value) >= pattern.min_length,
    )
    return when(size(matches) > 0, spans).otherwise(array())


def _running_totals(increments: Column) -> Column:
    """Return the cumulative sums of a non-empty array, built in small blocks because each append copies the array."""

    def cumulative_sum(values: Column) -> Column:
        def append_block(blocks: Column, start: Column) -> Column:
            previous_total = F.slice(element_at(blocks, -1), -1, 1)
            block = aggregate(
                F.slice(values, start, _SUM_BLOCK_SIZE),
                previous_total,
                lambda acc, value: concat(acc, array(element_at(acc, -1) + value)),
            )
            return concat(blocks, array(F.slice(block, 2, _SUM_BLOCK_SIZE)))

        block_starts = sequence(lit(1), size(values), lit(_SUM_BLOCK_SIZE))
        return F.slice(
            flatten(aggregate(block_starts, array(array(lit(0))), append_block)),
            2,
            size(values),
        )

    return transform(array(increments), cumulative_sum)[0]


def _indices_outside_known_spans(tokens: Column, known_kinds: list[str]) -> Column:
    """Return `kind`, `start` and `end` for tokens not contained in any span in the `known_kinds` columns."""
    for kind in known_kinds:
        tokens = _filter_uncovered_tokens(tokens, col(kind))
    return transform(
        tokens,
        lambda token: struct(
            *(token[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _filter_uncovered_tokens(tokens: Column, spans: Column) -> Column:
    """Drop tokens contained in a span, using binary search since spans of one kind are sorted and disjoint."""
    exponents = sequence(floor(log2(size(spans) + 1)).cast("int"), lit(0))

    def is_uncovered(token: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), exponent)
            return when(
                get(spans, next_index).start <= token.start, next_index
            ).otherwise(index)

        def extends_past_span(index: Column) -> Column:
            return coalesce(get(spans, index).end < token.end, lit(True))

        return aggregate(exponents, lit(-1), advance, extends_past_span)

    return F.filter(tokens, is_uncovered)


def _sort_spans(spans: Column) -> Column:
    kinds = array(*map(lit, SECRET_KINDS))
    keyed_spans = transform(
        spans,
        lambda span: struct(
            span.start, array_position(kinds, span.kind), span.alias("span")
        ),
    )
    return sort_array(keyed_spans).span
