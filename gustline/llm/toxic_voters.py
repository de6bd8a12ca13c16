"""Labelling functions (voters) for toxicity: word lists, regexes, and words and stems mined from labelled documents."""

import re
from collections import Counter
from collections.abc import Iterable
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    length,
    lit,
    log,
    rint,
    substring,
    when,
)

from gustline.llm.labelled import with_texts
from gustline.llm.labelled_copies import deduplicate_labelled
from gustline.llm.lookups import broadcast_if_small
from gustline.llm.text import terms
from gustline.storage.scratch import materialize

# Common abusive English words by category, used to bootstrap the model on an unlabelled corpus.
WORD_LISTS = {
    "stupidity": "cretin dumb dumbass idiot idiots imbecile moron morons stupid",
    "contempt": "jerk loser losers lowlife pathetic scumbag worthless",
    "disgust": "disgusting filth filthy repulsive scum vermin vile",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucking shit",
}
# Abusive phrases as (required substring, regex) pairs. Checking the substring first skips most regex searches.
PATTERNS = {
    "addressed": (
        "you",
        r"\byou(?:'re| are)? (?:such |so |an? |\w+ing )*(?:idiot|moron|loser|fool|stupid|disgrace)",
    ),
    "threat": ("you", r"\b(?:kill|hurt|beat|hate) you\b|\bkill yourself\b"),
    "dismissal": ("shut", r"\bshut (?:up|your \w+)\b"),
    "masked": ("*", r"\b(?:f\*+c?k|sh\*+t|b\*+t?ch)"),
}
# Mined word and stem matches are each hashed across this many voters so the label model can weigh their agreement.
MINED_VOTERS_PER_KIND = 3
VOTERS = (
    *WORD_LISTS,
    *PATTERNS,
    *(
        f"mined {kind} {bucket}"
        for kind in ("words", "stems")
        for bucket in range(MINED_VOTERS_PER_KIND)
    ),
    "several hits",
    "dense hits",
)

_TERM_REGEX = re.compile(r"[^\W_]+")
_VOTER_BITS = {name: 1 << i for i, name in enumerate(VOTERS)}
_STEM_LENGTHS = range(3, 9)
_DENSE_SHARE = 0.005
_MIN_PRECISION = 0.8
_MIN_LOG_LIKELIHOOD_RATIO = 12.0


class Voters:
    """The built-in voters plus those for mined words and stems. Words in `allowlist` are exempt from stem matching.

    Each term triggers only the most specific word or stem voter that matches it.
    """

    def __init__(
        self,
        words: Iterable[str] = (),
        stems: Iterable[str] = (),
        allowlist: Iterable[str] = (),
    ):
        self._words = {word: _mined_voter_bit("words", word) for word in words}
        self._words |= {
            word: _VOTER_BITS[name]
            for name, word_list in WORD_LISTS.items()
            for word in word_list.split()
        }
        self._harmless = frozenset(allowlist)
        self._stems = frozenset(stems)
        self._heads = frozenset(stem[: _STEM_LENGTHS.start] for stem in self._stems)

    def vote(self, text: str) -> tuple[int, Counter[str]]:
        """Return a bitmask of the voters that fire on the text, in `VOTERS` order, and the text's term counts."""
        lowered = text.lower()
        counts = Counter(_TERM_REGEX.findall(lowered))
        stems = self._stems
        prefixes = self._heads
        prefix_length = _STEM_LENGTHS.start
        word_matches = counts.keys() & self._words.keys()
        stem_matches = {
            term
            for term in counts
            if term[:prefix_length] in prefixes
            and any(term[:n] in stems for n in _STEM_LENGTHS)
        }
        stem_matches = stem_matches - word_matches - self._harmless
        hits = sum(counts[term] for term in word_matches | stem_matches)

        votes = _VOTER_BITS["several hits"] * (hits > 1) | _VOTER_BITS["dense hits"] * (
            hits > _DENSE_SHARE * counts.total()
        )
        for term in word_matches:
            votes |= self._words[term]
        for term in stem_matches:
            votes |= _mined_voter_bit("stems", term)
        for name, (required_substring, pattern) in PATTERNS.items():
            if required_substring in lowered and re.search(pattern, lowered):
                votes |= _VOTER_BITS[name]
        return votes, counts


def mine_voters(docs: DataFrame, labelled: DataFrame) -> Voters:
    """Build voters from all words and stems strongly associated with toxic documents, allowlisting benign matches.

    Uses all labelled documents, but counts exact and near-duplicates once so their words don't appear significant.
    """
    word_counts = _term_counts(
        with_texts(deduplicate_labelled(docs, labelled), docs, "key")
    )
    base_rate = word_counts.agg(F.sum("toxic") / F.sum("all")).first()[0]
    if not base_rate or base_rate == 1:
        return Voters()

    stem_counts = (
        word_counts.withColumn("term", explode(_term_prefixes()))
        .dropna()
        .groupBy("term")
    )
    stem_counts = stem_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )
    candidates = word_counts.withColumn("is_stem", lit(False)).union(
        stem_counts.withColumn("is_stem", lit(True))
    )

    precision = col("toxic") / col("all")
    non_toxic_count = col("all") - col("toxic")
    non_toxic_log_ratio = coalesce(
        non_toxic_count * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    log_likelihood_ratio = (
        col("toxic") * log(precision / base_rate) + non_toxic_log_ratio
    )
    is_predictive = (precision >= max(_MIN_PRECISION, base_rate)) & (
        log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    mined_terms = materialize(
        candidates.filter(is_predictive).select("term", "is_stem"), "mined"
    )

    # A stem is redundant if a shorter stem is a prefix of it.
    mined_stems = mined_terms.filter("is_stem").select(col("term").alias("stem"))
    redundant_stems = _match_stems(mined_stems.toDF("term"), mined_stems).filter(
        col("term") != col("stem")
    )
    minimal_stems = mined_stems.toDF("term").join(redundant_stems, "term", "left_anti")
    allowlist = (
        _match_stems(
            word_counts.filter((precision < 0.5) & (non_toxic_count > 1)), mined_stems
        )
        .select("term")
        .distinct()
    )
    lexicons = mined_terms.filter(~col("is_stem")), minimal_stems, allowlist
    return Voters(
        *(lexicon.select("term").toArrow()["term"].to_pylist() for lexicon in lexicons)
    )


def _term_prefixes() -> Column:
    return array(
        *(when(length("term") >= n, substring("term", 1, n)) for n in _STEM_LENGTHS)
    )


def _match_stems(words: DataFrame, stems: DataFrame) -> DataFrame:
    """Join each `term` to every `stem` that is a prefix of it."""
    return words.select("term", explode(_term_prefixes()).alias("stem")).join(
        broadcast_if_small(stems), "stem"
    )


def _mined_voter_bit(kind: str, term: str) -> int:
    return _VOTER_BITS[f"mined {kind} {crc32(term.encode()) % MINED_VOTERS_PER_KIND}"]


def _term_counts(examples: DataFrame) -> DataFrame:
    """Return each `term`'s document frequency in `toxic` and in `all` documents, counting duplicate rows once."""
    doc_terms = examples.select(
        "label", "repeats", explode(array_distinct(terms(col("text")))).alias("term")
    )
    toxic_count, total_count = (
        rint(F.sum(count / col("repeats"))).cast("long")
        for count in (col("label"), lit(1))
    )
    return materialize(
        doc_terms.groupBy("term").agg(
            toxic_count.alias("toxic"), total_count.alias("all")
        ),
        "terms",
    )
