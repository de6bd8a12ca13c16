import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gustline.llm.inverted_index import InvertedIndex
from gustline.llm.max_score import (
    TermPair,
    Postings,
    best_documents,
    intersect,
    compute_prefix_bounds,
)
from gustline.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches
from gustline.llm.ranked_search import (
    Queries,
    save_pair_lists,
    load_pair_lists,
    pair_lists,
    rank_documents,
    search,
)
from tests.builders import create_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.stops import stopped_before_publishing

ITEMS_SCHEMA = "item_id long, text string"
IMPACTS_STRATEGY = st.lists(
    st.dictionaries(st.integers(0, 11), st.integers(1, 6), min_size=1),
    min_size=1,
    max_size=6,
)


def tokenize_text(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    rows: list[tuple], items: list[tuple], top_k: int
) -> list[tuple]:
    docs = [
        (doc_id, Counter(tokenize_text(text)))
        for doc_id, text in rows
        if tokenize_text(text)
    ]
    total_tokens = sum(term_freq.total() for _, term_freq in docs)
    doc_freq = Counter(term for _, term_freq in docs for term in term_freq)
    queries, result = defaultdict(set), []
    for item_id, text in items:
        queries[item_id].update(tokenize_text(text))

    def compute_bm25(term_freq: Counter, terms: set[bytes]) -> int:
        length_norm = 50 + 50 * term_freq.total() * len(docs) // total_tokens
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term]
            * (10**9 * term_freq[term] // (1000 * term_freq[term] + 20 * length_norm))
            for term in terms
        )

    for item_id, terms in queries.items():
        ranked = sorted(
            (-compute_bm25(term_freq, terms), doc_id is None, doc_id)
            for doc_id, term_freq in docs
        )[:top_k]
        result += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return result


def build_posting_lists(
    impacts: list[dict[int, int]],
) -> tuple[list[Postings], list[TermPair], np.ndarray]:
    impact_matrix = np.array(
        [[term_impacts.get(doc, 0) for doc in range(12)] for term_impacts in impacts]
    )
    posting_lists = [
        Postings(np.flatnonzero(row), row[row > 0], row.max()) for row in impact_matrix
    ]
    pairs = [
        TermPair(a, b, *intersect(posting_lists[b], posting_lists[a], 2))
        for a, b in combinations(range(len(posting_lists)), 2)
    ]
    return posting_lists, pairs, impact_matrix


@given(IMPACTS_STRATEGY)
def test_prefix_bounds_lie_between_best_score_and_sum_of_maxima(impacts):
    _, pairs, impact_matrix = build_posting_lists(impacts)
    bounds = compute_prefix_bounds(impact_matrix.max(axis=1), pairs)[1:]
    assert (impact_matrix.cumsum(axis=0).max(axis=1) <= bounds).all() and (
        bounds <= impact_matrix.max(axis=1).cumsum()
    ).all()
    assert len(impact_matrix) < 2 or bounds[1] == impact_matrix[:2].sum(axis=0).max()


@given(IMPACTS_STRATEGY, st.integers(1, 5), st.integers(1, 15), st.booleans())
def test_pruning_preserves_top_k_documents(impacts, top_k, min_score, with_pairs):
    posting_lists, pairs, impact_matrix = build_posting_lists(impacts)
    expected = sorted(
        (-score, doc)
        for doc, score in enumerate(impact_matrix.sum(axis=0))
        if score >= min_score
    )[:top_k]
    docs, scores = best_documents(posting_lists, pairs * with_pairs, top_k, min_score)
    assert list(zip(-scores, docs)) == expected


def test_term_pair_with_joint_maximum_below_threshold_is_only_probed(monkeypatch):
    posting_lists, pairs, _ = build_posting_lists([{0: 6, 1: 1}, {1: 1, 2: 6}, {3: 9}])
    probed, original_probe = [], Postings.on
    monkeypatch.setattr(
        Postings,
        "on",
        lambda postings, docs: probed.append(postings)
        or original_probe(postings, docs),
    )
    for known_pairs, expected_probes in (([], 1), (pairs, 2)):
        probed.clear()
        assert [
            *map(list, best_documents(posting_lists, known_pairs, count=5, floor=8))
        ] == [[3], [9]] and len(probed) == expected_probes


@pytest.fixture
def rows(chance) -> list[tuple]:
    texts = [
        f"Common {generate_text(chance, chance.randint(1, 90))}" for _ in range(300)
    ]
    texts += [texts[0]] * 40 + [
        generate_text(chance, 40_000),
        "ÄÖ äö X_y 😀z 7 x \x00Q\x7f",
        "?!",
        "",
        None,
    ]
    ids = chance.sample(range(-500, 500), len(texts))
    return [*zip(ids, texts), (ids[1], texts[1]), (None, texts[0]), (None, texts[2])]


@pytest.fixture
def items(chance, rows) -> list[tuple]:
    texts = [generate_text(chance, chance.randint(1, 30)) for _ in range(20)] + [
        text.upper() for _, text in rows[:3]
    ]
    texts += [generate_text(chance, 5000), "ÄÖ y 😀Z q", "common", "unheard", "", None]
    return [*enumerate(texts), (0, texts[0]), (1, "x"), (None, texts[3])]


def test_ranking_matches_brute_force_search(spark, rows, items):
    docs_df = with_conflicting_columns(documents(spark, rows))
    queries_df = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    assert Counter(
        map(tuple, rank_documents(docs_df, queries_df, 7).collect())
    ) == Counter(brute_force_search(rows, items, 7))


def test_stored_index_and_pair_lists_serve_new_queries_in_multiple_waves(
    spark, rows, items, tmp_path, nothing_is_small
):
    InvertedIndex.build(
        documents(spark, rows).coalesce(1), str(tmp_path / "index"), segment_bytes=3000
    )
    index = InvertedIndex.open(spark, str(tmp_path / "index"))
    pairs_df = pair_lists(
        Queries.of(index, create_df(spark, ITEMS_SCHEMA, items[::2]), block_queries=6)
    )
    actual = search(
        Queries.of(index, create_df(spark, ITEMS_SCHEMA, items), block_queries=9),
        pairs_df,
        3,
    ).collect()
    assert len(index.waves()) > 1 and not pairs_df.filter("joint_maximum > 0").isEmpty()
    assert Counter(map(tuple, actual)) == Counter(brute_force_search(rows, items, 3))


def test_pair_lists_are_saved_to_index_atomically(spark, rows, items, tmp_path):
    built_index = InvertedIndex.build(
        documents(spark, rows).coalesce(2), str(tmp_path / "index")
    )
    query_log = Queries.of(built_index, create_df(spark, ITEMS_SCHEMA, items[:10]))
    with stopped_before_publishing("_pairs"):
        save_pair_lists(query_log)
    assert load_pair_lists(built_index).isEmpty()
    assert Counter(map(tuple, search(query_log, count=3).collect())) == Counter(
        brute_force_search(rows, items[:10], 3)
    )

    save_pair_lists(query_log)
    reopened_index = InvertedIndex.open(spark, built_index.path)
    assert (
        reopened_index.rows.count() == built_index.rows.count()
        and not load_pair_lists(reopened_index).isEmpty()
    )
    actual = search(
        Queries.of(reopened_index, create_df(spark, ITEMS_SCHEMA, items[5:20])), count=3
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_search(rows, items[5:20], 3)
    )


def test_incremental_indexing_matches_full_corpus_ranking(spark, rows, items, tmp_path):
    def collect_ranking(index: InvertedIndex) -> Counter:
        return Counter(
            map(tuple, search(Queries.of(index, queries_df), count=3).collect())
        )

    queries_df = create_df(spark, ITEMS_SCHEMA, items[:23])
    new_docs_df = documents(spark, rows[100:]).coalesce(2)
    initial_index = InvertedIndex.build(
        documents(spark, rows[:100]).coalesce(2), str(tmp_path / "index")
    )
    save_pair_lists(Queries.of(initial_index, queries_df))
    with stopped_before_publishing("_added"):
        initial_index.add(new_docs_df)
    assert (
        InvertedIndex.open(spark, initial_index.path).scoring == initial_index.scoring
    )

    initial_index.add(new_docs_df)
    initial_index.add(documents(spark, []))
    updated_index = initial_index.add(documents(spark, rows[:2]).coalesce(1))
    assert (
        load_pair_lists(updated_index).isEmpty()
        and not load_pair_lists(initial_index).isEmpty()
    )
    assert collect_ranking(updated_index) == Counter(
        brute_force_search(rows + rows[:2], items[:23], 3)
    )
    assert collect_ranking(initial_index) == Counter(
        brute_force_search(rows[:100], items[:23], 3)
    )


@pytest.mark.parametrize(
    "texts, asked",
    [([None, "!"], ["a"]), (["a", "b"], [])],
    ids=["no terms", "no queries"],
)
def test_returns_no_rows_without_terms_or_queries(spark, texts, asked):
    docs_df = documents(spark, list(enumerate(texts)))
    queries_df = create_df(spark, ITEMS_SCHEMA, list(enumerate(asked)))
    assert rank_documents(docs_df, queries_df).collect() == []


def test_sample_benchmark_matches_reference_sql(spark, sample_warehouse):
    assert_same_rows(
        benchmark_matches(spark, sample_warehouse),
        run_sql(BENCHMARK_MATCHES_SQL, sample_warehouse),
    )
