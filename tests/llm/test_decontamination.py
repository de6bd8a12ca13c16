import math
import re
from collections import Counter
from functools import reduce
from itertools import accumulate, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col

from gustline.llm import decontamination
from gustline.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from gustline.llm.hamming import BitCounters, index_keys, probe_keys
from gustline.llm.lookups import lookup
from gustline.storage.scratch import materialize
from tests.builders import create_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs_or_cross_joins,
    documents,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def majority(hashes: list[int]) -> int:
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)
        & np.uint64(1)
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", re.sub("([一-鿿])", r" \1 ", (text or "").lower()))


def shingles(text: str | None, length: int) -> list[int]:
    words = terms(text)
    ngrams = (words[start : start + length] for start in range(len(words) - length + 1))
    return [
        reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed), ngram, 42
        )
        for ngram in ngrams
    ]


def brute_force_window_matches(
    rows: list[tuple], items: list[tuple], search: LeakSearchConfig
) -> list[tuple]:
    widths = {text: min(len(terms(text)), search.shingle_words) for _, text in items}
    items = [
        (n, tuple(shingles(text, widths[text])), widths[text])
        for n, text in set(items)
        if widths[text]
    ]
    distinct_items = {
        item_shingles
        for _, item_shingles, width in items
        if width == search.shingle_words
    }
    item_frequency = Counter(
        shingle
        for item_shingles in {item[1] for item in items}
        for shingle in set(item_shingles)
    )
    leaks = []
    for (doc_id, text), (item_id, item_shingles, width) in product(set(rows), items):

        def sum_weights(counts: Counter) -> int:
            idf = {
                shingle: math.log1p(
                    len(distinct_items)
                    / (item_frequency[shingle] if shingle in item_shingles else 1)
                )
                for shingle in counts
            }
            return sum(
                math.ceil(1000 * idf[shingle]) * count
                for shingle, count in counts.items()
            )

        doc_shingles, matches = shingles(text, width), []
        padding = [
            xxhash.xxh64_intdigest((len(doc_shingles) + n).to_bytes(4, "little"), 42)
            for n in range(len(item_shingles))
        ]
        for start in range(
            len(doc_shingles) * (not set(item_shingles).isdisjoint(doc_shingles))
        ):
            window = (doc_shingles[start : start + len(item_shingles)] + padding)[
                : len(item_shingles)
            ]
            similarity = sum_weights(
                Counter(window) & Counter(item_shingles)
            ) / sum_weights(Counter(window) | Counter(item_shingles))
            if similarity >= search.min_similarity:
                matches.append((-similarity, start))
        leaks += [
            (doc_id, item_id, -similarity, start)
            for similarity, start in sorted(matches)[:1]
        ]
    return leaks


@pytest.mark.parametrize("count", [1, 2, 63, 64, 300])
def test_packed_counters_compute_bitwise_majority(spark, chance, count):
    hashes = [chance.getrandbits(64) | 1 << 63 | 1 for _ in range(count)]
    counters = BitCounters(count)
    hashes_df = create_df(
        spark, "hash long", [(to_signed_int64(value),) for value in hashes]
    )
    sums = [F.sum(bits) for bits in counters.spread(col("hash"))]
    assert hashes_df.agg(counters.majority(sums, F.count("*"))).first()[
        0
    ] == to_signed_int64(majority(hashes))


@pytest.mark.parametrize("radius", [0, 3, 7, 14])
def test_fingerprints_within_hamming_radius_share_a_key(spark, chance, radius):
    fingerprints = [chance.getrandbits(64) for _ in range(2000)]
    near_pairs = [
        (
            to_signed_int64(a),
            to_signed_int64(
                a ^ sum(1 << bit for bit in chance.sample(range(64), radius))
            ),
        )
        for a in fingerprints
    ]
    unrelated_pairs = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in zip(fingerprints, fingerprints[1:])
    ]
    keys_overlap = arrays_overlap(index_keys(col("a"), radius), probe_keys(col("b")))
    assert create_df(spark, "a long, b long", near_pairs).filter(
        keys_overlap
    ).count() == len(near_pairs)
    assert (
        create_df(spark, "a long, b long", unrelated_pairs).filter(keys_overlap).count()
        < len(unrelated_pairs) / 10
    )


@pytest.fixture
def items(chance) -> list[tuple]:
    template = generate_text(chance, 25)
    texts = [generate_text(chance, length) for length in (5, 14, 30, 30, 120)]
    texts += [f"{template} {generate_text(chance, 8)}" for _ in range(6)] + [
        "la " * 20,
        None,
        "",
        "too short",
    ]
    texts += [
        "Who wrote this poem?",
        "风力发电机在夜里转得最快吗？",
        "la le " * 4 + "la la le li " * 3,
    ]
    return [*enumerate(texts), (1, texts[1]), (None, texts[2])]


@pytest.fixture
def rows(chance, items) -> list[tuple]:
    item_texts = dict(items)
    edited_words = item_texts[4].split()
    edited_words[60] = "changed"
    texts = [
        item_texts[0],
        f"{generate_text(chance, 50)} {item_texts[1].upper().replace(' ', ' | ')}",
        f"{item_texts[2]} {generate_text(chance, 7)} {item_texts[3]} {item_texts[3]}",
        f"{generate_text(chance, 333)} {' '.join(edited_words)} {generate_text(chance, 9)}",
        " ".join(item_texts[4].split()[:-4]),
        "la " * 90,
        f"{generate_text(chance, 6_000)} {item_texts[1]}",
        " ".join(item_texts[5].split()[:25]) + f" {generate_text(chance, 30)}",
        " ".join(item_texts[4].split()[:70]),
        generate_text(chance, 200),
        "Who wrote this? A poem, too.",
        "",
        None,
        "Too short! Who wrote this poem, and when?",
        "他问风力发电机在夜里转得最快吗，我不知道。",
        " ".join(chance.choices(["la le la le", "la la le li"], k=60)),
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "a clean text under a shared id"),
        (None, texts[1]),
    ]


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(3, 0.4, 12, shingles_per_scan=150)],
    ids=["default", "loose, in parts"],
)
def test_find_leaks_matches_brute_force(spark, rows, items, search):
    benchmark = with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )
    leaks = find_leaks(
        with_conflicting_columns(documents(spark, rows)), benchmark, search
    ).collect()
    assert Counter(row[:4] for row in leaks) == Counter(
        brute_force_window_matches(rows, items, search)
    )
    assert {row.doc_id for row in leaks if row.within_radius} >= {
        *range(7),
        13,
        14,
        15,
        None,
    }


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(radius=0)],
    ids=["default", "no radius"],
)
def test_finds_edited_items_beyond_hamming_radius(spark, chance, search):
    items, rows = [], []
    while len(items) < 4:
        words = generate_text(chance, 50).split()
        text = " ".join(words)
        edited_text = " ".join([*words[:25], "changed", *words[26:]])
        if (
            majority(shingles(text, 5)) ^ majority(shingles(edited_text, 5))
        ).bit_count() > search.radius:
            rows.append(
                (
                    len(items),
                    f"{generate_text(chance, 1 + 23 * len(items))} {edited_text} {generate_text(chance, 9)}",
                )
            )
            items.append((len(items), text))
    rows.append((4, f"{items[1][1]} {rows[0][1]}"))

    leaks = find_leaks(
        documents(spark, rows),
        create_df(spark, "item_id long, text string", items),
        search,
    ).collect()
    assert sorted(row[:2] for row in leaks) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 0),
        (4, 1),
    ]
    assert Counter(row[:4] for row in leaks) == Counter(
        brute_force_window_matches(rows, items, search)
    )
    assert not all(row.within_radius for row in leaks)


def test_flags_every_row_without_python_udfs(spark, rows, items, monkeypatch):
    def check_plan_and_materialize(df, label):
        assert_no_python_udfs_or_cross_joins(df)
        return materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", check_plan_and_materialize)
    flags = flag_contaminated(
        documents(spark, rows), create_df(spark, "item_id long, text string", items)
    ).collect()
    expected_contaminated = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 3),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (13, 2),
        (14, 1),
        (15, 1),
        (None, 1),
    ]
    expected_clean = [(doc_id, 0) for doc_id in (1, *range(7, 13))]
    assert Counter((row.doc_id, row.n_items) for row in flags) == Counter(
        expected_contaminated + expected_clean
    )
    assert all(row.contaminated == (row.similarity >= 0.8) for row in flags)


def test_drop_contaminated_preserves_clean_rows(spark, rows, items, nothing_is_small):
    docs = with_conflicting_columns(documents(spark, rows))
    clean_rows = assert_conflicting_columns_preserved(
        drop_contaminated(docs, create_df(spark, "item_id long, text string", items)),
        docs,
    )
    assert sorted(row.doc_id for row in clean_rows) == [1, *range(7, 13)]


def test_empty_benchmark_drops_no_rows(spark, rows):
    assert drop_contaminated(
        documents(spark, rows), create_df(spark, "item_id long, text string", [])
    ).count() == len(rows)


def test_join_input_size_is_linear_for_repetitive_text(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        decontamination,
        "lookup",
        lambda *args: row_counts.append(args[0].count()) or lookup(*args),
    )
    benchmark = create_df(
        spark, "item_id long, text string", [(1, "0 1 2 3 4 5 6 7 8 9 " * 50)]
    )
    leaks = find_leaks(
        documents(spark, [(2, "0 1 2 3 4 5 6 7 8 9 " * 2000)]), benchmark
    ).collect()
    assert leaks == [(2, 1, 1.0, 0, True)] and max(row_counts) <= 5 * 20_000


def test_finds_every_item_in_concatenated_benchmark(spark, chance):
    texts = [generate_text(chance, 20 + index % 10) for index in range(5000)]
    benchmark = create_df(spark, "item_id long, text string", list(enumerate(texts)))
    leaks = find_leaks(
        documents(spark, [(1, "\n".join(texts))]), benchmark, LeakSearchConfig(radius=4)
    ).collect()
    start_offsets = accumulate((len(text.split()) for text in texts[:-1]), initial=0)
    assert sorted(leaks) == [
        (1, item_id, 1.0, start, True) for item_id, start in enumerate(start_offsets)
    ]
