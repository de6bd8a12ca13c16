from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from gustline.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    fingerprint_parts,
    merge_fingerprints,
    to_fingerprint,
    to_sketch,
)
from tests.builders import create_df
from tests.llm.corpus import (
    assert_no_python_udfs_or_cross_joins,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingle_hashes(text: str | None, length: int = 5) -> set[int]:
    words = (text or "").encode().split()
    shingles = [
        words[start : start + length]
        for start in range(max(len(words) - length, 0) + 1)
        if words
    ]
    return {
        reduce(lambda seed, word: xxhash.xxh64_intdigest(word, seed), shingle, 42) >> 1
        for shingle in shingles
    }


def encode_sketch(hashes: set[int], size: int = 128) -> str:
    return "".join(f"{value:016x}" for value in sorted(hashes)[:size])


def collect_fingerprints(
    spark, pairs: list[tuple], sketches: BottomK = BottomK()
) -> list:
    df = create_df(
        spark,
        "doc_id long, text string, own string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    return sorted(fingerprint_documents(df, sketches, versions=["own"]).collect())


@pytest.mark.parametrize(
    "sketches", [BottomK(), BottomK(7, 2)], ids=["default", "small"]
)
def test_fingerprint_contains_bottom_k_shingle_hashes(spark, chance, sketches):
    texts = [
        generate_text(chance, word_count)
        for word_count in (1, 4, 5, 6, 131, 132, 133, 516, 517, 1029, 200_000)
    ]
    texts += [None, "", " \n", "a\tb  c\r\n😀 é", "la " * 3000]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[5])]
    result_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows)), sketches
    )
    assert_no_python_udfs_or_cross_joins(result_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()

    for row, (doc_id, text) in zip(result_df.collect(), rows, strict=True):
        hashes = shingle_hashes(text, sketches.shingle_words)
        assert row[:2] == (doc_id, encode_sketch(hashes, sketches.size))
        assert len(hashes) >= sketches.size or row.n_shingles == len(hashes)


def test_estimates_are_exact_for_short_texts(spark, chance):
    first, second, third = (generate_text(chance, 40) for _ in range(3))
    pairs = [
        (f"{first} {second}", f"{second} {third}"),
        (first, f"{third} {first}"),
        (first, first),
        (first, None),
    ]
    for row, pair in zip(collect_fingerprints(spark, pairs), pairs):
        left, right = map(shingle_hashes, pair)
        assert row.own[1:] == (
            len(left & right) / len(left | right),
            len(left & right) / len(left),
        )
    assert [
        row.own[1:] for row in collect_fingerprints(spark, [(None, " "), ("", first)])
    ] == [(1, 1), (0, 1)]


def test_estimates_for_long_texts_are_unbiased_and_within_error_bound(spark, chance):
    prefixes = [generate_text(chance, chance.randint(200, 1500)) for _ in range(150)]
    pairs = [
        tuple(
            f"{text} {generate_text(chance, chance.randint(1, 1200))}" for _ in range(2)
        )
        for text in prefixes
    ]
    errors = []
    for row, pair in zip(collect_fingerprints(spark, pairs), pairs):
        left, right = map(shingle_hashes, pair)
        exact = len(left & right) / len(left | right), len(left & right) / len(left), 1
        errors.append(np.subtract([*row.own[1:], row.n_shingles / len(left)], exact))
    assert (np.abs(np.mean(errors, axis=0)) < 0.025).all() and (
        np.std(errors, axis=0) < 1.2 / np.sqrt(128)
    ).all()


def test_containment_is_null_when_sketch_is_too_small(spark, chance):
    (row,) = collect_fingerprints(
        spark,
        [("five words and no more", generate_text(chance, 20_000))],
        BottomK(size=2),
    )
    assert row.own[1:] == (0, None)


def test_unspaced_scripts_are_shingled_by_characters(spark, chance):
    text = "".join(chr(chance.randint(0x4E00, 0x5FFF)) for _ in range(100))
    (row,) = collect_fingerprints(spark, [(text, text[:90])])
    assert (row.n_shingles, row.own.resemblance) == (96, 86 / 96)


def test_merged_fingerprint_matches_union_of_shingles(spark, chance):
    rows = [
        (
            chance.choice(["hot", "hot", "other", None]),
            generate_text(chance, chance.randint(1, 300)),
        )
        for _ in range(200)
    ]
    rows += [rows[0]] * 100 + [("blank", None), ("short", "two words"), ("short", "")]
    parts_df = fingerprint_documents(
        create_df(spark, "hash string, text string", rows), keep=["hash"]
    )
    merged_df = merge_fingerprints(parts_df, ["hash"])
    assert_no_python_udfs_or_cross_joins(merged_df)
    assert "Partial" in merged_df._jdf.queryExecution().executedPlan().toString()

    unions = {
        key: set().union(
            *(shingle_hashes(text) for row_key, text in rows if row_key == key)
        )
        for key in dict(rows)
    }
    assert {row.hash: row.fingerprint for row in merged_df.collect()} == {
        key: encode_sketch(hashes) for key, hashes in unions.items()
    }
    assert parts_df.filter(
        to_fingerprint(to_sketch(col("fingerprint"))) != col("fingerprint")
    ).isEmpty()


@pytest.mark.parametrize(
    "sketches", [BottomK(1000), BottomK(9, 1)], ids=["every shingle", "single words"]
)
def test_fingerprint_parts_matches_concatenated_text(spark, chance, sketches):
    def generate_part() -> str | None:
        return (
            generate_text(chance, chance.randint(1, 9))
            if chance.random() < 0.8
            else chance.choice([None, "", " \n"])
        )

    parts_by_key = {
        key: [generate_part() for _ in range(chance.randint(1, 7))] for key in range(60)
    }
    parts_by_key |= {
        None: [generate_part() for _ in range(150)],
        60: [None, ""],
        61: ["a", "", "b c"],
        62: [*"abcdefg"],
    }
    parts_by_key |= {63: [generate_text(chance, 30_000), "the end"]}
    rows = [
        (key, position or None, text)
        for key, parts in parts_by_key.items()
        for position, text in enumerate(parts)
    ]
    rows += [(64, 1, text) for text in ("x y z", "a b c", "a b c")]
    parts_by_key[64] = ["a b c", "a b c", "x y z"]
    chance.shuffle(rows)

    parts_df = with_conflicting_columns(
        create_df(spark, "step long, head long, text string", rows)
    )
    result_df = fingerprint_parts(parts_df, ["step"], "head", sketches)
    assert_no_python_udfs_or_cross_joins(result_df)
    expected_hashes = {
        key: shingle_hashes(" ".join(filter(None, parts)), sketches.shingle_words)
        for key, parts in parts_by_key.items()
    }
    actual = {row.step: row.fingerprint for row in result_df.collect()}
    assert actual == {
        key: encode_sketch(hashes, sketches.size)
        for key, hashes in expected_hashes.items()
    }


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_parts(documents(spark, []), ["doc_id"], "doc_id").collect() == []
    assert (
        merge_fingerprints(
            fingerprint_documents(documents(spark, [])), ["doc_id"]
        ).collect()
        == []
    )
