import math
import re
from collections import Counter
from statistics import fmean

from pyspark.sql.functions import expr, lit, pmod, xxhash64

from gustline.llm.decision_list import Condition, first_matching_rule, learn_rules
from gustline.llm.quality_rules import learn_and_apply_rules
from gustline.llm.text_statistics import COUNT_COLUMNS, text_statistics
from gustline.storage.scratch import materialize
from tests.builders import create_df
from tests.llm.corpus import (
    assert_no_python_udfs_or_cross_joins,
    documents,
    is_held_out,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark, chance):
    fragments = [
        "a",
        "a ",
        "b ",
        "ab ",
        "😀 ",
        "\n",
        "\r\n",
        "\t",
        " ",
        " ",
        "#",
        "<>",
        "a\n",
    ]
    texts = [
        "".join(chance.choices(fragments, k=chance.randint(0, 60))) for _ in range(400)
    ]
    texts += [None, "a a a", "a a a a", generate_text(chance, 60_000), "a " * 60_000]
    stats_df = text_statistics(
        with_conflicting_columns(documents(spark, list(enumerate(texts))))
    )
    assert_no_python_udfs_or_cross_joins(stats_df)
    expected = [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(stats_df.select("doc_id", *COUNT_COLUMNS).collect()) == expected


def test_learns_conjunction_and_second_rule_from_noisy_labels(spark, chance):
    points = [(chance.random(), chance.random(), chance.random()) for _ in range(3000)]
    true_labels = [(x > 0.6 and y <= 0.4) or z > 0.9 for x, y, z in points]
    rows = [
        (n, *point, true_labels[n] != (chance.random() < 0.03))
        for n, point in enumerate(points)
    ]
    examples_df = create_df(
        spark, "doc_id long, x double, y double, z double, target boolean", rows
    )

    rules = learn_rules(examples_df, ["x", "y", "z"])
    predictions = examples_df.select(
        "doc_id", first_matching_rule(rules), expr(" OR ".join(map(str, rules)))
    ).collect()
    assert sum(
        (rule is not None) == true_labels[doc_id] for doc_id, rule, _ in predictions
    ) >= 0.98 * len(rows)
    assert all((rule is not None) == sql_match for _, rule, sql_match in predictions)


def test_learns_fifteen_single_condition_rules_and_one_six_condition_rule(
    spark, chance
):
    single_cols = [f"s{number:02d}" for number in range(15)]
    joint_cols = [f"j{number}" for number in range(6)]
    rows = [
        [int(chance.random() < probability) for probability in [0.02] * 15 + [0.75] * 6]
        for _ in range(4000)
    ]
    rows = [(n, *row, any(row[:15]) or all(row[15:])) for n, row in enumerate(rows)]
    examples_df = create_df(
        spark,
        f"doc_id long, {' int, '.join(single_cols + joint_cols)} int, target boolean",
        rows,
    )

    rules = learn_rules(
        materialize(examples_df.coalesce(1), "examples"), single_cols + joint_cols
    )
    expected = [
        [Condition(name, True, 0.5) for name in names]
        for names in (joint_cols, *zip(single_cols))
    ]
    assert sorted(sorted(rule.conditions) for rule in rules) == expected


def test_first_condition_matches_exhaustive_search(spark, chance):
    rows = [(n, chance.randint(0, 9), chance.randint(0, 9)) for n in range(600)]
    rows = [
        (n, x, y, chance.random() < (x + (9 - y) ** 2 / 6) / 24) for n, x, y in rows
    ]
    examples_df = create_df(spark, "doc_id long, x int, y int, target boolean", rows)
    grow_set = examples_df.filter(pmod(xxhash64("doc_id"), lit(3)) != 0).collect()

    def compute_foil_gain(condition: Condition) -> float:
        name, above, threshold = condition
        covered_labels = [
            row.target for row in grow_set if (row[name] > threshold) == above
        ]
        return sum(covered_labels) * math.log2(
            fmean(covered_labels) / fmean(row.target for row in grow_set)
        )

    conditions = [
        Condition(name, above, edge + 0.5)
        for name in "xy"
        for above in (False, True)
        for edge in range(9)
    ]
    assert learn_rules(examples_df, ["x", "y"])[0].conditions[0] == max(
        conditions, key=compute_foil_gain
    )


def test_learned_rules_reject_low_quality_documents_that_pass_base_rules(spark, chance):
    # Synthetic low-quality text: all-caps prose, and prose with a symbol after every word.
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", "$ ")]
    rows = [
        (n, transforms[n % 5](generate_text(chance, chance.randint(60, 200))))
        for n in range(300)
    ]
    edge_cases = [
        (300, None),
        (301, "too short"),
        (302, "again and " * 90_000),
        (None, rows[0][1]),
        rows[1],
    ]
    labels = [(n, int((n % 5 < 3) != is_held_out(n))) for n in range(300)] + [
        (300, None),
        (None, 0),
    ]

    docs_df = with_conflicting_columns(documents(spark, rows + edge_cases))
    result = learn_and_apply_rules(
        docs_df,
        with_conflicting_columns(create_df(spark, "doc_id long, quality int", labels)),
    )
    actual = Counter(
        map(tuple, result.rows.select("doc_id", "base_failed", "kept").collect())
    )
    expected = [(n, False, n % 5 < 3) for n in (*range(300), 1)] + [
        (n, True, False) for n in (300, 301, 302)
    ]
    assert actual == Counter([*expected, (None, False, True)])
    assert sorted(rule.conditions[0].statistic for rule in result.rules) == [
        "capital_share",
        "symbols_per_word",
    ]
