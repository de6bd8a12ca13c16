"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ä ñe".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size count score draw origin turn taken component fingerprint position label node a.b".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words, so that texts do not share word sequences by accident."""
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return (
        " ".join(token + "." * (rng.random() < 0.12) for token in tokens).rstrip(".")
        + "."
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result: DataFrame, docs: DataFrame) -> list:
    rows = result.collect()
    assert result.dtypes == docs.dtypes and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0


def assert_no_python_udfs_or_cross_joins(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in (
            "EvalPython",
            "InArrow",
            "InPandas",
            "CartesianProduct",
            "NestedLoop",
        )
    )
