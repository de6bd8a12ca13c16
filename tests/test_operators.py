from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, desc

from gustline.operators import filling
from gustline.operators.asof import asof_join
from gustline.operators.grids import ObservedGrid, QuarterHourGrid
from gustline.operators.ordering import number_rows, number_rows_by_group
from gustline.operators.per_series import apply_to_each_series
from tests.builders import QUARTER_HOUR, TODAY, create_df

POINTS_SCHEMA = "series string, ts timestamp_ntz, value double"

# A ten-day step gives three points per time block, so gaps cross block boundaries and span entire blocks.
STEP = timedelta(days=10)

step_strategy = st.integers(0, 40)
values = st.none() | st.floats(-1e3, 1e3)
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


@few_examples
@given(
    st.sets(step_strategy, min_size=1),
    st.dictionaries(
        st.tuples(st.sampled_from("abc"), step_strategy), values, min_size=8
    ),
)
@example(
    set(range(12)),
    {
        ("long gap", 1): 0.0,
        ("long gap", 9): 8.0,
        ("blank", 3): None,
        ("off grid", 20): 1.0,
    },
)
def test_gap_filling_matches_pandas(spark, grid_steps, points):
    grid = ObservedGrid.of(
        create_df(
            spark, "ts timestamp_ntz", [(TODAY + step * STEP,) for step in grid_steps]
        )
    )
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [(name, TODAY + step * STEP, value) for (name, step), value in points.items()],
    )
    fill_exprs = {
        "own": filling.no_fill(),
        "carried": filling.forward_fill(),
        "linear": filling.linear(4),
    }
    filled_pdf = (
        grid.cells(grid.spans(points_df, ["series"]))
        .withColumns(fill_exprs)
        .toArrow()
        .to_pandas()
        .sort_values("ts")
    )

    assert set(filled_pdf.series) == {name for name, _ in points}
    for name, result in filled_pdf.groupby("series"):
        observed = pd.Series(
            [points.get((name, step)) for step in sorted(grid_steps)], dtype=float
        )
        np.testing.assert_array_equal(result.own, observed)
        np.testing.assert_array_equal(result.carried, observed.ffill())
        np.testing.assert_allclose(
            result.linear, observed.interpolate(limit=4, limit_area="inside"), atol=1e-9
        )


@few_examples
@given(
    st.dictionaries(st.tuples(st.sampled_from("ab"), step_strategy), values, min_size=3)
)
def test_asof_join_matches_latest_effective_change(spark, changes):
    facts = [
        (key, step) for key in ("a", "b", "unknown", None) for step in range(-1, 50)
    ]
    joined = asof_join(
        create_df(
            spark,
            "key string, step int, ts timestamp_ntz",
            [(*fact, TODAY + fact[1] * STEP) for fact in facts],
        ),
        create_df(
            spark,
            "key string, valid_from timestamp_ntz, value double",
            [
                (key, TODAY + step * STEP, value)
                for (key, step), value in changes.items()
            ],
        ),
        ["key"],
    ).collect()

    assert len(joined) == len(facts)
    for row in joined:
        candidates = [
            change
            for change in changes
            if change[0] == row.key and change[1] <= row.step
        ]
        assert row.value == changes.get(max(candidates, default=None))


def test_directions_are_interpolated_only_between_consecutive_hours(spark):
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [
            ("a", TODAY + 4 * hour * QUARTER_HOUR, dd)
            for hour, dd in ((0, 350), (1, 10), (3, 90))
        ],
    )
    filled_df = QuarterHourGrid.covering(points_df).fill(
        points_df, ["series"], filling.interpolate_shortest_arc(4)
    )
    assert [row.value for row in filled_df.orderBy("ts").collect()] == [
        350,
        355,
        360,
        365,
        10,
        *[None] * 7,
        90,
    ]


@pytest.fixture
def many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_rows_are_numbered_across_partitions(many_partitions):
    numbered = number_rows(many_partitions.range(1000), [desc("id")])
    assert numbered.count == 1000 and len(numbered.rows.inputFiles()) > 1
    assert all(row.position == 999 - row.id for row in numbered.rows.collect())


def test_large_group_is_numbered_across_partitions(many_partitions):
    df = many_partitions.range(1000).withColumn("is_small", col("id") >= 990)
    for row in number_rows_by_group(df, ["is_small"], ["id"]).collect():
        assert (row.position, row.group_size) == (
            (row.id - 990, 10) if row.is_small else (row.id, 990)
        )


def test_series_function_receives_time_index_and_missing_values(spark):
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [("a", TODAY + 2 * QUARTER_HOUR, 5.0), ("a", TODAY, 1.0), ("b", TODAY, None)],
    )
    result = apply_to_each_series(
        points_df,
        QuarterHourGrid.covering(points_df),
        lambda s: s.bfill() + s.index.minute,
    )
    assert sorted(map(tuple, result.collect())) == [
        ("a", TODAY, [1, 20, 35]),
        ("b", TODAY, [None] * 3),
    ]


def test_series_function_must_preserve_length(spark):
    points_df = create_df(
        spark, POINTS_SCHEMA, [("a", TODAY, 1.0), ("a", TODAY + 2 * QUARTER_HOUR, 5.0)]
    )
    with pytest.raises(PythonException, match="turned the 3 values of a into 2"):
        apply_to_each_series(
            points_df, QuarterHourGrid.covering(points_df), pd.Series.dropna
        ).collect()
