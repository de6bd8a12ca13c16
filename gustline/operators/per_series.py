"""Apply a user-defined pandas function to each series, for logic the built-in rules can't express."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gustline.functions.times import QUARTER_HOUR
from gustline.operators.grids import QuarterHourGrid

SeriesFunction = Callable[[pd.Series], pd.Series]


def apply_to_each_series(
    points: DataFrame, grid: QuarterHourGrid, func: SeriesFunction
) -> DataFrame:
    """Call `func` once per series and return `series`, `first_ts` and the resulting `values`.

    `points` has `series`, `ts` and `value`, with at most one row per series and timestamp. `func` receives the
    series reindexed to all grid timestamps, with NaN for missing values, and must return the same number of values.
    Only the sparse points are shuffled; reindexing happens inside the task.
    """

    def apply_to_group(pdf: pd.DataFrame) -> pd.DataFrame:
        name, first, last = pdf.iloc[0][["series", "first", "last"]]
        positions = np.arange(first, last + 1)
        series = (
            pdf.dropna(subset="position")
            .set_index("position")["value"]
            .reindex(positions)
        )
        series = series.set_axis(
            pd.to_datetime(positions * QUARTER_HOUR, unit="s")
        ).rename(name)
        first_ts = series.index[0]
        result = np.asarray(func(series), dtype=float)
        if result.shape != positions.shape:
            raise ValueError(
                f"the function turned the {positions.size} values of {name} into {result.size}"
            )
        return pd.DataFrame(
            {"series": [name], "first_ts": [first_ts], "values": [result]}
        )

    indexed_points = grid.with_extent(grid.locate(points)).where(
        col("first").isNotNull()
    )
    return (
        indexed_points.select("series", "position", "value", "first", "last")
        .groupBy("series")
        .applyInPandas(
            apply_to_group,
            "series string, first_ts timestamp_ntz, values array<double>",
        )
    )
