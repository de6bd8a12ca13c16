"""Gap-filling strategies that derive a grid cell's value from the previous and next observations.

Each strategy is an expression over the cells of `gustline.operators.grids`. Distances are in grid rows, not time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from gustline.functions.direction import shortest_angle_diff


def is_observed() -> Column:
    """Return whether the cell holds an observed value."""
    return col("position").eqNullSafe(col("start"))


def no_fill() -> Column:
    """Return observed values only, leaving gaps null."""
    return when(is_observed(), col("start_value"))


def forward_fill() -> Column:
    """Return the latest value at or before the cell, with no limit on its age."""
    return col("start_value")


def linear(limit: int) -> Column:
    """Linearly interpolate the first `limit` cells of each gap between two values, using the slope of the whole gap."""
    distance = col("position") - col("start")
    slope = (col("stop_value") - col("start_value")) / (col("stop") - col("start"))
    return no_fill().when(distance <= limit, col("start_value") + slope * distance)


def interpolate_shortest_arc(steps: int) -> Column:
    """Interpolate directions `steps` cells apart along the shortest arc. Results aren't wrapped to [0, 360)."""
    distance = col("position") - col("start")
    angle_offset = (
        distance * shortest_angle_diff(col("start_value"), col("stop_value")) / steps
    )
    return no_fill().when(
        col("stop") - col("start") == steps, col("start_value") + angle_offset
    )
