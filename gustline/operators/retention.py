"""Retention policies that define which lead times of a superseded weather run are kept."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from gustline.functions.times import lead_hours

_HALF_DAY_LEADS = (13, 37)


class RetentionPolicy(IntEnum):
    """Retention policies from strictest to most permissive; each retains a superset of the previous one."""

    LEAD_ONE = 0
    DAY_AHEAD = 1
    EVERYTHING = 2

    def keeps(self, lead: int) -> bool:
        """Return whether a lead time is retained, so readers can filter time steps before creating rows."""
        is_day_ahead = lead in _HALF_DAY_LEADS or (lead > 0 and lead % 24 == 1)
        return (lead == 1, is_day_ahead, True)[self]


def strictest_retention() -> Column:
    """Return the strictest policy that retains each row of a superseded run.

    `LEAD_ONE` retains lead 1, the closest proxy for an observation. `DAY_AHEAD` adds leads 13 and 37 and
    every 24th lead after lead 1. Rows with a null lead time are always retained.
    """
    lead = coalesce(lead_hours(), lit(1))
    return (
        when(lead == 1, RetentionPolicy.LEAD_ONE.value)
        .when(
            lead.isin(*_HALF_DAY_LEADS) | (lead % 24 == 1),
            RetentionPolicy.DAY_AHEAD.value,
        )
        .otherwise(RetentionPolicy.EVERYTHING.value)
    )


def is_retained(policy: RetentionPolicy, latest_run: Column) -> Column:
    """Return whether a forecast row is retained. The latest run is kept in full because scoring needs its horizon."""
    return (strictest_retention() <= policy.value) | (
        col("time_of_prediction") == latest_run
    )
