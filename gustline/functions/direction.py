"""Column expressions for wind directions, given in degrees from north."""

from pyspark.sql import Column
from pyspark.sql.functions import cos, floor, lit, pmod, radians, sin

SECTORS = ("north", "east", "south", "west")


def sine(direction: Column) -> Column:
    """Return the sine of the wind direction, from -1 (west) to 1 (east)."""
    return sin(radians(direction % 360))


def cosine(direction: Column) -> Column:
    """Return the cosine of the wind direction, from -1 (south) to 1 (north)."""
    return cos(radians(direction % 360))


def shortest_angle_diff(start: Column, end: Column) -> Column:
    """Return the signed degrees from `start` to `end` along the shortest arc. Opposite directions give +180."""
    return 180 - pmod(start - end + 180, lit(360))


def sector(direction: Column) -> Column:
    """Return the compass quadrant as an index into `SECTORS`. Each sector includes its lower bound."""
    return floor(pmod(direction + 45, lit(360)) / 90).cast("int")


def one_hot_encode_sector(sector_index: Column) -> dict[str, Column]:
    """Return one 0/1 indicator column per sector. All are 0 if the sector is null."""
    return {
        name: sector_index.eqNullSafe(index).cast("int")
        for index, name in enumerate(SECTORS)
    }
