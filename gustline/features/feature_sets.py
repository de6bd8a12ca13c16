"""Feature encodings for station wind: power only, or power and direction."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, lit, when

from gustline.functions.direction import (
    SECTORS,
    cosine,
    sector,
    one_hot_encode_sector,
    sine,
)
from gustline.functions.names import POWER_SUFFIX


class FeatureSet(StrEnum):
    """Encoding of a station's wind as model features.

    'components' replaces power with its east and north components; 'sectors' adds the one-hot encoded direction sector.
    """

    POWER = "power"
    COMPONENTS = "components"
    SECTORS = "sectors"

    @property
    def suffixes(self) -> list[str]:
        """Suffixes appended to a station id to form its feature names."""
        return {
            FeatureSet.POWER: [POWER_SUFFIX],
            FeatureSet.COMPONENTS: [f"{POWER_SUFFIX}_sin", f"{POWER_SUFFIX}_cos"],
            FeatureSet.SECTORS: [POWER_SUFFIX, *(f"_{name}" for name in SECTORS)],
        }[self]

    def values(self, power: Column, direction: Column) -> Column:
        """Return a station's feature values as an array, in the same order as `suffixes`."""
        features = {
            FeatureSet.POWER: [power],
            FeatureSet.COMPONENTS: [power * sine(direction), power * cosine(direction)],
            FeatureSet.SECTORS: [
                power,
                *one_hot_encode_sector(sector(direction)).values(),
            ],
        }[self]
        return array(*features)

    def names(self, station_id: Column) -> Column:
        """Return a station's feature names as an array."""
        return array(*(concat(station_id, lit(suffix)) for suffix in self.suffixes))


def infer_feature_set(feature_name: Column) -> Column:
    """Return an aggregate expression that infers the feature set from feature names.

    Matches on each set's last suffix, which is unique to that set, and defaults to `POWER`.
    """
    matches = [
        when(feature_name.endswith(fs.suffixes[-1]), fs.value)
        for fs in FeatureSet
        if fs != FeatureSet.POWER
    ]
    return coalesce(F.max(coalesce(*matches)), lit(FeatureSet.POWER.value))
