from dataclasses import replace

import numpy as np
import pytest
from gustline.models.examples import Examples
from gustline.models.splits import split_at_random
from gustline.operators.matrix import Matrix
from tests.builders import QUARTER_HOUR, TODAY, create_df

ZONES = ["AMP", "TEN"]


def create_labels_df(spark, labels_by_zone: dict[str, list[float]]):
    rows = [
        (zone, TODAY + i * QUARTER_HOUR, label)
        for zone in labels_by_zone
        for i, label in enumerate(labels_by_zone[zone])
    ]
    return create_df(spark, "zone string, ts timestamp_ntz, label double", rows)


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    """Build examples where generation saturates with wind at three stations, plus a constant and an all-null feature."""
    winds = np.random.default_rng(3).uniform(0, 10, (300, 3))
    generation = 1000 * np.tanh(winds.sum(axis=1) / 15)
    rows = [
        (TODAY + i * QUARTER_HOUR, [*wind, 4.0, None]) for i, wind in enumerate(winds)
    ]
    features = Matrix(
        create_df(spark, "ts timestamp_ntz, values array<double>", rows),
        create_df(spark, "position bigint, series string", list(enumerate("abcde"))),
    )
    return Examples(
        create_labels_df(spark, {"AMP": generation, "TEN": 3 * generation[:250]}),
        features,
    ).split(split_at_random)


def test_split_sizes_are_exact(spark):
    split_df = split_at_random(
        create_labels_df(spark, {"AMP": [0.0] * 103, "TEN": [0.0] * 4, "TBW": [0.0]})
    )
    counts = {
        (zone, fold): count
        for zone, fold, count in split_df.groupBy("zone", "fold").count().collect()
    }
    fold_sizes = {("AMP", fold): 18 for fold in range(5)}
    assert counts == fold_sizes | {
        ("AMP", -1): 2,
        ("AMP", None): 11,
        ("TEN", -1): 3,
        ("TEN", None): 1,
        ("TBW", None): 1,
    }
