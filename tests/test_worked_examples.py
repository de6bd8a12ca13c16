"""Tests with hand-calculated results for queries that are otherwise checked only against their SQL equivalents."""

from datetime import date

import pytest

from gustline.plans import market, scoring, series
from gustline.schemas import GENERATION, GENERATION_FORECAST, PRICES
from tests.builders import (
    HOUR,
    QUARTER_HOUR,
    TODAY,
    forecast,
    make_market_row,
    write_tables,
)

# Power density at 10 m/s under the default atmospheric conditions of `forecast`. Scales with the cube of wind speed.
POWER = 612.4507


def approx(*values):
    return pytest.approx(values, rel=1e-4)


def test_market_value_weights_hourly_prices_by_energy(spark, tmp_path):
    def make_generation_row(ts, megawatts: float, **overrides) -> dict:
        return make_market_row(
            GENERATION,
            "FR",
            ts,
            megawatts,
            areatypecode="BZN",
            resolutioncode="PT30M",
            **overrides
        )

    def make_price_row(ts, value: float) -> dict:
        return make_market_row(
            PRICES, "FR", ts, value, areatypecode="BZN", resolutioncode="PT60M"
        )

    superseded = make_generation_row(TODAY, 999.0, updatetime=TODAY)
    unpriced = make_generation_row(TODAY + 2 * HOUR, 999.0)
    generation = [
        make_generation_row(TODAY, 100.0),
        make_generation_row(TODAY + 2 * QUARTER_HOUR, 300.0),
        make_generation_row(TODAY + HOUR, 100.0),
    ]
    prices = [make_price_row(TODAY, 40.0), make_price_row(TODAY + HOUR, -10.0)]
    warehouse = write_tables(
        tmp_path, generation=[*generation, superseded, unpriced], prices=prices
    )
    # 200 MWh at 40 EUR/MWh and 50 MWh at -10 EUR/MWh.
    expected = ("FR", "PT30M", "EUR", date(2020, 6, 1), 250, 7500, 30)
    assert market.wind_market_value(spark, warehouse).collect() == [expected]


def test_capacity_factor_reflects_intraday_capacity_change(spark, tmp_path):
    lines = [
        "datum;50HzT;AMP;TBW;TEN",
        "2020-06-04 00:15:00;;100;;",
        "2020-06-04 00:45:00;;200;;",
    ]
    generation_mw = [70.0, 40.0, None, 80.0, 130.0]
    warehouse = write_tables(
        tmp_path,
        generation=[
            make_market_row(GENERATION, "DE_Amprion", TODAY + n * QUARTER_HOUR, mw)
            for n, mw in enumerate(generation_mw)
        ],
        capacity_lines=[
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, start=1)
        ],
    )
    # No capacity is in effect at the first timestamp. The other non-null rows total 250 MW against 500 MW of capacity.
    assert market.zone_capacity_factor(spark, warehouse).collect() == [
        ("AMP", TODAY.date(), 3, 62.5, 0.5)
    ]


def test_day_ahead_error_uses_latest_revisions(spark, tmp_path):
    actuals = [
        make_market_row(GENERATION, "FR", TODAY + n * QUARTER_HOUR, mw)
        for n, mw in enumerate([10.0, 99.0, 5.0])
    ]
    actuals.append(
        make_market_row(
            GENERATION, "FR", TODAY + QUARTER_HOUR, 20.0, updatetime=TODAY + 9 * HOUR
        )
    )
    forecasts = [
        make_market_row(GENERATION_FORECAST, "FR", TODAY + n * QUARTER_HOUR, mw)
        for n, mw in enumerate([13.0, 19.0])
    ]
    warehouse = write_tables(
        tmp_path, generation=actuals, generation_forecast=forecasts
    )
    # The errors are +3 and -1.
    assert [
        row[-4:] for row in market.day_ahead_forecast_error(spark, warehouse).collect()
    ] == [(2, 1, 2, 5)]


def test_feature_drift_is_normalized_by_saved_scaler_std(spark, tmp_path):
    scaler = {"zone": "AMP", "mean": POWER / 2, "std": 2 * POWER, "weights": [1.0]}
    warehouse = write_tables(
        tmp_path,
        forecasts=[
            forecast("A", TODAY, 1),
            forecast("A", TODAY + HOUR, 1, ff=20.0),
            forecast("B", TODAY, 1, ff=2.0),
        ],
        listed_stations=[{"stationid": "A"}, {"stationid": "B"}],
        model_features=[scaler | {"feature": "A_vw"}, scaler | {"feature": "C_vw"}],
    )
    matched, new, missing = sorted(
        scoring.feature_drift(spark, warehouse).filter("zone = 'AMP'").collect()
    )
    assert matched.status == "both" and matched[3:] == approx(
        2, 4.5 * POWER, 7 * POWER / 2**0.5, 2
    )
    assert (new[2:], missing[2:]) == (
        ("new", 1, 0, None, None),
        ("vanished", 0, None, None, None),
    )


def test_scoring_lags_training_by_one_hour_for_rising_wind(spark, tmp_path):
    warehouse = write_tables(
        tmp_path,
        forecasts=[
            forecast("A", TODAY + n * HOUR, 1, ff=speed)
            for n, speed in enumerate([0.0, 10.0, 10.0])
        ],
        listed_stations=[{"stationid": "A"}],
        generation=[
            make_market_row(GENERATION, "DE_Amprion", TODAY + n * QUARTER_HOUR, 1.0)
            for n in range(9)
        ],
    )
    # From 01:00 to 02:00 the training input is at full power, while the scoring input ramps up: 0, 1/4, 2/4, 3/4, 1.
    assert scoring.training_scoring_skew(spark, warehouse).first()[1:] == approx(
        5, POWER / 2, POWER, POWER
    )


def test_outlier_timestamp_only_extends_series(spark, tmp_path):
    hours = 125 * 8766
    rows = [forecast("A", TODAY - hours * HOUR, 1), forecast("A", TODAY, 1)]
    warehouse = write_tables(
        tmp_path, forecasts=rows, listed_stations=[{"stationid": "A"}]
    )
    assert series.apply_per_series(spark, warehouse).selectExpr(
        "size(directions)"
    ).collect() == [(4 * hours + 1,)]
