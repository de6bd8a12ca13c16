import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from gustline.functions import direction, names, numeric, physics, times
from gustline.jobs.market_load import get_due_month
from gustline.operators.retention import RetentionPolicy, strictest_retention
from tests.builders import HOUR, TODAY, create_df

MEASURES_SCHEMA = "pppp double, ttt double, td double, ff double"
MILD_DAY = (101325.0, 288.15, 283.15, 10.0)


def evaluate(spark, schema: str, rows: list[tuple], *expressions) -> list:
    results = [
        tuple(row)
        for row in create_df(spark, schema, rows).select(*expressions).collect()
    ]
    return results if len(expressions) > 1 else [value for (value,) in results]


def test_air_properties_match_reference_values(spark):
    (default_result,) = evaluate(
        spark, MEASURES_SCHEMA, [MILD_DAY], *physics.compute_air_properties()
    )
    assert default_result == pytest.approx(
        (17.016720, 0.926765, 287.074890, 1.224906, 612.453027), abs=1e-6
    )
    (si_result,) = evaluate(
        spark,
        MEASURES_SCHEMA,
        [MILD_DAY],
        *physics.compute_air_properties(si_units=True),
    )
    assert si_result[1:] == pytest.approx(
        (0.720352, 288.376802, 1.219376, 609.688034), abs=1e-6
    )


@pytest.mark.parametrize(
    "row, unknown",
    [
        ((0.0, 288.15, 283.15, 10.0), ["rf", "rho", "vw"]),
        ((5e-324, 288.15, 283.15, 10.0), ["rf", "rho", "vw"]),
        ((101325.0, 0.0, 283.15, 10.0), ["rho", "vw"]),
        ((101325.0, 29.9, 283.15, 10.0), ["pd", "rf", "rho", "vw"]),
        ((101325.0, 288.15, -241.2, 10.0), ["phi", "rf", "rho", "vw"]),
        ((101325.0, 288.15, None, 10.0), ["phi", "rf", "rho", "vw"]),
        ((101325.0, 288.15, 283.15, 1e200), ["vw"]),
    ],
)
def test_nulls_propagate_only_to_dependent_air_properties(spark, row, unknown):
    (values,) = evaluate(
        spark, MEASURES_SCHEMA, [row], *physics.compute_air_properties()
    )
    assert [
        name
        for name, value in zip(physics.AirProperties._fields, values)
        if value is None
    ] == unknown


def test_power_is_zero_outside_operating_range(spark):
    rows = [(*MILD_DAY[:3], ff) for ff in (3.0, 32.0, None)] + [(None, *MILD_DAY[1:])]
    assert evaluate(spark, MEASURES_SCHEMA, rows, physics.usable_power()) == [
        0,
        0,
        0,
        None,
    ]


def test_finite_values_pass_unchanged(spark):
    values = [1.7976931348623157e308, -5e-324, 0.1, math.inf, -math.inf, math.nan, None]
    result = evaluate(
        spark, "x double", [(value,) for value in values], numeric.finite(col("x"))
    )
    assert result == [*values[:3], None, None, None, None]


def test_to_hundredths_rounds_half_to_even_in_floating_point(spark):
    rows = [(0.125,), (0.375,), (1.015,), (-0.125,)]
    assert evaluate(spark, "x double", rows, numeric.to_hundredths(col("x"))) == [
        0.12,
        0.38,
        1.01,
        -0.12,
    ]


def test_sample_std_is_zero_for_constant_values(spark):
    df = spark.range(0, 1001, numPartitions=7).select(lit(0.1 + 0.2).alias("x"))
    assert df.agg(numeric.sample_std(col("x"))).first()[0] == 0


def test_angle_diff_uses_shortest_arc(spark):
    rows = [
        (90.0, 180.0),
        (180.0, 90.0),
        (350.0, 10.0),
        (10.0, 350.0),
        (0.0, 180.0),
        (180.0, 0.0),
        (0.0, 360.0),
    ]
    angle_diffs = evaluate(
        spark,
        "a double, b double",
        rows,
        direction.shortest_angle_diff(col("a"), col("b")),
    )
    assert angle_diffs == [90, -90, 20, -20, 180, 180, 0]


def test_sector_lower_bound_is_inclusive(spark):
    rows = [
        (dd,) for dd in (0.0, 44.0, 45.0, 135.0, 225.0, 315.0, 360.0, -5.0, -46.0, None)
    ]
    assert evaluate(spark, "dd double", rows, direction.sector(col("dd"))) == [
        0,
        0,
        1,
        2,
        3,
        0,
        0,
        0,
        3,
        None,
    ]


def test_lead_hours_map_to_retention_policies(spark):
    hours = [1.75, 0.99, -0.5, 2, 13, 25, 37, 61, 217, -23]
    rows = [(TODAY, TODAY + lead * HOUR) for lead in hours] + [(TODAY, None)]
    schema = "time_of_prediction timestamp_ntz, forecast_timestamp timestamp_ntz"
    policies = dict(
        evaluate(spark, schema, rows, times.lead_hours(), strictest_retention())
    )
    assert [
        lead for lead, policy in policies.items() if policy == RetentionPolicy.LEAD_ONE
    ] == [1, None]
    assert [
        lead for lead, policy in policies.items() if policy == RetentionPolicy.DAY_AHEAD
    ] == [13, 25, 37, 217]
    assert [
        lead
        for lead, policy in policies.items()
        if policy == RetentionPolicy.EVERYTHING
    ] == [0, 2, 61, -23]


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    hour, ts = datetime(2020, 3, 8, 2), col("ts")
    result = evaluate(
        spark,
        "ts timestamp_ntz",
        [(hour,), (hour + timedelta(microseconds=1),)],
        times.floor_time(ts, times.HOUR),
        times.ceil_time(ts, times.HOUR),
        names.format_run_file_name(ts),
        names.parse_run_file_name(names.format_run_file_name(ts)),
    )
    file_name = "MOSMIX_S_2020030802_240.kmz"
    assert result == [
        (hour, hour, file_name, hour),
        (hour, hour + HOUR, file_name, hour),
    ]


def test_invalid_run_file_names_parse_to_null(spark):
    invalid_suffixes = [
        "2020023010_240.kmz",
        "2020060424_240.kmz",
        "202006041_240.kmz",
        "2020060410_240.kmz\n",
    ]
    rows = [(f"MOSMIX_S_{suffix}",) for suffix in invalid_suffixes]
    assert evaluate(
        spark, "name string", rows, names.parse_run_file_name(col("name"))
    ) == [None] * len(rows)


def test_previous_month_is_due_on_first_two_days_of_month(spark):
    rows = [(date(2024, 1, 2),), (date(2024, 3, 1),), (date(2024, 3, 3),)]
    assert evaluate(spark, "day date", rows, *get_due_month(col("day"))) == [
        (2023, 12),
        (2024, 2),
        (2024, 3),
    ]
