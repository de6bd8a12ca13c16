"""Derive wind power density from pressure, temperature, dew point and wind speed.

Arguments use the names and units of the forecast table: `pppp` in Pa, `ttt` and `td` in K, `ff` in m/s.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, when

from gustline.functions.numeric import finite, safe_divide

ZERO_CELSIUS = 273.15

# Specific gas constants of dry air and of water vapour, in J/(kg K).
DRY_AIR_GAS_CONSTANT = 287.058
WATER_VAPOUR_GAS_CONSTANT = 461.523

# Turbines generate power strictly between these wind speeds, in m/s.
CUT_IN_SPEED = 3.0
CUT_OUT_SPEED = 32.0


def vapour_pressure(ttt: Column) -> Column:
    """Compute the saturation vapour pressure over water in hPa, using the Magnus formula."""
    celsius = ttt - ZERO_CELSIUS
    return finite(6.112 * exp(safe_divide(17.62 * celsius, 243.12 + celsius)))


def relative_humidity(temperature: Column, dew_point: Column) -> Column:
    """Compute relative humidity as a fraction. The Magnus coefficients assume degrees Celsius."""

    def magnus_exponent(degrees: Column) -> Column:
        return safe_divide(17.5043 * degrees, 241.2 + degrees)

    return finite(exp(magnus_exponent(dew_point) - magnus_exponent(temperature)))


def moist_gas_constant(
    humidity: Column, saturation_pressure: Column, pppp: Column
) -> Column:
    """Compute the specific gas constant of moist air in J/(kg K)."""
    return safe_divide(
        DRY_AIR_GAS_CONSTANT,
        1
        - humidity
        * safe_divide(saturation_pressure, pppp)
        * (1 - DRY_AIR_GAS_CONSTANT / WATER_VAPOUR_GAS_CONSTANT),
    )


def air_density(pppp: Column, ttt: Column, gas_constant: Column) -> Column:
    """Compute air density in kg/m^3, using the ideal gas law."""
    return safe_divide(pppp, ttt * gas_constant)


def wind_power_density(density: Column, ff: Column) -> Column:
    """Compute the kinetic power of the wind per unit area, in W/m^2."""
    return finite(density / 2 * ff * ff * ff)


class AirProperties(NamedTuple):
    """Vapour pressure, relative humidity, gas constant, air density and wind power density, in that order."""

    pd: Column
    phi: Column
    rf: Column
    rho: Column
    vw: Column


def compute_air_properties(si_units: bool = False) -> AirProperties:
    """Compute the air properties of a forecast row.

    The default units match those the deployed models were trained on: the humidity formula receives
    kelvin, and vapour pressure stays in hPa while air pressure is in Pa. This almost cancels the effect of
    humidity and overestimates `vw` by about 0.5% on a mild day. `si_units` corrects both unit mismatches.
    """
    pppp, ttt, td, ff = map(col, ("pppp", "ttt", "td", "ff"))
    if si_units:
        saturation_pressure = finite(100 * vapour_pressure(ttt))
        humidity = relative_humidity(ttt - ZERO_CELSIUS, td - ZERO_CELSIUS)
    else:
        saturation_pressure = vapour_pressure(ttt)
        humidity = relative_humidity(ttt, td)
    gas_constant = moist_gas_constant(humidity, saturation_pressure, pppp)
    density = air_density(pppp, ttt, gas_constant)
    return AirProperties(
        saturation_pressure,
        humidity,
        gas_constant,
        density,
        wind_power_density(density, ff),
    )


def is_in_operating_range() -> Column:
    """Check whether a forecast row's wind speed is in the turbines' operating range."""
    return (col("ff") > CUT_IN_SPEED) & (col("ff") < CUT_OUT_SPEED)


def usable_power() -> Column:
    """Return the wind power density (possibly null) within the operating range, and 0 otherwise."""
    return when(is_in_operating_range(), compute_air_properties().vw).otherwise(0.0)
