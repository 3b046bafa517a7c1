"""Temperature and humidity formulas (Allen et al. 1998, FAO Irrigation and Drainage Paper 56)."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, try_divide

FREEZING_KELVIN = 273.15

# Coefficients of the Tetens equation over water.
TETENS_KPA = 0.6108
TETENS_RATE = 17.27
TETENS_CELSIUS = 237.3


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return kelvin - FREEZING_KELVIN


def saturation_pressure(celsius: Column) -> Column:
    """Return the saturation vapour pressure in kPa, or null where the denominator is zero."""
    return TETENS_KPA * exp(try_divide(TETENS_RATE * celsius, celsius + TETENS_CELSIUS))


def vapour_deficit(saturation_kpa: Column, humidity_percent: Column) -> Column:
    """Return the vapour pressure deficit in kPa; negative if reported humidity exceeds 100%."""
    return saturation_kpa * (1 - humidity_percent / 100)
