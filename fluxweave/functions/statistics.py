"""Statistical column expressions that are not built into Spark."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    exp,
    least,
    lit,
    nanvl,
    stddev_samp,
    try_divide,
    when,
)

FALLBACK_SD = 1e-6

# Hart's (1968) rational approximation of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this many standard deviations the normal density underflows to zero in double precision.
_TAIL_END = 40.0


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return nanvl(value, lit(None).cast("double"))


def sample_sd(value: Column) -> Column:
    """Aggregate to the sample standard deviation: null for one value, exactly 0 if constant."""
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def sd_or_fallback(sd: Column) -> Column:
    """Replace a null or zero ``sd`` with ``FALLBACK_SD`` to avoid null or zero-spread ensembles."""
    return when(sd > 0, sd).otherwise(FALLBACK_SD)


def normal_crps(mean: Column, sd: Column, observation: Column) -> Column:
    """Compute the CRPS of a normal forecast (Gneiting and Raftery 2007); null if ``sd < 0``."""
    abs_error = F.abs(observation - mean)
    z = least(try_divide(abs_error, sd), lit(_TAIL_END))
    tail_ratio = _evaluate_polynomial(_TAIL_NUMERATOR, z) / _evaluate_polynomial(
        _TAIL_DENOMINATOR, z
    )
    normal_loss = exp(-z * z / 2) * (1 / math.sqrt(2 * math.pi) - z * tail_ratio)
    return when(sd >= 0, abs_error + sd * (2 * normal_loss - 1 / math.sqrt(math.pi)))


def _evaluate_polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)
