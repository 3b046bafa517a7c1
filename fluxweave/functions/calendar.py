"""Date, lead time and seasonality helpers, independent of the session time zone and locale."""

import math
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    cos,
    datediff,
    dayofyear,
    element_at,
    lit,
    pmod,
    sin,
    timestamp_add,
    unix_micros,
    when,
)

from fluxweave.config import HORIZON_DAYS, LIVE_DELAY_DAYS

# The seasonal period is fixed, even in leap years.
DAYS_PER_CYCLE = 365

# English month labels.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def utc_date(col_name: str) -> Column:
    """Return the date of a UTC ``timestamp_ntz`` column."""
    return col(col_name).cast("date")


def start_of_day(col_name: str) -> Column:
    """Convert a date column to a ``timestamp_ntz`` at midnight UTC."""
    return col(col_name).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), clock_time(date(1970, 1, 1))
    )


def clock_time(moment: date | datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, treating a date as midnight."""
    if isinstance(moment, datetime):
        moment = _to_naive_utc(moment)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def instant(moment: date | datetime) -> Column:
    """Return ``clock_time(moment)`` as a timezone-aware timestamp."""
    return concat(clock_time(moment).cast("string"), lit("Z")).cast("timestamp")


def in_date_range(
    col_name: str, start_date: date, end_date: date | None = None
) -> Column:
    """Match timestamps on one date or in an inclusive date range, allowing predicate pushdown."""
    end_exclusive = (end_date or start_date) + timedelta(days=1)
    return (col(col_name) >= clock_time(start_date)) & (
        col(col_name) < clock_time(end_exclusive)
    )


def get_live_origin(run_time: datetime, delay_days: int = LIVE_DELAY_DAYS) -> date:
    """Return the origin date of a live forecast started at ``run_time`` (UTC if naive)."""
    return _to_naive_utc(run_time).date() - timedelta(days=delay_days)


def lead_time(
    target_col: str = "datetime", origin_col: str = "reference_datetime"
) -> Column:
    """Return the number of days from the forecast origin to the target date."""
    return datediff(target_col, origin_col).alias("lead_time")


def in_horizon(lead: Column, horizon_days: int = HORIZON_DAYS) -> Column:
    """Check whether a lead time is within the forecast horizon, ``[0, horizon_days)``."""
    return lead.between(0, horizon_days - 1)


def bitmask(position: Column) -> Column:
    """Return a mask with bit ``position`` mod 64 set, for ``bit_or`` bitsets of hours or days."""
    return call_function("shiftleft", lit(1).cast("bigint"), pmod(position, 64))


def lead_bitmask(lead: Column, horizon_days: int = HORIZON_DAYS) -> Column:
    """Return the ``bitmask`` of a lead time, or 0 if it is outside the horizon."""
    return when(in_horizon(lead, horizon_days), bitmask(lead)).otherwise(0)


def seasonal_features(date_col: str) -> dict[str, Column]:
    """Return the day of year and its cyclical sine and cosine encoding."""
    doy = dayofyear(date_col)
    angle = 2 * math.pi * doy / DAYS_PER_CYCLE
    return {"doy": doy, "sin_doy": sin(angle), "cos_doy": cos(angle)}


def month_label(month_num: Column) -> Column:
    """Map month numbers 1 to 12 to the labels ``Jan`` to ``Dec``."""
    return element_at(lit(list(MONTHS)), month_num)


def _to_naive_utc(moment: datetime) -> datetime:
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment
