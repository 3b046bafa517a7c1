"""Standard time ranges shared by several queries."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from fluxweave.config import CASE_ORIGIN, HISTORY_END, LIVE_DELAY_DAYS
from fluxweave.operators.features import labelled_rows
from fluxweave.operators.weather import daily_weather
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import get_history_between

# Run timestamp of a live forecast for the case origin.
CASE_CLOCK = datetime.combine(CASE_ORIGIN + timedelta(days=LIVE_DELAY_DAYS), time())


def standard_daily_weather(tables: Tables, end: date = HISTORY_END) -> DataFrame:
    """Return daily weather per member from the start of the history up to 00:00 on ``end``."""
    return daily_weather(get_history_between(tables, end=end))


def standard_labelled_rows(tables: Tables) -> DataFrame:
    """Return all complete labelled rows in the standard history range."""
    return labelled_rows(tables.targets, standard_daily_weather(tables))
