"""DuckDB SQL reference implementations of the ``features`` queries."""

from fluxweave.queries.shared_sql import (
    FLUX_ROWS,
    HISTORY,
    HUMIDITY,
    ISSUES,
    MODEL_VARIABLES,
    OBSERVED,
    ORIGINS,
    SHORTWAVE,
    TARGETS,
    TEMPERATURE,
)

_DAILY_COLUMNS = (
    "air_temperature, relative_humidity, sw, temp_c, es, vpd, doy, sin_doy, cos_doy"
)
_FEATURES = "temp_c, sw, vpd, sin_doy, cos_doy, nee_lag1"
_INPUT_COLUMNS = f"origin, site_id, date, parameter, (date - origin)::INTEGER AS lead_time, {_FEATURES}"
HAS_WEATHER = "(temp_c IS NOT NULL AND sw IS NOT NULL AND vpd IS NOT NULL)"


def daily_features(readings: str, keys: str = "site_id, parameter") -> str:
    """Build a subquery that aggregates ``readings`` into weather features by day and ``keys``."""
    return f"""(
    SELECT *, air_temperature - 273.15 AS temp_c,
           0.6108 * exp(17.27 * temp_c / nullif(temp_c + 237.3, 0)) AS es,
           es * (1 - relative_humidity / 100) AS vpd, dayofyear(date)::INTEGER AS doy,
           sin(2 * pi() * doy / 365) AS sin_doy, cos(2 * pi() * doy / 365) AS cos_doy
    FROM (SELECT {keys}, datetime::DATE AS date, count(*) AS n_readings,
                 avg(prediction) FILTER (variable = {TEMPERATURE}) AS air_temperature,
                 avg(prediction) FILTER (variable = {HUMIDITY}) AS relative_humidity,
                 avg(prediction) FILTER (variable = {SHORTWAVE}) AS sw
          FROM {readings} WHERE variable IN ({MODEL_VARIABLES}) GROUP BY ALL))
    """


STANDARD_HISTORY = f"""(
SELECT * FROM {HISTORY} WHERE datetime BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2025-02-05')
"""

PREPARED_TARGETS = f"""
SELECT row_id, site_id, date,
       row_number() OVER (PARTITION BY site_id ORDER BY date, row_id) AS position,
       observation, nee_lag1
FROM (SELECT *, lag(observation) OVER (PARTITION BY site_id ORDER BY date, row_id) AS nee_lag1
      FROM {FLUX_ROWS})
WHERE observation IS NOT NULL
"""

LATEST_OBSERVATIONS = f"""
SELECT site_id, variable, date, row_id, observation,
       (max(date) OVER (PARTITION BY variable) - date)::INTEGER AS days_behind
FROM (SELECT *, datetime::DATE AS date FROM {TARGETS} WHERE observation IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY site_id, variable ORDER BY date DESC, row_id) = 1
"""

LAST_BEFORE_ORIGINS = f"""
SELECT origin, site_id, max(datetime) AS last_date, arg_max(observation, datetime) AS nee_lag1,
       (origin - max(datetime))::INTEGER AS age_days
FROM {ORIGINS} JOIN {OBSERVED} ON datetime < origin GROUP BY origin, site_id
"""

DAILY_WEATHER = f"SELECT site_id, date, parameter, {_DAILY_COLUMNS} FROM {daily_features(STANDARD_HISTORY)}"

ISSUED_DAILY_WEATHER = f"""
SELECT origin, site_id, date, parameter, {_DAILY_COLUMNS}
FROM {daily_features(ISSUES, "reference_datetime::DATE AS origin, site_id, parameter")}
"""

MEMBER_MEAN_WEATHER = f"""
SELECT site_id, date, count(*) AS n_members, avg(temp_c) AS temp_c, avg(sw) AS sw, avg(vpd) AS vpd,
       min(sin_doy) AS sin_doy, min(cos_doy) AS cos_doy
FROM ({DAILY_WEATHER}) GROUP BY site_id, date
"""

ISSUED_WEATHER_ERROR = f"""
WITH issued AS (
    SELECT origin, site_id, date, avg(temp_c) AS temp_c, avg(sw) AS sw, avg(vpd) AS vpd
    FROM ({ISSUED_DAILY_WEATHER}) GROUP BY origin, site_id, date),
errors AS (
    SELECT (date - origin)::INTEGER AS lead_time, unnest(['temp_c', 'sw', 'vpd']) AS feature,
           unnest([i.temp_c - h.temp_c, i.sw - h.sw, i.vpd - h.vpd]) AS miss
    FROM issued AS i JOIN ({MEMBER_MEAN_WEATHER}) AS h USING (site_id, date))
SELECT feature, lead_time, count(*) AS n_pairs, avg(miss) AS bias, sqrt(avg(miss * miss)) AS rmse
FROM errors WHERE miss IS NOT NULL AND lead_time BETWEEN 0 AND 34 GROUP BY feature, lead_time
"""

LABELLED_ROWS = f"""
SELECT row_id, site_id, date, observation, {_FEATURES}
FROM ({PREPARED_TARGETS}) JOIN ({MEMBER_MEAN_WEATHER}) USING (site_id, date)
WHERE {HAS_WEATHER} AND nee_lag1 IS NOT NULL
"""

TRAINING_SET = f"SELECT * FROM ({LABELLED_ROWS}) WHERE date < DATE '2024-07-01'"

EXPANDING_TRAINING_SETS = (
    f"SELECT * FROM {ORIGINS} JOIN ({LABELLED_ROWS}) ON date < origin"
)

BACKTEST_FORECAST_INPUTS = f"""
SELECT {_INPUT_COLUMNS} FROM ({LAST_BEFORE_ORIGINS}) JOIN ({DAILY_WEATHER}) USING (site_id)
WHERE date >= origin AND date < origin + 35 AND {HAS_WEATHER}
"""

LIVE_FORECAST_INPUTS = f"""
SELECT {_INPUT_COLUMNS}
FROM ({ISSUED_DAILY_WEATHER}) AS w
ASOF JOIN (SELECT site_id AS site, datetime, observation AS nee_lag1 FROM {OBSERVED}) AS o
    ON w.site_id = o.site AND w.origin > o.datetime
WHERE date >= origin AND date < origin + 35 AND {HAS_WEATHER}
"""

ORIGIN_SIZES = f"""
WITH training AS (
    SELECT origin, count(site_id) AS n_train, count(DISTINCT site_id) AS n_train_sites
    FROM {ORIGINS} LEFT JOIN ({EXPANDING_TRAINING_SETS}) USING (origin) GROUP BY origin),
inputs AS (
    SELECT origin, count(site_id) AS n_inputs, count(DISTINCT site_id) AS n_input_sites
    FROM {ORIGINS} LEFT JOIN ({BACKTEST_FORECAST_INPUTS}) USING (origin) GROUP BY origin)
SELECT origin, origin + 34 AS last_day, n_train, n_train_sites, n_inputs, n_input_sites,
       CASE WHEN n_train > 0 THEN 5 * n_inputs ELSE 0 END AS n_forecast_rows
FROM training JOIN inputs USING (origin)
"""
