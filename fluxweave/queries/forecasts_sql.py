"""What the queries of ``forecasts`` do not draw at random, in DuckDB SQL."""

from fluxweave.queries.features_sql import (
    EXPANDING_TRAINING_SETS,
    LABELLED_ROWS,
    LIVE_FORECAST_INPUTS,
    TRAINING_SET,
)
from fluxweave.queries.shared_sql import OBSERVED, ORIGINS

_FEATURES = ("temp_c", "sw", "vpd", "sin_doy", "cos_doy", "nee_lag1")

CLIMATOLOGY_FORECAST = f"""
WITH anniversaries AS (
    SELECT *, (datetime + to_years(unnest(range(1, 100))::INTEGER))::DATE AS anniversary
    FROM {OBSERVED}),
normal AS (
    SELECT origin, site_id, date, avg(observation) AS mu, stddev_samp(observation) AS sigma
    FROM (SELECT origin, origin + unnest(range(35))::INTEGER AS date FROM {ORIGINS})
    JOIN anniversaries ON anniversary BETWEEN date - 7 AND date + 7 AND datetime < origin
    GROUP BY origin, site_id, date HAVING count(*) > 1)
SELECT 'flux_challenge' AS project_id, 'site_climatology' AS model_id, date::TIMESTAMP AS datetime,
       origin::TIMESTAMP AS reference_datetime, 'P1D' AS duration, site_id, 'normal' AS family,
       unnest(['mu', 'sigma']) AS parameter, 'nee' AS variable, unnest([mu, sigma]) AS prediction
FROM normal
"""

_FEATURE_STDDEVS = ", ".join(f"stddev_samp({name}) AS {name}" for name in _FEATURES)
_SQUARED_DISTANCE = " + ".join(
    f"if(sd.{name} >= 1e-9, pow((i.{name} - c.{name}) / sd.{name}, 2), 0)"
    for name in _FEATURES
)

INPUT_NOVELTY = f"""
WITH inputs AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({LIVE_FORECAST_INPUTS})),
candidates AS MATERIALIZED (
    FROM (SELECT DISTINCT origin FROM inputs) JOIN ({LABELLED_ROWS}) ON date < origin),
pairs AS NOT MATERIALIZED (
    SELECT id, row_id, i.site_id = c.site_id AS own, sqrt({_SQUARED_DISTANCE}) AS distance
    FROM inputs i JOIN candidates c USING (origin)
    JOIN (SELECT origin, {_FEATURE_STDDEVS} FROM candidates GROUP BY origin) sd USING (origin)),
nearest AS MATERIALIZED (
    SELECT id, min(distance) AS pooled_distance, min(distance) FILTER (own) AS site_distance
    FROM pairs GROUP BY id),
lowest AS (
    SELECT id, min(row_id) AS nearest_row_id FROM pairs JOIN nearest USING (id)
    WHERE distance <= pooled_distance + 1e-9 GROUP BY id)
SELECT origin, site_id, date, parameter, pooled_distance, nearest_row_id, site_distance
FROM inputs LEFT JOIN nearest USING (id) LEFT JOIN lowest USING (id)
"""

# The following state only the leading columns of their queries.

REPLICATED_TRAINING_ROWS = f"""
SELECT unnest(range(1, 6))::INTEGER AS boot_id, row_id, site_id, date, observation
FROM ({TRAINING_SET})
"""

FEATURE_CORRELATIONS = f"""
SELECT origin, feature, count(*) AS n_train,
       if(min(value) < max(value) AND min(observation) < max(observation),
          corr(value, observation), NULL) AS correlation
FROM (UNPIVOT ({EXPANDING_TRAINING_SETS}) ON {", ".join(_FEATURES)} INTO NAME feature VALUE value)
GROUP BY origin, feature
"""

FEATURE_QUANTILES = f"""
SELECT feature, unnest(range(5, 100, 5))::INTEGER AS level,
       unnest(quantile_cont(value, {[level / 100 for level in range(5, 100, 5)]})) AS value,
       count(*) AS n_rows
FROM (UNPIVOT ({TRAINING_SET}) ON temp_c, sw, vpd, nee_lag1 INTO NAME feature VALUE value)
GROUP BY feature
"""

SERVED_INPUTS = f"""
SELECT origin, site_id, date, parameter, unnest(range(1, 6))::INTEGER AS boot_id, n_train, nee_lag1
FROM ({LIVE_FORECAST_INPUTS})
JOIN (SELECT site_id, count(*) AS n_train FROM ({TRAINING_SET}) GROUP BY site_id) USING (site_id)
SEMI JOIN (SELECT site_id, requested_at::DATE - 2 AS origin FROM run_requests)
USING (site_id, origin) WHERE origin >= DATE '2024-07-01'
"""
