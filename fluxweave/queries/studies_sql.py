"""DuckDB SQL equivalents of the ``studies`` queries that have exact results."""

from fluxweave.queries.features_sql import (
    EXPANDING_TRAINING_SETS,
    STANDARD_HISTORY,
    daily_features,
)
from fluxweave.queries.files_sql import FORECASTS_AFTER_RERUNS, REVISED_OBSERVATIONS
from fluxweave.queries.scores_sql import family_scores
from fluxweave.queries.shared_sql import (
    FORECAST_DAYS,
    LEAD_TIME,
    OBSERVED,
    ORIGINS,
    PUBLISHED,
    truncate_to_dates,
    crps,
    nan_to_null,
)

CARBON_OUTLOOK = f"""
WITH days AS (
    SELECT model_id, reference_datetime AS origin, site_id, parameter, {LEAD_TIME},
           avg(prediction) AS flux, min(observation) AS observation
    FROM {FORECAST_DAYS} LEFT JOIN {OBSERVED} USING (site_id, datetime)
    WHERE variable = 'nee' AND prediction IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT model_id, origin, site_id, parameter, n_days::INTEGER AS n_days, sum(flux) AS total,
           if(count(observation) = count(*), sum(observation), NULL) AS observed_total
    FROM days JOIN range(7, 36, 7) AS t(n_days) ON lead_time BETWEEN 0 AND n_days - 1
    GROUP BY 1, 2, 3, 4, t.n_days HAVING count(*) = t.n_days),
ensembles AS (
    SELECT model_id, origin, site_id, n_days, count(*) AS n_members,
           quantile_cont(total, 0.05) AS total_q05, quantile_cont(total, 0.5) AS total_q50,
           quantile_cont(total, 0.95) AS total_q95, avg((total < -1e-9)::INTEGER) AS p_sink,
           min(observed_total) AS observed_total, list(total) AS members
    FROM totals GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (members), {crps("members", "observed_total")} AS crps FROM ensembles
"""

_KNOWN_READINGS = f"(FROM {STANDARD_HISTORY} JOIN {ORIGINS} ON loaded_at < origin)"

LATE_WEATHER_ROWS = f"""
WITH known AS (
    SELECT origin, site_id, date, avg(temp_c) AS temp_c, avg(sw) AS sw, avg(vpd) AS vpd
    FROM {daily_features(_KNOWN_READINGS, "origin, site_id, parameter")} GROUP BY ALL),
classed AS (
    SELECT origin, site_id, date,
           CASE WHEN k.temp_c + k.sw + k.vpd IS NULL THEN 'unknown'
                WHEN greatest(abs(k.temp_c - t.temp_c), abs(k.sw - t.sw), abs(k.vpd - t.vpd)) > 1e-9
                THEN 'changed' ELSE 'same' END AS class
    FROM ({EXPANDING_TRAINING_SETS}) AS t LEFT JOIN known AS k USING (origin, site_id, date))
SELECT origin, site_id, count(*) AS n_rows, count(*) FILTER (class = 'unknown') AS n_unknown,
       count(*) FILTER (class = 'changed') AS n_changed, count(*) FILTER (class = 'same') AS n_same,
       (max(origin - date) FILTER (class <> 'same'))::INTEGER AS max_age_days
FROM classed GROUP BY ALL
"""

_CURRENT_FORECASTS = f"""(FROM ({FORECASTS_AFTER_RERUNS})
                UNION ALL BY NAME FROM {nan_to_null("baseline_forecasts", "prediction")})"""
_WITH_REVISED_OBSERVATIONS = f"""(
FROM {truncate_to_dates(_CURRENT_FORECASTS)}
LEFT JOIN (SELECT site_id, date AS datetime, variable, observation FROM ({REVISED_OBSERVATIONS}))
    USING (site_id, datetime, variable)
WHERE duration = 'P1D')
"""
_SCORE_KEYS = (
    "project_id, variable, model_id, family, reference_datetime, site_id, datetime"
)
_PUBLISHED_KEYS = (
    "project_id, variable, model_id, reference_datetime, site_id, datetime"
)

ARCHIVED_SCORES = f"""
SELECT {_SCORE_KEYS}, observation, crps, published_crps
FROM {family_scores(_WITH_REVISED_OBSERVATIONS, _SCORE_KEYS)}
LEFT JOIN (SELECT {_PUBLISHED_KEYS}, avg(crps) AS published_crps FROM {truncate_to_dates(PUBLISHED)}
           WHERE duration = 'P1D' GROUP BY ALL) USING ({_PUBLISHED_KEYS})
"""
