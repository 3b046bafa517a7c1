"""DuckDB reference SQL for the ``quality`` queries."""

from fluxweave import schemas
from fluxweave.queries.features_sql import (
    BACKTEST_FORECAST_INPUTS,
    HAS_WEATHER,
    LABELLED_ROWS,
    LIVE_FORECAST_INPUTS,
    MEMBER_MEAN_WEATHER,
    PREPARED_TARGETS,
    TRAINING_SET,
)
from fluxweave.queries.shared_sql import (
    FLUX_ROWS,
    FORECASTS,
    HISTORY,
    HUMIDITY,
    MODEL_VARIABLES,
    OBSERVED,
    ORIGINS,
    TARGETS,
    TEMPERATURE,
)

_READINGS = f"""(
SELECT site_id, datetime FROM weather_history
WHERE variable IN ({MODEL_VARIABLES}) AND datetime >= TIMESTAMP '2023-01-01')
"""

_ISSUED_READINGS = f"""(
SELECT site_id, reference_datetime::DATE AS origin FROM weather_issues
WHERE variable IN ({MODEL_VARIABLES}))
"""


def _site_row_count(table: str, condition: str = "true") -> str:
    """Build a correlated subquery counting rows ``t`` with the same site as the outer row ``r``."""
    return f"(SELECT count(*) FROM ({table}) AS t WHERE t.site_id = r.site_id AND {condition})"


REQUEST_STATUS = f"""
SELECT *,
    CASE WHEN site_id IS NULL THEN 'no_site'
         WHEN {_site_row_count(OBSERVED)} = 0 THEN 'no_targets'
         WHEN {_site_row_count(_READINGS, "t.datetime <= r.end_date")} = 0 THEN 'no_history'
         WHEN {_site_row_count(LABELLED_ROWS, "t.date < r.origin")} = 0 THEN 'no_training'
         WHEN {_site_row_count(_ISSUED_READINGS, "t.origin = r.origin")} = 0 THEN 'no_issue'
         WHEN {_site_row_count(LIVE_FORECAST_INPUTS, "t.origin = r.origin")} = 0 THEN 'no_inputs'
         ELSE 'ok' END AS status
FROM (SELECT request_id, site_id, requested_at::DATE - 2 AS origin, origin + 35 AS end_date
      FROM run_requests) AS r
"""

SITE_COVERAGE = f"""
WITH counts AS (
    SELECT site_id,
           {_site_row_count(PREPARED_TARGETS)} AS targets,
           {_site_row_count(_READINGS, "t.datetime <= TIMESTAMP '2024-08-05'")} AS history,
           {_site_row_count(TRAINING_SET)} AS training,
           least({_site_row_count(OBSERVED, "t.datetime < DATE '2024-07-01'")}, 1)
               AS last_observation,
           {_site_row_count(_ISSUED_READINGS, "t.origin = DATE '2024-07-01'")} AS issue,
           {_site_row_count(LIVE_FORECAST_INPUTS, "t.origin = DATE '2024-07-01'")} AS inputs
    FROM (SELECT DISTINCT site_id FROM run_requests
          WHERE requested_at::DATE = DATE '2024-07-03' AND site_id IS NOT NULL) AS r)
SELECT site_id, stage, n_rows, n_rows > 0 AS ok
FROM (SELECT *, CASE WHEN training > 0 THEN 5 * inputs ELSE 0 END AS output FROM counts)
UNPIVOT (n_rows FOR stage IN (targets, history, training, last_observation, issue, inputs, output))
"""

REFORECAST_BACKLOG = f"""
WITH owed AS (
    SELECT *, unnest((SELECT list(DISTINCT model_id) FROM model_forecasts)) AS model_id
    FROM (SELECT DISTINCT origin, site_id, date FROM ({BACKTEST_FORECAST_INPUTS}))),
held AS (
    SELECT DISTINCT model_id, reference_datetime::DATE AS origin, site_id, datetime::DATE AS date,
           true AS is_stored
    FROM {FORECASTS} WHERE variable = 'nee' AND prediction IS NOT NULL)
SELECT model_id, origin, site_id, count(*) AS n_expected, count(is_stored) AS n_stored,
       CASE n_stored WHEN n_expected THEN 'done' WHEN 0 THEN 'missing' ELSE 'partial' END AS status
FROM owed LEFT JOIN held USING (model_id, origin, site_id, date) GROUP BY model_id, origin, site_id
"""

FORECAST_FILE_FAULTS = f"""
SELECT model_id, origin, site_id, count(*) AS n_rows,
       count(*) FILTER ((project_id, duration, family, variable)
                        <> ('flux_challenge', 'P1D', 'ensemble', 'nee')) AS n_bad_label,
       count(*) FILTER (datetime <> date OR reference_datetime <> origin) AS n_bad_time,
       count(*) FILTER (date - origin NOT BETWEEN 0 AND 34) AS n_bad_lead,
       count(*) - count(prediction) AS n_missing,
       count(*) - count(DISTINCT (date, parameter, variable)) AS n_repeated,
       35 - count(DISTINCT date) FILTER (date - origin BETWEEN 0 AND 34) AS n_absent_days,
       n_bad_label + n_bad_time + n_bad_lead + n_missing + n_repeated = 0 AS valid
FROM (SELECT *, datetime::DATE AS date, reference_datetime::DATE AS origin FROM {FORECASTS})
GROUP BY model_id, origin, site_id
"""

ISSUE_DAY_OFFSETS = f"""
SELECT model_id, issue_date, origin, (issue_date - origin)::INTEGER AS offset_days, n_sites
FROM (SELECT *, (SELECT origin FROM {ORIGINS} ORDER BY abs(issue_date - origin), origin LIMIT 1)
                AS origin
      FROM (SELECT model_id, reference_datetime::DATE AS issue_date,
                   count(DISTINCT site_id) AS n_sites
            FROM model_forecasts GROUP BY ALL))
"""

WEATHER_QUALITY = f"""
SELECT site_id, variable, count(datetime) AS n_rows, n_rows - count(prediction) AS n_missing,
       n_rows - count(DISTINCT (datetime, parameter)) FILTER (datetime IS NOT NULL) AS n_repeated,
       count(DISTINCT parameter) AS n_members, count(DISTINCT datetime::DATE) AS n_days,
       count(*) FILTER (CASE variable WHEN {TEMPERATURE} THEN prediction NOT BETWEEN 180 AND 340
                                      WHEN {HUMIDITY} THEN prediction <= 1 OR prediction > 100
                                      ELSE prediction < 0 END) AS n_suspect,
       min(prediction) AS min_value, max(prediction) AS max_value
FROM (SELECT site_id, unnest([{MODEL_VARIABLES}]) AS variable
      FROM (SELECT DISTINCT site_id FROM weather_history))
LEFT JOIN {HISTORY} USING (site_id, variable) GROUP BY site_id, variable
"""

REPEATED_TARGET_DAYS = f"""
SELECT site_id, datetime::DATE AS date, variable, count(*) AS n_rows,
       count(*) - count(observation) AS n_missing, count(DISTINCT observation) AS n_values,
       min(row_id) AS first_row_id,
       arg_min(observation, row_id) FILTER (observation IS NOT NULL) AS used_observation,
       max(observation) - min(observation) AS value_range
FROM {TARGETS} GROUP BY site_id, date, variable HAVING count(*) > 1
"""

OBSERVATION_GAPS = f"""
WITH gaps AS (
    SELECT site_id, lag(datetime) OVER (PARTITION BY site_id ORDER BY datetime) + 1 AS gap_start,
           datetime - 1 AS gap_end
    FROM {OBSERVED})
SELECT g.site_id, gap_start, gap_end, gap_end - gap_start + 1 AS n_days,
       count(DISTINCT date) AS n_missing_days, n_days - n_missing_days AS n_absent_days
FROM gaps AS g
LEFT JOIN {FLUX_ROWS} AS r ON r.site_id = g.site_id AND date BETWEEN gap_start AND gap_end
WHERE gap_end >= gap_start GROUP BY g.site_id, gap_start, gap_end
"""

OBSERVATION_SPIKES = f"""
WITH days AS {OBSERVED},
changes AS (
    SELECT d.site_id, d.datetime AS date, d.observation,
           d.observation - b.observation AS up, d.observation - a.observation AS down
    FROM days AS d
    LEFT JOIN days AS b ON b.site_id = d.site_id AND b.datetime = d.datetime - 1
    LEFT JOIN days AS a ON a.site_id = d.site_id AND a.datetime = d.datetime + 1)
SELECT site_id, date, observation, if(abs(up) < abs(down), up, down) AS jump, usual_change
FROM changes
JOIN (SELECT site_id, greatest(median(abs(up)) / 0.6745, median(abs(observation)) / 100, 0.01)
             AS usual_change
      FROM changes GROUP BY site_id) USING (site_id)
WHERE up * down > 0 AND least(abs(up), abs(down)) > 5 * usual_change
"""

_SITE_TABLES = [
    name for name, schema in schemas.TABLES.items() if "site_id" in schema.names
]

SITE_ID_VARIANTS = f"""
SELECT site_id,
       first(site_id) OVER (PARTITION BY upper(trim(site_id, ' ')) ORDER BY count(*) DESC, site_id)
           AS usual_id,
       {", ".join(f"count(*) FILTER (source = '{name}') AS n_{name}" for name in _SITE_TABLES)}
FROM ({" UNION ALL ".join(f"SELECT site_id, '{t}' AS source FROM {t}" for t in _SITE_TABLES)})
GROUP BY site_id QUALIFY site_id <> usual_id
"""

TRAINING_ROW_LOSSES = f"""
SELECT site_id, count(*) AS n_rows, count(*) - count(observation) AS n_no_observation,
       count(observation) - count(nee_lag1) AS n_no_lag,
       count(nee_lag1) FILTER (n_members IS NULL) AS n_no_weather,
       count(nee_lag1) FILTER (n_members > 0 AND NOT {HAS_WEATHER}) AS n_partial_weather,
       count(nee_lag1) FILTER ({HAS_WEATHER}) AS n_kept
FROM {FLUX_ROWS}
LEFT JOIN (SELECT row_id, nee_lag1 FROM ({PREPARED_TARGETS})) USING (row_id)
LEFT JOIN ({MEMBER_MEAN_WEATHER}) USING (site_id, date)
WHERE date < DATE '2024-07-01' GROUP BY site_id
"""
