"""DuckDB SQL reference implementations of the ``files`` queries."""

from fluxweave.queries.features_sql import STANDARD_HISTORY
from fluxweave.queries.shared_sql import (
    CELL_KEYS,
    FORECAST_COLUMNS,
    FORECASTS,
    HISTORY,
    ISSUES,
    LEAD_TIME,
    MODEL_VARIABLES,
    ORIGINS,
    PUBLISHED,
    TARGETS,
    truncate_to_dates,
    nan_to_null,
)

_BASELINE_FLUX_FILTER = """project_id = 'flux_challenge' AND duration = 'P1D' AND variable = 'nee'
    AND model_id IN ('climatology', 'persistenceRW')"""

_VALIDATED_LINES = r"""
WITH bodies AS (
    SELECT file_id, file_name, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines
    FROM target_files),
numbered AS (
    SELECT file_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM bodies),
split AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN [trim(piece, ' ') FOR piece IN
                         regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1)]] AS fields
    FROM numbered),
picked AS (
    SELECT d.*, h.fields AS header,
           d.fields[list_position(h.fields, 'site_id')] AS site_id,
           d.fields[list_position(h.fields, 'datetime')] AS stamp,
           d.fields[list_position(h.fields, 'variable')] AS variable,
           d.fields[list_position(h.fields, 'observation')] AS amount
    FROM split AS d JOIN split AS h ON d.file_id = h.file_id AND h.line_no = 1
    WHERE d.line_no > 1 AND d.line <> '')
SELECT *, try_strptime(stamp, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%SZ']) AS datetime,
    CASE WHEN NOT list_has_all(header, ['site_id', 'datetime', 'variable', 'observation'])
             THEN 'header'
         WHEN len(string_split(line, '"')) % 2 = 0 OR len(fields) <> len(header) THEN 'fields'
         WHEN site_id IN ('', 'NA') OR variable IN ('', 'NA') THEN 'key'
         WHEN datetime IS NULL OR length(stamp) NOT IN (10, 20) THEN 'datetime'
         WHEN NOT regexp_full_match(amount, '|NA|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN 'observation' END AS reason
FROM picked
"""

GOOD_LINES = f"""
SELECT file_id, line_no, site_id, datetime, variable,
       try_cast(nullif(amount, 'NaN') AS DOUBLE) AS observation
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

BAD_LINES = f"""
SELECT file_id, line_no, file_name, reason, line FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

MODEL_WEATHER_HISTORY = f"""
SELECT site_id, datetime, parameter, variable, prediction
FROM {STANDARD_HISTORY} WHERE variable IN ({MODEL_VARIABLES})
"""

CASE_WEATHER_ISSUE = f"""
SELECT reference_datetime, site_id, datetime, parameter, variable, prediction FROM {ISSUES}
WHERE reference_datetime::DATE = DATE '2024-07-01' AND variable IN ({MODEL_VARIABLES})
"""

BASELINE_FORECASTS = f"""
SELECT {FORECAST_COLUMNS} FROM {nan_to_null("baseline_forecasts", "prediction")}
WHERE {_BASELINE_FLUX_FILTER}
"""

BASELINE_SCORES = f"""
SELECT {CELL_KEYS}, {LEAD_TIME}, crps FROM {truncate_to_dates(PUBLISHED)}
WHERE {_BASELINE_FLUX_FILTER} AND reference_datetime IN {ORIGINS}
"""

SUBMISSION_FILES = f"""
SELECT model_id, origin, site_id,
       'terrestrial_daily-' || origin || '-' || model_id || '-' || site_id || '.csv' AS file_name,
       count(*) AS n_rows, count(*) - count(prediction) AS n_missing,
       count(DISTINCT datetime::DATE) AS n_days,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction
FROM (SELECT *, reference_datetime::DATE AS origin FROM {FORECASTS})
GROUP BY model_id, origin, site_id
"""

EXPORTED_FORECASTS = f"""
SELECT * REPLACE (date_trunc('second', datetime) AS datetime,
                  date_trunc('second', reference_datetime) AS reference_datetime)
FROM (SELECT {FORECAST_COLUMNS} FROM {FORECASTS})
"""

REVISED_OBSERVATIONS = f"""
WITH originals AS (
    SELECT site_id, datetime::DATE AS date, variable, true AS is_stored,
           arg_min(observation, row_id) FILTER (observation IS NOT NULL) AS original
    FROM {TARGETS} GROUP BY ALL),
winners AS (
    SELECT site_id, datetime::DATE AS date, variable, observation AS revised, revision_id
    FROM {nan_to_null("target_revisions", "observation")}
    QUALIFY row_number() OVER (PARTITION BY site_id, date, variable
                               ORDER BY received_at DESC, revision_id DESC) = 1)
SELECT site_id, date, variable,
       CASE WHEN revision_id IS NULL THEN original ELSE revised END AS observation, revision_id,
       CASE WHEN revision_id IS NULL THEN 'kept' WHEN is_stored THEN 'updated'
            ELSE 'inserted' END AS action
FROM originals FULL JOIN winners USING (site_id, date, variable)
"""

FORECASTS_AFTER_RERUNS = f"""
SELECT {FORECAST_COLUMNS} FROM {nan_to_null("forecast_reruns", "prediction")}
QUALIFY rank() OVER (PARTITION BY model_id, reference_datetime::DATE, site_id
                     ORDER BY written_at DESC, rerun_id DESC) = 1
UNION ALL
SELECT {FORECAST_COLUMNS} FROM {FORECASTS} AS f
WHERE NOT EXISTS (
    SELECT 1 FROM forecast_reruns AS r WHERE r.model_id = f.model_id AND r.site_id = f.site_id
    AND r.reference_datetime::DATE = f.reference_datetime::DATE)
"""

REFRESHED_DAILY_MEANS = f"""
SELECT site_id, datetime::DATE AS date, parameter, variable,
       count(prediction) AS n_values, avg(prediction) AS daily_mean,
       CASE WHEN max(loaded_at) < TIMESTAMP '2024-07-01' THEN 'kept'
            WHEN min(loaded_at) < TIMESTAMP '2024-07-01' THEN 'updated'
            ELSE 'inserted' END AS action
FROM {HISTORY} WHERE variable IN ({MODEL_VARIABLES}) GROUP BY ALL
"""
