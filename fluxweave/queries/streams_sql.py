"""DuckDB SQL for the expected results of ``streams`` once all input has been processed."""

from fluxweave.queries.features_sql import PREPARED_TARGETS, daily_features
from fluxweave.queries.files_sql import BASELINE_SCORES, GOOD_LINES
from fluxweave.queries.shared_sql import FLUX_ROWS, HISTORY, ISSUES, MODEL_VARIABLES

NEWEST_DOWNLOADED_VALUES = f"""
SELECT site_id, datetime::DATE AS date, variable, observation, file_id, line_no FROM ({GOOD_LINES})
QUALIFY row_number() OVER (PARTITION BY site_id, date, variable
                           ORDER BY file_id DESC, line_no DESC) = 1
"""

LAGGED_SERIES = (
    f"SELECT row_id, site_id, date, observation, nee_lag1 FROM ({PREPARED_TARGETS})"
)

LATEST_FLUX = f"""
SELECT site_id, date AS last_date, row_id, observation AS nee_lag1,
       count(*) OVER (PARTITION BY site_id) AS n_observations
FROM {FLUX_ROWS} WHERE observation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date DESC, row_id) = 1
"""

ALL_DAILY_WEATHER = f"""
SELECT site_id, date, parameter, n_readings, temp_c, sw, vpd FROM {daily_features(HISTORY)}
"""

ISSUE_READINESS = f"""
SELECT origin, site_id, count(DISTINCT parameter) AS n_members,
       count(*) FILTER (complete) AS n_complete, count(DISTINCT date) FILTER (complete) AS n_days,
       n_days = 35 AS ready
FROM (SELECT reference_datetime::DATE AS origin, site_id, parameter, datetime::DATE AS date,
             count(DISTINCT variable) FILTER (prediction IS NOT NULL) = 3
                 AND date - origin BETWEEN 0 AND 34 AS complete
      FROM {ISSUES} WHERE variable IN ({MODEL_VARIABLES}) GROUP BY origin, site_id, parameter, date)
GROUP BY origin, site_id
"""

BASELINE_CRPS_BY_LEAD = f"""
SELECT model_id, lead_time, count(crps) AS n_scores, avg(crps) AS mean_crps
FROM ({BASELINE_SCORES}) GROUP BY model_id, lead_time
"""
