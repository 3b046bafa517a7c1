"""DuckDB reference SQL for the ``scores`` queries that have exact results."""

from fluxweave.queries.files_sql import BASELINE_SCORES, REVISED_OBSERVATIONS
from fluxweave.queries.shared_sql import (
    CELL_KEYS,
    CELLS,
    FORECAST_DAYS,
    LEAD_TIME,
    OBSERVED,
    OBSERVED_CELLS,
    PUBLISHED,
    truncate_to_dates,
    crps,
    nan_to_null,
)
from fluxweave.queries.spread_sql import CASE_STUDY, SITE_SUMMARY

_CRPS_AGGREGATES = "count(crps) AS n_scores, avg(crps) AS mean_crps"

MEMBER_ERRORS = f"""
SELECT {CELL_KEYS}, parameter, variable, {LEAD_TIME}, prediction, observation,
       prediction - observation AS "error"
FROM {FORECAST_DAYS}
LEFT JOIN (SELECT *, 'nee' AS variable FROM {OBSERVED}) USING (site_id, datetime, variable)
"""

FORECAST_SCORES = f"""
SELECT {CELL_KEYS}, lead_time, observation, n_members, {crps("members", "observation")} AS crps
FROM {OBSERVED_CELLS}
"""


def family_scores(table: str, group_keys: str) -> str:
    """Build a subquery computing ``crps`` for each group according to its distribution family.

    ``table`` must contain forecast rows joined to their observations. 2 * Phi(z) - 1 is computed
    from its series expansion, which has only positive terms for positive z.
    """
    return f"""(
WITH forecasts AS (
    SELECT {group_keys}, observation,
           list(prediction) FILTER (prediction IS NOT NULL) AS members,
           avg(prediction) FILTER (parameter = 'mu') AS mu,
           avg(prediction) FILTER (parameter = 'sigma') AS sigma
    FROM {table} GROUP BY ALL),
standardized AS (
    SELECT *, greatest(abs((observation - mu) / nullif(sigma, 0)), 1e-300) AS z FROM forecasts),
normal AS (
    SELECT *, exp(-z * z / 2) / sqrt(2 * pi()) AS density,
           CASE WHEN z > 9 THEN 1 ELSE 2 * density * list_sum(
               [exp((2 * n + 1) * ln(z) + n * ln(2) + lgamma(n + 1) - lgamma(2 * n + 2))
                FOR n IN range(150)]) END AS central
    FROM standardized)
SELECT {group_keys}, observation,
       CASE WHEN family = 'ensemble' THEN {crps("members", "observation")}
            WHEN family <> 'normal' OR mu IS NULL OR observation IS NULL THEN NULL
            WHEN sigma = 0 THEN abs(observation - mu)
            WHEN sigma > 0 THEN sigma * (z * central + 2 * density - 1 / sqrt(pi())) END AS crps
FROM normal)
"""


_FAMILY_CELL_KEYS = "model_id, family, reference_datetime, site_id, datetime"
_OBSERVED_BASELINES = f"""(
FROM {truncate_to_dates(nan_to_null("baseline_forecasts", "prediction"))}
JOIN {OBSERVED} USING (site_id, datetime) WHERE variable = 'nee')
"""

BASELINE_FORECAST_SCORES = f"""
SELECT {_FAMILY_CELL_KEYS}, {LEAD_TIME}, crps FROM {family_scores(_OBSERVED_BASELINES, _FAMILY_CELL_KEYS)}
"""

RESCORED_CELLS = f"""
SELECT {CELL_KEYS}, old_observation, new_observation, {crps("members", "old_observation")} AS old_crps,
       {crps("members", "new_observation")} AS new_crps
FROM {CELLS}
LEFT JOIN (SELECT * RENAME (observation AS old_observation) FROM {OBSERVED})
    USING (site_id, datetime)
LEFT JOIN (SELECT site_id, date AS datetime, observation AS new_observation
           FROM ({REVISED_OBSERVATIONS}) WHERE variable = 'nee') USING (site_id, datetime)
WHERE old_observation IS DISTINCT FROM new_observation
"""

STACKED_SCORES = f"""
SELECT {CELL_KEYS}, lead_time, crps FROM ({FORECAST_SCORES}) UNION ALL {BASELINE_SCORES}
"""

CRPS_BY_LEAD = f"SELECT model_id, lead_time, {_CRPS_AGGREGATES} FROM ({STACKED_SCORES}) GROUP BY ALL"

CRPS_BY_MONTH = f"""
SELECT model_id, month(datetime)::INTEGER AS month_num, strftime(datetime, '%b') AS month, {_CRPS_AGGREGATES}
FROM ({STACKED_SCORES}) GROUP BY ALL
"""

CRPS_BY_SITE = f"""
SELECT model_id, site_id, {_CRPS_AGGREGATES}, min(overall) AS model_crps,
       CASE WHEN model_crps >= 1e-9 THEN mean_crps / model_crps END AS ratio
FROM (SELECT *, avg(crps) OVER (PARTITION BY model_id) AS overall FROM ({STACKED_SCORES}))
GROUP BY model_id, site_id
"""

SCORE_PAIRS = f"""
SELECT * FROM ({FORECAST_SCORES})
JOIN (SELECT model_id AS baseline_id, reference_datetime, site_id, datetime, avg(crps) AS rival
      FROM ({BASELINE_SCORES}) GROUP BY ALL) USING (reference_datetime, site_id, datetime)
WHERE crps IS NOT NULL AND rival IS NOT NULL
"""

PAIRED_SKILL_BY_LEAD = f"""
SELECT model_id, baseline_id, lead_time, count(*) AS n_pairs, avg(crps) AS model_crps,
       avg(rival) AS baseline_crps, 1 - model_crps / nullif(baseline_crps, 0) AS skill,
       count(*) FILTER (rival - crps > 1e-9) AS n_wins
FROM ({SCORE_PAIRS}) GROUP BY model_id, baseline_id, lead_time
"""

LEADERBOARD = f"""
WITH means AS (
    SELECT variable, site_id, model_id, count(*) AS n_scores,
           count(DISTINCT reference_datetime::DATE) AS n_origins, avg(crps) AS mean_crps
    FROM {PUBLISHED} WHERE project_id = 'flux_challenge' AND duration = 'P1D' AND crps IS NOT NULL
    GROUP BY ALL)
SELECT *, (SELECT 1 + count(*) FROM means AS b WHERE b.variable = m.variable
           AND b.site_id = m.site_id AND m.mean_crps - b.mean_crps > 1e-9)::INTEGER AS position
FROM means AS m
"""

REPORT_CONTENTS = f"""
SELECT report, model_id, count(*) AS n_rows, count(v) AS n_values,
       min(v) AS min_value, avg(v) AS mean_value, max(v) AS max_value
FROM (SELECT 'site_summary' AS report, model_id, pred_q50 AS v FROM ({SITE_SUMMARY})
      UNION ALL SELECT 'crps_by_lead', model_id, mean_crps FROM ({CRPS_BY_LEAD})
      UNION ALL SELECT 'crps_by_month', model_id, mean_crps FROM ({CRPS_BY_MONTH})
      UNION ALL SELECT 'case_study', model_id, pred_q50 FROM ({CASE_STUDY}))
GROUP BY report, model_id
"""
