"""DuckDB reference SQL for the ``spread`` queries that have exact results."""

from fluxweave.queries.shared_sql import (
    CELL_KEYS,
    FORECAST_DAYS,
    LEAD_TIME,
    OBSERVED,
    OBSERVED_CELLS,
)

_QUANTILES = ", ".join(
    f"quantile_cont(prediction, 0.{percent}) AS pred_q{percent}"
    for percent in ("05", "25", "50", "75", "95")
)
_OBSERVED_FLUX = f"(SELECT *, 'nee' AS variable FROM {OBSERVED})"

SITE_SUMMARY = f"""
SELECT bands.*, observation
FROM (SELECT model_id, site_id, datetime, variable, {_QUANTILES}
      FROM {FORECAST_DAYS} GROUP BY ALL) AS bands
LEFT JOIN {_OBSERVED_FLUX} USING (site_id, datetime, variable)
"""

ORIGIN_BANDS = f"""
SELECT {CELL_KEYS}, variable, {LEAD_TIME}, count(prediction) AS n_members, {_QUANTILES}
FROM {FORECAST_DAYS} GROUP BY {CELL_KEYS}, variable
"""

TOP_COVERED_SITES = f"""
SELECT model_id, origin,
       row_number() OVER (PARTITION BY model_id, origin ORDER BY n_dates DESC, site_id)::INTEGER
           AS position,
       site_id, n_dates
FROM (SELECT model_id, reference_datetime AS origin, site_id, count(DISTINCT datetime) AS n_dates
      FROM {FORECAST_DAYS} WHERE variable = 'nee' GROUP BY ALL)
QUALIFY position <= 3
"""

CASE_STUDY = f"""
SELECT model_id, site_id, reference_datetime, datetime,
       pred_q05, pred_q25, pred_q50, pred_q75, pred_q95, o.variable, observation, lead_time
FROM (SELECT * FROM ({ORIGIN_BANDS}) WHERE variable = 'nee') AS bands
JOIN ({TOP_COVERED_SITES}) USING (model_id, site_id)
LEFT JOIN {_OBSERVED_FLUX} AS o USING (site_id, datetime)
WHERE origin = DATE '2024-07-01' AND reference_datetime = origin
"""

BAND_COVERAGE_BY_LEAD = f"""
SELECT model_id, lead_time, count(*) AS n_cells,
       avg((observation BETWEEN pred_q25 - 1e-9 AND pred_q75 + 1e-9)::INTEGER) AS cover_50,
       avg((observation BETWEEN pred_q05 - 1e-9 AND pred_q95 + 1e-9)::INTEGER) AS cover_90,
       avg(pred_q75 - pred_q25) AS width_50, avg(pred_q95 - pred_q05) AS width_90
FROM ({ORIGIN_BANDS}) JOIN {_OBSERVED_FLUX} USING (site_id, datetime, variable)
WHERE n_members > 0 GROUP BY model_id, lead_time
"""

RANK_HISTOGRAM = f"""
WITH ranks AS (
    SELECT model_id, unnest(range(10))::INTEGER AS bin,
           5 * (2 * len([x FOR x IN members IF x < observation])
                + len([x FOR x IN members IF x = observation]) + 1) // (n_members + 1) AS found
    FROM {OBSERVED_CELLS} WHERE n_members > 0)
SELECT model_id, bin, count(*) FILTER (found = bin) AS n_cells, n_cells / count(*) AS share
FROM ranks GROUP BY model_id, bin
"""

SPREAD_AND_ERROR_BY_LEAD = f"""
SELECT model_id, lead_time, count(*) AS n_cells, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, sqrt(avg(list_var_samp(members))) AS spread
FROM (SELECT *, list_avg(members) - observation AS miss FROM {OBSERVED_CELLS} WHERE n_members > 1)
GROUP BY model_id, lead_time
"""

UNCERTAINTY_SOURCES = f"""
WITH by_weather AS (
    SELECT *, avg(prediction) OVER (PARTITION BY {CELL_KEYS}, split_part(parameter, '_', 1)) AS w
    FROM {FORECAST_DAYS} WHERE variable = 'nee' AND prediction IS NOT NULL
    AND regexp_full_match(parameter, 'm[0-9]+_b[0-9]+')),
by_refit AS (
    SELECT *, avg(prediction - w) OVER (PARTITION BY {CELL_KEYS}, split_part(parameter, '_', 2)) AS r
    FROM by_weather),
cells AS (
    SELECT model_id, {LEAD_TIME}, var_pop(prediction) AS total, var_pop(w) AS weather,
           var_pop(r) AS refit, var_pop(prediction - w - r) AS noise
    FROM by_refit GROUP BY {CELL_KEYS})
SELECT model_id, lead_time, count(*) AS n_cells, avg(total) AS total_var,
       avg(weather) AS weather_var, avg(refit) AS refit_var, avg(noise) AS noise_var
FROM cells GROUP BY model_id, lead_time
"""
