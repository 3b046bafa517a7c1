"""DuckDB reference SQL for ``layouts``. Layout does not affect results, so most SQL is reused."""

from fluxweave.queries import features_sql, scores_sql, spread_sql

REQUESTED_SITE_WEATHER = f"""
SELECT * FROM ({features_sql.DAILY_WEATHER})
WHERE site_id IN (SELECT site_id FROM run_requests WHERE requested_at::DATE = DATE '2024-07-03')
"""

TRAINING_SET = features_sql.TRAINING_SET
MEMBER_ERRORS = scores_sql.MEMBER_ERRORS
SITE_SUMMARY = spread_sql.SITE_SUMMARY
FORECAST_SCORES = scores_sql.FORECAST_SCORES
