"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The statements favour direct definitions over performance and hard-code their constants, so that
they verify the Spark implementation independently.
"""

TEMPERATURE = "'air_temperature'"
HUMIDITY = "'relative_humidity'"
SHORTWAVE = "'surface_downwelling_shortwave_flux_in_air'"
MODEL_VARIABLES = f"{TEMPERATURE}, {HUMIDITY}, {SHORTWAVE}"

FORECAST_COLUMNS = """project_id, model_id, datetime, reference_datetime, duration, site_id,
    family, parameter, variable, prediction"""
CELL_KEYS = "model_id, reference_datetime, site_id, datetime"
LEAD_TIME = "(datetime - reference_datetime)::INTEGER AS lead_time"


def nan_to_null(table: str, column: str) -> str:
    """Build a subquery that replaces NaN with null in ``column``."""
    return f"(SELECT * REPLACE (if(isnan({column}), NULL, {column}) AS {column}) FROM {table})"


def truncate_to_dates(table: str) -> str:
    """Build a subquery that casts both timestamp columns of a forecast or score table to dates."""
    date_casts = (
        "datetime::DATE AS datetime, reference_datetime::DATE AS reference_datetime"
    )
    return f"(SELECT * REPLACE ({date_casts}) FROM {table})"


def crps(members: str, observation: str) -> str:
    """Build a SQL expression for the CRPS of a list of members, using the pairwise definition."""
    distance_sums = f"[list_sum([abs(a - b) FOR b IN {members}]) FOR a IN {members}]"
    mean_abs_error = f"list_avg([abs(x - {observation}) FOR x IN {members}])"
    return f"({mean_abs_error} - list_sum({distance_sums}) / (2 * len({members}) * len({members})))"


TARGETS = nan_to_null("targets", "observation")
HISTORY = nan_to_null("weather_history", "prediction")
ISSUES = nan_to_null("weather_issues", "prediction")
FORECASTS = nan_to_null("model_forecasts", "prediction")
PUBLISHED = nan_to_null("published_scores", "crps")
FORECAST_DAYS = truncate_to_dates(FORECASTS)

ORIGINS = (
    "(SELECT DATE '2024-01-01' + 7 * week::INTEGER AS origin FROM range(53) AS t(week))"
)

FLUX_ROWS = f"""(
SELECT row_id, site_id, datetime::DATE AS date, observation FROM {TARGETS} WHERE variable = 'nee')
"""

OBSERVED = f"""(
SELECT site_id, date AS datetime, arg_min(observation, row_id) AS observation
FROM {FLUX_ROWS} WHERE observation IS NOT NULL GROUP BY site_id, date)
"""

CELLS = f"""(
SELECT {CELL_KEYS}, {LEAD_TIME}, count(prediction) AS n_members,
       list(prediction) FILTER (prediction IS NOT NULL) AS members
FROM {FORECAST_DAYS} WHERE variable = 'nee' GROUP BY {CELL_KEYS})
"""

OBSERVED_CELLS = f"(SELECT * FROM {CELLS} JOIN {OBSERVED} USING (site_id, datetime))"
