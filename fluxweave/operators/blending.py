"""Blend a model with both baselines, using the weights that minimize CRPS before each origin.

The CRPS of a mixture is a quadratic form in its weights, with six coefficients per cell. Their sums
are sufficient statistics for any set of cells, and give the optimal weights in closed form.
"""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    forall,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from fluxweave.config import BASELINE_MODELS, FAMILY
from fluxweave.functions.calendar import lead_time
from fluxweave.functions.statistics import normal_crps
from fluxweave.operators.cells import CELL_KEYS, flux_members, ground_truth
from fluxweave.operators.scoring import ensemble_crps, normal_moments
from fluxweave.session import run_concurrently
from fluxweave.workspace import materialize

WEIGHT_COLUMNS = ("w_model", "w_climatology", "w_persistence")

_BASELINE_JOIN_KEYS = list(CELL_KEYS[1:])
_COEFFICIENT_COLUMNS = [
    f"q{i}{j}" for i, j in combinations_with_replacement(range(3), 2)
]


def blend_with_baselines(
    forecast: DataFrame, baselines: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the fitted ``WEIGHT_COLUMNS`` and their CRPS per model, origin and lead time.

    Weights are fitted on the model's cells with the same lead time and a target date before the
    origin. If there are none, the model gets a weight of 1.
    """
    cells = _cell_coefficients(
        forecast, baselines, materialize(ground_truth(targets), "truth")
    )
    by_origin = cells.groupBy(
        "model_id", col("reference_datetime").alias("origin"), lead_time()
    )
    sums = struct(
        count("*").alias("n"),
        *(F.sum(name).alias(name) for name in _COEFFICIENT_COLUMNS),
    )

    # Emit two events per row: one on its origin and one on the day its score becomes available.
    events = by_origin.agg(sums.alias("own")).withColumn(
        "asks", explode(lit([True, False]))
    )
    event_date = when(col("asks"), col("origin")).otherwise(
        date_add("origin", col("lead_time") + 1)
    )
    cumulative_window = Window.partitionBy("model_id", "lead_time").orderBy(event_date)
    available_sums = when(~col("asks"), col("own"))
    past_sums = struct(
        *(
            F.sum(available_sums[name]).over(cumulative_window).alias(name)
            for name in ("n", *_COEFFICIENT_COLUMNS)
        )
    )
    rows = events.withColumn("past", past_sums).where("asks")

    def score_candidate(weights: Column) -> Column:
        return struct(
            _mean_score("past", weights).alias("score"), weights.alias("weights")
        )

    feasible = F.filter(
        "candidates", lambda weights: forall(weights, lambda weight: weight >= 0)
    )
    rows = rows.withColumn("candidates", _candidate_weights())
    rows = rows.withColumn("best", array_min(transform(feasible, score_candidate)))
    rows = rows.withColumn("weights", coalesce("best.weights", lit([1.0, 0.0, 0.0])))
    return rows.select(
        "model_id",
        "origin",
        "lead_time",
        col("own.n").alias("n_cells"),
        coalesce("past.n", lit(0)).alias("n_past"),
        *(
            col("weights")[index].alias(name)
            for index, name in enumerate(WEIGHT_COLUMNS)
        ),
        col("best.score").alias("past_crps"),
        (col("own.q00") / col("own.n")).alias("model_crps"),
        _mean_score("own", col("weights")).alias("blend_crps"),
    )


def _cell_coefficients(
    forecast: DataFrame, baselines: DataFrame, observed: DataFrame
) -> DataFrame:
    """Compute ``_COEFFICIENT_COLUMNS`` for each cell where all three forecasts can be scored.

    The cross term between the two ensembles is derived from the CRPS of their pooled members,
    which avoids a pairwise join of members.
    """
    model = col("model_id")
    family = col("family")
    baselines = flux_members(baselines)
    mu, sigma, prediction, observation = map(
        col, ("mu", "sigma", "prediction", "observation")
    )
    climatology = baselines.where((model == BASELINE_MODELS[0]) & (family == "normal"))
    climatology = (
        climatology.groupBy(_BASELINE_JOIN_KEYS)
        .agg(*normal_moments())
        .where(mu.isNotNull() & (sigma >= 0))
    )
    climatology = materialize(
        climatology.join(observed, _BASELINE_JOIN_KEYS[1:]), "climatology"
    )
    members = (
        flux_members(forecast)
        .where(prediction.isNotNull())
        .select(*CELL_KEYS, prediction)
    )
    persistence = baselines.where(
        (model == BASELINE_MODELS[1]) & (family == FAMILY) & prediction.isNotNull()
    )
    persistence = persistence.select(*_BASELINE_JOIN_KEYS, prediction)

    def summarize_ensemble(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        error_terms = F.abs(prediction - observation) + normal_crps(
            mu, sigma, observation
        )
        cross_term = avg(error_terms - normal_crps(mu, sigma, prediction)) / 2
        cross_terms = (
            rows.join(climatology, _BASELINE_JOIN_KEYS)
            .groupBy(keys)
            .agg(cross_term.alias("cross"))
        )
        joined = ensemble_crps(rows, observed, keys).join(cross_terms, keys)
        return materialize(
            joined.select(*keys, struct("n_members", "crps", "cross").alias(name)), name
        )

    model_stats, persistence_stats = run_concurrently(
        forecast.sparkSession,
        lambda: summarize_ensemble(members, list(CELL_KEYS), "own"),
        lambda: summarize_ensemble(persistence, _BASELINE_JOIN_KEYS, "rival"),
    )
    pooled = members.unionByName(
        persistence.join(model_stats.select(*CELL_KEYS), _BASELINE_JOIN_KEYS)
    )
    cells = (
        ensemble_crps(pooled, observed)
        .join(model_stats, list(CELL_KEYS))
        .join(persistence_stats, _BASELINE_JOIN_KEYS)
    )
    m = col("own.n_members").cast("double")
    k = col("rival.n_members").cast("double")
    scaled_cross_term = (
        (m + k) ** 2 * col("crps") - m * m * col("own.crps") - k * k * col("rival.crps")
    )
    coefficients = [col("own.crps"), col("own.cross"), scaled_cross_term / (2 * m * k)]
    coefficients += [
        normal_crps(mu, sigma, observation),
        col("rival.cross"),
        col("rival.crps"),
    ]
    cells = cells.join(climatology.drop("observation"), _BASELINE_JOIN_KEYS)
    return cells.withColumns(dict(zip(_COEFFICIENT_COLUMNS, coefficients)))


def _coefficient(sums_column: str, i: int, j: int) -> Column:
    return col(sums_column)[f"q{min(i, j)}{max(i, j)}"]


def _mean_score(sums_column: str, weights: Column) -> Column:
    terms = (
        weights[i] * weights[j] * _coefficient(sums_column, i, j)
        for i in range(3)
        for j in range(3)
    )
    return sum(terms) / col(sums_column)["n"]


def _candidate_weights() -> Column:
    """Return candidate minimizers of past CRPS on the simplex's vertices, edges and interior."""

    def slope(i: int, base: int) -> Column:
        return _coefficient("past", base, base) - _coefficient("past", i, base)

    def curvature(i: int, j: int, base: int) -> Column:
        return (
            _coefficient("past", i, j) - _coefficient("past", j, base) + slope(i, base)
        )

    points = [{vertex: lit(1.0)} for vertex in range(3)]
    for i, base in combinations(range(3), 2):
        weight = try_divide(slope(i, base), curvature(i, i, base))
        points.append({i: weight, base: 1 - weight})
    a = curvature(0, 0, 2)
    b = curvature(0, 1, 2)
    c = curvature(1, 1, 2)
    w0 = try_divide(c * slope(0, 2) - b * slope(1, 2), a * c - b * b)
    w1 = try_divide(a * slope(1, 2) - b * slope(0, 2), a * c - b * b)
    points.append({0: w0, 1: w1, 2: 1 - w0 - w1})
    candidates = array(
        *(array(*(point.get(i, lit(0.0)) for i in range(3))) for point in points)
    )
    return when(col("past.n") > 0, candidates)
