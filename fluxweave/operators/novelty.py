"""Measure how far forecast inputs are from the training data, since forests cannot extrapolate."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    var_pop,
    when,
)

from fluxweave.config import FEATURES, TOLERANCE
from fluxweave.operators.features import INPUT_KEYS, filter_before_origin
from fluxweave.operators.neighbours import nearest_neighbours
from fluxweave.workspace import materialize

_POOLED = "all"


def input_novelty(
    inputs: DataFrame, labelled: DataFrame, cell_points: int = 512
) -> DataFrame:
    """Return each input's distance to the nearest labelled row before its origin, or null if none.

    ``pooled_distance`` searches all sites and ``site_distance`` only the input's site. Both scale
    each feature by its standard deviation over all rows before the origin and ignore features
    without variance. ``nearest_row_id`` is the nearest row across sites; ties go to the lowest ID.
    """
    inputs = materialize(
        inputs.withColumn("id", monotonically_increasing_id()), "inputs"
    )
    origins = sorted(
        day for (day,) in inputs.select("origin").distinct().collect()
    ) or [date.max]
    train = filter_before_origin(labelled, origins[-1]).withColumn(
        "era", _count_origins_up_to("date", origins)
    )
    train = materialize(train.withColumnRenamed("row_id", "id"), "known")
    queries = inputs.withColumn("era", _count_origins_up_to("origin", origins) - 1)

    pools = explode(array(lit(_POOLED), concat(lit("site "), "site_id"))).alias("pool")
    columns = ("id", "era", pools, array(*FEATURES).alias("values"))
    scales = _feature_scales(train, len(origins))
    matches = nearest_neighbours(
        queries.select(*columns), train.select(*columns), scales, TOLERANCE, cell_points
    )
    is_pooled = F.col("pool") == _POOLED
    results = {
        "pooled_distance": when(is_pooled, F.col("distance")),
        "nearest_row_id": when(is_pooled, F.col("nearest_id")),
        "site_distance": when(~is_pooled, F.col("distance")),
    }
    by_input = matches.groupBy("id").agg(
        *(F.min(col).alias(name) for name, col in results.items())
    )
    return inputs.join(by_input, "id", "left").select(*INPUT_KEYS, *results)


def _count_origins_up_to(date_col: str, origins: list[date]) -> Column:
    return size(F.filter(lit(origins), lambda origin: origin <= F.col(date_col)))


def _feature_scales(train: DataFrame, n_origins: int) -> np.ndarray:
    """Return each feature's 1 / stddev over the eras up to each origin, or 0 without variance."""
    moments = (array(*map(aggregate, FEATURES)) for aggregate in (avg, var_pop))
    era_stats = train.groupBy("era").agg(count("*"), *moments).collect()
    scales = np.zeros((n_origins, len(FEATURES)))
    for origin_idx, origin_scales in enumerate(scales):
        if prior_stats := [row[1:] for row in era_stats if row.era <= origin_idx]:
            counts, means, variances = map(np.array, zip(*prior_stats))
            with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
                mean_offsets = means - counts @ means / counts.sum()
                stddevs = np.sqrt(
                    counts @ (variances + mean_offsets**2) / (counts.sum() - 1)
                )
            np.divide(1, stddevs, out=origin_scales, where=stddevs >= TOLERANCE)
    return scales
