"""Test nearest neighbour search against a brute-force pairwise comparison."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fluxweave.operators import neighbours
from fluxweave.operators.neighbours import nearest_neighbours


@pytest.mark.parametrize("cell_points", [8, 10_000])
def test_partitioned_search_matches_brute_force_including_ties(spark, cell_points):
    rng = np.random.default_rng(0)

    def make_points(n, pools, eras):
        # Create ties by using integer coordinates and placing a third of the rows on one point.
        values = np.column_stack([rng.integers(-4, 5, (n, 2)), rng.normal(size=n)])
        values[: n // 3] = 0
        keys = {"pool": rng.choice(pools, n), "era": rng.choice(eras, n)}
        return pd.DataFrame(
            keys | {"id": rng.permutation(n), "values": values.tolist()}
        )

    points = make_points(3_000, [*"aaaab"], [1, 2, 3])
    queries = make_points(400, [*"aabc"], [0, 1, 2, 3])
    points.loc[points.tail(2).index, "era"] = 0
    scales = np.array([[1, 1, 1], [0.5, 3, 0], [0, 0, 0], [1, 0.1, 7]])
    expected = []
    for pool, era, query_id, values in queries.itertuples(index=False):
        if len(candidates := points[(points.pool == pool) & (points.era <= era)]):
            distances = np.linalg.norm(
                (np.stack(candidates["values"]) - values) * scales[era], axis=1
            )
            nearest_id = candidates.id[distances <= distances.min() + 1e-3].min()
            expected.append(
                (pool, query_id, pytest.approx(distances.min()), nearest_id)
            )

    input_dfs = (spark.createDataFrame(pdf) for pdf in (queries, points))
    result_df = nearest_neighbours(
        *input_dfs, scales, tolerance=1e-3, cell_points=cell_points
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_small_query_batches_are_combined_per_pool():
    batches = (pa.record_batch({"pool": ["a", "b"], "id": [n, n]}) for n in range(50))
    actual = [
        (pool, group["id"].to_pylist())
        for pool, group in neighbours._split_by_pool(batches)
    ]
    assert actual == [("a", list(range(50))), ("b", list(range(50)))]


@pytest.mark.parametrize("far", [1e3, 1e9, 1e100])
def test_distant_outlier_does_not_reduce_distance_precision(far):
    points = np.array([[far, 0], [2e-6, 0], [1e-6, 0], [3e-6, 0]])
    eras = np.zeros(4, int)
    query = np.zeros((1, 2)), eras[:1], np.array([np.inf])
    _, point_indices, distances = neighbours._find_candidate_pairs(
        *query, points, eras, np.ones((1, 2)), 1e-9
    )
    assert (point_indices.tolist(), distances.tolist()) == ([2], [pytest.approx(1e-6)])
