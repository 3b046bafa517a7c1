"""Tests for the vectorized regression tree operations, using brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluxweave.operators import trees
from fluxweave.operators.forest_tasks import (
    LABEL_STEPS,
    ORIGINAL,
    TrainingSetMetadata,
    ModelReplicate,
    RowBlock,
    PredictionAccumulator,
    TrainingBlock,
)
from fluxweave.operators.multinomial import RUN_ROWS, draw_counts

SHAPE = trees.TreeParams(
    3, trees=7, max_depth=5, features_per_split=2, min_leaf_rows=2, bins=16
)


def grow(features, labels, **overrides):
    """Train a forest and return it with its fitted values and a prediction function."""
    params = SHAPE._replace(**overrides)
    rows = RowBlock(0, labels, features.T.astype(np.float32))
    metadata = TrainingSetMetadata.around([rows.outline(len(labels))], params.bins)
    block = TrainingBlock(
        rows, metadata, ModelReplicate(1, len(labels), ORIGINAL), params
    )
    forest = [tree_batch for _, tree_batch in block.grow()]

    def predict_binned(bins):
        accumulator = PredictionAccumulator(bins, [params.max_depth])
        for tree_batch in forest:
            accumulator.add(tree_batch)
        return np.interp(
            accumulator.means()[0], [0, LABEL_STEPS], metadata[:2], -np.inf, np.inf
        )

    def predict(new_features):
        return predict_binned(
            trees.pack_bins(new_features.T.astype(np.float32), metadata.cuts)
        )

    return forest, predict_binned(block.bins), predict


def brute_force_fit(features, labels, depth, min_leaf_rows):
    fitted = np.full(len(labels), labels.mean())
    splits = [
        column <= value
        for column in features.T
        for value in np.unique(column)
        if min_leaf_rows <= (column <= value).sum() <= len(labels) - min_leaf_rows
    ]
    if depth and splits:
        best = min(
            splits,
            key=lambda left: sum(labels[m].var() * m.sum() for m in (left, ~left)),
        )
        for mask in (best, ~best):
            fitted[mask] = brute_force_fit(
                features[mask], labels[mask], depth - 1, min_leaf_rows
            )
    return fitted


@pytest.mark.parametrize(("depth", "min_leaf_rows"), [(1, 1), (4, 5), (30, 1), (30, 8)])
def test_tree_splits_match_exhaustive_search(monkeypatch, depth, min_leaf_rows):
    monkeypatch.setattr(
        trees, "bag_weights", lambda seeds, *args: np.ones((len(seeds), 300))
    )
    rng = np.random.default_rng(depth)
    features = rng.integers(12, size=(300, 3)).astype(float)
    labels = np.sin(features[:, 0]) + features[:, 1] / 5 + rng.normal(size=300)
    params = {"trees": 2, "features_per_split": 3, "max_depth": depth}
    *_, predict = grow(features, labels, min_leaf_rows=min_leaf_rows, **params)
    expected = brute_force_fit(features, labels, depth, min_leaf_rows)
    # Labels and means are each quantized in steps of 2**-26 of the label range.
    np.testing.assert_allclose(predict(features), expected, atol=np.ptp(labels) / 2**26)


numbers = st.one_of(st.integers(-2, 2).map(float), st.floats(-1e6, 1e6))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(numbers, numbers, numbers, numbers), min_size=1, max_size=60))
def test_predictions_match_fitted_values_and_stay_within_label_range(rows):
    features = np.array(rows)[:, :-1]
    labels = np.array(rows)[:, -1]
    _, fitted, predict = grow(features, labels)
    assert predict(features).tolist() == fitted.tolist()
    out_of_sample = predict(np.vstack([-features, [np.inf, -np.inf, np.nan]]))
    assert labels.min() <= out_of_sample.min() and out_of_sample.max() <= labels.max()


def test_batch_predictions_match_single_row_predictions():
    features = np.random.default_rng(0).normal(size=(700, 3))
    *_, predict = grow(features, features.sum(axis=1), trees=200)
    assert predict(features).tolist() == [predict(row[None])[0] for row in features]


def test_nodes_at_same_depth_sample_features_independently():
    features = np.random.default_rng(0).normal(size=(700, 3))
    (tree,), *_ = grow(features, features.sum(axis=1), trees=1, features_per_split=1)
    nodes = np.array([0])
    for _ in range(4):
        nodes = tree.child[nodes[tree.rule[nodes] > 0]]
        nodes = np.concatenate([nodes, nodes + 1])
    assert {int(rule).bit_length() // 9 for rule in tree.rule[nodes] if rule} == {
        0,
        1,
        2,
    }


def test_bag_weights_have_poisson_moments_and_are_uncorrelated_across_trees():
    seeds = trees.lots(np.array([3]), np.arange(20_002))
    row_counts = np.arange(20_000) % 2 * 3 + 1
    weights = trees.bag_weights(
        seeds[:2], seeds[2:], row_counts, trees.poisson_table(4)
    )
    for count in (1, 4):
        samples = weights[:, row_counts == count]
        assert (samples.mean(), samples.var()) == pytest.approx(
            (count, count), rel=0.05
        )
        assert abs(np.corrcoef(samples)[0, 1]) < 0.04


def test_fully_grown_tree_splits_every_node_with_more_than_five_samples():
    rng = np.random.default_rng(0)
    rows = RowBlock(
        0, rng.normal(size=200), rng.normal(size=(3, 200)).astype(np.float32)
    )
    params = SHAPE._replace(
        max_depth=999, min_leaf_rows=1, min_split_rows=6, exact_bags=True
    )
    metadata = TrainingSetMetadata.around([rows.outline(200)], 256)
    model = ModelReplicate(1, 200, ORIGINAL)
    block = TrainingBlock(rows, metadata, model, params._replace(bins=256))
    ((_, tree_batch),) = block.grow()
    bag_weights = block.bags(tree_batch.roots, slice(0, 200))
    assert set(bag_weights.sum(axis=1)) == {200}

    nodes, depths = tree_batch.roots[:, None].repeat(200, axis=1), 0
    for _ in range(tree_batch.levels + 1):
        sample_counts = np.bincount(nodes.ravel(), bag_weights.ravel())[nodes]
        next_nodes = trees.descend(tree_batch, nodes, block.bins)
        assert ((next_nodes != nodes) == (sample_counts > 5)).all()
        nodes, depths = next_nodes, depths + (next_nodes != nodes)
    expected = depths.max(axis=1), [len(set(leaf_ids)) for leaf_ids in nodes]
    np.testing.assert_equal(trees.depths_and_leaves(tree_batch), expected)


@settings(deadline=None, database=None)
@given(st.integers(-(2**63), 2**63 - 1), st.integers(1, 9 * RUN_ROWS), st.data())
def test_counts_for_any_row_range_match_full_resample(seed, n, data):
    _, full_counts = draw_counts(seed, n, 0, n)
    start, stop = sorted(data.draw(st.tuples(st.integers(0, n), st.integers(0, n))))
    prefix_sum, counts = draw_counts(seed, n, start, stop)
    assert (len(full_counts), full_counts.sum(), prefix_sum) == (
        n,
        n,
        full_counts[:start].sum(),
    )
    assert counts.tolist() == full_counts[start:stop].tolist()


def test_counts_remain_multinomial_across_recursive_splits():
    n = 5 * RUN_ROWS + 3
    counts = np.array([draw_counts(seed, n, 0, n)[1] for seed in range(300)])
    frequencies = np.bincount(counts.ravel())[:4] / counts.size
    assert frequencies == pytest.approx(np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.001)
    for cut in (n // 2, n // 7):
        assert counts[:, :cut].sum(axis=1).var() == pytest.approx(
            cut * (1 - cut / n), rel=0.25
        )


def test_row_range_counts_do_not_materialize_full_resample():
    prefix_sum, counts = draw_counts(1, 10**12, 7 * 10**11, 7 * 10**11 + 10_000)
    assert (prefix_sum / 10**11, counts.mean()) == pytest.approx((7, 1), rel=0.05)
