"""Tests for the hyperplane LSH index: recall against an all-pairs comparison, and cost scaling."""

import math

import numpy as np
import pytest

from fluxweave.llm import queries
from fluxweave.llm.embedding_dedup import embedding_groups
from fluxweave.llm.hyperplanes import HyperplaneIndex
from tests.llm.corpus import make_texts_df
from tests.support import parallel_map

DIMS = 48


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(rng, n_pairs, cosine):
    base = normalize(rng.normal(size=(n_pairs, DIMS)))
    noise = rng.normal(size=(n_pairs, DIMS))
    orthogonal = normalize(noise - base * (base * noise).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("n_rows", [10**4, 10**7, 10**10])
def test_collision_rate_at_threshold_meets_target_recall_at_any_size(n_rows):
    index = HyperplaneIndex.sized(DIMS, n_rows, 0.9, recall=0.99)
    left_buckets, right_buckets = map(
        index.buckets, make_pairs_with_cosine(np.random.default_rng(1), 5_000, 0.9)
    )
    assert index.bits and index.chance(0.9) >= 0.99
    assert (left_buckets == right_buckets).any(axis=1).mean() == pytest.approx(
        index.chance(0.9), abs=0.005
    )


def test_candidate_pairs_grow_subquadratically():
    def count_candidates(n_rows):
        vectors = normalize(np.random.default_rng(2).normal(size=(n_rows, DIMS)))
        buckets = HyperplaneIndex.sized(DIMS, n_rows, 0.9, recall=0.99).buckets(vectors)
        return (np.bincount(buckets.ravel()) ** 2).sum()

    assert (
        count_candidates(160_000)
        < 2.7 * count_candidates(80_000)
        < 2.7**2 * count_candidates(40_000)
    )


@pytest.mark.parametrize(("cosine", "recall"), [(0.9, 1), (0, 0.99), (-1, 0.99)])
def test_uses_single_bucket_when_bucketing_would_lose_links_or_add_work(cosine, recall):
    index = HyperplaneIndex.sized(DIMS, 10**6, cosine, recall)
    assert index.buckets(np.eye(DIMS)).tolist() == [[0]] * DIMS


def test_indexed_links_have_high_recall_and_no_false_positives_or_duplicates(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=DIMS) + 0.03 * rng.normal(size=(600, DIMS))
    batches = [
        *make_pairs_with_cosine(rng, 1_500, 0.901),
        *make_pairs_with_cosine(rng, 1_000, 0.899),
        cluster,
        cluster[:50],
    ]
    vectors = np.concatenate(batches).astype(np.float32)
    unit_vectors = normalize(vectors.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    n_links = adjacency.sum(axis=1) - 1
    assert HyperplaneIndex.sized(DIMS, len(vectors), 0.9, 0.99).tables > 1

    embeddings_df = make_texts_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )

    def collect_groups(tile_rows):
        groups_df = embedding_groups(embeddings_df, 0.9, tile_rows, recall=0.99).drop(
            "embedding"
        )
        return groups_df.orderBy("vec_id").toPandas()

    actual, actual_small_tiles = parallel_map(collect_groups, [None, 700])
    assert actual.equals(actual_small_tiles) and actual.vec_id.tolist() == list(
        range(len(vectors))
    )
    assert (actual.n_links <= n_links).all() and (actual.n_links == n_links)[
        3_000:
    ].all()
    assert actual.n_links[:3_000].sum() > 0.98 * n_links[:3_000].sum()
    assert (actual.component_id == adjacency.argmax(axis=1))[
        actual.n_links == n_links
    ].all()


def test_query_finds_all_pairs_just_above_threshold(spark, tmp_path):
    vectors = np.concatenate(
        make_pairs_with_cosine(np.random.default_rng(4), 4_000, 0.9 + 1e-10)
    )
    embeddings_df = make_texts_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<double>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = queries.group_embeddings(spark, str(tmp_path)).toPandas()
    assert len(actual) == 8_000 and (actual.n_links == 1).all()
    assert (actual.component_id == actual.vec_id % 4_000).all()
