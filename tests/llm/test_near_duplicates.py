"""Test SimHash and embedding deduplication against brute-force pairwise comparison."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, shiftleft
from xxhash import xxh64_intdigest

from fluxweave.llm.components import MEMBERSHIP_SCHEMA, connected_components
from fluxweave.llm.embedding_dedup import embedding_groups
from fluxweave.llm.gray_index import GrayIndex, gray_rank
from fluxweave.llm.simhash_dedup import drop_near_duplicates, simhash_groups
from fluxweave.session import GROUP_ROWS_KEY
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    random_text,
    make_texts_df,
    split_words,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_component_labels(ids, adjacency):
    labels = np.array([math.inf if node_id is None else node_id for node_id in ids])
    adjacency = adjacency | np.eye(len(ids), dtype=bool)
    while (
        (min_labels := np.where(adjacency, labels, math.inf).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return [None if label == math.inf else int(label) for label in labels]


def reference_simhash(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_duplicate_rows():
    rng, rows = random.Random(6), []
    for cluster in range(3):
        words = random_text(rng, 300).split()
        for variant in range(70):
            words[rng.randrange(300)] = random_text(rng, 1)
            rows.append(
                (rng.randrange(10**6) * 1000 + 100 * cluster + variant, " ".join(words))
            )
    rows += [(n, random_text(rng, n)) for n in range(1, 30)] + [
        (50, random_text(rng, 5_000))
    ]
    rows += [
        (51, None),
        (52, ""),
        (53, "É A"),
        (54, "É  a"),
        (55, "é a"),
        (56, "b"),
        (56, "b"),
    ]
    return rows + [(56, "c"), (None, "b"), (None, "d")]


@pytest.mark.parametrize(("max_bits", "group_rows"), [(2, "200000"), (5, "25")])
def test_fingerprints_and_components_match_brute_force(
    spark, set_conf, max_bits, group_rows
):
    set_conf(GROUP_ROWS_KEY, group_rows)
    ids, fingerprints = zip(
        *((doc_id, reference_simhash(text)) for doc_id, text in near_duplicate_rows())
    )
    adjacency = np.array(
        [[(a ^ b).bit_count() <= max_bits for a in fingerprints] for b in fingerprints]
    )
    groups = simhash_groups(
        make_texts_df(spark, near_duplicate_rows()), max_bits=max_bits
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sort_rows(actual) == sort_rows(
        zip(ids, fingerprints, reference_component_labels(ids, adjacency))
    )


def test_keeps_one_document_per_group(spark):
    rows = [
        (4, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (None, "a b"),
        (None, "c"),
        (7, None),
        (8, ""),
    ]
    actual = drop_near_duplicates(make_texts_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows([(2, "A  B"), (None, "c"), (7, None)])


def test_original_texts_identify_trimmed_duplicates_without_false_matches(spark):
    original_rows = [(n, "a b\nc d") for n in (1, 3, None)] + [(2, "a b\nC D")] * 2
    original_rows += [(4, "gone\nby"), (5, "gone\nBY"), (8, None)]
    rows = [
        (1, "a b\nc d"),
        (2, "C D"),
        (3, "unrelated"),
        (5, "BY"),
        (6, "new"),
        (7, "NEW"),
    ]
    rows += [(8, None), (None, "a b")]
    actual = drop_near_duplicates(
        make_texts_df(spark, rows), originals=make_texts_df(spark, original_rows)
    ).collect()
    assert sort_rows(actual) == sort_rows(row for row in rows if row[0] not in (2, 7))
    assert (
        drop_near_duplicates(
            make_texts_df(spark, []), originals=make_texts_df(spark, original_rows)
        ).count()
        == 0
    )


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes_df = spark.range(256).select(shiftleft("id", 56).alias("code"))
    ordered = [
        row.code % 2**64 for row in codes_df.orderBy(gray_rank(col("code"))).collect()
    ]
    assert ordered[0] == 0
    assert {(a ^ b).bit_count() for a, b in zip(ordered, ordered[1:])} == {1}


@given(st.lists(st.integers(0, 1023), min_size=1, max_size=60), st.integers(0, 3))
def test_gray_index_matches_brute_force_hamming_search(values, max_bits):
    codes = np.array(values, np.uint64)
    actual = [
        p for i, j in GrayIndex(codes).search(codes, max_bits, 512) for p in zip(i, j)
    ]
    diff_bits = codes[:, None] ^ codes
    is_match = (np.bitwise_count(diff_bits) <= max_bits) & (diff_bits < 512)
    assert sorted(actual) == list(zip(*is_match.nonzero()))


def test_connected_components_of_path_and_star_graphs_with_small_tasks(spark, set_conf):
    set_conf(GROUP_ROWS_KEY, "300")
    path = random.Random(0).sample(range(400), 400)
    edges = [*zip(path, path[1:]), *((1_000, 1_001 + n) for n in range(300))]
    memberships = [(node, min(edge)) for edge in edges for node in edge]
    actual = dict(
        connected_components(
            make_texts_df(spark, memberships, MEMBERSHIP_SCHEMA)
        ).collect()
    )
    assert actual == {node: 0 if node < 400 else 1_000 for node, _ in memberships}


@pytest.mark.parametrize(("dims", "tile_rows"), [(3, 40), (24, 700)])
def test_embedding_groups_match_brute_force(spark, dims, tile_rows):
    rng = np.random.default_rng(dims)
    threshold = 0.9 if dims > 3 else 0.995
    vectors = rng.normal(size=(40, dims))[rng.zipf(1.4, 900) % 40]
    vectors += 0.33 * rng.normal(size=vectors.shape)
    vectors = np.concatenate(
        [vectors, vectors[:30], vectors[:30] * 3, vectors[[0] * 100]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = reference_component_labels(ids, adjacency)

    vectors_df = make_texts_df(spark, zip(ids, vectors.tolist()), VECTORS_SCHEMA)
    actual = (
        embedding_groups(vectors_df, threshold, tile_rows).drop("embedding").collect()
    )
    is_kept = [
        vec_id == component_id for vec_id, component_id in zip(ids, component_ids)
    ]
    assert sorted(map(tuple, actual)) == sorted(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, is_kept)
    )


def test_embedding_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (None, [1.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(23, [-1.0, 0.0]), (23, [-1.0, 0.0]), *enumerate(invalid_vectors)]
    rows += [(30, [1.0] + [0.0] * 2_999 + [9.0]), (31, [-1.0] + [0.0] * 2_999 + [9.0])]
    actual = (
        embedding_groups(make_texts_df(spark, rows, VECTORS_SCHEMA))
        .drop("embedding")
        .collect()
    )
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
    ]
    expected += [(23, 1, 23, True)] * 2 + [
        (n, 0, n, True) for n in range(len(invalid_vectors))
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_and_extra_columns(spark):
    assert simhash_groups(make_texts_df(spark, [])).count() == 0
    assert embedding_groups(make_texts_df(spark, [], VECTORS_SCHEMA)).count() == 0
    assert_passes_columns_through(
        simhash_groups, make_texts_df(spark, [(1, "a"), (2, "a")])
    )
    assert_passes_columns_through(
        embedding_groups, make_texts_df(spark, [(1, [1.0]), (2, [1.0])], VECTORS_SCHEMA)
    )
