"""Near-duplicate detection for embeddings using tiled comparisons along principal axes.

Unit vectors are rotated so that their leading coordinates account for most of their norm. Dot
products between two tiles are accumulated a few coordinates at a time. The remaining coordinates
contribute at most the product of their norms, so pairs that cannot reach the threshold are pruned.

A tile is one bucket of an LSH index (``hyperplanes``). Oversized buckets are sorted along the
leading axes and split into tiles, and two tiles are compared if their bounding boxes are close, so
no link within a bucket is missed. An exact search puts all vectors in one bucket. If they have no
dominant directions, every pair of tiles is then compared, at a cost quadratic in the vector count.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fluxweave.llm.components import connected_components, union_roots
from fluxweave.llm.hyperplanes import HyperplaneIndex
from fluxweave.llm.rows import PassthroughColumns
from fluxweave.operators.ordering import number_rows
from fluxweave.session import default_partition_count
from fluxweave.workspace import materialize_with_cleanup, materialize

_LINK_RESULT_SCHEMA = "node bigint, root bigint, n_links bigint"
_MEMBER = ("bucket", "tile", "node", "weight", "vector")
_BOUNDING_BOX_AXES = 8
_PRUNING_STEPS = 4
_BLOCK_ROWS = 512
_TILE_BYTES = 4_000_000

# Only this many coordinates are rotated, which caps the broadcast axes matrix at 34 MB.
_MAX_AXES = 2048

# All bounds are relaxed by this amount so that rounding in the rotation never prunes a true link.
_TOLERANCE = 1e-9


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    tile_rows: int | None = None,
    recall: float = 1,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Adds ``n_links`` (number of other rows linked directly), ``component_id`` (smallest ``vec_id``
    in the connected component) and ``kept`` (whether that id is the row's own). A pair exactly at
    the threshold is found with probability at least ``recall``, and more similar pairs with higher
    probability. Every row is indexed, pairs below the threshold are never linked, and results are
    deterministic. At a threshold of 0.9, any recall below 1 costs about O(n^1.25) for n
    well-spread vectors.

    Null, empty and zero vectors, and vectors with null or non-finite values, are never linked, nor
    are vectors of different dimensions. Long vectors are not truncated. Duplicate rows are linked
    to each other. Null ids are ignored when selecting the smallest id. Empty input gives empty
    output. ``tile_rows`` does not affect the result; the default tile size is a few megabytes.
    """
    if not (-1 <= threshold <= 1 and 0 < recall <= 1):
        raise ValueError(
            "threshold must lie between -1 and 1, and recall above 0 and up to 1"
        )
    spark = embeddings.sparkSession
    passthrough = PassthroughColumns(embeddings, "vec_id", "embedding")
    # Vectors are shuffled in their input precision; all arithmetic is in double precision.
    vector_type = (
        "array<float>"
        if ("embedding", "array<float>") in embeddings.dtypes
        else "array<double>"
    )
    vector = _sanitize_vector(col("embedding").cast("array<double>")).cast(vector_type)
    rows_df = passthrough.rows.withColumn("vector", vector)
    hash_cols = {"high": xxhash64("vector"), "low": xxhash64(lit(1), "vector")}

    # Deduplicate vectors so each is compared once, as a single node weighted by its row count.
    vectors_df = rows_df.where(col("vector").isNotNull()).groupBy("vector")
    vectors_df = vectors_df.agg(
        count("*").alias("weight"), F.min("vec_id").alias("first")
    )
    vectors_df = vectors_df.withColumns(
        {"node": monotonically_increasing_id(), **hash_cols}
    )
    vectors_df = materialize(vectors_df, "vectors")

    def find_all_links() -> DataFrame:
        dim_counts = (
            vectors_df.groupBy(size("vector")).count().where(col("count") > 1).collect()
        )
        indexes = (
            HyperplaneIndex.sized(dims, n, threshold, recall) for dims, n in dim_counts
        )
        link_dfs = [
            _find_similarity_links(vectors_df, index, threshold, tile_rows)
            for index in indexes
        ]
        return (
            reduce(DataFrame.unionByName, link_dfs)
            if link_dfs
            else spark.createDataFrame([], _LINK_RESULT_SCHEMA)
        )

    links_df = materialize_with_cleanup(spark, find_all_links, "links")
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = degrees_df.join(
        connected_components(links_df.select("node", "root")), "node"
    )
    nodes_df = vectors_df.join(components_df, "node", "left").select(
        *hash_cols,
        "first",
        (col("weight") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    nodes_df = materialize(nodes_df, "nodes")
    min_ids_df = materialize(
        nodes_df.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    component_id = coalesce("leader", "vec_id")
    return passthrough.result(
        rows_df.withColumns(hash_cols).join(
            nodes_df.join(min_ids_df, "component"), list(hash_cols), "left"
        ),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("vec_id")),
    )


def _sanitize_vector(vector: Column) -> Column:
    """Replace -0.0 with 0.0 in a finite, nonzero vector; return null for any other vector."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    canonical = transform(vector, lambda value: value + 0.0)
    return when(is_finite & exists(vector, lambda value: value != 0), canonical)


def _find_similarity_links(
    vectors_df: DataFrame,
    index: HyperplaneIndex,
    threshold: float,
    tile_rows: int | None,
) -> DataFrame:
    """Return each linked ``node`` with its ``n_links`` and local ``root``, per tile pair."""
    spark = vectors_df.sparkSession
    same_dim_df = vectors_df.where(size("vector") == index.dims)
    axes = spark.sparkContext.broadcast(
        _compute_principal_axes(same_dim_df, min(index.dims, _MAX_AXES))
    )
    tile_rows = tile_rows or max(_BLOCK_ROWS, _TILE_BYTES // (8 * index.dims))

    @arrow_udf("array<bigint>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        return _to_list_array(index.buckets(_to_scaled_matrix(vectors)))

    @arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        return _to_list_array(
            _normalize_rows(_to_scaled_matrix(vectors))[:, :_MAX_AXES]
            @ axes.value[:, :_BOUNDING_BOX_AXES]
        )

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        return _compare_tiles(table, index, axes.value, threshold)

    bucketed_df = same_dim_df.select(
        "node", "weight", "vector", explode(assign_buckets("vector")).alias("bucket")
    )
    oversized_df = bucketed_df.groupBy("bucket").count().where(col("count") > tile_rows)
    oversized_df = materialize(oversized_df.select("bucket"), "crowded")
    single_tile_df = bucketed_df.withColumns(
        dict.fromkeys(("tile", "left", "right"), lit(0))
    )
    candidates_df = single_tile_df.join(oversized_df, "bucket", "left_anti")
    if not oversized_df.isEmpty():
        projected_df = bucketed_df.join(oversized_df, "bucket", "left_semi").withColumn(
            "point", project_vectors("vector")
        )
        radius = math.sqrt(2 - 2 * threshold + _TOLERANCE)
        candidates_df = candidates_df.unionByName(
            _assign_tiles(
                projected_df, min(index.dims, _BOUNDING_BOX_AXES), radius, tile_rows
            )
        )
    group_keys = ("bucket", "left", "right")
    return (
        candidates_df.repartition(default_partition_count(spark), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(compare_tile_pair, _LINK_RESULT_SCHEMA)
    )


def _assign_tiles(
    projected_df: DataFrame, n_axes: int, radius: float, tile_rows: int
) -> DataFrame:
    """Split buckets into tiles and replicate each row for every candidate pair with its tile."""
    # Sorting by grid cells of width ``radius`` keeps each tile narrow along several axes.
    cell = transform("point", lambda value: floor(value / radius))
    numbered_df = number_rows(
        projected_df.withColumn("cell", cell), [], ["bucket", "cell", "node"]
    )
    tile = floor((col("position") - 1) / tile_rows)
    tiled_df = materialize(numbered_df.withColumn("tile", tile), "tiles")
    tile_pairs_df = _find_candidate_tile_pairs(tiled_df, n_axes, radius).withColumn(
        "tile", explode(array_distinct(array("left", "right")))
    )
    return tiled_df.select(*_MEMBER).join(
        tile_pairs_df.hint("merge"), ["bucket", "tile"]
    )


def _compute_principal_axes(vectors_df: DataFrame, dims: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending eigenvalue."""

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            unit_vectors = _normalize_rows(_to_scaled_matrix(batch["vector"]))[:, :dims]
            total += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": cells, "moment": total.ravel()[cells]})

    partial_df = vectors_df.select("vector").mapInArrow(
        compute_second_moments, "cell bigint, moment double"
    )
    cells, sums = partial_df.groupBy("cell").sum("moment").toArrow().columns
    moments = np.zeros(dims * dims)
    moments[cells] = sums
    return np.ascontiguousarray(
        np.linalg.eigh(moments.reshape(dims, dims)).eigenvectors[:, ::-1]
    )


def _find_candidate_tile_pairs(
    tiled_df: DataFrame, n_axes: int, radius: float
) -> DataFrame:
    """Find each bucket's tile pairs ``left`` <= ``right`` with bounding boxes within ``radius``."""
    coordinates = [col("point")[axis] for axis in range(n_axes)]
    boxes_df = tiled_df.groupBy("bucket", "tile").agg(
        array(*map(F.min, coordinates)).alias("low"),
        array(*map(F.max, coordinates)).alias("high"),
    )
    first_band, last_band = (
        floor(col(corner)[0] / radius) for corner in ("low", "high")
    )
    box = struct("tile", "low", "high")
    probe_band = explode(sequence(first_band, last_band + 1))
    left_df = boxes_df.select("bucket", box.alias("a"), probe_band.alias("band"))
    right_df = boxes_df.select("bucket", box.alias("b"), first_band.alias("band"))
    pairs_df = left_df.join(right_df, ["bucket", "band"])
    squared_distance = sum(
        F.pow(greatest(col(low)[axis] - col(high)[axis], lit(0)), 2)
        for low, high in (("a.low", "b.high"), ("b.low", "a.high"))
        for axis in range(n_axes)
    )
    pairs_df = pairs_df.where(
        (col("a.tile") <= col("b.tile")) & (squared_distance <= radius**2)
    )
    return pairs_df.select(
        "bucket", col("a.tile").alias("left"), col("b.tile").alias("right")
    )


class _VectorBlock(NamedTuple):
    """A block of tile rows: row indices, rotated vectors, and residual norms per pruning step."""

    rows: np.ndarray
    rotated: np.ndarray
    rests: np.ndarray


def _compare_tiles(
    table: pa.Table, index: HyperplaneIndex, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Compute link counts and roots between two tiles, or within one, without storing the links.

    A pair that collides in several hash tables is counted only in the first.
    """
    table = table.sort_by("node")
    nodes, weights, tiles = (
        table[name].to_numpy() for name in ("node", "weight", "tile")
    )
    vectors = _to_scaled_matrix(table["vector"].combine_chunks())
    earlier_buckets = index.earlier_buckets(vectors, table["bucket"][0].as_py())
    rotated = _normalize_rows(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    rotated[:, : len(axes)] = rotated[:, : len(axes)] @ axes
    steps = list(
        pairwise(
            np.unique(np.linspace(0, vectors.shape[1], _PRUNING_STEPS + 1).astype(int))
        )
    )
    residual_norms = np.array(
        [np.linalg.norm(rotated[:, stop:], axis=1) for _, stop in steps]
    )

    def split_into_blocks(tile: int) -> list[_VectorBlock]:
        row_idx = np.flatnonzero(tiles == tile)
        chunks = np.split(row_idx, range(_BLOCK_ROWS, len(row_idx), _BLOCK_ROWS))
        return [
            _VectorBlock(chunk, rotated[chunk], residual_norms[:, chunk])
            for chunk in chunks
        ]

    is_same_tile = tiles.min() == tiles.max()
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in product(
        split_into_blocks(tiles.min()), split_into_blocks(tiles.max())
    ):
        if is_same_tile and left.rows[0] > right.rows[0]:
            continue
        i, j = _find_candidate_rows(left, right, steps, threshold - _TOLERANCE)
        is_linked = (
            vectors[i] @ vectors[j].T / np.outer(norms[i], norms[j]) >= threshold
        )
        if is_same_tile:
            is_linked &= i[:, None] < j
        for buckets in earlier_buckets:
            is_linked &= buckets[i, None] != buckets[j]
        n_links[i] += is_linked @ weights[j]
        n_links[j] += weights[i] @ is_linked
        left_idx, right_idx = is_linked.nonzero()
        union_roots(roots, i[left_idx], j[right_idx])
    columns = {"node": nodes, "root": nodes[roots], "n_links": n_links}
    return pa.table({name: values[n_links > 0] for name, values in columns.items()})


def _find_candidate_rows(
    left: _VectorBlock,
    right: _VectorBlock,
    steps: list[tuple[int, int]],
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's rows that are in a pair not pruned by the cosine upper bounds.

    Bounds are computed in single precision and relaxed by more than the worst-case rounding error.
    """
    i, j = np.arange(len(left.rows)), np.arange(len(right.rows))
    for step, (_, stop) in enumerate(steps):
        # Append the residual norm as an extra coordinate so one matrix product gives the bounds.
        left_matrix, right_matrix = (
            np.hstack(
                [block.rotated[idx, :stop], block.rests[step, idx, None]],
                dtype=np.float32,
            )
            for block, idx in ((left, i), (right, j))
        )
        is_candidate = (
            left_matrix @ right_matrix.T
            >= min_similarity - (stop + 4) * np.finfo(np.float32).eps
        )
        if left.rows[0] == right.rows[0]:
            is_candidate &= i[:, None] != j
        i, j = i[is_candidate.any(axis=1)], j[is_candidate.any(axis=0)]
        if not len(i):
            break
    return left.rows[i], right.rows[j]


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
