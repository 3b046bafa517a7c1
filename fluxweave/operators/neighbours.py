"""Exact nearest neighbour search in low dimensions, without a cross join.

A k-d tree (Friedman, Bentley and Finkel 1977), built on a sample, partitions each pool's points
into cells. Each query searches its own cell first, then only the cells whose boundary is no further
away than its best match so far. The sample affects performance but not the results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxweave.functions.draws import random_uniform
from fluxweave.operators.array_rows import pack, unpack
from fluxweave.workspace import materialize

# Cell size grows to stay within this cell count, which bounds the samples and the broadcast trees.
_MAX_CELLS = 2**16
_SAMPLES_PER_CELL = 16

# Coordinates are clipped to this magnitude so their squares cannot overflow. NaN also maps to it.
_MAX_COORDINATE = 1e100
_BATCH_PAIRS = 2**16

# Tasks buffer this many rows, or (row, cell) pairs, to send fewer, larger query batches per cell.
_COALESCED_BATCH_ROWS = 2**18
_MAX_BUFFERED_PAIRS = 2**20
_ROUTING_BATCH_ROWS = 2**12

# Error bound for squared distances from matrix multiplication, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-13
_CELL_KEYS = ["pool", "cell"]

# The split axis and threshold of each internal node. Node k has children 2k + 1 and 2k + 2.
KDTree = tuple[np.ndarray, np.ndarray]
_SINGLE_CELL_TREE: KDTree = (np.zeros(0, int), np.zeros(0))


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    scales: np.ndarray,
    tolerance: float,
    cell_points: int = 512,
) -> DataFrame:
    """Return the ``distance`` from each query to the nearest point in its pool, if one exists.

    Both inputs have ``pool``, ``id``, ``era`` and a ``values`` array; ``queries`` is read twice.
    A query matches only points from its own era or earlier, with differences multiplied by
    ``scales[era]``. ``nearest_id`` is the lowest ID within ``tolerance`` of the minimum distance.
    """
    deduplicated = points.groupBy("pool", "era", "values").agg(F.min("id").alias("id"))
    points = materialize(deduplicated, "points")
    trees = points.sparkSession.sparkContext.broadcast(
        _build_kd_trees(points, scales[-1], cell_points)
    )

    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, batch in _split_by_pool(batches):
            cells = _assign_cells(
                trees.value.get(pool, _SINGLE_CELL_TREE), _to_arrays(batch)[-1]
            )
            yield batch.append_column("cell", pa.array(cells))

    def pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload = pack(*_to_arrays(batch.sort_by("id")))
            yield batch.select(_CELL_KEYS)[:1].append_column(
                "points", pa.array([payload])
            )

    by_cell = points.mapInArrow(
        add_cell_ids, f"{points.schema.toDDL()}, cell bigint"
    ).groupBy(_CELL_KEYS)
    cells = by_cell.applyInArrow(pack_points, "pool string, cell bigint, points binary")
    cells = materialize(cells, "cells")

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool, batch in _split_by_pool(batches):
            yield from _route_queries(
                pool, trees.value.get(pool, _SINGLE_CELL_TREE), batch, scales
            )

    def search(query_df: DataFrame) -> DataFrame:
        routed = query_df.mapInArrow(
            route_batches, "pool string, cell bigint, queries binary"
        )
        search_fn = partial(_search_cells, scales, tolerance)
        result_ddl = "distance double, nearest_id bigint"
        joined = routed.join(cells.hint("merge"), _CELL_KEYS)
        return materialize(
            joined.mapInArrow(search_fn, f"pool string, id bigint, {result_ddl}"),
            "found",
        )

    def compute_radii(matches: DataFrame) -> DataFrame:
        return matches.groupBy("pool", "id").agg(
            (F.min("distance") + tolerance).alias("reach")
        )

    same_cell_matches = search(queries)
    multi_cell_pools = materialize(
        cells.where("cell > 0").select("pool").distinct(), "divided"
    )
    pending, initial_matches = (
        df.join(multi_cell_pools, "pool", "semi") for df in (queries, same_cell_matches)
    )
    matches = same_cell_matches.unionByName(
        search(pending.join(compute_radii(initial_matches), ["pool", "id"], "left"))
    )
    ties = (
        matches.join(compute_radii(matches), ["pool", "id"])
        .where("distance <= reach")
        .groupBy("pool", "id")
    )
    return ties.agg(*(F.min(name).alias(name) for name in ("distance", "nearest_id")))


def _build_kd_trees(
    points: DataFrame, scale: np.ndarray, cell_points: int
) -> dict[str, KDTree]:
    """Build a k-d tree for each pool that needs more than one cell."""
    cell_points = max(cell_points, points.count() // _MAX_CELLS)
    sample = points.where(
        random_uniform(0, "cells", "pool", "id") * cell_points < _SAMPLES_PER_CELL
    )

    def build_tree(sampled: pa.Table) -> pa.Table:
        subsets = [_to_arrays(sampled)[-1]]
        axes = []
        thresholds = []
        for node in range(
            2 ** ((len(sampled) - 1) // _SAMPLES_PER_CELL).bit_length() - 1
        ):
            axes.append((subsets[node].std(axis=0) * scale).argmax())
            left, right = np.array_split(
                subsets[node][subsets[node][:, axes[-1]].argsort()], 2
            )
            thresholds.append((left[-1, axes[-1]] + right[0, axes[-1]]) / 2)
            subsets += [left, right]
            subsets[node] = None
        tree = pack(np.array(axes, int), np.array(thresholds))
        return pa.table({"pool": sampled["pool"][:1], "tree": [tree]})[: len(axes)]

    trees = sample.groupBy("pool").applyInArrow(build_tree, "pool string, tree binary")
    return {pool: tuple(unpack(tree)) for pool, tree in trees.collect()}


def _assign_cells(tree: KDTree, values: np.ndarray) -> np.ndarray:
    """Return the ID of the cell that contains each row."""
    (axes, thresholds), nodes = tree, np.zeros(len(values), np.int64)
    for _ in range(len(axes).bit_length()):
        nodes = (
            2 * nodes
            + 1
            + (values[np.arange(len(values)), axes[nodes]] > thresholds[nodes])
        )
    return nodes


def _cells_within_radius(
    tree: KDTree, values: np.ndarray, scales: np.ndarray, radii: np.ndarray
) -> tuple:
    """Return the (row, cell) pairs where the cell overlaps the row's search radius."""
    (axes, thresholds), rows = tree, np.arange(len(values))
    nodes = np.zeros_like(rows)
    gaps = np.zeros_like(values)
    for _ in range(len(axes).bit_length()):
        axis = axes[nodes]
        offset = values[rows, axis] - thresholds[nodes]
        far_gaps = gaps.copy()
        far_gaps[np.arange(len(rows)), axis] = (offset * scales[rows, axis]) ** 2
        crosses = np.sqrt(far_gaps.sum(axis=1)) <= radii[rows] * (1 + 1e-12)
        nodes = np.append(
            2 * nodes + 1 + (offset > 0), (2 * nodes + 2 - (offset > 0))[crosses]
        )
        rows = np.append(rows, rows[crosses])
        gaps = np.vstack([gaps, far_gaps[crosses]])
    return rows, nodes


def _route_queries(
    pool: str, tree: KDTree, queries: pa.RecordBatch, scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Group queries by target cell: their own or, given a ``reach`` radius, the others within it."""
    ids, eras, values = _to_arrays(queries)
    if "reach" in queries.column_names:
        radii = queries["reach"].fill_null(np.inf).to_numpy()
        pairs = _neighbour_cell_batches(tree, values, scales[eras], radii)
    else:
        radii, pairs = np.full(len(ids), np.inf), [
            (np.arange(len(ids)), _assign_cells(tree, values))
        ]
    for rows, cells in pairs:
        order = cells.argsort(kind="stable")
        cell_ids, group_starts = np.unique(cells[order], return_index=True)
        groups = np.split(rows[order], group_starts)[1:]
        packed = (
            pack(ids[group], eras[group], values[group], radii[group])
            for group in groups
        )
        columns = [
            pa.repeat(pool, len(cell_ids)),
            cell_ids,
            pa.array(packed, pa.binary()),
        ]
        yield pa.record_batch(columns, [*_CELL_KEYS, "queries"])


def _neighbour_cell_batches(
    tree: KDTree, values: np.ndarray, scales: np.ndarray, radii: np.ndarray
) -> Iterator[tuple]:
    """Yield bounded batches of ``_cells_within_radius`` pairs, excluding each row's own cell."""
    buffer, n_pairs = [], 0
    for start in range(0, len(values), _ROUTING_BATCH_ROWS):
        chunk = slice(start, start + _ROUTING_BATCH_ROWS)
        rows, cells = _cells_within_radius(
            tree, values[chunk], scales[chunk], radii[chunk]
        )
        is_other_cell = cells != _assign_cells(tree, values[chunk])[rows]
        buffer.append((start + rows[is_other_cell], cells[is_other_cell]))
        n_pairs += is_other_cell.sum()
        if n_pairs >= _MAX_BUFFERED_PAIRS or chunk.stop >= len(values):
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_pairs = [], 0


def _search_cells(
    scales: np.ndarray, tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's nearest neighbour candidates for the queries routed to it."""
    for batch in batches:
        record_indices, results = [], []
        for record_idx, record in enumerate(batch.to_pylist()):
            point_ids, point_eras, points = unpack(record["points"])
            ids, eras, values, radii = unpack(record["queries"])
            size = max(1, _BATCH_PAIRS // len(points))
            for chunk in (
                slice(start, start + size) for start in range(0, len(ids), size)
            ):
                rows, columns, distances = _find_candidate_pairs(
                    values[chunk],
                    eras[chunk],
                    radii[chunk],
                    points,
                    point_eras,
                    scales,
                    tolerance,
                )
                record_indices.append(np.full(len(rows), record_idx))
                results.append((ids[chunk][rows], distances, point_ids[columns]))
        if results:
            arrays = [
                batch["pool"].take(np.concatenate(record_indices)),
                *map(np.concatenate, zip(*results)),
            ]
            yield pa.record_batch(arrays, ["pool", "id", "distance", "nearest_id"])


def _find_candidate_pairs(
    values: np.ndarray,
    eras: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    point_eras: np.ndarray,
    scales: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, ...]:
    """Find in-radius points within ``tolerance`` of a query's nearest and closer than earlier ones.

    One matrix multiplication prunes nearly all pairs; remaining distances are summed term by term.
    """
    query_offsets = values - points[0]
    point_offsets = points - points[0]
    weights = scales[eras] ** 2
    sq_norms = (weights * query_offsets**2).sum(axis=1)
    sq_offsets = point_offsets**2
    approx = (
        np.hstack([-2 * weights * query_offsets, weights])
        @ np.hstack([point_offsets, sq_offsets]).T
    )
    future = np.flatnonzero(point_eras > eras.min())
    approx[:, future] = np.where(
        point_eras[future] > eras[:, None], np.inf, approx[:, future]
    )
    error = _ROUNDING_TOLERANCE * (sq_norms + weights @ sq_offsets.max(axis=0))
    cutoff = np.fmin(np.sqrt(approx.min(axis=1) + sq_norms + error) + tolerance, radii)
    pruned = (
        approx > (cutoff**2 * (1 + _ROUNDING_TOLERANCE) + error - sq_norms)[:, None]
    )
    rows, columns = np.divmod(np.flatnonzero(~pruned), len(points))

    sq_distances = np.where(point_eras[columns] > eras[rows], np.inf, 0)
    for term in (((values[rows] - points[columns]) * scales[eras[rows]]) ** 2).T:
        sq_distances += term
    # Compute a running minimum with one matrix row per query, padded with a leading infinity.
    distances = np.sqrt(sq_distances)
    positions = np.arange(len(rows)) - rows.searchsorted(rows)
    cummin = np.full((len(values), positions.max(initial=0) + 2), np.inf)
    cummin[rows, positions + 1] = distances
    cummin = np.minimum.accumulate(cummin, axis=1)
    mask = (distances < cummin[rows, positions]) & (
        distances <= cummin[rows, -1] + tolerance
    )
    return rows[mask], columns[mask], distances[mask]


def _split_by_pool(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in _coalesce_batches(batches):
        for pool, rows in (
            batch.select(["pool"]).to_pandas().groupby("pool").indices.items()
        ):
            yield pool, batch.take(rows)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _COALESCED_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _to_arrays(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Return the IDs, the eras and an (n_rows, n_features) matrix of clipped, finite values."""
    values = np.asarray(pc.list_flatten(batch["values"])).reshape(len(batch), -1)
    finite = np.fmax(np.fmin(values, _MAX_COORDINATE), -_MAX_COORDINATE)
    return np.asarray(batch["id"]), np.asarray(batch["era"], np.int64), finite
