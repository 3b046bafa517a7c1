"""Generalized suffix array construction and repeat detection on DataFrames.

The input has one row per symbol, with its ``POSITION_KEY``, the ``symbol`` (a non-negative integer)
and ``stop``, the end position of its sequence. A document may contain several sequences.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fluxweave.llm.rows import DOCUMENT_KEY
from fluxweave.operators.ordering import number_rows
from fluxweave.session import group_row_limit, default_partition_count
from fluxweave.workspace import materialize

POSITION_KEY = (*DOCUMENT_KEY, "position")

_SEQUENCE_KEY = (*DOCUMENT_KEY, "stop")
_TRAVERSAL_SCHEMA = "slot bigint, doc bigint, variant bigint, position int, lcp int, match int, open boolean"

# Merge fan-in: unresolved suffixes from this many adjacent blocks are traversed as one block.
_MERGED_BLOCKS = 64


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank all suffixes by prefix doubling (Manber and Myers 1993).

    Each suffix is returned with its ``length`` and ``ranks``: the ranks of its first 1, 2, 4, ...
    symbols, up to the first rank shared only by identical suffixes. Sorting by ``ranks`` gives the
    suffix order. A sequence is dropped from the loop once all of its suffixes are resolved.
    """
    sequence_window = Window.partitionBy(*_SEQUENCE_KEY).orderBy("position")
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length = col("stop") - col("position")
    is_resolved = col("settled")
    digest = bit_xor(xxhash64("symbol", length)).over(full_window)
    suffixes = symbols.withColumns(
        {"digest": digest, "ranks": array("symbol"), "settled": lit(False)}
    )
    suffixes = suffixes.withColumnRenamed("symbol", "rank")
    prefix_length = 1
    finished = []
    while True:
        next_rank = lead("rank", prefix_length, -1).over(sequence_window)
        is_done = F.min(is_resolved).over(full_window)
        suffixes = materialize(
            suffixes.withColumns({"next": next_rank, "done": is_done}), "suffixes"
        )
        finished.append(
            suffixes.where("done").select(
                *POSITION_KEY, "stop", length.alias("length"), "ranks"
            )
        )
        suffixes = suffixes.where(~col("done"))
        if suffixes.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        prefix_length = 2 * prefix_length
        extended_ranks = array_append("ranks", col("name"))
        suffixes = suffixes.join(
            _rank_pairs(suffixes).hint("merge"), ["rank", "next"]
        ).select(
            *POSITION_KEY,
            "stop",
            "digest",
            col("name").alias("rank"),
            when(is_resolved, col("ranks")).otherwise(extended_ranks).alias("ranks"),
            (is_resolved | col("alike") | (length < prefix_length)).alias("settled"),
        )


def _rank_pairs(suffixes: DataFrame) -> DataFrame:
    """Assign an increasing new rank, ``name``, to each distinct pair of ranks.

    ``alike`` is true if all of a pair's suffixes start at the same offset in identical sequences.
    A passage that is always duplicated in full thus resolves in a few passes, whatever its length.
    """
    length = col("stop") - col("position")
    all_identical = (F.min("digest") == F.max("digest")) & (
        F.min(length) == F.max(length)
    )
    pairs = suffixes.groupBy("rank", "next").agg(all_identical.alias("alike"))
    return pairs.orderBy("rank", "next").withColumn(
        "name", monotonically_increasing_id()
    )


def suffix_array(suffixes: DataFrame) -> DataFrame:
    """Deduplicate the ranked suffixes and assign each a ``slot``, its index in sorted order.

    ``POSITION_KEY`` identifies the earliest occurrence, and ``lcp`` is the length of the longest
    common prefix (LCP) with the suffix in the previous slot.
    """
    earliest = F.min(struct(*POSITION_KEY, "length")).alias("earliest")
    distinct = suffixes.groupBy("ranks").agg(earliest).select("ranks", "earliest.*")
    slots = materialize(number_rows(distinct, [], ["ranks"], "slot"), "slots")
    predecessors = slots.select(
        (col("slot") + 1).alias("slot"), struct("*").alias("below")
    )
    with_lcp = _with_lcp(
        slots.join(predecessors, "slot", "left"), _build_sequence_arrays(suffixes)
    )
    return materialize(
        with_lcp.select("slot", "ranks", *POSITION_KEY, "lcp"), "suffix_array"
    )


def _build_sequence_arrays(suffixes: DataFrame) -> DataFrame:
    """Collect each ``sequence`` into an ordered array of ``symbols``."""
    sorted_symbols = sort_array(
        collect_list(struct("position", col("ranks")[0].alias("symbol")))
    )
    by_sequence = suffixes.groupBy(struct(*_SEQUENCE_KEY).alias("sequence"))
    return by_sequence.agg(sorted_symbols["symbol"].alias("symbols"))


def _with_lcp(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add the ``lcp`` between each suffix and its predecessor, ``below``.

    Matching ranks bound the LCP to within a factor of two, so only the symbols between those bounds
    are compared. Pairs at consecutive positions in both texts end at the same mismatch, so only
    the last such pair is compared. This avoids rescanning long repeats.
    """
    position = col("position")
    min_lcp = col("known")
    n_equal_ranks = size(
        F.filter(zip_with("ranks", "below.ranks", _equal), lambda is_equal: is_equal)
    )
    pairs = pairs.withColumn(
        "known", coalesce(F.pow(2, n_equal_ranks - 1).cast("int"), lit(0))
    )
    alignment = struct("below.doc", "below.variant", col("below.position") - position)
    ascending_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(position)
    next_pair = lead(struct((position - 1).alias("position"), alignment)).over(
        ascending_window
    )
    match_continues = (min_lcp > 0) & next_pair.eqNullSafe(struct(position, alignment))
    n_to_compare = greatest(
        least(2 * min_lcp - 1, "length", "below.length") - min_lcp, lit(0)
    )
    pairs = pairs.withColumn("doubt", when(~match_continues, n_to_compare))

    for side, prefix in (("own", ""), ("other", "below.")):
        doc, variant, start, length = (
            col(prefix + name) for name in (*POSITION_KEY, "length")
        )
        # Give pairs with nothing to compare a non-matching join key to avoid copying the sequence.
        stop = when(col("doubt") > 0, start + length).otherwise(-position).alias("stop")
        keyed = pairs.withColumn("sequence", struct(doc, variant, stop))
        symbols_to_compare = F.slice("symbols", min_lcp - length, "doubt")
        pairs = (
            keyed.join(sequences, "sequence", "left")
            .withColumn(side, symbols_to_compare)
            .drop("symbols")
        )

    mismatch = array_position(zip_with("own", "other", _equal), False)
    match_end = (
        position + min_lcp + when(mismatch > 0, mismatch - 1).otherwise(col("doubt"))
    )
    descending_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(position.desc())
    backfilled_end = last(match_end, True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return pairs.withColumn("lcp", (backfilled_end - position).cast("int"))


def _equal(own: Column, other: Column) -> Column:
    return own == other


def find_longest_earlier_matches(suffixes: DataFrame) -> DataFrame:
    """For each ``POSITION_KEY``, return ``match``: the length of its longest earlier match.

    The suffix's first ``symbol`` is also returned. The LCP intervals of the suffix array are
    traversed in blocks. The few suffixes whose interval reaches a block boundary remain unresolved
    and are passed up a merge tree of increasingly large blocks. Each block forwards at most one
    suffix per boundary and LCP length, so task size does not grow with a symbol's frequency.
    """
    spark = suffixes.sparkSession
    sorted_suffixes = suffix_array(suffixes)
    n_partitions = default_partition_count(spark)
    row_limit = group_row_limit(spark)
    n_slots = sorted_suffixes.count()
    block_size = max(1, min(row_limit, math.ceil(n_slots / n_partitions)))

    def traverse_blocks(df: DataFrame, width: int) -> DataFrame:
        blocks = df.withColumn("block", floor((col("slot") - 1) / width).cast("int"))
        partitioned = blocks.repartitionById(
            min(n_partitions, n_slots // width + 1), "block"
        )
        return partitioned.groupBy("block").applyInArrow(_walk, _TRAVERSAL_SCHEMA)

    pending = sorted_suffixes.drop("ranks").withColumn("match", lit(0))
    resolved = []
    while block_size < n_slots:
        level = materialize(traverse_blocks(pending, block_size), "matches")
        resolved.append(level.where(~col("open")))
        pending = level.where("open")
        block_size = block_size * max(2, min(_MERGED_BLOCKS, row_limit))
    matches = reduce(
        DataFrame.unionByName, resolved, traverse_blocks(pending, block_size)
    ).select("slot", "match")

    first_occurrences = sorted_suffixes.join(matches, "slot").select(
        "ranks", struct(*POSITION_KEY).alias("first"), "match"
    )
    match_length = when(struct(*POSITION_KEY) == col("first"), col("match")).otherwise(
        col("length")
    )
    matched = suffixes.join(first_occurrences.hint("merge"), "ranks")
    return matched.select(
        *POSITION_KEY, col("ranks")[0].alias("symbol"), match_length.alias("match")
    )


def _walk(block: pa.Table) -> pa.Table:
    """Update each suffix's ``match`` if this suffix array block contains a longer earlier match.

    A suffix remains unresolved (``open``) if its LCP with a block boundary exceeds its match length.
    The unresolved suffixes, with ``lcp`` recomputed between them, represent the block at the next
    level: every other suffix has an earlier one that matches equally well outside the block.
    """
    block = block.sort_by("slot")
    lcp = block["lcp"].to_numpy()
    position_ranks = np.lexsort(
        [block[name].to_numpy() for name in reversed(POSITION_KEY)]
    ).argsort()
    match_length = np.maximum(
        block["match"],
        _compute_lcp_interval_depths(lcp.tolist(), position_ranks.tolist()),
    )

    lcp_to_start = np.minimum.accumulate(lcp)
    lcp_to_end = np.append(
        np.minimum.accumulate(lcp[:0:-1])[::-1], np.iinfo(np.int32).max
    )
    is_unresolved = np.maximum(lcp_to_start, lcp_to_end) > match_length
    updated_lcp = lcp.copy()
    updated_lcp[is_unresolved] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_unresolved)[:-1] + 1)
    )
    key_columns = {name: block[name] for name in ("slot", *POSITION_KEY)}
    return pa.table(
        key_columns | {"lcp": updated_lcp, "match": match_length, "open": is_unresolved}
    )


def _compute_lcp_interval_depths(
    lcp: list[int], position_ranks: list[int]
) -> np.ndarray:
    """For each suffix, return the depth of its deepest LCP interval containing an earlier suffix.

    Intervals are traversed bottom-up (Abouelhoda et al. 2004). When two merge, their earliest
    suffixes are compared and the later one is assigned the depth of the merged interval.
    """
    depths = np.zeros(len(position_ranks), np.int32)
    stack = []
    for earliest, next_depth in enumerate([*lcp[1:], 0]):
        while stack and stack[-1][0] >= next_depth:
            depth, candidate = stack.pop()
            if position_ranks[candidate] < position_ranks[earliest]:
                earliest, candidate = candidate, earliest
            depths[candidate] = depth
        stack.append((next_depth, earliest))
    return depths
