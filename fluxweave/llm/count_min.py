"""A distributed count-min sketch (Cormode and Muthukrishnan 2005) stored as a DataFrame.

A fixed-size sketch saturates as the corpus grows, and one sized to the corpus does not fit on a
single machine. This sketch is partitioned into small blocks, each holding all counters for its
keys, so the number of blocks scales with the data and a lookup is a single join on the block id.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, pmod, substring, xxhash64

from fluxweave.session import default_partition_count

# Counters saturate at this value so that each fits in one ASCII byte.
MAX_COUNT = 127

_MERGE_BYTES = 8_000_000
_BATCHES_PER_SKETCH = 64


class CountMinSketch:
    """Upper-bound frequency estimates for the values of column ``key`` in ``df``.

    Each block has ``depth`` rows of ``width`` counters and covers ``keys_per_block`` input rows on
    average. With the defaults, about 1% of unique keys are reported as duplicates, at any scale.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        depth: int = 3,
        width: int = 64,
        keys_per_block: int = 16,
    ) -> None:
        self._key = key
        self._depth = depth
        self._width = width
        self._blocks = max(1, math.ceil(df.count() / keys_per_block))
        self.table = self._merged_sketches(df)

    def with_estimate(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column that is at least ``min(true count, MAX_COUNT)`` for each key.

        Rows that hash to an empty block are dropped; their count is zero.
        """
        counters = [
            F.ascii(substring("counters", cell + 1, 1)) for cell in self._cells()
        ]
        joined_df = df.withColumn("block", self._block()).join(
            self.table.hint("merge"), "block"
        )
        return joined_df.select(
            *df.columns, least(lit(MAX_COUNT), *counters).alias("estimate")
        )

    def _block(self) -> Column:
        return pmod(xxhash64(self._key), lit(self._blocks))

    def _cells(self) -> list[Column]:
        """Return the offsets of the key's counters within its block, one per sketch row."""
        return [
            (pmod(xxhash64(self._key, lit(row)), self._width) + row * self._width).cast(
                "int"
            )
            for row in range(self._depth)
        ]

    def _merged_sketches(self, df: DataFrame) -> DataFrame:
        """Build partial sketches per partition, then sum them, one shard of blocks per task."""
        n_partitions = default_partition_count(df.sparkSession)
        block_size = self._depth * self._width
        blocks_per_shard = max(
            1, min(_MERGE_BYTES // block_size, math.ceil(self._blocks / n_partitions))
        )
        shard_size = blocks_per_shard * block_size

        def sketch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Yield sparse sketches, since a partition updates only a few of the counters."""
            for chunk in batched(batches, _BATCHES_PER_SKETCH):
                cell_arrays = [
                    cells.to_numpy() for batch in chunk for cells in batch.columns
                ]
                cells, counts = np.unique(
                    np.concatenate(cell_arrays), return_counts=True
                )
                shards, shard_starts = np.unique(cells // shard_size, return_index=True)
                offsets = np.append(shard_starts, len(cells))
                flat_arrays = (cells % shard_size).astype("i4"), counts.clip(
                    max=MAX_COUNT
                ).astype("i1")
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
                ]
                yield pa.record_batch(
                    [shards, *list_arrays], ["shard", "cells", "counts"]
                )

        def merge_shard(key: tuple[pa.Scalar], sketches: pa.Table) -> pa.Table:
            totals = np.zeros(shard_size, np.int32)
            for batch in sketches.to_batches():
                cells, counts = (
                    batch[name].flatten().to_numpy() for name in ("cells", "counts")
                )
                np.add.at(totals, cells, counts.astype(np.int32))
            blocks = (
                totals.clip(max=MAX_COUNT, out=totals)
                .astype(np.uint8)
                .reshape(-1, block_size)
            )
            nonempty_idx = np.flatnonzero(blocks.any(axis=1))
            counters = pa.array(map(bytes, blocks[nonempty_idx]), pa.binary())
            return pa.table(
                {
                    "block": nonempty_idx + key[0].as_py() * blocks_per_shard,
                    "counters": counters,
                }
            )

        cells = [
            (self._block() * block_size + cell).alias(f"cell{row}")
            for row, cell in enumerate(self._cells())
        ]
        partial_df = df.select(cells).mapInArrow(
            sketch_partition, "shard bigint, cells array<int>, counts array<tinyint>"
        )
        by_shard = partial_df.repartition(n_partitions, "shard").groupBy("shard")
        return by_shard.applyInArrow(merge_shard, "block bigint, counters binary")
