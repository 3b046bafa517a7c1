"""Near-duplicate document detection using SimHash (Charikar 2002) and a Gray-order index.

Fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` bit blocks. Each block
is therefore rotated into the prefix in turn and the codes are sorted by Gray rank, so each search
can require an exact prefix match. Spark range-partitions the sorted codes into equal-sized slices,
which also splits hot block values. The top level of the index, with one node per slice, determines
which slice pairs to compare; the lower levels are built by the tasks that compare them.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
)
from xxhash import xxh64_digest

from fluxweave.llm.components import (
    MEMBERSHIP_SCHEMA,
    connected_components,
    compute_memberships,
)
from fluxweave.llm.gray_index import GrayIndex, gray_rank
from fluxweave.llm.rows import (
    DOCUMENT_KEY,
    PassthroughColumns,
    each,
    text_or_empty,
    utf8_bytes,
    with_document_key,
)
from fluxweave.session import group_row_limit, default_partition_count
from fluxweave.workspace import materialize

_HASH_SEED = 42
_SHINGLES_PER_SUM = 255


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Add a signed 64-bit ``fingerprint`` and a ``component_id`` to each row.

    Fingerprints within Hamming distance ``max_bits`` are linked, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null texts and texts without words have
    fingerprint zero and are linked like any other. Identical rows are duplicates of each other.
    Null ids are ignored, so ``component_id`` is null only if all ids in the component are null.
    Long texts are not truncated, and empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed = with_document_key(passthrough.rows)
    grouped = _with_component_leaders(
        _compute_fingerprints(keyed, shingle_words), max_bits
    )
    joined = keyed.join(
        grouped.dropDuplicates(list(DOCUMENT_KEY)).drop("doc_id"), list(DOCUMENT_KEY)
    )
    return passthrough.result(joined, "fingerprint", component_id=col("leader.doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id in each ``simhash_groups`` component.

    Ties between equal ids are broken by hash, and identical rows are reduced to one copy.

    After line deduplication, a near duplicate contains only its edited lines and no longer
    resembles its source. Pass the documents from before that step as ``originals`` to group rows
    by their original text as well; a row is then kept only if it is the leader in both groupings.
    An original matches a row if it has the same ``doc_id`` and contains all of the row's lines.
    Rows with no original are compared by their current text only; unmatched originals are ignored.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed = with_document_key(passthrough.rows)
    is_leader = struct(*DOCUMENT_KEY, "doc_id") == col("leader")
    leaders = _with_component_leaders(
        _compute_fingerprints(keyed, shingle_words), max_bits
    ).where(is_leader)
    if originals is not None:
        original_groups = _with_component_leaders(
            _compute_original_fingerprints(keyed, originals, shingle_words), max_bits
        )
        leaders = leaders.join(
            original_groups.where(~is_leader), list(DOCUMENT_KEY), "left_anti"
        )
    leader_docs = keyed.join(leaders.hint("merge"), list(DOCUMENT_KEY), "left_semi")
    tiebreaker = struct(*keyed.drop("text").columns).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(tiebreaker)
    )
    return passthrough.result(
        leader_docs.withColumn("copy", row_number).where(col("copy") == 1)
    )


def fingerprint(content: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
    """
    words = content.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = b"".join([xxh64_digest(shingle, _HASH_SEED) for shingle in shingles])
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8 * _SHINGLES_PER_SUM):
        bits = np.unpackbits(
            np.frombuffer(hashes[start : start + 8 * _SHINGLES_PER_SUM], np.uint8)
        )
        # Sum eight one-byte counters per uint64; the batch is too small to overflow them.
        bit_counts += bits.view(np.uint64).reshape(-1, 8).sum(axis=0).view(np.uint8)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes) // 8), signed=True)


def _text_fingerprint(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("bigint")
    def fingerprint_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text, shingle_words) for text in each(contents)), pa.int64()
        )

    return fingerprint_udf(utf8_bytes()).alias("fingerprint")


def _compute_fingerprints(keyed: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's key and ``fingerprint``."""
    return keyed.select(*DOCUMENT_KEY, "doc_id", _text_fingerprint(shingle_words))


def _compute_original_fingerprints(
    keyed: DataFrame, originals: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each row's key and its original's ``fingerprint``, shuffling line hashes, not text."""
    line_hashes = array_distinct(
        transform(split(text_or_empty(), "\n"), lambda line: F.hash(line))
    )
    original_lines = originals.select(
        "doc_id", line_hashes.alias("had"), _text_fingerprint(shingle_words)
    )
    current_lines = keyed.select(*DOCUMENT_KEY, "doc_id", line_hashes.alias("has"))
    matched = current_lines.join(original_lines.distinct(), "doc_id").where(
        size(array_except("has", "had")) == 0
    )
    return matched.select(*DOCUMENT_KEY, "doc_id", "fingerprint")


def _with_component_leaders(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``leader`` to each fingerprinted row: the smallest key in its connected component."""
    if not 0 <= max_bits < 64:
        raise ValueError("max_bits must lie between 0 and 63")
    fingerprints = materialize(fingerprints, "fingerprints")
    min_key = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key), "classes"
    )

    components = connected_components(
        _find_near_duplicate_memberships(distinct_fingerprints, max_bits)
    )
    components = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    components = materialize(components, "linked")
    # Spark splits skewed join keys only if the other side is a table rather than an aggregate.
    leaders = components.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = components.join(
        materialize(leaders, "leaders"), "component"
    ).select("fingerprint", "leader")
    leader_lookup = distinct_fingerprints.join(leader_lookup, "fingerprint", "left")
    leader_lookup = leader_lookup.select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return fingerprints.join(materialize(leader_lookup, "led"), "fingerprint")


def _find_near_duplicate_memberships(
    fingerprints: DataFrame, max_bits: int
) -> DataFrame:
    """Find all links among distinct fingerprints and reduce them to per-task component memberships."""
    spark = fingerprints.sparkSession
    block_bits = 64 // (max_bits + 1)
    prefix_mask = (2**block_bits - 1) << (64 - block_bits)
    rotations = [
        _rotate_left(col("fingerprint"), block * block_bits)
        for block in range(max_bits + 1)
    ]
    codes = fingerprints.select(
        "fingerprint", posexplode(array(*rotations)).alias("turn", "code")
    )
    n_partitions = max(
        default_partition_count(spark),
        math.ceil(fingerprints.count() * len(rotations) / group_row_limit(spark)),
    )
    ranked = codes.withColumn("rank", gray_rank(col("code")))
    ranked = ranked.repartitionByRange(n_partitions, "turn", "rank")
    slice_id = spark_partition_id() * len(rotations) + col("turn")
    sliced = materialize(ranked.withColumn("slice", slice_id), "gray_slices")

    slice_pairs = _find_candidate_slice_pairs(sliced, max_bits, prefix_mask)
    differing_bits = col("code").bitwiseXOR(col("pattern")).bitwiseAND(col("mask"))
    probes = sliced.join(slice_pairs, "slice").where(
        bit_count(differing_bits) <= max_bits
    )
    probes = probes.select("host", "slice", "rank", "code", "fingerprint")

    def search_slice(rows: pa.Table) -> pa.Table:
        entries = rows.filter(pc.field("slice") == pc.field("host")).sort_by("rank")
        queries = rows["fingerprint"].to_numpy()
        indexed = entries["fingerprint"].to_numpy()
        pairs = GrayIndex(_bits(entries["code"])).search(
            _bits(rows["code"]), max_bits, prefix_mask
        )
        return compute_memberships(
            np.unique(queries), ((queries[i], indexed[j]) for i, j in pairs)
        )

    return (
        probes.repartition(n_partitions, "host")
        .groupBy("host")
        .applyInArrow(search_slice, MEMBERSHIP_SCHEMA)
    )


def _find_candidate_slice_pairs(
    sliced: DataFrame, max_bits: int, prefix_mask: int
) -> DataFrame:
    """Pair each ``slice`` with every ``host`` (itself or a later slice) that may contain a match.

    Only each slice's common bits are collected to the driver, one row per partition and rotation.
    """
    ones = bit_and("code")
    zeros = bitwise_not(bit_or("code"))
    common_bits = [ones.alias("pattern"), ones.bitwiseOR(zeros).alias("mask")]
    nodes = sliced.groupBy("turn", "slice").agg(*common_bits).toArrow().sort_by("slice")
    rotations = nodes["turn"].to_numpy()
    patterns = _bits(nodes["pattern"])
    masks = _bits(nodes["mask"])
    pairs = [np.zeros((2, 0), np.int64)]
    for rotation in np.unique(rotations):
        node_idx = np.flatnonzero(rotations == rotation)
        matches = GrayIndex(patterns[node_idx], masks[node_idx]).search(
            patterns[node_idx], max_bits, prefix_mask, masks[node_idx]
        )
        pairs += [
            node_idx[np.array([probe, host])][:, probe <= host]
            for probe, host in matches
        ]
    probes, hosts = (
        nodes.take(positions) for positions in np.concatenate(pairs, axis=1)
    )
    hosts = hosts.drop_columns("turn").rename_columns({"slice": "host"})
    slice_pairs = sliced.sparkSession.createDataFrame(
        hosts.append_column("slice", probes["slice"])
    )
    return slice_pairs.hint(
        "broadcast" if len(hosts) <= group_row_limit(sliced.sparkSession) else "merge"
    )


def _rotate_left(code: Column, bits: int) -> Column:
    return shiftleft(code, bits).bitwiseOR(shiftrightunsigned(code, -bits % 64))


def _bits(signed: pa.ChunkedArray) -> np.ndarray:
    return signed.to_numpy().view(np.uint64)
