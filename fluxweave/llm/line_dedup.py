"""Deduplicate runs of lines using a suffix array of line ids, keeping the first occurrence."""

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    btrim,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fluxweave.llm import suffix_array
from fluxweave.llm.rows import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    PassthroughColumns,
    each,
    text_or_empty,
    utf8_bytes,
    with_document_key,
)
from fluxweave.workspace import materialize_with_cleanup, materialize

_DEDUP_RESULT_SCHEMA = "text binary, n_lines bigint, n_removed bigint, runs array<struct<start: int, stop: int>>"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 40, min_copies: int = 5
) -> DataFrame:
    """Remove runs of lines that also start in a smaller ``doc_id`` or earlier in the same document.

    Lines with at least ``min_copies`` occurrences in the corpus are deduplicated regardless of
    length. Rarer lines are removed only in runs of at least ``min_lines`` lines or ``min_bytes``
    bytes, so a short coincidental duplicate is kept unless it is part of a longer repeat. Lines are
    split on line feeds and trimmed for comparison. Blank lines neither count towards nor interrupt
    a run, and are removed with the preceding line. The first occurrence of a line is always kept.

    Returns every row with the deduplicated ``text``, ``n_lines``, ``n_removed`` and
    ``removed_runs``, the maximal repeats as zero-based, half-open ranges over non-blank lines.
    Null text stays null. Null ids sort last, and a hash of the text breaks ties between equal ids.
    Duplicate rows count as one document and get the same result. Long texts are not truncated, but
    each doubling of the longest repeat costs one more pass. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_df = with_document_key(passthrough.rows)
    repeats_df = materialize_with_cleanup(
        docs.sparkSession, partial(_find_repeated_runs, keyed_df, min_copies), "repeats"
    )

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_runs_udf(contents: pa.Array, repeats: pa.Array) -> pa.Array:
        runs_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
        fields = {
            "text": pa.binary(),
            "n_lines": pa.int64(),
            "n_removed": pa.int64(),
            "runs": runs_type,
        }
        results = map(
            partial(_remove_line_runs, min_lines, min_bytes),
            each(contents),
            each(repeats),
        )
        return pa.array(results, pa.struct(fields))

    joined_df = keyed_df.join(repeats_df.hint("merge"), list(DOCUMENT_KEY), "left")
    return passthrough.result(
        # Mark the UDF nondeterministic so it runs once, even if the caller filters on its result.
        joined_df.withColumn(
            "cut", remove_runs_udf.asNondeterministic()(utf8_bytes(), "repeats")
        ),
        text=when(col("text").isNotNull(), col("cut.text").cast("string")),
        n_lines=col("cut.n_lines"),
        n_removed=col("cut.n_removed"),
        removed_runs=col("cut.runs"),
    )


def build_line_sequences(keyed_df: DataFrame) -> DataFrame:
    """Encode documents as sequences of line ids in the format that ``suffix_array`` expects.

    A line that occurs only once cannot be part of a repeat. Such lines get no id and only terminate
    a sequence, which excludes most of the corpus from the sort.
    """
    lines = split(text_or_empty(), "\n")
    trimmed = array_remove(
        transform(lines, lambda line: btrim(line, lit(WHITE_SPACE))), ""
    )
    exploded_df = keyed_df.select(
        *DOCUMENT_KEY, posexplode(trimmed).alias("position", "line")
    )
    hash_columns = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    hashes_df = materialize(exploded_df.withColumns(hash_columns).drop("line"), "lines")

    duplicates_df = hashes_df.groupBy(*hash_columns).count().where(col("count") > 1)
    line_ids_df = duplicates_df.select(
        *hash_columns, monotonically_increasing_id().alias("symbol")
    )
    symbols_df = hashes_df.join(
        materialize(line_ids_df, "line_ids"), list(hash_columns)
    ).drop(*hash_columns)

    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")
    distinct_df = symbols_df.repartition(*DOCUMENT_KEY).distinct()
    sequences_df = distinct_df.withColumn(
        "skipped", col("position") - row_number().over(document_window)
    )
    last_position = F.max("position").over(Window.partitionBy(*DOCUMENT_KEY, "skipped"))
    return sequences_df.select(
        *suffix_array.POSITION_KEY, "symbol", (last_position + 1).alias("stop")
    )


def _find_repeated_runs(keyed_df: DataFrame, min_copies: int) -> DataFrame:
    """Collect ``repeats`` per document: the longest previously seen run starting at each line."""
    suffixes_df = materialize_with_cleanup(
        keyed_df.sparkSession,
        lambda: suffix_array.rank_suffixes(build_line_sequences(keyed_df)),
        "suffixes",
    )
    matches_df = suffix_array.find_longest_earlier_matches(suffixes_df).where(
        col("match") > 0
    )
    repeat = struct(
        "position", (col("position") + col("match")).alias("stop"), "frequent"
    )
    frequent_df = materialize(
        _find_frequent_lines(suffixes_df, min_copies), "frequent_lines"
    )
    by_document = matches_df.join(frequent_df, "symbol", "left").groupBy(*DOCUMENT_KEY)
    return by_document.agg(sort_array(collect_list(repeat)).alias("repeats"))


def _find_frequent_lines(suffixes_df: DataFrame, min_copies: int) -> DataFrame:
    """Return each ``symbol`` occurring at least ``min_copies`` times. Duplicate rows count once."""
    counts_df = suffixes_df.groupBy(col("ranks")[0].alias("symbol")).count()
    frequent_df = counts_df.where(col("count") >= min_copies)
    return frequent_df.select("symbol", lit(True).alias("frequent"))


def _remove_line_runs(
    min_lines: int, min_bytes: int, content: bytes, repeats: list[dict] | None
) -> tuple:
    lines = content.split(b"\n")
    nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
    if not repeats:
        return content, len(nonblank_indices), 0, []

    byte_offsets = [
        0,
        *accumulate(len(lines[index].strip()) for index in nonblank_indices),
    ]
    removed_runs = []
    output_lines = []
    n_removed = 0
    prev_stop = 0
    resume_index = 0
    nonblank_indices.append(len(lines))
    frequent_positions = {
        repeat["position"] for repeat in repeats if repeat["frequent"]
    }
    for start, stop, _ in (repeat.values() for repeat in repeats):
        if (
            stop - start < min_lines
            and byte_offsets[stop] - byte_offsets[start] < min_bytes
        ):
            stop = next(
                (pos for pos in range(start, stop) if pos not in frequent_positions),
                stop,
            )
        if stop > max(start, prev_stop):
            removed_runs.append((start, stop))
            output_lines += lines[resume_index : nonblank_indices[start]]
            n_removed += stop - max(start, prev_stop)
            prev_stop = stop
            resume_index = nonblank_indices[stop]
    return (
        b"\n".join(output_lines + lines[resume_index:]),
        len(nonblank_indices) - 1,
        n_removed,
        removed_runs,
    )
