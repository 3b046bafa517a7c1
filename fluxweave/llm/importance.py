"""Select documents that resemble a target corpus by importance resampling (Xie et al. 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood
ratio under the two models. Adding Gumbel noise and taking the top k yields a sample without
replacement. Ranking scans each text once and never shuffles it: the scan materializes each
feature's bucket, and counts and weights are computed from that table.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from fluxweave.llm.rows import (
    DOCUMENT_KEY,
    PassthroughColumns,
    each,
    utf8_bytes,
    with_document_key,
)
from fluxweave.operators.ordering import number_rows
from fluxweave.session import run_concurrently
from fluxweave.workspace import materialize

# Logarithms are stored in fixed point (thousandths), so sums do not depend on summation order.
_SCALE = 1000

# The driver holds the count and log ratio of every bucket, at eight bytes each.
_MAX_BUCKETS = 2**22

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

_RESULT_COLUMNS = ("n_words", "n_features", "weight", "score", "rank")


@dataclass(frozen=True)
class HashedNgrams:
    """N-grams of ``shortest`` to ``longest`` words, hashed into ``buckets`` with CRC-32."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= _MAX_BUCKETS
        ):
            raise ValueError(
                f"runs need a word, and buckets must number 1 to {_MAX_BUCKETS}"
            )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a bucket id."""
        return np.min_scalar_type(self.buckets - 1)

    def scan(self, content: bytes) -> tuple[int, np.ndarray]:
        """Return the word count of a UTF-8 text and the bucket id of each of its n-grams.

        Words are joined with single spaces, so each n-gram is a substring of the normalized text.
        """
        words = content.translate(_NORMALIZATION_TABLE).split()
        normalized = b" ".join(words)
        matches = chain.from_iterable(
            pattern.finditer(normalized, overlapped=True, concurrent=False)
            for pattern in self._patterns
        )
        hashes = np.fromiter(
            map(zlib.crc32, map(regex.Match.group, matches)), np.uint32
        )
        return len(words), (hashes % self.buckets).astype(self.dtype)

    @cached_property
    def _patterns(self) -> list:
        ngram_patterns = (
            b" ".join([b"[^ ]++"] * n) for n in range(self.shortest, self.longest + 1)
        )
        return [
            regex.compile(b"(?<![^ ])%b(?![^ ])" % pattern)
            for pattern in ngram_patterns
        ]


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Score every document against the ``text`` of ``target`` and sample ``percent`` of them.

    Returns every row with ``text`` replaced by ``n_words``, ``n_features``, ``weight``, ``score``
    (the weight plus noise derived from the seed and ``doc_id``) and ``rank``. The rank is 1-based
    for sampled rows and null otherwise. Only rows with at least ``min_words`` words are eligible,
    and the sample size is rounded down.

    Null or empty texts have no features and a weight of 0. Long texts are not truncated. Ties are
    broken by ascending id, nulls last. Duplicate rows are counted and ranked separately. Empty
    input produces empty output, and an empty target implies a uniform distribution over buckets.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    ranked_df = _score_and_rank(
        passthrough.rows, target, features, percent, min_words, seed
    )
    return passthrough.result(ranked_df, *_RESULT_COLUMNS)


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, including their text."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    sampled_df = _score_and_rank(
        passthrough.rows, target, features, percent, min_words, seed
    ).dropna(subset="rank")
    sampled_df = materialize(sampled_df, "drawn")
    texts_df = with_document_key(passthrough.rows).select(*DOCUMENT_KEY, "text")
    texts_df = texts_df.join(
        sampled_df, list(DOCUMENT_KEY), "left_semi"
    ).dropDuplicates(list(DOCUMENT_KEY))
    return passthrough.result(
        sampled_df.join(texts_df, list(DOCUMENT_KEY)), *_RESULT_COLUMNS
    )


def _score_and_rank(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams,
    percent: float,
    min_words: int,
    seed: int,
) -> DataFrame:
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    hashed_df = materialize(
        _hash_features(with_document_key(docs), features), "features"
    )
    is_eligible = col("n_words") >= min_words
    source_counts, target_counts, n_eligible = run_concurrently(
        docs.sparkSession,
        partial(_count_features_per_bucket, hashed_df, features),
        partial(
            _count_features_per_bucket,
            _hash_features(target.select("text"), features),
            features,
        ),
        hashed_df.where(is_eligible).count,
    )
    numerator = (target_counts + 1.0) * (source_counts.sum() + features.buckets)
    denominator = (source_counts + 1.0) * (target_counts.sum() + features.buckets)
    log_ratios = np.floor(_SCALE * np.log(numerator / denominator)).astype(np.int64)

    @arrow_udf("bigint")
    def compute_weights_udf(buckets: pa.Array) -> pa.Array:
        weights = (
            log_ratios[np.frombuffer(packed, features.dtype)].sum()
            for packed in each(buckets)
        )
        return pa.array(weights, pa.int64())

    scored_df = hashed_df.withColumn("weight", compute_weights_udf("buckets")).drop(
        "buckets"
    )
    scored_df = scored_df.withColumn("score", col("weight") + _gumbel_noise(seed))
    # The unique "serial" tiebreaker lets the sort split a large group of duplicate rows.
    sort_keys = {
        "excluded": ~is_eligible,
        "shortfall": -col("score"),
        **{name: col(name) for name in DOCUMENT_KEY},
        "serial": monotonically_increasing_id(),
    }
    ranked_df = number_rows(
        materialize(scored_df.withColumns(sort_keys), "scores"),
        [],
        list(sort_keys),
        "rank",
    )
    rank = col("rank")
    return ranked_df.withColumn(
        "rank", when(rank <= int(percent * n_eligible // 100), rank)
    )


def _hash_features(docs: DataFrame, features: HashedNgrams) -> DataFrame:
    """Replace ``text`` with ``n_words``, ``n_features`` and the packed feature ``buckets``."""
    result_type = pa.struct(
        {"n_words": pa.int64(), "n_features": pa.int64(), "buckets": pa.binary()}
    )

    @arrow_udf("n_words bigint, n_features bigint, buckets binary")
    def extract_features_udf(contents: pa.Array) -> pa.Array:
        results = map(features.scan, each(contents))
        return pa.array(
            (
                (n_words, len(bucket_ids), bucket_ids.tobytes())
                for n_words, bucket_ids in results
            ),
            result_type,
        )

    return (
        docs.withColumn("scan", extract_features_udf(utf8_bytes()))
        .select("*", "scan.*")
        .drop("text", "scan")
    )


def _count_features_per_bucket(
    hashed_df: DataFrame, features: HashedNgrams
) -> np.ndarray:
    """Count features per bucket, pre-aggregating in each task so hot buckets do not cause skew."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                np.frombuffer(b"".join(each(batch["buckets"])), features.dtype),
                1,
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts_df = hashed_df.select("buckets").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    """Derive fixed-point standard Gumbel noise from the first 32 bits of the id's seeded hash."""
    key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    bits = conv(substring(sha2(key, 256), 1, 8), 16, 10).cast("bigint")
    return floor(-_SCALE * log(-log((bits + 0.5) / float(2**32))))
