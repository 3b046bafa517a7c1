"""Queries that run the operators with production settings on a folder of Parquet tables.

Each query takes a session and the folder, and returns results for every row of its input table.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, lower, lpad, sha2, size, when

from fluxweave.llm import mixing, packing
from fluxweave.llm.alignment import align_tokens
from fluxweave.llm.embedding_dedup import embedding_groups
from fluxweave.llm.html_extraction import extract_main_text
from fluxweave.llm.importance import HashedNgrams, rank_by_importance
from fluxweave.llm.line_dedup import remove_repeated_lines
from fluxweave.llm.link_counts import score_links
from fluxweave.llm.quality_rules import judge_quality
from fluxweave.llm.simhash_dedup import simhash_groups
from fluxweave.llm.substring_dedup import remove_repeated_windows
from fluxweave.llm.suffix_dedup import remove_repeated_bytes
from fluxweave.llm.token_store import write_token_store
from fluxweave.llm.tokens import resolve_tokenizer_path
from fluxweave.llm.url_filters import UrlRule, judge_urls, label_by_content
from fluxweave.session import apply_defaults
from fluxweave.workspace import create_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_COPIES = 2
TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply default settings for corpus jobs without overriding any that are already set."""
    # A Python worker needs several times a text batch's size in memory, and does not release it.
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(batch_bytes_key, spark.conf.get(batch_bytes_key, "4m"))
    return apply_defaults(spark)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply ``configure_session`` and read ``<folder>/<name>.parquet``."""
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mixture 1.5 times the corpus size, with the word count ``taken`` per document."""
    docs = read_table(spark, folder, "documents")
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = mixing.plan_mixture(docs, weights, MIX_SCALE, MAX_COPIES)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_into_pieces(
        _read_documents(spark, folder), resolve_tokenizer_path(TOKENIZER)
    )
    checksum = _crc32(col("ids")).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their positions."""
    return remove_repeated_lines(_read_documents(spark, folder))


def dedup_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return counts and the kept text's hash."""
    deduped = remove_repeated_windows(_read_documents(spark, folder), window=50)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def check_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and ``kept``."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    evaluated = judge_quality(_read_documents(spark, folder), measures=measures)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL, using page text quality as the labels for URL templates."""
    labelled = label_by_content(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return judge_urls(labelled, URL_RULES, col("bad")).drop("url", "bad")


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component.

    Documents are linked at a Hamming distance of at most 2.
    """
    groups = simhash_groups(_read_documents(spark, folder), shingle_words=3, max_bits=2)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count, connected component, and whether it is the one to keep.

    The search is exact: every pair with a cosine similarity of at least 0.9 is linked.
    """
    groups = embedding_groups(read_table(spark, folder, "embeddings"), threshold=0.9)
    return groups.select("vec_id", "n_links", "component_id", "kept")


def dedup_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings occurring more than once; return counts and a hash of the rest."""
    deduped = remove_repeated_bytes(_read_documents(spark, folder), length=400)
    n_spans = size("removed_spans").cast("bigint").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def resample_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and rank a 10% importance sample."""
    ranked = rank_by_importance(
        _read_documents(spark, folder),
        read_table(spark, folder, "benchmark"),
        HashedNgrams(shortest=1, longest=1, buckets=10_000),
        percent=10,
        min_words=20,
        seed=2024,
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's position and checksum."""
    docs = _read_documents(spark, folder)
    path = create_scratch_path(spark, "token_store")
    store = write_token_store(
        docs, path, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    summary_exprs = "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    return store.read(packed=True).selectExpr("doc_id", "start", *summary_exprs)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers' tokens in each document and score the links by frequency."""
    paths = resolve_tokenizer_path(TOKENIZER), resolve_tokenizer_path(PIECE_TOKENIZER)
    summary_cols = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    aligned = align_tokens(_read_documents(spark, folder), *paths)
    hashed = aligned.select(
        *summary_cols, "links", sha2("groups", 256).alias("groups_sha256")
    )
    scored = score_links(hashed)
    digest = when(col("n_groups") > 0, col("groups_sha256")).otherwise("")
    return scored.select(
        *summary_cols, "n_best", "count_sum", digest.alias("groups_sha256")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _crc32(ids: Column) -> Column:
    """Compute the CRC-32 of token ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("bigint")
    def compute_checksums(pieces: pa.Array) -> pa.Array:
        checksums = (
            zlib.crc32(piece.values.to_numpy().astype("<u4")) for piece in pieces
        )
        return pa.array(checksums, pa.int64())

    return compute_checksums(ids)
