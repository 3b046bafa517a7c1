"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the document schema. Every stage processes long texts without truncation,
accepts nulls in any column and arbitrary extra columns, and returns empty output for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fluxweave.llm import mixing, packing, queries
from fluxweave.llm.line_dedup import remove_repeated_lines
from fluxweave.llm.quality_rules import judge_quality
from fluxweave.llm.rows import PassthroughColumns
from fluxweave.llm.simhash_dedup import drop_near_duplicates
from fluxweave.llm.tokens import resolve_tokenizer_path
from fluxweave.workspace import materialize_with_cleanup


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    """
    queries.configure_session(spark)
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.result(judge_quality(passthrough.rows).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that lose every line.

    Documents with no lines removed, including null or empty ones, pass through unchanged. For the
    rest, ``n_chars`` is recomputed. A text hash breaks ties on id, and duplicate rows count as one
    document. A long duplicate run takes one extra pass each time its line count doubles.
    """
    queries.configure_session(spark)
    length_cols = [name for name in docs.columns if name == "n_chars"]
    passthrough = PassthroughColumns(docs, "doc_id", "text", *length_cols)
    n_removed = col("n_removed")
    deduped_df = remove_repeated_lines(passthrough.rows)
    filtered_df = deduped_df.where((n_removed == 0) | (n_removed < col("n_lines")))
    length_exprs = {
        name: when(n_removed > 0, length("text")).otherwise(col(name))
        for name in length_cols
    }
    return passthrough.result(filtered_df.withColumns(length_exprs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster; texts with no words form one cluster.

    Line deduplication leaves only the edited lines of a near-duplicate, so when ``sf_dir`` is set,
    rows are also compared on their original text from that directory. Long texts are fingerprinted
    in full. A hash breaks ties on id, and only one copy of a duplicate row is kept.
    """
    queries.configure_session(spark)
    originals = queries.read_table(spark, sf_dir, "documents") if sf_dir else None
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2, originals=originals)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, dropping texts with no words.

    A null source is treated as its own source. Long texts are not truncated, and duplicate rows
    get the same number of copies.
    """
    queries.configure_session(spark)
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_documents(docs, weights, queries.MIX_SCALE, queries.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1024-token sequences; return pieces with their ids.

    A null or empty text yields only the separator, and a long text spans multiple sequences.
    """
    queries.configure_session(spark)
    return packing.pack_into_pieces(
        docs.select("doc_id", "text"), resolve_tokenizer_path(queries.TOKENIZER)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, storing each result for the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
