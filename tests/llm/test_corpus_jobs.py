"""Tests for the built-in queries on the sample tables and for the corpus pipeline."""

import html
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from fluxweave.llm import queries
from fluxweave.llm.tokens import resolve_tokenizer_path
from fluxweave.workspace import materialize
from tests.llm import test_substring_dedup, test_suffix_dedup
from tests.llm.corpus import sort_rows, random_text, make_texts_df
from tests.llm.test_near_duplicates import reference_simhash
from tests.support import parallel_map

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def documents(small_folder):
    table = pq.read_table(f"{small_folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_deduplicated_text_digests_match_brute_force(spark, small_folder, documents):
    word_rows = test_substring_dedup.brute_force_dedup(documents.items(), 50)
    expected = [
        (doc_id, *counts, sha256(deduped.encode()).hexdigest())
        for doc_id, deduped, *counts in word_rows
    ]
    assert sorted(queries.dedup_substrings(spark, small_folder).collect()) == sorted(
        expected
    )

    byte_rows = test_suffix_dedup.brute_force(documents.items(), 400)
    expected = [
        (doc_id, *counts, sha256(deduped).hexdigest())
        for doc_id, deduped, *counts in byte_rows
    ]
    assert sorted(queries.dedup_byte_strings(spark, small_folder).collect()) == sorted(
        expected
    )


def test_fingerprints_and_checksums_match_reference(spark, small_folder, documents):
    for row in queries.group_by_simhash(spark, small_folder).collect():
        assert row.fingerprint == f"{reference_simhash(documents[row.doc_id]):016x}"
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    for row in queries.pack_documents(spark, small_folder).collect():
        token_ids = np.array([*tokenizer.encode(documents[row.doc_id]).ids, 0], "<u4")
        assert row.ids_crc32 == crc32(token_ids[row.start : row.start + row.length])


def test_extracted_text_matches_article_elements(spark, medium_folder):
    expected = []
    for page in pq.read_table(f"{medium_folder}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.extract_articles(spark, medium_folder).collect()) == sorted(
        expected
    )


def test_quality_filter_agrees_with_labels(spark, medium_folder):
    labels_df = queries.read_table(spark, medium_folder, "labels")
    labeled_rows = (
        queries.check_quality(spark, medium_folder).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept for row in labeled_rows if row.base_failed)
    assert (
        np.mean(
            [row.kept == row.quality for row in labeled_rows if not row.base_failed]
        )
        > 0.98
    )


def test_drops_near_duplicate_after_line_dedup_leaves_only_its_edited_line(
    spark, tmp_path
):
    rng = random.Random(3)
    lines = [random_text(rng, 30) for _ in range(200)]
    original = "\n".join(lines)
    edited_line = f"{lines[-1]} more"
    docs_df = make_texts_df(
        spark,
        [
            (1, original),
            (2, f"{original} more"),
            (3, f"{lines[0]}\n{random_text(rng, 90)}"),
        ],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    line_deduped_df = materialize(
        corpus_pipeline.line_dedup(spark, docs_df, str(tmp_path)), "cut"
    )
    text_by_id = dict(line_deduped_df.collect())
    assert text_by_id[2] == edited_line
    near_deduped_df = corpus_pipeline.simhash_near_dedup(
        spark, line_deduped_df, str(tmp_path)
    )
    assert dict(near_deduped_df.collect()) == {1: original, 3: text_by_id[3]}


def test_every_stage_takes_effect_and_handles_edge_cases(spark):
    rng = random.Random(12)
    footer = random_text(rng, 20)
    long_text = random_text(rng, 30_000)
    bodies = {n: random_text(rng, 100) for n in range(12)}
    rows = [(n, f"{body}\n{footer}") for n, body in bodies.items()]
    rows += [(20, None), (21, ""), (22, "spam " * 99), (23, rows[5][1]), rows[6]]
    rows += [(24, long_text), (25, f"{long_text} more"), (None, random_text(rng, 100))]
    doc_rows = [(n, text, None, "a" if n and n % 2 else None, None) for n, text in rows]
    extra_cols = {
        name: lit(name) for name in ("kept", "n_removed", "copies", "doc", "size")
    }

    def collect_stage_outputs(input_df):
        docs_df = input_df.withColumns(extra_cols)
        outputs = []
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_df.withColumns(extra_cols).dtypes
            docs_df = materialize(stage(spark, docs_df, ""), name)
            outputs.append(docs_df.collect())
        return outputs

    input_dfs = [
        make_texts_df(spark, doc_rows, DOCUMENTS_SCHEMA),
        make_texts_df(spark, [], DOCUMENTS_SCHEMA),
    ]
    (filtered, line_deduped, near_deduped, mixed, chunks), empty_outputs = parallel_map(
        collect_stage_outputs, input_dfs
    )
    assert empty_outputs == [[]] * 5

    def get_doc_ids(rows):
        return sort_rows([row.doc_id] for row in rows)

    assert get_doc_ids(filtered) == sort_rows(
        [n] for n in [*bodies, 6, 23, 24, 25, None]
    )
    assert get_doc_ids(line_deduped) == sort_rows(
        [n] for n in [*bodies, 6, 24, 25, None]
    )
    assert [(row.text, row.n_chars) for row in line_deduped if row.doc_id == 3] == [
        (bodies[3], len(bodies[3]))
    ]
    assert get_doc_ids(near_deduped) == sort_rows([n] for n in [*bodies, 24, None])
    assert len(mixed) > len(near_deduped) and set(mixed) <= set(near_deduped)
    assert all(row[name] == name for row in mixed for name in extra_cols)
    assert get_doc_ids(chunk for chunk in chunks if chunk.start == 0) == get_doc_ids(
        mixed
    )
