"""Test the exact corpus queries against their reference SQL on sample and edge-case data."""

import math
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fluxweave.llm import queries, queries_sql
from tests.llm.corpus import random_text
from tests.support import assert_same_rows, parallel_map

SQL_BY_QUERY = {
    queries.dedup_substrings: queries_sql.WORD_DEDUP_SQL,
    queries.check_quality: queries_sql.QUALITY_VERDICTS_SQL,
    queries.group_embeddings: queries_sql.EMBEDDING_GROUPS_SQL,
}


@pytest.fixture(scope="module")
def awkward_folder(tmp_path_factory):
    # All texts are synthetic, including the low-quality ones.
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("corpus")
    passage = random_text(rng, 60)
    docs = [
        (1, passage),
        (1, passage),
        (2, f"{random_text(rng, 9)}\t{passage}\r\nend"),
        (None, passage),
    ]
    docs += [
        (3, None),
        (4, ""),
        (5, " \x0b\n"),
        (6, "la " * 80),
        (7, "a\xa0b\n\na\xa0b\n \n "),
    ]
    docs += [
        (8, random_text(rng, 70).upper()),
        (9, random_text(rng, 70).replace(" ", " #")),
    ]
    docs += [
        (10, " ".join(map(str, range(100, 170)))),
        (11, " ".join(passage.split()[:49])),
    ]
    chain = [[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(4)]
    vectors = [
        *enumerate(chain),
        (3, chain[3]),
        (None, chain[0]),
        (4, None),
        (5, []),
        (6, [0, 0]),
    ]
    vectors += [(7, [1, None]), (8, [1, math.nan]), (9, [math.inf, 1]), (10, [1, 0, 0])]
    pq.write_table(
        pa.table(list(zip(*docs)), ["doc_id", "text"]), data_dir / "documents.parquet"
    )
    embeddings = pa.table(list(zip(*vectors)), ["vec_id", "embedding"])
    pq.write_table(embeddings, data_dir / "embeddings.parquet")
    return str(data_dir)


def test_queries_match_reference_sql(spark, medium_folder, awkward_folder):
    def assert_matches_sql(case):
        query, data_dir = case
        with duckdb.connect() as connection:
            for name in ("documents", "embeddings"):
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
        assert_same_rows(query(spark, data_dir), expected)

    data_dirs = medium_folder, awkward_folder
    parallel_map(
        assert_matches_sql,
        [(query, data_dir) for query in SQL_BY_QUERY for data_dir in data_dirs],
    )
