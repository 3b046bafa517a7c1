"""Naive DuckDB SQL reference versions of the exact queries in ``queries``, for small tables."""

from fluxweave.llm.rows import WORD_PATTERN

# Ids may be null or duplicated, so use the row number as a surrogate key.
_DOCS_CTE = f"""
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '{WORD_PATTERN}') AS words
    FROM documents)
"""


def _covered_words_sql(width: int, predicate: str) -> str:
    """Build a subquery flagging words in any ``width``-word ``passage`` matching ``predicate``."""
    window_prefix = "PARTITION BY number ORDER BY place ROWS BETWEEN"
    return f"""(
WITH placed AS (
    SELECT number, coalesce(doc_id, {2**63 - 1}) AS age, len(words) AS n_words,
           generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM docs),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ({window_prefix} 0 PRECEDING AND {width - 1} FOLLOWING) passage
    FROM placed),
judged AS (SELECT *, place + {width - 1} <= n_words AND {predicate} AS repeated FROM passages)
SELECT number, place, word,
       bool_or(repeated) OVER ({window_prefix} {width - 1} PRECEDING AND CURRENT ROW) AS covered
FROM judged)"""


WORD_DEDUP_SQL = f"""
WITH {_DOCS_CTE}
SELECT doc_id, count(word) AS n_words, count(word) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), '')) kept_sha256
FROM docs LEFT JOIN {_covered_words_sql(50, "age > min(age) OVER (PARTITION BY passage)")}
USING (number) GROUP BY number, doc_id
"""

QUALITY_VERDICTS_SQL = f"""
WITH {_DOCS_CTE},
repeats AS (
    SELECT number, count(*) FILTER (covered) AS n_covered
    FROM {_covered_words_sql(3, "count(*) OVER (PARTITION BY number, passage) > 1")} GROUP BY number),
lined AS (
    SELECT *, [line FOR line IN split(content, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM docs),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(content) - length(regexp_replace(content, '{WORD_PATTERN}', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(content, '[A-Z]')) AS n_capitals,
           len([1 FOR word IN words IF regexp_matches(word, '[^0-9[:punct:]]')]) AS n_lettered,
           n_lines - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words
    FROM lined LEFT JOIN repeats USING (number))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 2 * n_words AND 12 * n_words
           AND n_lettered >= 0.7::DOUBLE * n_words AND 2 * n_capitals <= word_chars AS kept
FROM measured
"""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.number, b.number AS other FROM usable a JOIN usable b ON a.number <> b.number
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END),
reached AS (
    SELECT number, vec_id AS id FROM vectors
    UNION SELECT other, id FROM reached JOIN links USING (number))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.number = vectors.number) AS n_links,
       component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN (SELECT number, min(id) AS component_id FROM reached GROUP BY 1) USING (number)
"""
