"""DuckDB reference queries for the index and search jobs, run against views of the input tables."""

from tallyloom.plans.text_sql import tokenize_sql

_POSTINGS_CTE = f"""
    placed AS (
        SELECT (row_number() OVER (ORDER BY line_id) - 1) // 10 AS doc_id, line_id, line
        FROM corpus_lines),
    postings AS (
        SELECT term, doc_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, unnest({tokenize_sql("line")}) AS term FROM placed)
        GROUP BY term, doc_id)
"""

_MATCHES_CTE = f"""
    {_POSTINGS_CTE},
    matches AS (
        SELECT query_id, doc_id, sum(tf)::BIGINT AS score, sum(tf / df) AS weighted,
               count(*) = max(n_terms) AS complete
        FROM (SELECT query_id, len(terms) AS n_terms, unnest(terms) AS term FROM search_queries)
        JOIN postings USING (term)
        GROUP BY query_id, doc_id)
"""

LINE_DOCUMENTS_SQL = f"""
    WITH {_POSTINGS_CTE}
    SELECT doc_id, first_line_id, n_lines, len({tokenize_sql("doc_text")}) AS n_tokens, doc_text
    FROM (SELECT doc_id, min(line_id) AS first_line_id, count(*)::INT AS n_lines,
                 string_agg(coalesce(line, ''), chr(10) ORDER BY line_id) AS doc_text
          FROM placed GROUP BY doc_id)
"""

TERM_FREQUENCIES_SQL = f"""
    SELECT term, doc_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, unnest({tokenize_sql("text")}) AS term FROM documents)
    GROUP BY term, doc_id
"""

INVERTED_INDEX_SQL = f"""
    WITH {_POSTINGS_CTE}
    SELECT term, df, list(struct_pack(doc_id, tf) ORDER BY doc_id) AS postings
    FROM postings GROUP BY term, df
"""

ANY_TERM_HITS_SQL = f"""
    WITH {_MATCHES_CTE}
    SELECT query_id, doc_id, score,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank
    FROM matches
"""

ALL_TERMS_HITS_SQL = f"{ANY_TERM_HITS_SQL} WHERE complete"

RARITY_HITS_SQL = f"""
    WITH {_MATCHES_CTE}
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id
                               ORDER BY round(weighted, 12) DESC, doc_id))::INT AS rank,
           doc_id, weighted AS score
    FROM matches QUALIFY rank <= 10
"""

SEARCH_REPORT_SQL = f"""
    WITH {_MATCHES_CTE},
    best AS (
        SELECT query_id, mode, doc_id, score, count(*) OVER (PARTITION BY query_id, mode) AS hits,
               row_number() OVER (PARTITION BY query_id, mode ORDER BY score DESC, doc_id) AS rank
        FROM (SELECT *, 'or' AS mode FROM matches
              UNION ALL SELECT *, 'and' FROM matches WHERE complete)
        QUALIFY rank <= 10)
    SELECT query_id, mode, coalesce(hits, 0) AS hits, coalesce(rank, 0)::INT AS rank, doc_id, score
    FROM (SELECT query_id, unnest(['and', 'or']) AS mode FROM search_queries)
    LEFT JOIN best USING (query_id, mode)
"""
