"""DuckDB reference queries for the text jobs, run against views of the input tables."""


def tokenize_sql(column: str) -> str:
    """Build SQL to tokenize a column. DuckDB lowercases U+0130 without the combining dot."""
    return f"regexp_extract_all(lower(replace(coalesce({column}, ''), chr(304), 'i.')), '[a-z]+')"


def _bigrams_cte(last: str = "") -> str:
    return f"""
        bigrams AS (
            SELECT w1, w2, count(*) AS count,
                   count(*) / sum(count(*)) OVER (PARTITION BY w1) AS rel_freq
            FROM (SELECT unnest(words) AS w1, unnest(words[2:]) AS w2
                  FROM (SELECT {tokenize_sql("line")}[1:{last}] AS words FROM corpus_lines))
            WHERE w2 IS NOT NULL
            GROUP BY w1, w2)
    """


WORD_COUNTS_SQL = f"""
    SELECT token, count(*) AS count
    FROM (SELECT unnest({tokenize_sql("line")}) AS token FROM corpus_lines)
    GROUP BY token
"""

TOP_WORDS_SQL = f"{WORD_COUNTS_SQL} ORDER BY count DESC, token LIMIT 10"

RANKED_VOCABULARY_SQL = f"""
    SELECT token, count, n_lines, row_number() OVER ranking AS rank,
           sum(count) OVER ranking / sum(count) OVER () AS cumulative_share
    FROM (SELECT token, count(*) AS count, count(DISTINCT line_id) AS n_lines
          FROM (SELECT line_id, unnest({tokenize_sql("line")}) AS token FROM corpus_lines)
          GROUP BY token)
    WINDOW ranking AS (ORDER BY count DESC, token)
"""

BIGRAM_FREQUENCIES_SQL = (
    f"WITH {_bigrams_cte()} SELECT w1, w2, count, rel_freq FROM bigrams"
)

FOLLOWERS_SQL = f"""
    WITH {_bigrams_cte()}
    SELECT w2 AS follower, count FROM bigrams WHERE w1 = 'perfect' AND count >= 2
"""

TOP_BIGRAMS_SQL = f"""
    WITH {_bigrams_cte()}
    SELECT w1, w2, rel_freq, count FROM bigrams ORDER BY rel_freq DESC, count DESC, w1, w2 LIMIT 50
"""

STRIPES_SQL = f"""
    WITH {_bigrams_cte()}
    SELECT w1, sum(count)::BIGINT AS total,
           list(struct_pack(w2, count, rel_freq) ORDER BY w2) AS stripe
    FROM bigrams GROUP BY w1
"""

TOP_FOLLOWERS_SQL = f"""
    WITH {_bigrams_cte()}
    SELECT w1, (row_number() OVER (PARTITION BY w1 ORDER BY count DESC, w2))::INT AS rank,
           w2, count, rel_freq
    FROM bigrams WHERE count >= 2 QUALIFY rank <= 5
"""

TOP_COLLOCATIONS_SQL = f"""
    WITH {_bigrams_cte(last="40")}
    SELECT w1, w2,
           log10(count * sum(count) OVER ()
                 / (sum(count) OVER (PARTITION BY w1) * sum(count) OVER (PARTITION BY w2))) AS pmi,
           count
    FROM bigrams QUALIFY count >= 10 ORDER BY pmi DESC, count DESC, w1, w2 LIMIT 100
"""

SYMMETRIC_PMI_SQL = f"""
    WITH held AS (
        SELECT line_id, unnest(words) AS word
        FROM (SELECT line_id, list_distinct({tokenize_sql("line")}[1:40]) AS words FROM corpus_lines)
        WHERE len(words) >= 2),
    singles AS (SELECT word, count(*) AS n FROM held GROUP BY word),
    pairs AS (
        SELECT a.word AS x, b.word AS y, count(*) AS count
        FROM held a JOIN held b ON a.line_id = b.line_id AND a.word != b.word
        GROUP BY x, y HAVING count(*) >= 5)
    SELECT x, y, log10(count * (SELECT count(DISTINCT line_id) FROM held) / (a.n * b.n)) AS pmi,
           count
    FROM pairs JOIN singles a ON a.word = x JOIN singles b ON b.word = y
"""

PAIR_PMI_SQL = f"SELECT * FROM ({SYMMETRIC_PMI_SQL}) WHERE x < y"

TOP_PARTNERS_SQL = f"""
    SELECT x, (row_number() OVER (PARTITION BY x ORDER BY pmi DESC, count DESC, y))::INT AS rank,
           y, pmi, count
    FROM ({SYMMETRIC_PMI_SQL}) QUALIFY rank <= 10
"""
