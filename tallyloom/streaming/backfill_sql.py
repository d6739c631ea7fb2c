"""DuckDB reference SQL for streaming job results after a backfill, run over views of the tables."""

from tallyloom.plans.graph_sql import CRAWL_CTE
from tallyloom.plans.ledger_sql import MINUTE_ACTIVITY_SQL
from tallyloom.plans.market_sql import FEATURES_SQL
from tallyloom.plans.spam_sql import SCORES_CTE, PREDICTED_LABEL_EXPR
from tallyloom.plans.text_sql import (
    BIGRAM_FREQUENCIES_SQL,
    WORD_COUNTS_SQL,
    tokenize_sql,
)

RUNNING_WORD_COUNTS_SQL = WORD_COUNTS_SQL

RUNNING_BIGRAMS_SQL = BIGRAM_FREQUENCIES_SQL

ALERTS_SQL = f"""
    SELECT query_id, line_id, work_name, sum(tf)::BIGINT AS score
    FROM (SELECT query_id, len(terms) AS n_terms, unnest(terms) AS term FROM search_queries)
    JOIN (SELECT line_id, work_name, term, count(*) AS tf
          FROM (SELECT line_id, work_name, unnest({tokenize_sql("line")}) AS term FROM corpus_lines)
          GROUP BY line_id, work_name, term) USING (term)
    GROUP BY query_id, line_id, work_name HAVING count(*) = max(n_terms)
"""

LINK_DEGREES_SQL = f"""
    WITH {CRAWL_CTE}
    SELECT node_id, (SELECT count(*) FROM crawl WHERE src = node_id) AS out_degree,
           (SELECT count(*) FROM crawl WHERE dst = node_id) AS in_degree
    FROM (SELECT src AS node_id FROM crawl UNION SELECT dst FROM crawl)
"""

LIVE_ACTIVITY_SQL = f"SELECT * EXCLUDE window_end FROM ({MINUTE_ACTIVITY_SQL})"

LIVE_FEATURES_SQL = f"""
    SELECT bar_id, market, timestamp_utc, price_close,
           tx_count, tx_volume_btc, avg_inputs, avg_outputs
    FROM ({FEATURES_SQL})
"""

LATEST_MOMENTUM_SQL = """
    SELECT market, count(*) OVER (PARTITION BY market) AS n_bars, bar_id, timestamp_utc,
           price_close, avg(price_close) OVER (series ROWS 60 PRECEDING) AS price_1h_avg,
           price_close / nullif(price_1h_avg, 0) AS price_momentum
    FROM (SELECT market, bar_id, to_timestamp(floor(unix_timestamp)) AS timestamp_utc,
                 if(isfinite(price_close), price_close, NULL) AS price_close
          FROM price_bars WHERE unix_timestamp IS NOT NULL)
    WINDOW series AS (PARTITION BY market ORDER BY timestamp_utc, bar_id)
    QUALIFY row_number() OVER series = n_bars
"""

SPAM_PREDICTIONS_SQL = f"""
    WITH {SCORES_CTE} SELECT line_id, docid, score, {PREDICTED_LABEL_EXPR} FROM scores WHERE model_name = 'model_z'
"""
