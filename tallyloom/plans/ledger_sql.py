"""DuckDB reference queries for the ledger activity jobs, run on input table views."""

MINUTES_CTE = """
    minutes AS (
        SELECT floor(epoch(timestamp_utc) / 60)::BIGINT * 60 AS time, count(*) AS n,
               sum(total_amount_btc) AS volume, avg(n_inputs) AS inputs, avg(n_outputs) AS outputs
        FROM chain_transactions WHERE timestamp_utc IS NOT NULL GROUP BY time)
"""

ZERO_FILLED_COLUMNS = """
    coalesce(n, 0) AS tx_count, coalesce(volume, 0) AS tx_volume_btc,
    coalesce(inputs, 0) AS avg_inputs, coalesce(outputs, 0) AS avg_outputs
"""

MINUTE_ACTIVITY_SQL = f"""
    WITH {MINUTES_CTE}
    SELECT to_timestamp(time) AS window_start, to_timestamp(time + 60) AS window_end,
           n AS tx_count, volume AS tx_volume_btc, inputs AS avg_inputs, outputs AS avg_outputs
    FROM minutes
"""

ACTIVITY_GRID_SQL = f"""
    WITH {MINUTES_CTE}
    SELECT to_timestamp(time) AS minute_utc, {ZERO_FILLED_COLUMNS}
    FROM (SELECT unnest(range(midnight, midnight + 86400, 60)) AS time
          FROM (SELECT DISTINCT floor(time / 86400)::BIGINT * 86400 AS midnight FROM minutes))
    LEFT JOIN minutes USING (time)
"""
