"""DuckDB reference queries for the joins of bars and activity, run against table views."""

from tallyloom.plans.ledger_sql import MINUTES_CTE, ZERO_FILLED_COLUMNS
from tallyloom.plans.prices_sql import CURRENT_BARS_CTE

FEATURES_SQL = f"""
    WITH {MINUTES_CTE}
    SELECT bar_id, market, to_timestamp(floor(unix_timestamp)) AS timestamp_utc, unix_timestamp,
           price_open, price_high, price_low, price_close, volume_btc, {ZERO_FILLED_COLUMNS}
    FROM price_bars LEFT JOIN minutes ON time = floor(unix_timestamp)
"""

FEATURE_SLICE_SQL = f"""
    SELECT bar_id, market, timestamp_utc, price_close, tx_count, tx_volume_btc
    FROM ({FEATURES_SQL})
    WHERE timestamp_utc BETWEEN '2012-06-15 00:30:00+00' AND '2012-06-15 00:45:00+00'
"""

REFRESHED_FEATURES_SQL = f"""
    SELECT bar_id, market, timestamp_utc, tx_count, tx_volume_btc, avg_inputs, avg_outputs,
           coalesce(epoch(timestamp_utc) IN (
               SELECT floor(epoch(timestamp_utc) / 60) * 60 FROM chain_transactions
               WHERE epoch_us(loaded_at) - epoch_us(timestamp_utc) > 600000000), false) AS refreshed
    FROM ({FEATURES_SQL})
"""

JOIN_COVERAGE_SQL = f"""
    WITH {MINUTES_CTE},
    times AS (
        SELECT market, floor(unix_timestamp)::BIGINT AS time, count(*) AS copies
        FROM price_bars WHERE unix_timestamp IS NOT NULL GROUP BY market, time),
    days AS (SELECT floor(time / 86400)::INT AS day, sum(n) AS total FROM minutes GROUP BY day)
    SELECT market, DATE '1970-01-01' + (time // 86400)::INT AS day_utc,
           sum(copies)::BIGINT AS n_bars, sum(if(n > 0, copies, 0))::BIGINT AS n_active_bars,
           coalesce(sum(n), 0)::BIGINT AS n_tx_matched,
           coalesce(max(total), 0)::BIGINT - n_tx_matched AS n_tx_unmatched
    FROM times LEFT JOIN minutes USING (time) LEFT JOIN days ON day = time // 86400
    GROUP BY market, day_utc
"""

HOURLY_CANDLES_SQL = f"""
    WITH {MINUTES_CTE}, {CURRENT_BARS_CTE},
    hours AS (
        SELECT floor(time / 3600) AS hour, sum(n) AS n, sum(volume) AS volume
        FROM minutes GROUP BY hour)
    SELECT market, to_timestamp(time // 3600 * 3600) AS hour_utc, count(*) AS n_bars,
           arg_min(price_open, time) AS price_open, max(price_high) AS price_high,
           min(price_low) AS price_low, arg_max(price_close, time) AS price_close,
           sum(volume_btc) AS volume_btc, coalesce(max(n), 0)::BIGINT AS tx_count,
           coalesce(max(volume), 0) AS tx_volume_btc
    FROM current_bars LEFT JOIN hours ON hour = time // 3600
    GROUP BY market, hour_utc
"""
