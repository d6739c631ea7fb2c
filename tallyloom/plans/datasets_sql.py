"""DuckDB reference queries for the label, feature and split jobs, run on input table views."""

from tallyloom.plans.ledger_sql import MINUTES_CTE
from tallyloom.plans.market_sql import FEATURES_SQL
from tallyloom.plans.prices_sql import CURRENT_BARS_CTE

_SERIES_WINDOW = "PARTITION BY market ORDER BY timestamp_utc, bar_id"

_TIMED_CTE = f"""
    timed AS (
        SELECT bar_id, market, timestamp_utc, tx_count, tx_volume_btc,
               if(isfinite(price_close), price_close, NULL) AS price_close
        FROM ({FEATURES_SQL}) WHERE timestamp_utc IS NOT NULL)
"""

_LABELLED_CTE = f"""
    {_TIMED_CTE},
    labelled AS (
        SELECT *, lead(price_close, 10) OVER ({_SERIES_WINDOW}) AS future_price,
               if(future_price > price_close * 1.001::DOUBLE, 1, 0) AS label
        FROM timed QUALIFY future_price IS NOT NULL)
"""

LABELS_SQL = f"""
    WITH {_LABELLED_CTE}
    SELECT bar_id, market, timestamp_utc, price_close, future_price, label FROM labelled
"""

_FUTURE_PRICES_SQL = " UNION ALL ".join(
    f"""SELECT market, price_close, {horizon} AS horizon,
               lead(price_close, {horizon}) OVER ({_SERIES_WINDOW}) AS future FROM timed"""
    for horizon in (1, 10, 60)
)

LABEL_SHARES_SQL = f"""
    WITH {_TIMED_CTE}
    SELECT market, horizon, threshold, count(*) AS n_labelled,
           count(*) FILTER (future > price_close * (1 + threshold)) AS n_positive,
           n_positive / n_labelled AS positive_share
    FROM (SELECT *, unnest([0.0005, 0.001, 0.002]::DOUBLE[]) AS threshold FROM ({_FUTURE_PRICES_SQL}))
    WHERE future IS NOT NULL GROUP BY market, horizon, threshold
"""

ROLLING_FEATURES_SQL = f"""
    WITH {_LABELLED_CTE}
    SELECT bar_id, market, timestamp_utc, label, price_close, tx_count, tx_volume_btc,
           avg(price_close) OVER frame AS price_1h_avg,
           price_close / price_1h_avg AS price_momentum,
           avg(tx_volume_btc) OVER frame AS tx_volume_btc_1h_avg,
           max(tx_count) OVER frame AS tx_count_1h_max
    FROM labelled WINDOW frame AS ({_SERIES_WINDOW} ROWS 60 PRECEDING)
    QUALIFY price_close IS NOT NULL AND price_1h_avg != 0
"""

CLOCK_FEATURES_SQL = f"""
    WITH {MINUTES_CTE}, {CURRENT_BARS_CTE},
    closes AS (SELECT market, time, price_close FROM current_bars WHERE price_close IS NOT NULL),
    frames AS (
        SELECT t.time, coalesce(sum(volume), 0) / 61 AS mean_volume, coalesce(max(n), 0) AS peak
        FROM (SELECT DISTINCT time FROM closes) t
        LEFT JOIN minutes m ON m.time BETWEEN t.time - 3600 AND t.time GROUP BY t.time)
    SELECT c.market, to_timestamp(c.time) AS minute_utc, c.price_close,
           avg(c.price_close) OVER (PARTITION BY c.market ORDER BY c.time RANGE 3600 PRECEDING)
               AS price_1h_avg,
           c.price_close / nullif(price_1h_avg, 0) AS price_momentum,
           mean_volume AS tx_volume_btc_1h_avg, peak AS tx_count_1h_max,
           (later.price_close > c.price_close * 1.001::DOUBLE)::INT AS label
    FROM closes c JOIN frames ON frames.time = c.time
    LEFT JOIN closes later ON later.market = c.market AND later.time = c.time + 600
"""

INPUT_CORRELATIONS_SQL = f"""
    WITH inputs AS (
        UNPIVOT (SELECT label, price_close, tx_count::DOUBLE AS tx_count, tx_volume_btc,
                        price_momentum, tx_volume_btc_1h_avg,
                        tx_count_1h_max::DOUBLE AS tx_count_1h_max
                 FROM ({ROLLING_FEATURES_SQL}))
        ON COLUMNS(* EXCLUDE label) INTO NAME feature VALUE x)
    SELECT feature, count(x) AS n_rows, avg(x) AS mean_value,
           if(count(x) = 1, 0, stddev_samp(x)) AS stdev_value,
           avg(x) FILTER (label = 1) AS mean_if_up, avg(x) FILTER (label = 0) AS mean_if_not,
           if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS correlation
    FROM (SELECT unnest(['price_close', 'tx_count', 'tx_volume_btc', 'price_momentum',
                         'tx_volume_btc_1h_avg', 'tx_count_1h_max']) AS feature)
    LEFT JOIN inputs USING (feature) GROUP BY feature
"""

TIME_SPLIT_SQL = f"""
    WITH {_TIMED_CTE}
    SELECT bar_id, market, timestamp_utc,
           CASE WHEN place > n - n // 5 THEN 'test'
                WHEN n >= 5 AND place > n - n // 5 - 10 THEN 'gap' ELSE 'train' END AS split
    FROM (SELECT *, row_number() OVER ({_SERIES_WINDOW}) AS place, count(*) OVER (PARTITION BY market) AS n
          FROM timed)
"""
