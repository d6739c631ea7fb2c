"""DuckDB reference queries for the price bar jobs, run against views of the input tables."""

_VALUE_COLUMNS = ["price_open", "price_high", "price_low", "price_close", "volume_btc"]
_FINITE_COLUMNS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _VALUE_COLUMNS
)
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_HEADER = "Timestamp,Open,High,Low,Close,Volume"
_PARSED_COLUMNS = ", ".join(
    f"TRY_CAST(nullif(cells[{position}], 'NaN') AS DOUBLE) AS {name}"
    for position, name in enumerate(
        [*_VALUE_COLUMNS, "volume_currency", "weighted_price"], 2
    )
)

CURRENT_BARS_CTE = f"""
    current_bars AS (
        SELECT market, floor(unix_timestamp)::BIGINT // 60 * 60 AS time, bar_id, {_FINITE_COLUMNS}
        FROM price_bars WHERE unix_timestamp IS NOT NULL
        QUALIFY bar_id = max(bar_id) OVER (PARTITION BY market, time))
"""

VALID_CSV_BARS_SQL = f"""
    WITH split AS (
        SELECT file_name, line_no, [trim(cell, ' ') FOR cell IN string_split(line, ',')] AS cells
        FROM price_csv_lines),
    headers AS (
        SELECT file_name, len(cells) AS width FROM split
        WHERE line_no = 0 AND array_to_string(cells, ',')
            IN ('{_HEADER}', '{_HEADER},Volume_(Currency),Weighted_Price'))
    SELECT file_name, TRY_CAST(cells[1] AS DOUBLE) AS unix_timestamp,
           to_timestamp(floor(unix_timestamp)) AS timestamp_utc, {_PARSED_COLUMNS}
    FROM split JOIN headers USING (file_name)
    WHERE line_no > 0 AND len(cells) = width AND unix_timestamp BETWEEN 0 AND 4294967295
      AND width = len([cell FOR cell IN cells IF cell IN ('', 'NaN')
          OR regexp_full_match(cell, '{_NUMBER_PATTERN}') AND isfinite(TRY_CAST(cell AS DOUBLE))])
"""

CURRENT_BARS_SQL = f"""
    WITH {CURRENT_BARS_CTE}
    SELECT market, to_timestamp(time) AS minute_utc, * EXCLUDE (market, time) FROM current_bars
"""

GAPS_SQL = f"""
    WITH {CURRENT_BARS_CTE}
    SELECT market, to_timestamp(time + 60) AS gap_start, to_timestamp(resumed) AS gap_end,
           (resumed - time) // 60 - 1 AS missing_minutes
    FROM (SELECT *, lead(time) OVER (PARTITION BY market ORDER BY time) AS resumed
          FROM current_bars)
    WHERE resumed > time + 60
"""

FAULT_COUNTS_SQL = f"""
    SELECT market, count(*) AS n_bars,
           count(*) FILTER (unix_timestamp IS NULL) AS n_no_time,
           count(*) FILTER (unix_timestamp % 60 != 0) AS n_off_minute,
           count(*) FILTER (unix_timestamp IS NOT NULL AND arrival > 1) AS n_repeated,
           count(*) FILTER (list_count(prices) < 4) AS n_missing_price,
           count(*) FILTER (list_min(prices) <= 0) AS n_non_positive,
           count(*) FILTER (list_count(prices) = 4
               AND (price_high < list_max(prices) OR price_low > list_min(prices))) AS n_bad_range,
           count(*) FILTER (volume_btc IS NULL OR volume_btc < 0) AS n_bad_volume
    FROM (SELECT *, [price_open, price_high, price_low, price_close] AS prices,
                 row_number() OVER (PARTITION BY market, floor(unix_timestamp)::BIGINT // 60
                                    ORDER BY bar_id) AS arrival
          FROM (SELECT bar_id, market, unix_timestamp, {_FINITE_COLUMNS} FROM price_bars))
    GROUP BY market
"""
