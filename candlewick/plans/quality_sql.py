"""DuckDB SQL queries that define the exact expected results of ``plans.quality``."""

from candlewick.plans.shared_sql import FILE_FRAGMENTS

FILE_AUDIT = f"""
    WITH files AS (
        SELECT file_name, count(*) AS announcements, max(strlen(body)) AS body_bytes
        FROM landed_files GROUP BY file_name
    ), pieces AS (
        SELECT *, (if(is_record, payload, NULL)::JSON ->> '$.trade.T')::BIGINT AS trade_ms
        FROM {FILE_FRAGMENTS}
    )
    SELECT file_name, announcements, body_bytes, count(*) FILTER (is_record) AS records,
           count(*) FILTER (NOT is_record) AS rejects,
           min(trade_ms) AS first_trade_ms, max(trade_ms) AS last_trade_ms
    FROM files LEFT JOIN pieces USING (file_name) GROUP BY ALL"""

REJECTED_PAYLOADS = """
    SELECT payload, loaded_at, CASE
        WHEN trim(coalesce(payload, ''), ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '$.trade') IS DISTINCT FROM 'OBJECT' THEN 'no_trade'
        WHEN (doc ->> '$.trade.s') IS NULL THEN 'no_symbol'
        WHEN TRY_CAST(doc ->> '$.trade.t' AS BIGINT) IS NULL THEN 'no_trade_id'
        WHEN TRY_CAST(doc ->> '$.trade.T' AS BIGINT) IS NULL THEN 'no_time'
        WHEN TRY_CAST(doc ->> '$.trade.p' AS DOUBLE) IS NULL THEN 'no_price' END AS reason
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM raw_trades)
    WHERE reason IS NOT NULL"""

DEDUPLICATED_TICKS = """
    SELECT symbol, trade_id, trade_ms, price, quantity, loaded_at,
           count(*) OVER (PARTITION BY symbol, trade_id) AS copies
    FROM trade_ticks WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, trade_id
        ORDER BY loaded_at, trade_ms NULLS LAST, price NULLS LAST, quantity NULLS LAST)"""

ID_GAPS = """
    WITH ids AS (
        SELECT symbol, trade_id, min(trade_ms) AS lowest_ms, max(trade_ms) AS highest_ms
        FROM trade_ticks WHERE symbol IS NOT NULL AND trade_id IS NOT NULL GROUP BY ALL
    )
    SELECT symbol, lag(trade_id) OVER in_order + 1 AS first_missing, trade_id - 1 AS last_missing,
           trade_id - lag(trade_id) OVER in_order - 1 AS missing,
           lag(highest_ms) OVER in_order AS before_ms, lowest_ms AS after_ms
    FROM ids WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_id) QUALIFY missing > 0"""

HOURLY_LAG = """
    SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS deliveries,
           min(delay) AS min_lag, avg(delay) AS mean_lag, max(delay) AS max_lag,
           count(*) FILTER (delay > 420) AS late
    FROM (SELECT loaded_at, (epoch_us(loaded_at) - trade_ms * 1000) / 1e6 AS delay
          FROM trade_ticks WHERE trade_ms IS NOT NULL)
    GROUP BY ALL"""
