"""DuckDB reference queries for ``plans.ingest``."""

from candlewick.plans.shared_sql import (
    FILE_FRAGMENTS,
    IS_PRICED,
    OHLC_AGGREGATES,
    TICKS,
    TYPED_FEED,
    TYPED_RAW,
)

COLLECTED_RECORDS = """
    SELECT epoch_ms(epoch_ms(received_at) // 300000 * 300000) AS window_start,
           '{"trade":' || message || '}' AS record
    FROM feed_messages WHERE json_valid(message)"""

LOADED_RECORDS = f"SELECT file_name, payload FROM {FILE_FRAGMENTS} WHERE is_record"

TYPED_TRADES = f"""
    SELECT seller_order_id, buyer_order_id, event_type, market_maker, price, quantity,
           price * quantity AS dollar, symbol, trade_id, event_time, trade_time
    FROM {TYPED_RAW}"""

STORED_TRADES_BY_DATE = f"""
    SELECT trade_time::DATE AS trade_date, symbol, count(*) AS trades,
           min(trade_id) AS first_trade_id, max(trade_id) AS last_trade_id,
           sum(quantity) AS volume, sum(price * quantity) AS dollar
    FROM {TYPED_RAW} WHERE {IS_PRICED} GROUP BY ALL"""

MERGED_TRADES_BY_DATE = f"""
    WITH deliveries AS (
        SELECT *, 0 AS is_new FROM {TICKS} UNION ALL BY NAME SELECT *, 1 AS is_new FROM {TYPED_RAW}
    ), kept AS (
        SELECT * FROM deliveries WHERE {IS_PRICED}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY symbol, trade_id
            ORDER BY is_new, loaded_at, trade_ms, price, quantity NULLS LAST)
    )
    SELECT symbol, trade_time::DATE AS trade_date, count(*) AS trades,
           sum(is_new)::BIGINT AS added, sum(quantity) AS volume
    FROM kept GROUP BY ALL"""

RAW_CANDLES = f"""
    SELECT grain, symbol, date_trunc(grain, trade_time) AS time, {OHLC_AGGREGATES}
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {TYPED_RAW})
    WHERE {IS_PRICED} GROUP BY ALL"""

FEED_CANDLES = f"""
    SELECT symbol, date_trunc('minute', trade_time) AS time, {OHLC_AGGREGATES},
           count(*) AS trades
    FROM {TYPED_FEED} WHERE {IS_PRICED} GROUP BY ALL"""

TRADES_AT_EXTREMES = f"""
    WITH paired AS (
        SELECT *, max(price) OVER same_minute AS high, min(price) OVER same_minute AS low
        FROM {TYPED_RAW} WHERE {IS_PRICED}
        WINDOW same_minute AS (PARTITION BY symbol, date_trunc('minute', trade_time))
    )
    SELECT symbol, count(*) AS trades, count(*) FILTER (price = high) AS at_high,
           count(*) FILTER (price = low) AS at_low, sum(quantity) AS volume,
           date_trunc('minute', max(trade_time)) AS last_minute
    FROM paired WHERE trade_time >= TIMESTAMP '2024-03-12 12:00:00' GROUP BY symbol"""
