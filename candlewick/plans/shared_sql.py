"""DuckDB SQL fragments shared by the expected-result queries."""

from candlewick.plans.defaults import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"

IS_PRICED = "symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_ms IS NOT NULL AND price IS NOT NULL"

OHLC_AGGREGATES = """
    first(price ORDER BY trade_id, price) AS open, max(price) AS high,
    min(price) AS low, last(price ORDER BY trade_id, price) AS close"""

TICKS = "(SELECT *, epoch_ms((trade_ms + 500) // 1000 * 1000) AS trade_time FROM trade_ticks)"
PRICED_TICKS = f"(SELECT * FROM {TICKS} WHERE {IS_PRICED})"
TIMED_TICKS = (
    f"(SELECT * FROM {TICKS} WHERE symbol IS NOT NULL AND trade_ms IS NOT NULL)"
)

MINUTE_CANDLES = f"""
    SELECT symbol, date_trunc('minute', trade_time) AS time, {OHLC_AGGREGATES}
    FROM {PRICED_TICKS} GROUP BY ALL"""

_MESSAGE_FIELDS = """
    (doc ->> 'a')::BIGINT AS seller_order_id, (doc ->> 'b')::BIGINT AS buyer_order_id,
    doc ->> 'e' AS event_type, (doc ->> 'm')::BOOLEAN AS market_maker,
    TRY_CAST(doc ->> 'p' AS DOUBLE) AS price, TRY_CAST(doc ->> 'q' AS DOUBLE) AS quantity,
    TRY_CAST(doc ->> 'p' AS DECIMAL(19, 8)) AS exact_price,
    TRY_CAST(doc ->> 'q' AS DECIMAL(19, 8)) AS exact_quantity,
    doc ->> 's' AS symbol, (doc ->> 't')::BIGINT AS trade_id, (doc ->> 'T')::BIGINT AS trade_ms,
    epoch_ms(((doc ->> 'E')::BIGINT + 500) // 1000 * 1000) AS event_time,
    epoch_ms(((doc ->> 'T')::BIGINT + 500) // 1000 * 1000) AS trade_time"""

TYPED_RAW = f"""(
    SELECT loaded_at, {_MESSAGE_FIELDS}
    FROM (SELECT loaded_at, TRY_CAST(payload AS JSON) -> 'trade' AS doc FROM raw_trades)
    WHERE json_type(doc) = 'OBJECT')"""

TYPED_FEED = f"""(
    SELECT message_id, received_at, message, {_MESSAGE_FIELDS}
    FROM (SELECT *, TRY_CAST(message AS JSON) AS doc FROM feed_messages)
    WHERE json_type(doc) = 'OBJECT')"""

FILE_FRAGMENTS = """(
    SELECT file_name, payload,
           starts_with(payload, '{"trade":') AND json_valid(payload) AS is_record
    FROM (
        SELECT file_name, trim(piece, ' ' || chr(9) || chr(10) || chr(13)) AS payload
        FROM (SELECT DISTINCT file_name, body FROM landed_files),
             unnest(string_split(replace(body, '{"trade":', chr(1) || '{"trade":'), chr(1)))
             AS pieces(piece))
    WHERE payload <> '')"""

FORECAST_STEPS = """(
    SELECT guess_id, symbol, model, step::INT AS step, candle.open, candle.high, candle.low,
           candle.close, epoch_ms((candle.t + 500) // 60000 * 60000) AS time
    FROM (SELECT *, unnest(steps) AS candle, generate_subscripts(steps, 1) - 1 AS step
          FROM guesses))"""

# Joins configurations (aliased as "c") to models (aliased as "m").
OPTIONS_JOIN_CONDITION = (
    "c.symbol = m.symbol AND c.ops IS NOT NULL AND c.ops IS NOT DISTINCT FROM m.ops"
)
