"""DuckDB reference queries that compute the final results of ``plans.live`` in a single batch."""

from candlewick.plans.shared_sql import (
    FORECAST_STEPS,
    MINUTE_CANDLES,
    OHLC_AGGREGATES,
    PRICED_TICKS,
    TYPED_FEED,
    TYPED_RAW,
)

_PRICED_FEED = (
    f"(SELECT * FROM {TYPED_FEED} WHERE symbol IS NOT NULL AND price IS NOT NULL)"
)

FEED_TOTALS = f"""
    SELECT symbol, count(*) AS trades, sum(quantity) AS quantity,
           sum(price * quantity) AS notional, avg(price * quantity) AS mean_notional
    FROM {_PRICED_FEED} WHERE quantity IS NOT NULL GROUP BY symbol"""

LAST_TRADES = f"""
    SELECT symbol, trade_id, price, message_id, message
    FROM {_PRICED_FEED} WHERE trade_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol ORDER BY trade_id DESC, received_at DESC, message_id DESC)"""

FEED_TAPE = f"""
    SELECT message_id, symbol, strftime(epoch_ms(trade_ms), '%H:%M:%S') AS time_of_day, price,
           quantity, round(exact_price * exact_quantity, 2)::DECIMAL(28, 2) AS notional
    FROM {_PRICED_FEED} WHERE quantity IS NOT NULL AND trade_ms IS NOT NULL"""

FEED_TICKS = f"""
    SELECT *, if(previous_price > price, 'down', 'up') AS direction
    FROM (SELECT message_id, symbol, price,
                 lag(price) OVER (PARTITION BY symbol ORDER BY received_at, message_id)
                     AS previous_price
          FROM {_PRICED_FEED})"""

LIVE_PANEL = f"""
    WITH totals AS (
        SELECT symbol, count(*) AS trades, sum(exact_quantity) AS units,
               sum(exact_price * exact_quantity) AS money,
               list(exact_price ORDER BY received_at DESC, message_id DESC) AS prices,
               last(message ORDER BY received_at, message_id) AS last_message
        FROM {_PRICED_FEED} WHERE quantity IS NOT NULL GROUP BY symbol
    )
    SELECT symbol, trades, round(units, 6)::DECIMAL(28, 6) AS quantity,
           round(money, 2)::DECIMAL(28, 2) AS notional,
           (((floor(money * 200)::HUGEINT + trades) // (2 * trades))::DECIMAL(26, 0) * 0.01)
               ::DECIMAL(28, 2) AS mean_notional,
           round(prices[1], 2)::DECIMAL(28, 2) AS last_price, last_message,
           if(prices[2] > prices[1], 'down', 'up') AS direction
    FROM totals"""

ON_TIME_CANDLES = f"""
    SELECT symbol, date_trunc('minute', trade_time) AS time, {OHLC_AGGREGATES},
           count(*) AS trades
    FROM {PRICED_TICKS} WHERE loaded_at <= trade_time + INTERVAL 600 SECOND GROUP BY ALL"""

REFRESHED_CANDLES = f"""
    SELECT grain, symbol, date_trunc(grain, trade_time) AS time, {OHLC_AGGREGATES},
           count(*) AS trades, max(loaded_at) AS last_loaded_at
    FROM (SELECT *, unnest(['minute', 'hour']) AS grain FROM {PRICED_TICKS}) GROUP BY ALL"""

DISTINCT_TRADES = (
    f"SELECT DISTINCT symbol, trade_id, trade_ms, price FROM {PRICED_TICKS}"
)

RAW_VOLUME_BARS = f"""
    SELECT symbol, date_trunc('minute', trade_time) AS time, sum(quantity) AS volume,
           avg(price) AS volumeprice, count(*) AS trades
    FROM {TYPED_RAW} WHERE symbol IS NOT NULL AND trade_ms IS NOT NULL GROUP BY ALL"""

FORECAST_SCORES = f"""
    SELECT guess_id, symbol, count(*)::INT AS matched, avg(abs(s.close - a.close)) AS mae,
           max(time) AS last_minute
    FROM {FORECAST_STEPS} s JOIN ({MINUTE_CANDLES}) a USING (symbol, time)
    WHERE s.close IS NOT NULL GROUP BY ALL"""
