"""DuckDB reference queries for ``plans.market``."""

from candlewick.plans.shared_sql import NOW, OHLC_AGGREGATES, PRICED_TICKS, TIMED_TICKS

_VOLUME_AGGREGATES = "sum(quantity) AS volume, avg(price) AS volumeprice"
_DAY_AGGREGATES = """
    sum(quantity) AS volume, min(price) AS minprice, max(price) AS maxprice,
    sum(price * quantity) AS totalprice, count(*) AS trades"""
_EXACT_QUANTITY = "quantity::VARCHAR::DECIMAL(19, 8)"
_EXACT_NOTIONAL = f"price::VARCHAR::DECIMAL(19, 8) * {_EXACT_QUANTITY}"


def _candles_sql(grain: str) -> str:
    return f"""
        SELECT symbol, date_trunc('{grain}', trade_time)::TIMESTAMP AS time, {OHLC_AGGREGATES}
        FROM {PRICED_TICKS} GROUP BY ALL"""


def _legacy_candles_sql(grain: str, condition: str) -> str:
    return f"""
        SELECT DISTINCT symbol, time, last_value(price) OVER legacy AS open,
               max(price) OVER legacy AS high, min(price) OVER legacy AS low,
               first_value(price) OVER legacy AS close,
               last_value(price) OVER legacy <> first_value(price) OVER standard
                   OR first_value(price) OVER legacy <> last_value(price) OVER standard AS differs
        FROM (SELECT *, date_trunc('{grain}', trade_time) AS time
              FROM {PRICED_TICKS} WHERE {condition})
        WINDOW legacy AS (PARTITION BY symbol, time ORDER BY trade_time, trade_id DESC, price
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
               standard AS (PARTITION BY symbol, time ORDER BY trade_id, price
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def _lookback_filter_sql(days: int) -> str:
    return f"trade_time >= {NOW} - INTERVAL {days} DAY"


def _latest_bars_sql(bars_sql: str, count: int) -> str:
    return f"""
        SELECT symbol, time,
               (row_number() OVER (PARTITION BY symbol ORDER BY time DESC))::INT AS position,
               * EXCLUDE (symbol, time)
        FROM ({bars_sql}) QUALIFY position <= {count}"""


def _recent_bars_sql(
    ticks_sql: str, aggregates: str, grain: str, days: int, max_bars: int
) -> str:
    bars_sql = f"""
        SELECT symbol, date_trunc('{grain}', trade_time) AS time, {aggregates}
        FROM {ticks_sql} WHERE {_lookback_filter_sql(days)} GROUP BY ALL"""
    return _latest_bars_sql(bars_sql, max_bars)


def _format_money_sql(amount: str) -> str:
    cents = f"(round({amount}, 2) * 100)::HUGEINT"
    return f"format('{{:,}}.{{:02d}}', {cents} // 100, ({cents} % 100)::INT)"


MINUTE_CANDLES = _candles_sql("minute")
HOUR_CANDLES = _candles_sql("hour")
DAY_CANDLES = _candles_sql("day")

LEGACY_CANDLES = _legacy_candles_sql("minute", "true")

RECENT_LEGACY_CANDLES = " UNION ALL ".join(
    f"SELECT '{grain}' AS chart, * FROM ({_latest_bars_sql(_legacy_candles_sql(grain, _lookback_filter_sql(days)), max_bars)})"
    for grain, days, max_bars in (("hour", 7, 168), ("minute", 1, 1440))
)

RECENT_HOUR_CANDLES = _recent_bars_sql(PRICED_TICKS, OHLC_AGGREGATES, "hour", 7, 168)
RECENT_MINUTE_CANDLES = _recent_bars_sql(
    PRICED_TICKS, OHLC_AGGREGATES, "minute", 1, 1440
)
RECENT_HOUR_VOLUMES = _recent_bars_sql(TIMED_TICKS, _VOLUME_AGGREGATES, "hour", 7, 168)
RECENT_MINUTE_VOLUMES = _recent_bars_sql(
    TIMED_TICKS, _VOLUME_AGGREGATES, "minute", 1, 1440
)

REGROUPED_CANDLES = f"""
    SELECT symbol, time, open, high, low, close, min(open) AS min_open, min(close) AS min_close
    FROM ({HOUR_CANDLES}) GROUP BY ALL"""

CANDLES_IN_RANGE = f"""
    SELECT * FROM ({MINUTE_CANDLES})
    WHERE time BETWEEN TIMESTAMP '2024-03-10 02:15:00' AND TIMESTAMP '2024-03-10 23:45:00'"""

CANDLE_BODIES = f"""
    SELECT symbol, time, open, close, close - open AS body,
           CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down' ELSE 'flat' END
               AS direction
    FROM ({MINUTE_CANDLES})"""

HOUR_AND_DAY_BARS = f"""
    SELECT grain, symbol, date_trunc(grain, trade_time) AS time, {OHLC_AGGREGATES},
           sum(quantity) AS volume, sum(price * quantity) AS dollar, avg(price) AS volumeprice,
           count(*) AS trades
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {PRICED_TICKS}) GROUP BY ALL"""

CANDLE_CHARTS = f"""
    SELECT chart, symbol, list(label ORDER BY time) AS labels, list(open ORDER BY time) AS opens,
           list(high ORDER BY time) AS highs, list(low ORDER BY time) AS lows,
           list(close ORDER BY time) AS closes
    FROM (SELECT 'hour' AS chart, strftime(time, '%Y-%m-%d %H:%M:%S') AS label, *
          FROM ({RECENT_HOUR_CANDLES})
          UNION ALL
          SELECT 'minute', strftime(time, '%H:%M:%S'), * FROM ({RECENT_MINUTE_CANDLES}))
    GROUP BY ALL"""

VOLUME_CHARTS = f"""
    SELECT chart, symbol, list(time ORDER BY time DESC) AS times,
           list(volume ORDER BY time DESC) AS volumes,
           list(volumeprice ORDER BY time DESC) AS mean_prices
    FROM (SELECT 'hour' AS chart, * FROM ({RECENT_HOUR_VOLUMES})
          UNION ALL SELECT 'minute', * FROM ({RECENT_MINUTE_VOLUMES}))
    GROUP BY ALL"""

DAY_STATS = f"""
    SELECT symbol, {_DAY_AGGREGATES},
           {_format_money_sql(f"sum({_EXACT_QUANTITY})")} AS volume_text,
           {_format_money_sql(f"sum({_EXACT_NOTIONAL})")} AS totalprice_text,
           {_format_money_sql("count(*)")} AS trades_text
    FROM {TIMED_TICKS} WHERE trade_time >= {NOW} - INTERVAL 1 DAY GROUP BY symbol"""

ROLLING_DAY_STATS = f"""
    SELECT symbol, date_trunc('hour', trade_time) + to_hours(ahead) AS as_of, {_DAY_AGGREGATES}
    FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM {TIMED_TICKS}) GROUP BY ALL"""

DASHBOARD_REPORTS = f"""
    SELECT 'candles_hour' AS report, * EXCLUDE (position) FROM ({RECENT_HOUR_CANDLES})
    UNION ALL BY NAME
    SELECT 'candles_minute' AS report, * EXCLUDE (position) FROM ({RECENT_MINUTE_CANDLES})
    UNION ALL BY NAME
    SELECT 'volume_hour' AS report, * EXCLUDE (position) FROM ({RECENT_HOUR_VOLUMES})
    UNION ALL BY NAME
    SELECT 'volume_minute' AS report, * EXCLUDE (position) FROM ({RECENT_MINUTE_VOLUMES})
    UNION ALL BY NAME
    SELECT 'day_stats' AS report, symbol, {NOW} - INTERVAL 1 DAY AS time, maxprice AS high,
           minprice AS low, volume, totalprice, trades
    FROM ({DAY_STATS})"""

TRADE_COUNTS = f"""
    SELECT grain, symbol, date_trunc(grain, trade_time) AS time, count(*) AS trades
    FROM (SELECT *, unnest(['second', 'hour']) AS grain FROM {TIMED_TICKS}) GROUP BY ALL"""

TRADE_TAPE = f"""
    SELECT symbol,
           row_number() OVER (PARTITION BY symbol
               ORDER BY trade_id DESC, trade_ms DESC, price DESC, quantity DESC) AS position,
           trade_id, strftime(epoch_ms(trade_ms), '%H:%M:%S') AS time_of_day, price, quantity,
           round({_EXACT_NOTIONAL}, 2)::DECIMAL(28, 2) AS notional
    FROM {PRICED_TICKS} WHERE quantity IS NOT NULL"""

RUNNING_TOTALS = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_id, price, quantity)
                      AS trade_count
        FROM trade_ticks
        WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price * quantity IS NOT NULL
    )
    SELECT symbol, trade_count, trade_id, sum(quantity) OVER so_far AS total_quantity,
           sum(price * quantity) OVER so_far AS total_notional,
           avg(price * quantity) OVER so_far AS mean_notional
    FROM numbered WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_count)"""

TICK_DIRECTIONS = """
    SELECT *, if(previous_price > price, 'down', 'up') AS direction
    FROM (SELECT symbol, row_number() OVER in_order AS position, trade_id, price,
                 lag(price) OVER in_order AS previous_price
          FROM trade_ticks WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL
          WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_id, price))"""
