"""DuckDB SQL queries that define the expected results of ``plans.scoring``."""

from candlewick.plans.shared_sql import FORECAST_STEPS, IS_PRICED, MINUTE_CANDLES

LABELLED_STEPS = f"""
    SELECT guess_id, model_id, step, symbol, ops.identifier, time, open, high, low, close
    FROM {FORECAST_STEPS} JOIN models USING (symbol, model)"""

DISPLAYED_PRICES = f"""
    SELECT symbol, identifier, guess_id, model_id, step, strftime(time, '%H:%M:%S') AS time_of_day,
           COLUMNS('^(open|high|low|close)$')::VARCHAR::DECIMAL(28, 2)
    FROM ({LABELLED_STEPS}) WHERE identifier IS NOT NULL AND time IS NOT NULL"""

CANDLES_IN_FORECAST_SPANS = f"""
    SELECT symbol, identifier, time, span_start, span_end, open, high, low, close
    FROM (SELECT symbol, identifier, min(time) AS span_start, max(time) AS span_end
          FROM ({LABELLED_STEPS}) WHERE identifier IS NOT NULL GROUP BY ALL)
    JOIN ({MINUTE_CANDLES}) USING (symbol)
    WHERE time BETWEEN span_start AND span_end"""

MODEL_PAGES = f"""
    WITH guessed AS (
        SELECT symbol, identifier, max(model_id) AS model_id,
               list(time ORDER BY time) AS guessed_times,
               list(close ORDER BY time, guess_id, model_id, step) AS guessed_closes
        FROM ({LABELLED_STEPS}) WHERE identifier IS NOT NULL AND time IS NOT NULL GROUP BY ALL
    ), actual AS (
        SELECT symbol, identifier, list(time ORDER BY time) AS times,
               list(close ORDER BY time) AS closes
        FROM ({CANDLES_IN_FORECAST_SPANS}) GROUP BY ALL
    )
    SELECT symbol, identifier, guessed_times, guessed_closes, coalesce(times, []) AS actual_times,
           coalesce(closes, []) AS actual_closes, model_id, svg
    FROM guessed LEFT JOIN actual USING (symbol, identifier)
    JOIN (SELECT model_id, svg FROM models) USING (model_id)"""

STEPS_WITH_ACTUALS = f"""
    SELECT guess_id, step, symbol, time, s.open, s.high, s.low, s.close, a.open AS actual_open,
           a.high AS actual_high, a.low AS actual_low, a.close AS actual_close
    FROM {FORECAST_STEPS} s LEFT JOIN ({MINUTE_CANDLES}) a USING (symbol, time)"""

FORECAST_ERRORS = f"""
    SELECT guess_id, symbol, coalesce(len(steps), 0)::INT AS step_count,
           count(miss)::INT AS matched, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
           avg(miss / nullif(actual_close, 0)) AS mape
    FROM guesses
    LEFT JOIN (SELECT guess_id, actual_close, abs(close - actual_close) AS miss
               FROM ({STEPS_WITH_ACTUALS})) USING (guess_id)
    GROUP BY ALL"""

ERRORS_BY_STEP = f"""
    SELECT symbol, step, count(*) AS matched, avg(abs(close - actual_close)) AS mae,
           count(*) FILTER (sign(close - open) = sign(actual_close - actual_open))
               AS direction_hits
    FROM ({STEPS_WITH_ACTUALS})
    WHERE open IS NOT NULL AND close IS NOT NULL AND actual_close IS NOT NULL GROUP BY ALL"""

LEADERBOARD = f"""
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY round(mape, 8), model_id))::INT
                  AS position
    FROM (SELECT model_id, symbol, identifier, count(*) AS scored,
                 avg(abs(s.close - a.close) / a.close) AS mape
          FROM ({LABELLED_STEPS}) s JOIN ({MINUTE_CANDLES}) a USING (symbol, time)
          WHERE s.close IS NOT NULL AND a.close <> 0 GROUP BY ALL)"""

FIRST_NAMED_MODEL = f"""
    FROM (SELECT identifier, symbol, 'guessed' AS series, model_id, guess_id, step, time,
                 open, high, low, close
          FROM ({LABELLED_STEPS}) WHERE time IS NOT NULL
          UNION ALL
          SELECT identifier, symbol, 'actual', NULL, NULL, NULL, time, open, high, low, close
          FROM ({CANDLES_IN_FORECAST_SPANS}))
    WHERE identifier = (SELECT arg_min(ops.identifier, config_id) FROM train_ops)"""

PAPER_TRADES = f"""
    WITH fills AS (
        SELECT symbol, trade_ms, first(price ORDER BY trade_id, price) AS price
        FROM trade_ticks WHERE {IS_PRICED} AND price > 0 GROUP BY ALL
    ), calls AS (
        SELECT *, [s FOR s IN steps IF s.t IS NOT NULL AND s.close IS NOT NULL][-1] AS final
        FROM guesses
    ), filled AS (
        SELECT guess_id, calls.symbol, created_at, final.close AS target,
               if(bought.trade_ms < final.t, bought.price, NULL) AS entry_price,
               entry_price::VARCHAR::DECIMAL(19, 8) * 1.001 AS cost,
               if(target > cost, if(sold.price IS NULL, 'open', 'closed'), 'skipped') AS status,
               if(status = 'closed', sold.price, NULL) AS exit_price,
               (exit_price::VARCHAR::DECIMAL(19, 8) - cost)::DECIMAL(38, 11) AS profit
        FROM calls
        ASOF LEFT JOIN fills bought
            ON calls.symbol = bought.symbol AND epoch_us(created_at) <= bought.trade_ms * 1000
        ASOF LEFT JOIN fills sold ON calls.symbol = sold.symbol AND final.t <= sold.trade_ms
    )
    SELECT guess_id, symbol, target, entry_price, status, exit_price, profit,
           sum(coalesce(profit, 0)) OVER (PARTITION BY symbol ORDER BY created_at, guess_id)
               AS total_profit
    FROM filled"""
