"""DuckDB SQL queries that define the exact expected results of ``plans.registry``."""

from candlewick.plans.shared_sql import NOW, OPTIONS_JOIN_CONDITION

_OPTION_COLUMNS = """
    ops.learning_rate, ops.error_thresh, ops.iterations, ops.log_period, ops.email,
    ops.hidden_layers, ops.norm, ops.identifier"""
_CHARTED_LOG = "if(len(error_log) > 10, error_log[10:], error_log)"


def _parse_int_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), TRY_CAST({expr} AS INT), NULL)"


def _parse_double_sql(expr: str) -> str:
    return f"if(isfinite(TRY_CAST({expr} AS DOUBLE)), TRY_CAST({expr} AS DOUBLE), NULL)"


REGISTRY_SUMMARY = f"""
    WITH stored AS (
        SELECT 'train_ops' AS table_name, symbol, created_at, train::INT AS waits,
               len(ops.hidden_layers) AS items
        FROM train_ops
        UNION ALL SELECT DISTINCT 'train_ops', symbol, {NOW}, 1, 3 FROM train_ops
        UNION ALL SELECT 'models', symbol, created_at, NULL, len(error_log) FROM models
        UNION ALL SELECT 'guesses', symbol, created_at, NULL, len(steps) FROM guesses
    )
    SELECT table_name, symbol, count(*) AS row_count, max(created_at) AS newest,
           sum(waits)::BIGINT AS pending, sum(coalesce(items, 0))::BIGINT AS list_items
    FROM stored GROUP BY ALL"""

QUEUE_AFTER_RUNS = """
    SELECT config_id, created_at, symbol, ops.identifier, c.train AND NOT finished AS train,
           c.train AND finished AS changed
    FROM (SELECT *, config_id IN (SELECT config_id FROM train_runs WHERE finished_at IS NOT NULL)
                        AS finished
          FROM train_ops) c"""

CONFIG_HISTORY = f"""
    SELECT config_id, row_number() OVER (ORDER BY created_at DESC, config_id DESC) AS position,
           created_at, symbol, train, {_OPTION_COLUMNS}
    FROM train_ops"""

CONFIG_BY_ID = f"""
    SELECT config_id, created_at, symbol, train, {_OPTION_COLUMNS} FROM train_ops WHERE config_id = 22"""

QUEUE_HEADS = f"""
    SELECT symbol, config_id, created_at, count(*) OVER (PARTITION BY symbol) AS waiting, {_OPTION_COLUMNS}
    FROM train_ops WHERE train
    QUALIFY 1 = row_number() OVER (PARTITION BY symbol ORDER BY created_at, config_id)"""

CONFIG_STATES = f"""
    SELECT config_id, symbol, model_count, guess_count, CASE
        WHEN train AND model_count = 0 THEN 'waiting'
        WHEN train THEN 'saved_not_marked'
        WHEN model_count = 0 THEN 'no_model'
        WHEN guess_count = 0 THEN 'no_forecast'
        WHEN model_count > 1 THEN 'several_models'
        ELSE 'complete' END AS state
    FROM (SELECT config_id, c.symbol, train, count(DISTINCT model_id) AS model_count,
                 count(DISTINCT guess_id) AS guess_count
          FROM train_ops c LEFT JOIN models m ON {OPTIONS_JOIN_CONDITION}
          LEFT JOIN guesses g ON g.symbol = m.symbol AND g.model = m.model
          GROUP BY ALL)"""

PROGRESS_VALUES = f"""
    SELECT run_id, line_no::INT AS line_no, config_id,
           {_parse_int_sql("string_split(string_split(line, ',')[1], ':')[2]")} AS iteration,
           {_parse_double_sql("string_split(string_split(line, ',')[2], ':')[2]")} AS error
    FROM (SELECT *, unnest(log_lines) AS line, generate_subscripts(log_lines, 1) - 1 AS line_no
          FROM train_runs)"""

MODEL_CARDS = f"""
    SELECT (row_number() OVER (ORDER BY config_id DESC, model_id DESC))::INT AS position,
           config_id, model_id, m.created_at AS trained_at, c.symbol, train, c.ops.error_thresh,
           c.ops.learning_rate, c.ops.iterations, string_split(c.ops.identifier, '__')[1] AS name,
           if(c.ops.hidden_layers IS NULL, NULL,
              coalesce(array_to_string(c.ops.hidden_layers, ' '), '')) AS layers,
           coalesce([{_parse_double_sql("entry.err")} FOR entry IN {_CHARTED_LOG}], []) AS error_rates
    FROM train_ops c LEFT JOIN models m ON {OPTIONS_JOIN_CONDITION} QUALIFY position <= 52"""

MODEL_INVENTORY = """
    SELECT model_id, row_number() OVER (ORDER BY created_at DESC, model_id DESC) AS position,
           symbol, created_at, ops.identifier, count(*) OVER () AS total,
           timezone('America/New_York', timezone('UTC', created_at)) AS new_york_time,
           sha256(model) AS model_hash
    FROM models"""

LINEAGE = f"""
    SELECT guess_id, model_id, config_id,
           row_number() OVER (ORDER BY m.created_at DESC, model_id, guess_id, config_id)
               AS position,
           c.symbol, c.ops.identifier, train, g.created_at AS guessed_at,
           m.created_at AS trained_at, c.created_at AS queued_at,
           coalesce(len(steps), 0)::INT AS step_count
    FROM guesses g JOIN models m ON g.symbol = m.symbol AND g.model = m.model
    JOIN train_ops c ON {OPTIONS_JOIN_CONDITION}"""

LATEST_MODEL_PER_CONFIG = f"""
    SELECT config_id, c.symbol, model_id, m.created_at AS trained_at, model,
           count(*) OVER (PARTITION BY config_id) AS candidates
    FROM train_ops c JOIN models m ON {OPTIONS_JOIN_CONDITION}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY config_id ORDER BY m.created_at DESC, model_id DESC)"""

MODEL_DETAILS = """
    SELECT model_id, guess_id, symbol, ops.identifier, svg, model
    FROM models JOIN guesses USING (symbol, model) WHERE ops.identifier LIKE 'trend__%'"""

ERROR_CURVES = f"""
    SELECT model_id, (10 * (place - 1))::INT AS display_iteration,
           {_parse_int_sql("entry.iter")} AS iteration, {_parse_double_sql("entry.err")} AS error
    FROM (SELECT model_id, unnest(shown) AS entry, generate_subscripts(shown, 1) AS place
          FROM (SELECT model_id, {_CHARTED_LOG} AS shown FROM models))"""
