"""Test data builders. All trades, email addresses and malformed inputs are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewick.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from candlewick.functions.options import OPTION_TYPES
from candlewick.plans.defaults import AS_OF
from candlewick.sources.tables import SCHEMAS

NOW_MS = epoch_ms(AS_OF)


def ms_to_datetime(ms: float) -> datetime:
    """Convert epoch milliseconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with an input table's schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_tick(
    trade_id, trade_ms, price, quantity=1.0, symbol="AAA", lag_ms=60_000
) -> dict:
    """Build a ``trade_ticks`` row."""
    return {
        "trade_id": trade_id,
        "symbol": symbol,
        "event_type": "trade",
        "price": price,
        "quantity": quantity,
        "buyer_order_id": trade_id and trade_id // 3,
        "seller_order_id": trade_id and trade_id // 2,
        "market_maker": bool(trade_id and trade_id % 2),
        "trade_ms": trade_ms,
        "event_ms": trade_ms and trade_ms + 4,
        "loaded_at": ms_to_datetime((trade_ms or NOW_MS) + lag_ms),
    }


def message(row: dict, **changes) -> str:
    """Serialize a tick as a JSON feed message."""
    decimal_fields = {"p": row["price"], "q": row["quantity"]}
    payload = {
        **{
            "e": "trade",
            "E": row["event_ms"],
            "s": row["symbol"],
            "t": row["trade_id"],
        },
        **{
            key: None if value is None else f"{value:.8f}"
            for key, value in decimal_fields.items()
        },
        **{
            "b": row["buyer_order_id"],
            "a": row["seller_order_id"],
            "T": row["trade_ms"],
        },
        **{"m": row["market_maker"], "M": True},
    }
    return json.dumps(payload | changes, separators=(",", ":"), ensure_ascii=False)


def record(text: str) -> str:
    """Wrap a feed message in its JSON envelope."""
    return '{"trade":' + text + "}"


def options(**changes) -> dict:
    """Build training options with defaults that keep training fast."""
    fast_defaults = {
        "learning_rate": 0.02,
        "error_thresh": 0.001,
        "iterations": 4,
        "log_period": 2,
    }
    return (
        dict.fromkeys(OPTION_TYPES)
        | fast_defaults
        | {"hidden_layers": [3], "norm": 100.0}
        | changes
    )


def config(config_id, symbol="AAA", train=True, days_ago=2, **changes) -> dict:
    """Build a row for the training queue (``train_ops``)."""
    created_at = AS_OF - timedelta(days=days_ago)
    row = {
        "config_id": config_id,
        "created_at": created_at,
        "symbol": symbol,
        "train": train,
    }
    return row | {"ops": options(**changes)}


def make_network(hidden_layers=(3,), seed=0) -> dict:
    """Build a network with random weights in the model storage format."""
    rng = random.Random(seed)

    def random_vector(length):
        return [round(rng.uniform(-0.5, 0.5), 3) for _ in range(length)]

    def random_matrix(n_rows, n_cols):
        return [random_vector(n_cols) for _ in range(n_rows)]

    layers = [
        {
            "b": random_vector(4 * n),
            "u": random_matrix(4 * n, n),
            "w": random_matrix(4 * n, input_size),
        }
        for input_size, n in zip([4, *hidden_layers], hidden_layers, strict=False)
    ]
    return {
        "layers": layers,
        "out_b": [1, 1.01, 0.99, 1],
        "out_w": random_matrix(4, hidden_layers[-1]),
    }


def make_serialized_network(hidden_layers=(3,), seed=0, **changes) -> str:
    """Build a network with random weights and serialize it as JSON."""
    return json.dumps(
        make_network(hidden_layers, seed) | changes,
        sort_keys=True,
        separators=(",", ":"),
    )


def model(model_id, text, symbol="AAA", days_ago=1, log_length=3, **changes) -> dict:
    """Build a ``models`` row."""
    error_log = [
        {"iter": f" {10 * i}", "err": f" {1 / (i + 2)}"} for i in range(log_length)
    ]
    return {
        "model_id": model_id,
        "created_at": AS_OF - timedelta(days=days_ago),
        "symbol": symbol,
        "model": text,
        "svg": f"<svg>{model_id}</svg>" if model_id % 3 else None,
        "error_log": error_log,
        "ops": options(**changes),
    }


def make_forecast(
    guess_id, text, start_ms, symbol="AAA", closes=tuple(range(100, 110))
) -> dict:
    """Build a forecast (``guesses``) row with one step per minute."""
    steps = [
        {
            "open": 104.0,
            "high": 99.0,
            "low": 98.0,
            "close": close,
            "t": start_ms + i * MINUTE_MS,
        }
        for i, close in enumerate(closes)
    ]
    row = {
        "guess_id": guess_id,
        "created_at": ms_to_datetime(start_ms),
        "symbol": symbol,
    }
    return row | {"steps": steps, "model": text}


GOLDEN_START = datetime(2019, 12, 9, 19)

# Nine trades, few enough to verify by hand. They include two in a minute's first second, two in
# its last second, one that rounds into the next minute, and one after a minute with no trades.
GOLDEN_TICKS = [
    make_tick(trade_id, epoch_ms(GOLDEN_START) + offset, float(price), quantity)
    for trade_id, offset, price, quantity in [
        (1, 100, 7400, 0.5),
        (2, 400, 7401, 0.25),
        (3, 20_000, 7410, 1.0),
        (4, 40_000, 7390, 2.0),
        (5, 59_100, 7405, 0.1),
        (6, 59_499, 7404, 0.15),
        (7, 59_500, 7404, 1.0),
        (8, 90_000, 7420, 0.5),
        (9, 185_000, 7380, 0.5),
    ]
]


def make_sine_wave_ticks(
    count, end_ms=NOW_MS, step_ms=MINUTE_MS, symbol="AAA", level=100.0
) -> list[dict]:
    """Generate one tick every ``step_ms``, with sinusoidal prices that a network can learn."""
    prices = [round(level * (1 + 0.03 * math.sin(i / 10)), 6) for i in range(count)]
    return [
        make_tick(i + 1, end_ms - (count - i) * step_ms, price, symbol=symbol)
        for i, price in enumerate(prices)
    ]


def _make_edge_case_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for symbol, count, price in [
        ("AAA", 900, 100.0),
        ("aaa", 300, 0.004),
        (" Ü中", 60, 15_000.0),
    ]:
        trade_id, trade_ms = 65_400, NOW_MS - 9 * DAY_MS
        for _ in range(count):
            trade_id += rng.choice([1] * 12 + [2, 3, 70, 200])
            trade_ms += rng.choice(
                [0, 300, 20_000, rng.randrange(80 * DAY_MS // count)]
            )
            price = round(price * rng.uniform(0.995, 1.005), 8)
            lag_ms = rng.choice(
                [90_000.25] * 8 + [-5_000, 420_000, 420_001, 3 * DAY_MS]
            )
            quantity = rng.choice([0.0, 0.005, 1.5, 333.3])
            rows.append(make_tick(trade_id, trade_ms, price, quantity, symbol, lag_ms))
    for row in rng.sample(rows, 240):
        null_column = rng.choice(
            ["symbol", "trade_id", "trade_ms", "price", "quantity"]
        )
        overrides = [
            {},
            {null_column: None},
            {"price": row["price"] * 2},
            {"trade_ms": NOW_MS - HOUR_MS},
        ]
        load_offset = timedelta(days=rng.choice([-1, 0, 0, 2]))
        rows.append(
            row | rng.choice(overrides) | {"loaded_at": row["loaded_at"] + load_offset}
        )
    boundaries = [NOW_MS - DAY_MS, NOW_MS - 7 * DAY_MS, epoch_ms(datetime(2024, 3, 11))]
    boundaries += [
        epoch_ms(datetime(2024, 3, 10, *time)) for time in [(2, 15), (2, 30), (23, 46)]
    ]
    for index, (boundary, offset) in enumerate(
        (b, o) for b in boundaries for o in (-501, -500, 0)
    ):
        lag_ms = 600_000 - offset + index % 2
        rows.append(
            make_tick(
                100 - 7 * index, boundary + offset, float(index), 1.005, "EDGE", lag_ms
            )
        )
    rows.append(
        make_tick(1, NOW_MS + 400 * DAY_MS, 5.0, None, "AHEAD", lag_ms=-408 * DAY_MS)
    )
    rows += [
        make_tick(i, NOW_MS - i * HOUR_MS, 0.0, None, "ZERO") for i in range(1, 40)
    ]
    return [
        *rows,
        make_tick(None, None, None, None, None) | {"event_type": "heartbeat"},
    ]


def _make_edge_case_messages(ticks: list[dict]) -> list[str | None]:
    """Build synthetic feed messages, followed by deliberately malformed ones."""
    row = make_tick(7, epoch_ms(datetime(2024, 3, 12, 12)) - 500, 2.5, 0.002)
    overrides = [
        {"p": price} for price in ["", "n/a", "1,5", 3, 2.5e-05, "9999999999.99999999"]
    ]
    overrides += [{"q": "n/a"}, {"q": 4.5}, {"note": 'relay }{"hop":2} über 中継' * 40}]
    return [
        *(message(row) for row in ticks),
        *(message(row, **override) for override in overrides),
        json.dumps(
            dict(reversed(json.loads(message(row)).items())), separators=(" ,\t", " : ")
        ),
        *[message(row)[:40], message(row) + "}", message(row) + message(row)],
        *[
            None,
            "",
            "  ",
            "pong",
            "{}",
            "[]",
            "null",
            "17",
            '"closing"',
            '{"e":"heartbeat","E":5}',
        ],
    ]


def _make_edge_case_registry() -> dict[str, list[dict]]:
    networks = [make_serialized_network(seed=seed) for seed in range(5)]
    trend_options = {"identifier": "trend__1", "email": "someone@example.invalid"}
    configs = [
        *(
            config(config_id, train=config_id != 1, **trend_options)
            for config_id in (1, 2)
        ),
        config(3, days_ago=0, **trend_options),
        config(4, "aaa", hidden_layers=[3, 2], norm=0.005, identifier="trendy__7"),
        config(
            5,
            " Ü中",
            identifier="Trend__7",
            learning_rate=50.0,
            error_thresh=0.0,
            iterations=1,
        ),
        config(6, "ZERO", error_thresh=-1.0),
        *(config(7, norm=0.0), config(8, "AHEAD"), config(9, "UNTRADED")),
        *(
            config(10, iterations=0),
            config(11, error_thresh=None),
            config(12, log_period=None),
        ),
        config(13, identifier="broken"),
        *(
            config(config_id, "EDGE", train=False, iterations=config_id)
            for config_id in range(20, 62)
        ),
        config(70, hidden_layers=[]),
        config(71, hidden_layers=[4, None, 2], identifier="a__b__1"),
        *(config(72, hidden_layers=None, identifier="__"), config(73) | {"ops": None}),
        *(
            config(74, train=False, identifier="broken"),
            config(75, train=False, **trend_options),
        ),
    ]
    malformed_log = [
        None,
        {"iter": "x", "err": " NaN"},
        {"iter": " 3000000000", "err": "1e-3 "},
    ]
    models = [
        model(1, networks[0], days_ago=3, log_length=10, **trend_options),
        *(
            model(model_id, networks[1], log_length=11, **trend_options)
            for model_id in (2, 3)
        ),
        model(
            4, make_serialized_network(out_b=[None] * 4), days_ago=0.5, **trend_options
        )
        | {"error_log": malformed_log},
        model(
            5,
            make_serialized_network([3, 2]),
            "aaa",
            1.7,
            0,
            hidden_layers=[3, 2],
            norm=0.005,
        ),
        model(6, None, identifier="broken") | {"error_log": None},
        model(7, networks[2], "ZERO") | {"ops": None},
        model(8, networks[3], "ZERO", identifier="trendy__7"),
        model(9, networks[1], "aaa", days_ago=5, identifier="Trend__7"),
        model(10, networks[0], "UNTRADED", identifier="trend__2"),
        model(11, networks[0], norm=0.0, identifier="trend__1", days_ago=0),
    ]
    start_ms = NOW_MS - 3 * DAY_MS + 29_500
    forecast_with_nulls = make_forecast(
        8, networks[0], NOW_MS - HOUR_MS - MINUTE_MS, closes=[101.0, None, 104.0]
    )
    forecast_with_nulls["steps"] += [
        None,
        forecast_with_nulls["steps"][0] | {"t": None},
        forecast_with_nulls["steps"][1] | {"close": 104.0},
    ]
    forecasts = [
        make_forecast(
            1, networks[0], start_ms, closes=[100 + i / 100 for i in range(1440)]
        ),
        *(
            make_forecast(guess_id, networks[1], start_ms + DAY_MS, closes=range(300))
            for guess_id in (2, 3)
        ),
        make_forecast(4, networks[1], 1),
        *(
            make_forecast(5, networks[4], start_ms, closes=range(400)),
            make_forecast(6, None, start_ms),
        ),
        make_forecast(7, networks[3], NOW_MS - 2 * HOUR_MS, "ZERO"),
        forecast_with_nulls,
        *(
            make_forecast(9, networks[0], start_ms) | {"steps": None},
            make_forecast(10, networks[1], start_ms, "aaa", []),
        ),
        *(
            make_forecast(11, networks[0], start_ms, "UNTRADED"),
            make_forecast(12, networks[2], start_ms, "ZERO"),
        ),
    ]
    log_lines = [
        "iterations: 20, training error: 0.0413",
        "a:1:2,b: 1e-3 :x, note: resumed",
        "",
        None,
    ]
    log_lines += [
        "iterations: ?, training error: NaN",
        "iterations: 5",
        "paused, retrying",
    ]
    log_lines += ["iterations: 99999999999, training error: Infinity", "i: 1.5, e: -.5"]
    started_at = datetime(2024, 3, 10, 1, 59, 59, 999_900)
    run_specs = [
        (1, 5, log_lines),
        (2, 1800.0002, []),
        (2, 9, None),
        (3, None, log_lines),
    ]
    run_specs += [(73, 1, []), (99, 1, [])]
    runs = [
        {"run_id": run_id, "config_id": config_id, "started_at": started_at}
        | {
            "finished_at": seconds and started_at + timedelta(seconds=seconds),
            "log_lines": log,
        }
        for run_id, (config_id, seconds, log) in enumerate(run_specs)
    ]
    return {
        "train_ops": configs,
        "models": models,
        "guesses": forecasts,
        "train_runs": runs,
    }


def _make_edge_case_submissions() -> dict[str, list[dict]]:
    """Build synthetic config requests and option texts, most of them deliberately malformed."""
    base_form = {
        "symbol": "AAA",
        "model_name": 'it\'s "new"',
        "email": "someone@example.invalid",
    }
    base_form |= {
        "learn_rate": "0.7",
        "error_thresh": "3",
        "iterations": "50",
        "hidden_layers": "6,4",
    }
    field_values = {
        "symbol": [None, ""],
        "model_name": [None, "a__b", "x" * 5000],
        "email": [None],
        "learn_rate": [
            None,
            "",
            " 2 ",
            "0",
            "100",
            "100.0",
            "0100",
            "100.0000000000000000001",
        ],
        "error_thresh": [
            "1.",
            ".5",
            "1e1",
            "-1",
            "+1",
            "1,5",
            "3%",
            "3\n",
            "\t3",
            "３",
            "NaN",
        ],
        "iterations": [None, "0", "1000", "1001", "007", "12.5", "1 2", "9" * 20],
        "hidden_layers": [
            None,
            "",
            " 6, 4 ,6",
            "5,",
            "4,,4",
            "4,0",
            "2147483647",
            "2147483648",
        ],
    }
    forms = [
        base_form,
        base_form,
        *(
            base_form | {field: value}
            for field in field_values
            for value in field_values[field]
        ),
    ]
    option_texts = [
        "{learningRate: 0.007, iterations: 50, hiddenLayers: [8, 4, 8], norm: 7800}",
        '{\n\t"norm": 7.8e3, "hiddenLayers":[8,4,8], iterations:50, learningRate:7e-3, email:null}',
        "{learningRate: 0.007, iterations: 50, hiddenLayers: [8, 8, 4], norm: 7800.0, momentum: 1}",
        '{identifier: "a, b: {c}", email: "試し", LearningRate: "x", extra: {deep: [1, {a: 2}]}}',
        *["{}", " {email: null} ", '{email: ""}', "{norm: 0}", "{norm: -0e0}"],
        *[
            "{hiddenLayers: []}",
            "{hiddenLayers: [[1]]}",
            "{note: 1, note: 2, norm: 7800}",
        ],
        *["{iterations: -2147483648}", "{iterations: 2147483648}", "{iterations: 5.5}"],
        *[
            '{iterations: "5"}',
            "{logPeriod: true}",
            '{norm: "7800"}',
            "{norm: NaN}",
            "{email: 5}",
        ],
        *[
            "{hiddenLayers: [1, null]}",
            "{hiddenLayers: [1.5]}",
            "{hiddenLayers: 4}",
            "{email: {}}",
        ],
        *[
            "{email: 'x'}",
            "{norm: 1,}",
            "{norm= 1}",
            "{norm: 1",
            "{norm: 1} x",
            "{} {}",
            "{},{}",
        ],
        *[None, "", " ", "[4, 4]", "null", "7"],
    ]

    def make_timestamp(index):
        return AS_OF + timedelta(minutes=index * 7 % 5)

    return {
        "config_requests": [
            row | {"request_id": 3 * index, "submitted_at": make_timestamp(index)}
            for index, row in enumerate(forms)
        ],
        "option_texts": [
            {
                "text_id": 500 - i,
                "submitted_at": make_timestamp(i),
                "symbol": "AAA",
                "ops_text": text,
            }
            for i, text in enumerate(option_texts)
        ],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small versions of all input tables with nulls, conflicting duplicates and boundary values."""
    rng = random.Random(7)
    ticks = _make_edge_case_ticks(rng)
    shift_ms = 2 * DAY_MS
    new_ticks = [
        make_tick(
            row["trade_id"] + 10**10,
            row["trade_ms"] + shift_ms,
            row["price"],
            row["quantity"],
        )
        for row in ticks[600:900]
    ]
    messages = _make_edge_case_messages(new_ticks + ticks[-330:])
    rng.shuffle(messages)
    payloads = [text and record(text) for text in messages]
    payloads += [
        "[]",
        " \t\r\n",
        "upstream timed out",
        '{"Trade":{"s":"AAA"}}',
        '{ "trade" : {} }',
    ]
    files = [{"file_name": "empty", "landed_at": AS_OF, "body": ""}]
    for index, separator in enumerate(["", "\n", "\r\n", "", ""]):
        body = separator.join(filter(None, payloads[index::5]))
        body = body[30:-30] if index == 3 else body
        file_row = {"file_name": f"file-{index}", "landed_at": AS_OF, "body": body}
        files += [file_row] * (1 + index % 2)
    return {
        "trade_ticks": ticks,
        "feed_messages": [
            {
                "message_id": 1000 - i,
                "received_at": ms_to_datetime(NOW_MS + i // 3 * 7500),
                "message": text,
            }
            for i, text in enumerate(messages)
        ],
        "raw_trades": [
            {"payload": text, "loaded_at": ms_to_datetime(NOW_MS + i // 4 * 1000)}
            for i, text in enumerate(payloads)
        ],
        "landed_files": files,
        **_make_edge_case_registry(),
        **_make_edge_case_submissions(),
    }
