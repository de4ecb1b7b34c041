"""Naive reference implementations of logic SQL cannot express, independent of the library's."""

import json
import re
from collections import defaultdict

import numpy as np

from candlewick.plans.shared_sql import MINUTE_CANDLES
from tests.support import DataFolder


def candles_by_symbol(data: DataFolder) -> dict[str, list[dict]]:
    """Return each symbol's minute candles, oldest first."""
    candles = defaultdict(list)
    for row in data.rows(f"FROM ({MINUTE_CANDLES}) ORDER BY time"):
        candles[row["symbol"]].append(row)
    return candles


def prices(candles: list[dict]) -> np.ndarray:
    return np.array(
        [[row[name] for name in ("open", "high", "low", "close")] for row in candles]
    )


def split_sequences(rows) -> list:
    return [rows[start : start + 5] for start in range(0, len(rows), 5)]


class Network:
    """An LSTM loaded from JSON and evaluated one candle at a time from a zero initial state."""

    def __init__(self, text: str):
        document = json.loads(text)
        self.layers = [
            {k: np.array(v) for k, v in layer.items()} for layer in document["layers"]
        ]
        self.out_w = np.array(document["out_w"])
        self.out_b = np.array(document["out_b"])
        self.sizes = [len(layer["b"]) // 4 for layer in self.layers]
        self.reset()

    def reset(self) -> None:
        self.states = [(np.zeros(n), np.zeros(n)) for n in self.sizes]

    def step(self, x: np.ndarray) -> np.ndarray:
        def sigmoid(z):
            return np.exp(-np.logaddexp(0, -z))

        for layer_index, layer in enumerate(self.layers):
            h, c = self.states[layer_index]
            i, f, g, o = (layer["w"] @ x + layer["u"] @ h + layer["b"]).reshape(4, -1)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            x = sigmoid(o) * np.tanh(c)
            self.states[layer_index] = x, c
        return self.out_w @ x + self.out_b

    def error(self, candles: list[dict], norm: float) -> float:
        """Return the one-step-ahead mean squared error over normalized five-candle sequences."""
        residuals = []
        for sequence in split_sequences(prices(candles) / norm):
            self.reset()
            residuals += [
                self.step(x) - target
                for x, target in zip(sequence, sequence[1:], strict=False)
            ]
        return float(np.mean(np.square(residuals)))

    def forecast(
        self, candles: list[dict], norm: float, horizon: int = 10
    ) -> list[list[float]]:
        """Predict the next ``horizon`` candles from the latest 100."""
        self.reset()
        steps = [[self.step(x) for x in prices(candles[-100:]) / norm][-1]]
        while len(steps) < horizon:
            steps.append(self.step(steps[-1]))
        return (np.array(steps) * norm).tolist()


def zero_error(candles: list[dict], norm: float) -> float:
    return float(
        np.mean(
            np.square(
                np.vstack(
                    [
                        sequence[1:]
                        for sequence in split_sequences(prices(candles) / norm)
                    ]
                )
            )
        )
    )


def is_usable(model: dict) -> bool:
    """Check only for the defects in the test data: missing model JSON, weights or norm."""
    norm = (model["ops"] or {}).get("norm") or 0
    return bool(model["model"]) and "null" not in model["model"] and norm > 0


def get_usable_models(data: DataFolder) -> list[dict]:
    """Return the usable models, oldest first."""
    return list(
        filter(is_usable, data.rows("FROM models ORDER BY created_at, model_id"))
    )


def get_models_for_config(config: dict, models: list[dict]) -> list[dict]:
    return [
        row
        for row in models
        if all(row[key] == config[key] for key in ("symbol", "ops"))
    ]


def can_train(ops: dict | None, candles: list[dict]) -> bool:
    if (
        not ops
        or len(candles) < 2
        or ops["error_thresh"] is None
        or not ops["hidden_layers"]
    ):
        return False
    numeric_options = [
        ops[name] for name in ("learning_rate", "iterations", "log_period", "norm")
    ]
    return all(
        value is not None and value > 0
        for value in numeric_options + ops["hidden_layers"]
    )


def parse_option_text(text: str | None) -> list | None:
    """Parse the eight training options from relaxed JSON, or return None if it is invalid."""

    def quote_key(match: re.Match) -> str:
        return match[0] if match[0].startswith('"') else f'"{match[0]}"'

    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_int32(value) -> bool:
        return type(value) is int and -(2**31) <= value < 2**31

    try:
        strict_json = re.sub(r'"(?:[^"\\]|\\.)*"|\w+(?=\s*:)', quote_key, text or "")
        document = json.loads(strict_json, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    keys = "learningRate errorThresh iterations logPeriod email hiddenLayers norm identifier"
    field_types = [float, float, int, int, str, list, float, str]
    validators = {
        float: lambda value: type(value) in (int, float),
        int: is_int32,
        str: lambda value: type(value) is str,
        list: lambda value: type(value) is list and all(map(is_int32, value)),
    }
    fields = list(zip(field_types, map(document.get, keys.split()), strict=True))
    if not all(
        value is None or validators[field_type](value) for field_type, value in fields
    ):
        return None
    return [
        None if value is None else field_type(value) for field_type, value in fields
    ]
