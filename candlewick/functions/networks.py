"""Validation of serialized neural networks and parsing of their training logs.

A network is stored as JSON: ``{"layers":[{"b":...,"u":...,"w":...},...],"out_b":...,"out_w":...}``.
A layer of n units with m inputs has ``w`` (4n x m), ``u`` (4n x n) and ``b`` (4n). Matrices are
arrays of rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.json_text import is_one_value
from candlewick.functions.numbers import parse_int, parse_number

# The network's input and output features for each candle, in order.
PRICE_COLUMNS = ("open", "high", "low", "close")

_NETWORK_SCHEMA = (
    "layers array<struct<b: array<double>, u: array<array<double>>, w: array<array<double>>>>,"
    " out_b array<double>, out_w array<array<double>>"
)

# Charts omit the steep initial drop in error: logs with more than 10 entries skip the first 9.
LONG_LOG_THRESHOLD = 10
WARM_UP_ENTRIES = 9


def _is_vector(values: Column, length: Column) -> Column:
    return (F.array_size(values) == length) & F.forall(
        values, lambda x: F.abs(x) < float("inf")
    )


def _is_matrix(rows: Column, num_rows: Column, num_cols: Column) -> Column:
    return (F.array_size(rows) == num_rows) & F.forall(
        rows, lambda row: _is_vector(row, num_cols)
    )


def _has_network_shape(network: Column) -> Column:
    layers = network["layers"]
    num_features = F.lit(len(PRICE_COLUMNS))

    def num_units(layer: Column) -> Column:
        return F.array_size(F.get(layer["u"], 0))

    def is_valid_layer(layer: Column, index: Column) -> Column:
        input_size = F.when(index == 0, num_features).otherwise(
            num_units(F.get(layers, index - 1))
        )
        gate_rows = 4 * num_units(layer)
        return (
            _is_vector(layer["b"], gate_rows)
            & _is_matrix(layer["u"], gate_rows, num_units(layer))
            & _is_matrix(layer["w"], gate_rows, input_size)
        )

    return (
        F.forall(F.transform(layers, is_valid_layer), lambda is_valid: is_valid)
        & _is_vector(network["out_b"], num_features)
        & _is_matrix(
            network["out_w"],
            num_features,
            num_units(F.try_element_at(layers, F.lit(-1))),
        )
    )


def is_valid_model(model: Column, norm: Column) -> Column:
    """Check that a model has compatible layer shapes, finite weights and a positive norm."""
    network = F.from_json(model, _NETWORK_SCHEMA, {"allowNonNumericNumbers": "false"})
    # Bind the network to a lambda argument so it is parsed once, however often it is referenced.
    has_valid_shape = F.forall(F.array(network), _has_network_shape)
    return ((norm > 0) & has_valid_shape & is_one_value(model)).eqNullSafe(True)


def parse_log_line(line: Column) -> tuple[Column, Column]:
    """The iteration and error of a line such as ``iterations: 20, training error: 0.0413``."""

    def field_value(position: int) -> Column:
        return F.split_part(
            F.split_part(line, F.lit(","), F.lit(position)), F.lit(":"), F.lit(2)
        )

    return parse_int(field_value(1)), parse_number(field_value(2))


def get_chart_entries(error_log: Column) -> Column:
    """Return the error log entries to chart, skipping the warm-up entries of long logs."""
    length = F.array_size(error_log)
    trimmed = F.slice(error_log, WARM_UP_ENTRIES + 1, length)
    return F.when(length > LONG_LOG_THRESHOLD, trimmed).otherwise(error_log)


def error_rates(error_log: Column) -> Column:
    """Return the charted errors as doubles, or an empty array if the log is null."""
    rates = F.transform(
        get_chart_entries(error_log), lambda entry: parse_number(entry["err"])
    )
    return F.coalesce(rates, F.array().cast("array<double>"))
