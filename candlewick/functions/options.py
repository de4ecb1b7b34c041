"""Training options: the ``ops`` struct of configurations and models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.functions.columns import first_failed_check
from candlewick.functions.json_text import content_hash
from candlewick.functions.numbers import finite_or_null

OPTION_TYPES = {
    "learning_rate": "double",
    "error_thresh": "double",
    "iterations": "int",
    "log_period": "int",
    "email": "string",
    "hidden_layers": "array<int>",
    "norm": "double",
    "identifier": "string",
}
OPTIONS_SCHEMA = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in OPTION_TYPES.items())
    + ">"
)

# The default configuration used to seed a new registry.
DEFAULT_OPTIONS = {
    "learning_rate": 0.007,
    "error_thresh": 0.03,
    "iterations": 50,
    "log_period": 10,
    "hidden_layers": [8, 4, 8],
    "norm": 7800.0,
}

# An identifier consists of a name, the separator and a numeric suffix below the limit.
IDENTIFIER_SEPARATOR = "__"
IDENTIFIER_LIMIT = 1_000_000_000


def make_options(**values: object) -> Column:
    """Build an ``ops`` struct from columns or Python values. Omitted options are null."""
    if unknown := values.keys() - OPTION_TYPES.keys():
        raise ValueError(f"unknown options: {', '.join(sorted(unknown))}")
    return F.struct(
        *(
            F.lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in OPTION_TYPES.items()
        )
    )


def default_options(**overrides: object) -> Column:
    """Build an ``ops`` struct from the default options and any overrides."""
    return make_options(**(DEFAULT_OPTIONS | overrides))


def options_validation_error(ops: Column) -> Column:
    """Return the first validation error for the training options, or null if they are valid."""
    layers = ops["hidden_layers"]
    checks = {
        "options are missing": ops.isNotNull(),
        "error_thresh must be a number": finite_or_null(
            ops["error_thresh"]
        ).isNotNull(),
        "hidden_layers must list positive sizes": (F.array_size(layers) > 0)
        & F.forall(layers, lambda size: size > 0),
    }
    for name in ("learning_rate", "iterations", "log_period", "norm"):
        checks[f"{name} must be positive"] = (
            finite_or_null(ops[name].cast("double")) > 0
        )
    return first_failed_check(checks)


def options_fingerprint(ops: Column) -> Column:
    """Return a hash that depends only on the eight option values."""
    for name, dtype in OPTION_TYPES.items():
        if dtype == "double":
            # Adding zero normalizes -0.0 to 0.0; they compare equal but serialize differently.
            ops = ops.withField(name, ops[name] + 0.0)
    return content_hash(F.to_json(ops, {"ignoreNullFields": "false"}))


def make_identifier(name: Column, number: Column) -> Column:
    """Build ``name__number``. The number is an id, not random, so retries are deterministic."""
    suffix = F.pmod(number, F.lit(IDENTIFIER_LIMIT)).cast("string")
    return F.concat(name, F.lit(IDENTIFIER_SEPARATOR), suffix)


def display_name(identifier: Column) -> Column:
    """Return the part of an identifier before its first separator."""
    return F.substring_index(identifier, IDENTIFIER_SEPARATOR, 1)


def format_layers(layers: Column) -> Column:
    """Format layer sizes as a space-separated string, e.g. ``8 4 8``."""
    return F.array_join(layers.cast("array<string>"), " ")
