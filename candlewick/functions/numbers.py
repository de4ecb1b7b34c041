"""Strict numeric parsing and exact decimal arithmetic for monetary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept "NaN", "Infinity", "1d" and hexadecimal floats.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"

# Prices and quantities are below 10^10 and have at most eight decimal places.
QUOTE_TYPE = "decimal(18,8)"
QUOTE_SCALE_FACTOR = 1e8

CENTS_TYPE = "decimal(28,2)"


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation as a double, or return null."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer written in ASCII digits, or return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_quote(text: Column) -> Column:
    """Parse a price or quantity as a decimal, preserving digits that a double could lose."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(QUOTE_TYPE))


def to_quote(number: Column) -> Column:
    """Convert a double price or quantity back to the decimal it was parsed from."""
    # A direct cast goes through a string and is slow. Scaling to an integer is just as exact for
    # up to 15 digits.
    unscaled = F.rint(number * QUOTE_SCALE_FACTOR).cast("bigint").cast("decimal(18,0)")
    rescaled = (unscaled * F.expr("0.00000001BD")).cast(QUOTE_TYPE)
    return F.when(F.abs(number) < 1e7, rescaled).otherwise(number.try_cast(QUOTE_TYPE))


def exact_notional(price: Column, quantity: Column) -> Column:
    """Multiply price by quantity without rounding."""
    return (price * quantity).cast("decimal(36,16)")


def split_notional(notional: Column) -> tuple[Column, Column]:
    """Split a notional into its value floored to three decimal places and the remainder.

    A decimal with scale 16 has little headroom before a sum overflows. Summed separately, the two
    parts stay exact over billions of trades; ``combine_notional`` recombines the sums.
    """
    thousandths = F.floor(notional, F.lit(3))
    return thousandths, (notional - thousandths).cast("decimal(16,16)")


def combine_notional(thousandths: Column, remainder: Column) -> Column:
    """Recombine split notionals, floored to three decimal places (enough to round to cents)."""
    return thousandths.cast("decimal(33,3)") + F.floor(remainder, F.lit(3))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount half up to two decimal places."""
    return amount.cast(CENTS_TYPE)


def mean_cents(total: Column, count: Column) -> Column:
    """Round ``total / count`` half up to cents, avoiding the double rounding of plain division."""
    modulus = count.cast("decimal(19,0)") * F.expr("0.001BD")
    return round_to_cents((total - total % modulus) / count)


def format_money(amount: Column) -> Column:
    """Format an amount with two decimal places and thousands separators, e.g. ``12,345.00``."""
    return F.format_number(amount.cast("decimal(38,2)"), 2)
