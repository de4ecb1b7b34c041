"""Parse JSON messages into typed trades.

The feed sends one *message* per trade. It is stored as a *record*, ``{"trade":MESSAGE}``, which is
also the ``payload`` of the raw table.
"""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.clock import ROUNDING_MS, bucket_ms, epoch_ms, ms_to_timestamp
from candlewick.functions.columns import (
    all_not_null,
    with_pushdown_barrier,
    first_failed_check,
)
from candlewick.functions.json_text import (
    ROOT_PATH,
    is_one_value,
    parse_json_with_sentinel,
)
from candlewick.functions.numbers import parse_number, parse_quote

RECORD_PREFIX = '{"trade":'
_WHITESPACE = " \t\r\n"


def _parse_bigint(text: Column) -> Column:
    return text.try_cast("bigint")


def _parse_epoch_ms(text: Column) -> Column:
    """Parse epoch milliseconds, nulling out-of-range timestamps that would fail a downstream job."""
    ms = _parse_bigint(text)
    return F.when(
        ms.between(epoch_ms(datetime.min), epoch_ms(datetime.max) - ROUNDING_MS), ms
    )


# Maps each field to its case-sensitive JSON key and its parser.
MESSAGE_FIELDS = {
    "seller_order_id": ("a", _parse_bigint),
    "buyer_order_id": ("b", _parse_bigint),
    "event_type": ("e", lambda text: text),
    "market_maker": ("m", lambda text: text.try_cast("boolean")),
    "price": ("p", parse_number),
    "quantity": ("q", parse_number),
    "symbol": ("s", lambda text: text),
    "trade_id": ("t", _parse_bigint),
    "event_ms": ("E", _parse_epoch_ms),
    "trade_ms": ("T", _parse_epoch_ms),
}
_EXACT_FIELDS = {
    "exact_price": ("p", parse_quote),
    "exact_quantity": ("q", parse_quote),
    "exact_ms": ("T", _parse_bigint),
}

# Layout of nearly all feed messages: these keys in this order, unescaped values, no whitespace.
_WORD = r'"([\w.]*+)"'
_NUMBER = "(0|[1-9][0-9]{0,17}+)"
_FLAG = "(true|false)"
_STANDARD_LAYOUT = {
    "e": _WORD,
    "E": _NUMBER,
    "s": _WORD,
    "t": _NUMBER,
    "p": _WORD,
    "q": _WORD,
    "b": _NUMBER,
    "a": _NUMBER,
    "T": _NUMBER,
    "m": _FLAG,
    "M": _FLAG,
}

# Fields required to aggregate a trade into a candle.
PRICED_FIELDS = ("symbol", "trade_id", "trade_ms", "price")

TRADE_COLUMNS = (
    "seller_order_id",
    "buyer_order_id",
    "event_type",
    "market_maker",
    "price",
    "quantity",
    "dollar",
    "symbol",
    "trade_id",
    "event_time",
    "trade_time",
)


def _build_layout_regex(enveloped: bool) -> str:
    """Build a regex for a whole message or record in the standard layout, with a capture group per key."""
    pairs = ",".join(f'"{key}":{pattern}' for key, pattern in _STANDARD_LAYOUT.items())
    prefix, suffix = (RECORD_PREFIX + "{", "}}") if enveloped else ("{", "}")
    return rf"\A{re.escape(prefix)}{pairs}{re.escape(suffix)}\z"


def _with_raw_values(
    df: DataFrame, text: Column, enveloped: bool, keys: Sequence[str]
) -> DataFrame:
    """Add ``well_formed`` and ``_texts``, an array of the keys' raw values (null if there is no message).

    Text in the standard layout takes a fast path through a single regex. Anything else falls back
    to JSON parsing, which is more than twice as expensive.
    """
    group_refs = ",".join(f"${list(_STANDARD_LAYOUT).index(key) + 1}" for key in keys)
    extracted = F.col("_picked")
    variant = F.col("_sealed")
    is_standard = F.octet_length(extracted) < F.octet_length(text)
    path = f"{ROOT_PATH}.trade" if enveloped else ROOT_PATH
    is_object = F.try_variant_get(variant, path, "struct<>").isNotNull()
    json_values = F.array(
        *(F.try_variant_get(variant, f"{path}.{key}", "string") for key in keys)
    )
    raw_values = F.when(is_standard, F.split(extracted, ",")).when(
        F.col("well_formed") & is_object, json_values
    )
    return (
        df.withColumn(
            "_picked",
            F.regexp_replace(text, _build_layout_regex(enveloped), group_refs),
        )
        .withColumn("_sealed", F.when(~is_standard, parse_json_with_sentinel(text)))
        .withColumn(
            "well_formed", is_standard.eqNullSafe(True) | is_one_value(text, variant)
        )
        .withColumn("_texts", raw_values)
    )


def _with_parsed_fields(
    df: DataFrame, text: Column, enveloped: bool, names: Sequence[str]
) -> DataFrame:
    field_specs = {name: (MESSAGE_FIELDS | _EXACT_FIELDS)[name] for name in names}
    keys = sorted({key for key, _ in field_specs.values()})
    raw_values = F.col("_texts")
    values = {
        name: parser(raw_values[keys.index(key)])
        for name, (key, parser) in field_specs.items()
    }
    flags = {"well_formed": F.col("well_formed"), "has_message": raw_values.isNotNull()}
    extracted_df = _with_raw_values(df, text, enveloped, keys)
    return extracted_df.select(*df.columns, with_pushdown_barrier(**flags, **values))


def parse_payloads(
    raw_df: DataFrame, fields: Sequence[str] = tuple(MESSAGE_FIELDS)
) -> DataFrame:
    """Add message fields to every raw row; missing and unparseable values are null.

    Also adds two flags: ``well_formed`` and ``has_message`` (``trade`` holds a JSON object).
    """
    return _with_parsed_fields(raw_df, F.col("payload"), enveloped=True, names=fields)


def parse_feed(
    feed_df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Parse fields from ``message`` and keep the rows that have all required fields."""
    parsed_df = _with_parsed_fields(
        feed_df, F.col("message"), enveloped=False, names=[*required, *optional]
    )
    return parsed_df.filter(all_not_null(*required)).drop("well_formed", "has_message")


def filter_priced_ticks(ticks_df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null symbol, trade ID, trade time and price."""
    return ticks_df.filter(all_not_null(*PRICED_FIELDS))


def with_trade_columns(ticks_df: DataFrame) -> DataFrame:
    """Add the trades view's derived columns: notional value, and event and trade times in whole seconds."""
    return ticks_df.withColumns(
        {
            "dollar": F.col("price") * F.col("quantity"),
            "event_time": ms_to_timestamp(bucket_ms(F.col("event_ms"), "second")),
            "trade_time": ms_to_timestamp(bucket_ms(F.col("trade_ms"), "second")),
        }
    )


def trades(raw_df: DataFrame) -> DataFrame:
    """Build the typed trades view: one row per payload that contains a message, including duplicates."""
    return with_trade_columns(parse_payloads(raw_df).filter("has_message")).select(
        *TRADE_COLUMNS
    )


def payload_rejection_reason() -> Column:
    """Return the rejection reason for a row from ``parse_payloads``, or null for a priced trade."""
    return first_failed_check(
        {
            "empty": F.col("payload").rlike(f"[^{_WHITESPACE}]"),
            "malformed": F.col("well_formed"),
            "no_trade": F.col("has_message"),
            "no_symbol": all_not_null("symbol"),
            "no_trade_id": all_not_null("trade_id"),
            "no_time": all_not_null("trade_ms"),
            "no_price": all_not_null("price"),
        }
    )


def get_rejected_payloads(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that cannot be parsed as priced trades, each with its first rejection reason."""
    parsed_df = parse_payloads(raw_df, ["symbol", "trade_id", "exact_ms", "price"])
    rejected_df = parsed_df.withColumnRenamed("exact_ms", "trade_ms").filter(
        ~all_not_null(*PRICED_FIELDS)
    )
    return rejected_df.select(
        *raw_df.columns, payload_rejection_reason().alias("reason")
    )


def to_record(message: Column) -> Column:
    """Wrap a message in the record envelope without modifying it."""
    return F.concat(F.lit(RECORD_PREFIX), message, F.lit("}"))


def split_file_bodies(files_df: DataFrame) -> DataFrame:
    """Split each ``body`` at every record prefix into one row per piece, with ``piece_no`` and ``payload``.

    Records are concatenated without a delimiter, and a file may start or end mid-record. Piece 0 is
    the text before the first record; it exists for every file and is normally empty.
    """
    other_cols = [name for name in files_df.columns if name != "body"]
    parts = F.posexplode(F.split("body", re.escape(RECORD_PREFIX))).alias(
        "piece_no", "part"
    )
    prefix = F.when(F.col("piece_no") > 0, RECORD_PREFIX).otherwise("")
    payload = F.btrim(F.concat(prefix, "part"), F.lit(_WHITESPACE))
    return files_df.select(*other_cols, parts).select(
        *other_cols, "piece_no", with_pushdown_barrier(payload=payload)
    )


def is_json(message: Column) -> Column:
    """Check whether a message is exactly one JSON value of any type."""
    return message.rlike(_build_layout_regex(enveloped=False)).eqNullSafe(
        True
    ) | is_one_value(message)


def is_record(payload: Column) -> Column:
    """Check whether a piece of a landed file is exactly one complete record."""
    is_complete = payload.rlike(_build_layout_regex(enveloped=True)) | is_one_value(
        payload
    )
    return payload.startswith(RECORD_PREFIX) & is_complete
