"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content, so ``{"a":1}{"a`` passes as
well-formed. To detect this, the input is parsed as the array ``[text, sentinel]``, where the
sentinel is a hash of the text. The sentinel is the second element only if the text was exactly one
value, so a single parse handles both validation and extraction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON path of the original value in the result of ``parse_json_with_sentinel``.
ROOT_PATH = "$[0]"

_UNQUOTED_KEYS_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json_with_sentinel(text: Column, unquoted_keys: bool = False) -> Column:
    """Parse JSON text into the variant ``[text, sentinel]``.

    The value at ``ROOT_PATH`` is valid only if ``is_one_value`` is true.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    if unquoted_keys:
        return F.from_json(wrapped, "variant", _UNQUOTED_KEYS_OPTIONS)
    return F.try_parse_json(wrapped)


def is_one_value(text: Column, sealed: Column | None = None) -> Column:
    """Check that the text is exactly one well-formed JSON value.

    Pass the result of ``parse_json_with_sentinel`` as ``sealed`` to avoid parsing twice.
    """
    sealed = parse_json_with_sentinel(text) if sealed is None else sealed
    return F.try_variant_get(sealed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def json_type(value: Column) -> Column:
    """Return a variant's type: OBJECT, ARRAY, STRING, BOOLEAN, BIGINT, DECIMAL, DOUBLE or VOID.

    Both a JSON null and a missing value are VOID.
    """
    return F.coalesce(
        F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), F.lit("VOID")
    )


def content_hash(text: Column) -> Column:
    """Return the 64-character SHA-256 digest, so that joins need not shuffle the full text."""
    return F.sha2(text, 256)
