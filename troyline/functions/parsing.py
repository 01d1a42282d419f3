"""Parsers for numbers, dates and JSON in untrusted text. Malformed input yields null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from troyline.functions.binding import let

# Spark's casts also accept "1d", "NaN" and "2002-4-1", so validate against these patterns before casting.
_NUMBER_PATTERN = r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, since Spark would otherwise include them in sorts and sums."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def is_integer(text: Column) -> Column:
    """Return whether ``text`` is a plain integer of at most 18 digits, which always fits in a bigint."""
    return text.rlike(_INTEGER_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash appended as a sentinel, which is the second element only if the text is one complete value.
    """
    sentinel = F.xxhash64(text).cast("string")
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(items, 1).eqNullSafe(sentinel)


def parse_json_field(text: Column, name: str, data_type: str) -> Column:
    """Extract the top-level JSON field ``name``, or null if it is missing or mistyped or ``text`` fails ``is_json``.

    Uses the same sentinel check as ``is_json`` while extracting the field, so valid input is parsed only once.
    """
    field_schema = f"`{name}` {data_type}"
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel, F.lit("}]")
    )
    fast_path_value = let(
        F.from_json(
            wrapped_json,
            f"array<struct<{field_schema}, _seal string>>",
            _STRICT_JSON_OPTIONS,
        ),
        lambda items: F.when(F.get(items, 1)["_seal"] == sentinel, items[0][name]),
    )
    return F.coalesce(
        fast_path_value,
        F.when(
            is_json(text), F.from_json(text, field_schema, _STRICT_JSON_OPTIONS)[name]
        ),
    )
