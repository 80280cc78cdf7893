"""Strict JSON and numeric parsing. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    try_subtract,
    when,
    xxhash64,
)

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``, or return null unless it is exactly one valid JSON object.

    ``from_json`` ignores trailing content after the first object. To detect it, the text is wrapped in a
    single-element array, followed by a checksum that the parser only reaches if it has accepted the entire text.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"items":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields}>>, seal bigint, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_item(result: Column) -> Column:
        is_valid = (
            result["fault"].isNull()
            & (result["seal"] == checksum)
            & (size(result["items"]) == 1)
        )
        return when(is_valid, get(result["items"], 0))

    # Bind the result to a lambda variable so the text is parsed once rather than on every field access.
    return transform(array(parsed), extract_single_item)[0]


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse digits with an optional minus sign as ``data_type``. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double. Return null if it is invalid or not finite."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def abs_or_null(number: Column) -> Column:
    """Return the absolute value of an integer, or null if it overflows (the type's minimum value)."""
    return when(number < 0, try_subtract(lit(0), number)).otherwise(number)
