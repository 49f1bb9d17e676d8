"""Strict parsers for string fields. Invalid input returns null instead of raising an error.

Spark's casts are lenient: they trim whitespace and accept `1d`, `NaN` or `yes`. Each parser
therefore validates the format first, so that malformed fields are not parsed as valid values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, regexp_replace, substring_index, when

# Field formats, as Java regular expressions.
_UNSIGNED_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)"
BOOLEAN = r"(?i:true|false)"
INTEGER = r"[+-]?\d++"
NUMBER = rf"[+-]?{_UNSIGNED_DECIMAL}(?:[eE][+-]?\d++)?"
PLAIN_INTEGER = r"-?\d++"
PLAIN_DECIMAL = rf"-?{_UNSIGNED_DECIMAL}"
IDENTIFIER = r"\d++(?:\.0)?"
ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
MONTH_FIRST_TIME = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?)"

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_NUMBER = rf"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?{_JSON_SPACE}"
NUMBER_LIST = (
    rf"{_JSON_SPACE}\[{_JSON_SPACE}"
    rf"(?:{_JSON_NUMBER}(?:,{_JSON_SPACE}{_JSON_NUMBER})*+)?"
    rf"\]{_JSON_SPACE}"
)

# Maps each CSV column type name to its regex pattern and Spark type.
_TYPE_PARSERS = {
    "boolean": (BOOLEAN, "boolean"),
    "int": (INTEGER, "int"),
    "bigint": (INTEGER, "bigint"),
    "double": (NUMBER, "double"),
    "timestamp": (ISO_TIME, "timestamp_ntz"),
}


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, target_type: str) -> Column:
    """Cast a string matching `pattern`. Returns null if it does not match or the cast fails."""
    return when(matches_pattern(text, pattern), text.try_cast(target_type))


def parse_as(text: Column, type_name: str) -> Column:
    """Parse a string as `boolean`, `int`, `bigint`, `double`, `timestamp` (NTZ) or `string`."""
    if type_name == "string":
        return text
    if type_name not in _TYPE_PARSERS:
        raise ValueError(
            f"cannot read text as {type_name!r}; use one of {[*_TYPE_PARSERS, 'string']}"
        )
    return cast_if_matches(text, *_TYPE_PARSERS[type_name])


def spark_type(type_name: str) -> str:
    """Return the Spark type that `parse_as` produces for a type name."""
    return type_name if type_name == "string" else _TYPE_PARSERS[type_name][1]


def parse_identifier(text: Column) -> Column:
    """Parse an ID that a spreadsheet may have written as `12345.0`, without losing precision."""
    digits = substring_index(text, ".", 1)
    return when(matches_pattern(text, IDENTIFIER), digits.try_cast("bigint"))


def parse_month_first_time(text: Column) -> Column:
    """Read `3/7/2010 9:05` as a zone-less timestamp; impossible days and hours give null.

    The text is rearranged and cast because `try_to_timestamp` goes through the session's time
    zone and would shift a time that falls into a daylight saving gap.
    """
    iso_text = regexp_replace(text, MONTH_FIRST_TIME, "$3-$1-$2 $4:00")
    return when(
        matches_pattern(text, MONTH_FIRST_TIME), iso_text.try_cast("timestamp_ntz")
    )


def parse_number_list(text: Column) -> Column:
    """Parse a JSON array containing only numbers, such as `[1, 2.5e1]`, as an array of doubles."""
    return when(matches_pattern(text, NUMBER_LIST), from_json(text, "array<double>"))
