"""Infer the types of string columns in a single pass over all values, without sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    lit,
    octet_length,
    posexplode,
    when,
)

from tallyframe.functions import parsing
from tallyframe.functions.columns import quoted
from tallyframe.operators.literals import pad_positions

# Numeric types widen in order (int, bigint, double). Any other mix of types falls back to string.
_TYPES = ["int", "bigint", "double", "boolean", "timestamp", "string"]
_INT, _BIGINT, _DOUBLE, _BOOLEAN, _TIMESTAMP, _STRING = range(len(_TYPES))
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Map each string column to the narrowest type that holds all of its values without loss."""
    rows = infer_types(df, lossless=True).collect() if df.columns else []
    return {row.column_name: row.inferred_type for row in rows}


def can_widen(source: str, target: str) -> bool:
    """Check whether type `target` is the same as `source` or a wider numeric type."""
    numeric = _TYPES[: _DOUBLE + 1]
    return source == target or (
        source in numeric and target in numeric[numeric.index(source) :]
    )


def infer_types(
    df: DataFrame, headers: Sequence[str] | None = None, lossless: bool = False
) -> DataFrame:
    """Infer the narrowest type that fits all non-null values of each string column.

    Returns one row per column: `field_no` (1-based), `column_name`, `inferred_type` and
    `value_count`. A column falls back to `string` if it has any unparseable value or is all null.
    `headers` are reported in place of the column names, and may be empty or contain duplicates.

    If `lossless`, a number in plain decimal notation whose magnitude exceeds 2**53 does not fit
    `double`. It is likely an identifier, and would lose precision.
    """
    exploded = df.select(posexplode(array(*map(quoted, df.columns))).alias("i", "text"))
    text = col("text")
    position = col("i")
    widest_type = F.max("type")
    is_lossy = _exceeds_double_precision(text) if lossless else lit(False)
    typed = exploded.select(
        "i", _narrowest_type(text).alias("type"), is_lossy.alias("is_long")
    )
    common_type = (
        when((widest_type == _DOUBLE) & bool_or("is_long"), _STRING)
        .when((widest_type <= _DOUBLE) | (F.min("type") == widest_type), widest_type)
        .otherwise(_STRING)
    )
    return (
        pad_positions(typed, "i", len(df.columns))
        .groupBy(position)
        .agg(
            (position + 1).alias("field_no"),
            lit(list(headers or df.columns))[position].alias("column_name"),
            lit(_TYPES)[common_type].alias("inferred_type"),
            count("type").alias("value_count"),
        )
        .drop("i")
    )


def _exceeds_double_precision(text: Column) -> Column:
    is_long = octet_length(text) >= len(str(2**53))
    is_plain_decimal = parsing.matches_pattern(text, r"[+-]?[\d.]++")
    fits_double = F.abs(text.try_cast("decimal(38, 21)")) <= 2**53
    return is_long & is_plain_decimal & ~fits_double.eqNullSafe(True)


def _narrowest_type(text: Column) -> Column:
    """Return the index in `_TYPES` of the narrowest type that fits `text`, or null for null input.

    Cheap checks on the length and first character avoid regex evaluation for most values.
    """
    length = octet_length(text)
    is_boolean = (length <= len("false")) & parsing.matches_pattern(
        text, parsing.BOOLEAN
    )
    is_timestamp = (length == _TIMESTAMP_LENGTH) & parsing.parse_as(
        text, "timestamp"
    ).isNotNull()
    # Signs, the decimal point and the digits all sort between these two characters.
    has_numeric_prefix = (text >= "+") & (text < ":")
    integer = text.try_cast("bigint")
    integer_type = (
        when(length <= len("999999999"), _INT)
        .when(integer.between(-(2**31), 2**31 - 1), _INT)
        .when(integer.isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return (
        when(~has_numeric_prefix, when(is_boolean, _BOOLEAN).otherwise(_STRING))
        .when(parsing.matches_pattern(text, parsing.INTEGER), integer_type)
        .when(parsing.matches_pattern(text, parsing.NUMBER), _DOUBLE)
        .when(is_timestamp, _TIMESTAMP)
        .when(text.isNotNull(), _STRING)
    )
