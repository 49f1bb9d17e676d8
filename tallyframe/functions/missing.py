"""Missing-value markers used in exports, and expressions to detect and replace them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when

# Placeholders for missing numeric and string values.
SENTINEL = -99
DASH = "-"
NULL_TEXT = "null"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return when(~isnan(value), value)


def is_known(value: Column, sentinel: float = SENTINEL) -> Column:
    """Return true for a non-missing value, and false or null for the sentinel, NaN and null."""
    return (value != sentinel) & ~isnan(value)


def known_or_null(value: Column, sentinel: float = SENTINEL) -> Column:
    """Replace the sentinel and NaN with null."""
    return when(is_known(value, sentinel), value)


def replace_placeholder(
    text: Column, placeholder: str = DASH, replacement: str | None = None
) -> Column:
    """Replace exact matches of `placeholder` with `replacement` (SQL null by default)."""
    return when(text == placeholder, lit(replacement)).otherwise(text)


def impute_constant(value: Column, constant: float = SENTINEL) -> Column:
    """Replace null, but not NaN, with a constant."""
    return coalesce(value, lit(constant))
