"""Drop, fill and normalize missing values in a DataFrame."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import NumericType, StringType

from tallyframe.functions.columns import column, quoted
from tallyframe.functions.missing import (
    DASH,
    NULL_TEXT,
    SENTINEL,
    is_known,
    known_or_null,
    nan_to_null,
)


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any `subset` column. Sentinels and placeholders are kept."""
    return df.na.drop(subset=[quoted(name) for name in subset])


def exclude_sentinel(
    df: DataFrame, input_col: str, sentinel: float = SENTINEL
) -> DataFrame:
    """Drop rows where `input_col` is the sentinel, NaN or null."""
    return df.filter(is_known(column(input_col), sentinel))


def fill_missing(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace null and NaN with `value` in every numeric column, preserving column types."""
    numeric_fields = [
        field for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {
            field.name: coalesce(
                nan_to_null(column(field.name)), lit(value).cast(field.dataType)
            )
            for field in numeric_fields
        }
    )


def normalize_missing(
    df: DataFrame,
    keep: Collection[str] = (),
    sentinel: float = SENTINEL,
    placeholders: Sequence[str] = (DASH, NULL_TEXT),
) -> DataFrame:
    """Replace string placeholders, the numeric sentinel and NaN with null.

    Columns in `keep`, such as identifiers, are left unchanged.
    """
    replacements = {}
    for field in df.schema:
        if field.name in keep:
            continue
        value = column(field.name)
        if isinstance(field.dataType, StringType):
            replacements[field.name] = when(~value.isin(*placeholders), value)
        elif isinstance(field.dataType, NumericType):
            replacements[field.name] = known_or_null(value, sentinel)
    return df.withColumns(replacements)
