"""Scalar numeric expressions: unit conversion, thresholds, binning and growth rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, isnan, try_divide, when

from tallyframe.functions.missing import nan_to_null

# One pound in kilograms, to four decimals.
KILOGRAMS_PER_POUND = 0.4536


def is_positive(value: Column) -> Column:
    """Check whether a value is positive. Excludes NaN, although `NaN > 0` is true in Spark."""
    return (value > 0) & ~isnan(value)


def pounds_to_kilograms(pounds: Column) -> Column:
    """Convert pounds to kilograms as a 32-bit float. Returns null for null and NaN."""
    return (nan_to_null(pounds) * KILOGRAMS_PER_POUND).cast("float")


def binarize(value: Column, threshold: float) -> Column:
    """Return 1.0 if strictly above the threshold and 0.0 otherwise, including for null and NaN."""
    return when(nan_to_null(value) > threshold, 1.0).otherwise(0.0)


def threshold_index(value: Column, thresholds: Column) -> Column:
    """Count the elements of the `thresholds` array that are strictly less than the value.

    Thresholds may vary by row, contain duplicates and be unsorted. Returns null for a null or NaN
    value or a null array. If all rows share the same thresholds,
    `operators.binning.bucketize` is faster.
    """
    is_valid = nan_to_null(value).isNotNull()
    return when(
        is_valid, array_size(F.filter(thresholds, lambda threshold: threshold < value))
    )


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change from `previous`, or null if `previous` is zero or null."""
    return try_divide(current - previous, previous)
