"""Bin numeric columns by explicit cut points, quantiles or equal widths.

All buckets are right-closed, so a value equal to a cut point falls into the lower bucket.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyframe.functions.columns import column, literal_array, unique_column_name
from tallyframe.functions.missing import nan_to_null
from tallyframe.operators.literals import pad_positions
from tallyframe.operators.quantiles import approx_quantiles, equal_frequency_cuts

# Padding added to each side of a constant column's range, relative to its value.
_CONSTANT_COLUMN_MARGIN = 0.001


def bucketize(
    df: DataFrame, input_col: str, cuts: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of `cuts` strictly below the value, or null for null and NaN.

    `cuts` may be unsorted and contain duplicates. Each row costs one binary search in the JVM.
    """
    sorted_cuts = sorted(cut for cut in cuts if cut < math.inf)
    # Bucketizer requires distinct splits and uses left-closed buckets, so each bucket starts at
    # the next double above a cut. The split at zero guarantees the required minimum of two buckets.
    shifted_cuts = {math.nextafter(cut, math.inf) for cut in sorted_cuts}
    splits = sorted({-math.inf, -0.0, math.inf} | shifted_cuts)
    value_col = unique_column_name("number", df.columns)
    bucket_col = unique_column_name("bucket", df.columns)
    bucketizer = Bucketizer(splits=splits, inputCol=value_col, outputCol=bucket_col)
    bucketed_df = bucketizer.transform(
        df.withColumn(value_col, nan_to_null(column(input_col).cast("double")))
    )
    cuts_below = literal_array(
        [bisect_left(sorted_cuts, start) for start in splits[:-1]], "int"
    )
    # Bucketizer puts infinity in the same bucket as the largest finite values, so special-case it.
    bucket_index = when(col(value_col) == math.inf, len(sorted_cuts)).otherwise(
        cuts_below[col(bucket_col).cast("int")]
    )
    return bucketed_df.withColumn(output_col, bucket_index).drop(value_col, bucket_col)


def quantile_rank(
    df: DataFrame, input_col: str, num_buckets: int, output_col: str = "ranking"
) -> DataFrame:
    """Add each row's exact quantile bucket, from 0 to `num_buckets - 1`, as `output_col`.

    Ties share a rank, so ranks may be skipped. `df` is evaluated twice, once for the cut points
    and once for the ranks, but its rows are never sorted or shuffled.
    """
    return bucketize(
        df,
        input_col,
        equal_frequency_cuts(df, [input_col], num_buckets)[input_col],
        output_col,
    )


def approx_quantile_rank(
    df: DataFrame, input_col: str, num_buckets: int, output_col: str = "ranking"
) -> DataFrame:
    """Approximate `quantile_rank`, with ranks off by at most one for up to 1,000 buckets."""
    probabilities = [step / num_buckets for step in range(1, num_buckets)]
    cuts = approx_quantiles(df, [input_col], probabilities).first().quantiles
    return bucketize(df, input_col, cuts or [], output_col)


def inverted_score(
    ranked_df: DataFrame, num_buckets: int, output_col: str
) -> DataFrame:
    """Add the score `num_buckets - ranking`: `num_buckets` for the smallest values, 1 for the largest."""
    return ranked_df.withColumn(output_col, num_buckets - col("ranking"))


def quantile_score(
    df: DataFrame, input_col: str, num_buckets: int, output_col: str
) -> DataFrame:
    """Add a column's exact quantile `ranking` and its inverted score as `output_col`."""
    return inverted_score(
        quantile_rank(df, input_col, num_buckets), num_buckets, output_col
    )


def histogram(
    df: DataFrame, input_col: str, bins: int = 11, occurrences: str | None = None
) -> DataFrame:
    """Count a column's values in equal-width bins between its finite minimum and maximum.

    Returns `bin`, `lower_edge`, `upper_edge` and `row_count` for every bin, including empty ones,
    or no rows if the column has no values. The first bin includes the minimum, and infinities go
    to the outermost bins. `occurrences` names an optional column of frequency weights.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    values_df = df.select(
        column(input_col).cast("double").alias("value"),
        (column(occurrences) if occurrences else lit(1)).alias("occurrences"),
    ).dropna()
    finite_value = when(F.abs("value") < math.inf, col("value"))
    row_count, low, high = values_df.agg(
        count("*"), F.min(finite_value), F.max(finite_value)
    ).first()
    edges = _equal_width_edges(low or 0.0, high or 0.0, bins) if row_count else []
    edge_array = literal_array(edges)
    bin_index = col("bin")
    return (
        pad_positions(
            bucketize(values_df, "value", edges[1:-1], "bin"),
            "bin",
            bins if edges else 0,
        )
        .groupBy("bin")
        .agg(coalesce(F.sum("occurrences"), lit(0)).alias("row_count"))
        .select(
            "bin",
            edge_array[bin_index].alias("lower_edge"),
            edge_array[bin_index + 1].alias("upper_edge"),
            "row_count",
        )
    )


def _equal_width_edges(low: float, high: float, bins: int) -> list[float]:
    if low == high:
        margin = _CONSTANT_COLUMN_MARGIN * (abs(low) or 1)
        low, high = low - margin, high + margin
    width = (high - low) / bins
    return [low + i * width for i in range(bins)] + [high]
