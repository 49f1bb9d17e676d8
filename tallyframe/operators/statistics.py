"""Summary statistics of a numeric column, ignoring null, NaN and optionally sentinel values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, stddev_samp, try_divide

from tallyframe.functions.columns import column, alias_columns, quoted
from tallyframe.functions.missing import SENTINEL, known_or_null, nan_to_null
from tallyframe.operators.quantiles import Distribution


def summary_aggregates(value: Column, suffix: str) -> dict[str, Column]:
    """Build min, max, mean, sum and sample stddev expressions, keyed as `min_<suffix>` etc."""
    numeric_value = nan_to_null(value)
    agg_fns = {
        "min": F.min,
        "max": F.max,
        "mean": avg,
        "sum": F.sum,
        "stddev": stddev_samp,
    }
    return {
        f"{prefix}_{suffix}": agg_fn(numeric_value)
        for prefix, agg_fn in agg_fns.items()
    }


def summary_stats(df: DataFrame, name: str, exclude: float | None = None) -> DataFrame:
    """Return one row of summary statistics for a column, ignoring the value `exclude` if given."""
    value = column(name) if exclude is None else known_or_null(column(name), exclude)
    return df.agg(*alias_columns(summary_aggregates(value, name)))


def grouped_stats(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Return `row_count` and a column's summary statistics per group, including null group keys."""
    agg_exprs = alias_columns(summary_aggregates(column(name), name))
    return df.groupBy(*map(quoted, by)).agg(F.count("*").alias("row_count"), *agg_exprs)


def stats_by_dimension(
    df: DataFrame, dimensions: Sequence[str], name: str
) -> DataFrame:
    """Compute `grouped_stats` for each dimension separately, using one scan and one shuffle.

    `grouped_by` is the dimension name and `group_value` is its value cast to string.
    """
    dimension_cols = [
        column(dimension).cast("string").alias(dimension) for dimension in dimensions
    ]
    unpivoted_df = df.unpivot(column(name), dimension_cols, "grouped_by", "group_value")
    return grouped_stats(unpivoted_df, ["grouped_by", "group_value"], name)


def sentinel_summary(df: DataFrame, name: str, sentinel: float = SENTINEL) -> DataFrame:
    """Compare a column's count, summary statistics and exact median with and without the sentinel.

    `scope` is `raw` for the row that includes the sentinel and `valid` for the row that excludes it.
    `df` is scanned once; all statistics are derived from its value counts.
    """
    raw = nan_to_null(column(name))
    valid = known_or_null(column(name), sentinel)
    scopes_df = df.select(raw.alias("raw"), valid.alias("valid"))
    distribution = Distribution.of_columns(scopes_df, scopes_df.columns)
    medians = distribution.quantile_lists([0.5])
    median_array = lit([medians.get(scope, [None])[0] for scope in scopes_df.columns])
    median = median_array.cast("array<double>")[col("position")]

    value = col("value")
    occurrences = col("occurrences")
    count = F.sum(occurrences)
    total = F.sum(value * occurrences)
    # Centre on the median for numerical stability; it is within one standard deviation of the mean.
    offset = value - median
    sum_of_squares = (
        F.sum(offset * offset * occurrences) - F.sum(offset * occurrences) ** 2 / count
    )
    agg_exprs = {
        f"{name}_count": coalesce(count, lit(0)),
        f"min_{name}": F.min(value),
        f"max_{name}": F.max(value),
        f"mean_{name}": total / count,
        f"sum_{name}": total,
        f"stddev_{name}": sqrt(try_divide(sum_of_squares, count - 1)),
        f"median_{name}": median,
    }
    return distribution.measure(scopes_df.columns, agg_exprs).withColumnRenamed(
        "column_name", "scope"
    )
