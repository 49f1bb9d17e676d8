"""IQR outlier detection: an outlier is strictly below `q1 - k*IQR` or above `q3 + k*IQR`."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallyframe.functions.columns import column, quoted, unique_column_name
from tallyframe.functions.missing import nan_to_null
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.literals import inline_table
from tallyframe.operators.quantiles import Distribution, exact_quantiles
from tallyframe.storage.scratch import cached, checkpoint

# Tukey's standard multiplier: the distance from each quartile to its fence, in IQRs.
DEFAULT_IQR_MULTIPLIER = 1.5

_QUARTILES = {"q1": 0.25, "q3": 0.75}
_TRIM_SCHEMA = (
    "round_no int, value_count bigint, mean double, "
    "lower_fence double, upper_fence double, removed_count bigint"
)


class Fences(NamedTuple):
    """Exact quartiles and Tukey fences of a column; all None if the column has no values."""

    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(cls, q1: float, q3: float, k: float) -> "Fences":
        """Build fences `k` interquartile ranges below `q1` and above `q3`."""
        return cls(q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))

    def excludes(self, value: Column) -> Column:
        """Return whether the value is outside the fences, or null for null and NaN."""
        return ~nan_to_null(value).between(lit(self.lower_fence), lit(self.upper_fence))


def fit_fences(
    df: DataFrame, names: Sequence[str], k: float = DEFAULT_IQR_MULTIPLIER
) -> dict[str, Fences]:
    """Compute the fences of the given columns in a single pass over `df`."""
    quartiles = exact_quantiles(df, names, list(_QUARTILES.values()))
    return {
        name: Fences.around(*pair, k) if pair else Fences()
        for name, pair in quartiles.items()
    }


def fence_table(spark: SparkSession, fences: Mapping[str, Fences]) -> DataFrame:
    """Convert fitted fences to a DataFrame with one row per `column_name`."""
    schema = ", ".join(
        ["column_name string", *(f"{field} double" for field in Fences._fields)]
    )
    return inline_table(
        spark, [(name, *bounds) for name, bounds in fences.items()], schema
    )


def flag_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Add a `<column>_out` flag per fitted column: 1 outside its fences, 0 inside, else null."""
    flags = {
        f"{name}_out": fences[name].excludes(column(name)).cast("int")
        for name in fences
    }
    return df.withColumns(flags)


def iqr_fences(
    df: DataFrame, names: Sequence[str], k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per column with its `value_count`, quartiles, fences and `outlier_count`.

    Quartiles and outlier counts share the same value counts, so `df` is scanned once.
    """
    distribution = Distribution.of_columns(df, names)
    quartiles = distribution.quantile_lists(list(_QUARTILES.values()))
    fences = [
        Fences.around(*quartiles[name], k) if name in quartiles else Fences()
        for name in names
    ]
    fence_cols = {
        field: lit(list(values)).cast("array<double>")[col("position")]
        for field, values in zip(Fences._fields, zip(*fences))
    }
    is_outlier = ~col("value").between(
        fence_cols["lower_fence"], fence_cols["upper_fence"]
    )
    agg_exprs = {
        "value_count": coalesce(F.sum("occurrences"), lit(0)),
        **fence_cols,
        "outlier_count": F.sum(when(is_outlier, col("occurrences")).otherwise(0)),
    }
    return distribution.measure(names, agg_exprs)


def grouped_fences(
    df: DataFrame, name: str, by: Sequence[str], k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Return the `value_count`, quartiles and fences of each group that has values."""
    return _fences_per_group(Distribution(df, name, by), k)


def grouped_outlier_counts(
    df: DataFrame, name: str, by: Sequence[str], k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Return `grouped_fences` plus each group's outlier counts, `below_count` and `above_count`.

    Quartiles and outlier counts share the same value counts, so `df` is scanned once.
    """
    distribution = Distribution(df, name, by)
    fences_df = checkpoint(_fences_per_group(distribution, k))
    value_col = unique_column_name("value", by)
    count_col = unique_column_name("rows", by)
    counts_df = distribution.counts.select("group.*", "value", "occurrences").toDF(
        *by, value_col, count_col
    )
    return (
        lookup_join(counts_df, fences_df, by, "inner", match_nulls=True)
        .groupBy(*map(quoted, fences_df.columns))
        .agg(
            expr(f"sum(if({value_col} < lower_fence, {count_col}, 0)) AS below_count"),
            expr(f"sum(if({value_col} > upper_fence, {count_col}, 0)) AS above_count"),
        )
    )


def trim_outliers(
    df: DataFrame, name: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Iteratively remove a column's outliers and refit the fences until no outliers remain.

    Returns one row per iteration: `round_no`, the `value_count` and `mean` of its input values,
    its fences and its `removed_count`.

    The remaining values always form a contiguous rank range, so `df` is scanned and ranked once.
    Each iteration reads only the distinct values, and the lineage does not grow.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    ranked_df = Distribution.of_columns(df, [name]).ranked()
    with cached(
        checkpoint(ranked_df.select("value", "occurrences", "before", "through"))
    ) as ranked_df:
        rows = [
            (round_no, *stats)
            for round_no, stats in enumerate(_trim_passes(ranked_df, k), 1)
        ]
    return inline_table(df.sparkSession, rows, _TRIM_SCHEMA)


def _trim_passes(ranked_df: DataFrame, k: float) -> Iterator[tuple]:
    current = _compute_rank_range(ranked_df)
    while current.size:
        fences = Fences.around(*_quartiles_of_range(ranked_df, current), k)
        low = max(current.low, fences.lower_fence)
        high = min(current.high, fences.upper_fence)
        trimmed = _compute_rank_range(ranked_df.filter(col("value").between(low, high)))
        yield current.size, current.mean, fences.lower_fence, fences.upper_fence, current.size - trimmed.size
        if trimmed.size == current.size:
            return
        current = trimmed


class _RankRange(NamedTuple):
    """Summary of a contiguous rank range; `before` is the number of values preceding it."""

    before: int
    size: int
    mean: float
    low: float
    high: float


def _compute_rank_range(ranked_df: DataFrame) -> _RankRange:
    summary_df = ranked_df.selectExpr(
        "min(before)",
        "coalesce(sum(occurrences), 0)",
        "sum(value * occurrences) / sum(occurrences)",
        "min(value)",
        "max(value)",
    )
    return _RankRange(*summary_df.first())


def _quartiles_of_range(
    ranked_df: DataFrame, rank_range: _RankRange
) -> tuple[float, float]:
    q1_rank = rank_range.before + (rank_range.size + 3) // 4
    q3_rank = rank_range.before + (3 * rank_range.size + 3) // 4
    quartiles_df = ranked_df.filter(
        f"{q1_rank} BETWEEN before + 1 AND through OR {q3_rank} BETWEEN before + 1 AND through"
    )
    values = [row.value for row in quartiles_df.collect()]
    return min(values), max(values)


def _fences_per_group(distribution: Distribution, k: float) -> DataFrame:
    q1, q3 = col("q1"), col("q3")
    return distribution.quantiles(_QUARTILES).withColumns(
        {"lower_fence": q1 - k * (q3 - q1), "upper_fence": q3 + k * (q3 - q1)}
    )
