"""Discrete quantiles: the p-quantile of n ascending values is the value at rank ceil(p * n).

Spark's exact percentiles merge all values of a group in one task. This module counts values first,
which combines duplicates on the map side. The counts are then range-partitioned into evenly sized
slices, and only slices containing a requested rank are sorted, each independently, regardless of
group size. Ranks use integer arithmetic to avoid off-by-one errors from rounding.

Null and NaN are ignored throughout, and values are compared as doubles.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    count,
    explode,
    expr,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from tallyframe.functions.columns import column, literal_array, alias_columns, quoted
from tallyframe.functions.missing import nan_to_null
from tallyframe.functions.sketches import quantile_sketch
from tallyframe.operators.literals import pad_positions
from tallyframe.operators.profiling import sketch_columns
from tallyframe.storage.scratch import checkpoint

_MAX_PROBABILITY_DENOMINATOR = 10**9


class Distribution:
    """Per-group frequency distribution of a column, computed once and queried by rank.

    `counts` has one row per group and distinct value: `group` (a struct of the `by` columns),
    `value`, `occurrences` and `slice` (the ID of the row's range partition).
    """

    def __init__(self, df: DataFrame, name: str, by: Sequence[str]):
        keys = [f"key_{i}" for i in range(len(by))]
        values_df = df.select(*map(quoted, by), column(name).cast("double")).toDF(
            *keys, "value"
        )
        group = struct(*(col(key).alias(original) for key, original in zip(keys, by)))
        counts_df = checkpoint(
            values_df.filter("value IS NOT NULL AND NOT isnan(value)")
            .groupBy(*keys, "value")
            .agg(count("*").alias("occurrences"))
            .select(group.alias("group"), "value", "occurrences")
        )
        # Skip range partitioning if AQE has coalesced the counts into a single partition.
        self._is_sliced = counts_df.rdd.getNumPartitions() > 1
        if self._is_sliced:
            partitioned_df = counts_df.repartitionByRange("group", "value")
            # Range boundaries are sampled, so checkpoint to keep the partition IDs stable.
            self.counts = checkpoint(
                partitioned_df.withColumn("slice", spark_partition_id())
            )
        else:
            self.counts = counts_df.withColumn("slice", lit(0))

    @classmethod
    def of_columns(cls, df: DataFrame, names: Sequence[str]) -> "Distribution":
        """Build a distribution with one group per `column_name` in a single pass over `df`."""
        numeric_df = df.select(
            *(column(name).cast("double").alias(name) for name in names)
        )
        return cls(
            numeric_df.unpivot([], None, "column_name", "value"),
            "value",
            ["column_name"],
        )

    def ranked(self, rank_filter: Column | None = None) -> DataFrame:
        """Return `counts` with rank ranges (`before + 1` to `through`) and group `value_count`.

        `rank_filter` is a predicate on a rank range, expressed over those three columns. It is
        applied first to prune whole slices and then to filter individual values.
        """
        rank_filter = lit(True) if rank_filter is None else rank_filter
        slice_window = Window.partitionBy("group", "slice")
        if self._is_sliced:
            slices_df = self._slice_spans().filter(rank_filter).drop("through")
            with_offsets_df = self.counts.join(slices_df, ["group", "slice"])
        else:
            value_count = F.sum("occurrences").over(slice_window)
            with_offsets_df = self.counts.withColumns(
                {"before": lit(0), "value_count": value_count}
            )
        end_rank = col("before") + F.sum("occurrences").over(
            slice_window.orderBy("value")
        )
        return (
            with_offsets_df.withColumn("through", end_rank)
            .withColumn("before", expr("through - occurrences"))
            .filter(rank_filter)
        )

    def cuts(self, num_bins: int, steps: Sequence[int]) -> DataFrame:
        """Find the value at rank ceil(step * n / num_bins) for each group and step.

        Step 0 is the minimum. Returns the `by` columns, `value_count`, `step` and `quantile`.
        """
        # A rank range contains exactly the steps in (lower, upper].
        upper = expr(f"CAST(through AS decimal(19)) * {num_bins:d} div value_count")
        lower = expr(
            f"if(before = 0, -1, CAST(before AS decimal(19)) * {num_bins:d} div value_count)"
        )
        matched_steps = F.filter(
            literal_array(steps, "bigint"), lambda s: (s > lower) & (s <= upper)
        )
        return self.ranked((upper > lower) & (array_size(matched_steps) > 0)).select(
            "group.*",
            "value_count",
            explode(matched_steps).alias("step"),
            col("value").alias("quantile"),
        )

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return one row per group: `by` columns, `value_count` and one column per probability."""
        num_bins, steps = _to_common_denominator(list(probabilities.values()))
        cuts_df = self.cuts(num_bins, sorted(set(steps)))
        step, quantile = col("step"), col("quantile")
        return cuts_df.groupBy(*map(quoted, cuts_df.columns[:-2])).agg(
            *(
                F.max(when(step == target_step, quantile)).alias(name)
                for name, target_step in zip(probabilities, steps)
            )
        )

    def quantile_lists(self, probabilities: Sequence[float]) -> dict[str, list[float]]:
        """Collect the quantiles of each column with values in an `of_columns` distribution."""
        num_bins, steps = _to_common_denominator(probabilities)
        rows = self.cuts(num_bins, sorted(set(steps))).collect()
        lookup = {(row.column_name, row.step): row.quantile for row in rows}
        return {
            name: [lookup[name, step] for step in steps]
            for name in {key[0] for key in lookup}
        }

    def measure(
        self, names: Sequence[str], agg_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate an `of_columns` distribution to one row per `column_name`.

        `agg_exprs` can reference `value`, `occurrences` and the column's `position` in `names`.
        """
        position = array_position(lit(list(names)), col("group.column_name")) - 1
        indexed_df = self.counts.withColumn("position", position.cast("int"))
        return (
            pad_positions(indexed_df, "position", len(names))
            .groupBy("position")
            .agg(
                lit(list(names))[col("position")].alias("column_name"),
                *alias_columns(agg_exprs),
            )
            .drop("position")
        )

    def _slice_spans(self) -> DataFrame:
        """Return the rank range covered by each slice, with one row per group and slice."""
        sizes_df = self.counts.groupBy("group", "slice").agg(
            F.sum("occurrences").alias("size")
        )
        group_window = Window.partitionBy("group")
        end_rank = F.sum("size").over(group_window.orderBy("slice"))
        return sizes_df.select(
            "group",
            "slice",
            (end_rank - col("size")).alias("before"),
            end_rank.alias("through"),
            F.sum("size").over(group_window).alias("value_count"),
        )


def grouped_quantiles(
    df: DataFrame, name: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute a column's exact quantiles for each group with values, including null group keys."""
    return Distribution(df, name, by).quantiles(probabilities)


def exact_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column, or an empty list for a column with no values.

    Replaces `df.approxQuantile(names, probabilities, 0.0)`, whose summaries grow with the data
    and are merged in a single process.
    """
    quantiles_by_column = Distribution.of_columns(df, names).quantile_lists(
        probabilities
    )
    return {name: quantiles_by_column.get(name, []) for name in names}


def exact_median(df: DataFrame, name: str) -> float | None:
    """Return a column's lower median without interpolation, or None if it has no values."""
    return next(iter(exact_quantiles(df, [name], [0.5])[name]), None)


def equal_frequency_cuts(
    df: DataFrame, names: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return each column's exact quantiles at 1/num_bins, 2/num_bins, ... up to the maximum."""
    return exact_quantiles(
        df, names, [Fraction(step, num_bins) for step in range(1, num_bins + 1)]
    )


def exact_percentiles(
    df: DataFrame, names: Sequence[str], percents: Sequence[int] = range(1, 101)
) -> DataFrame:
    """Return `column_name`, `pct` and `quantile` for each percentile of each column with values."""
    cuts_df = Distribution.of_columns(df, names).cuts(100, percents)
    return cuts_df.select(
        "column_name", col("step").cast("int").alias("pct"), "quantile"
    )


def approx_percentiles(
    df: DataFrame, names: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate `exact_percentiles` using `approx_quantiles`, adding a `value_count` column."""
    estimates_df = approx_quantiles(df, names, [percent / 100 for percent in percents])
    exploded_df = estimates_df.select(
        "*", posexplode("quantiles").alias("position", "quantile")
    )
    pct = literal_array(percents, "int")[col("position")].alias("pct")
    return exploded_df.select("column_name", pct, "value_count", "quantile")


def approx_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per column: `column_name`, `value_count` and `quantiles` (null if no values).

    Builds bounded-size sketches in one pass without shuffling raw values. Each estimate is a value
    from the data with a rank error of at most 0.1%, and may vary between runs within that bound.
    """
    numeric_df = df.select(
        *(nan_to_null(column(name).cast("double")).alias(name) for name in names)
    )
    estimates = kll_sketch_get_quantile_double("sketch", literal_array(probabilities))
    return (
        sketch_columns(numeric_df, quantile_sketch, kll_merge_agg_double)
        .withColumn("quantiles", when(col("value_count") > 0, estimates))
        .drop("sketch")
    )


def _to_common_denominator(probabilities: Sequence[float]) -> tuple[int, list[int]]:
    """Return the common denominator and numerators, e.g. [0.25, 0.5] becomes (4, [1, 2]).

    Floats are rounded to the nearest fraction with a bounded denominator, so 0.07 is exactly 7/100.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"probabilities must lie between 0 and 1, got {list(probabilities)}"
        )
    fractions = [
        Fraction(p).limit_denominator(_MAX_PROBABILITY_DENOMINATOR)
        for p in probabilities
    ]
    denominator = math.lcm(*(fraction.denominator for fraction in fractions))
    if denominator >= 2**63:
        raise ValueError(
            "the probabilities have no usable common denominator; round them"
        )
    return denominator, [int(fraction * denominator) for fraction in fractions]
