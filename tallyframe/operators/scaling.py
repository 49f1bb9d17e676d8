"""Standard scaling of numeric columns, without assembling them into ML vectors."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_samp, when
from pyspark.sql.types import StructField

from tallyframe.functions.columns import column, quoted
from tallyframe.functions.missing import nan_to_null
from tallyframe.operators.profiling import aggregate_columns


class ScalerStats(NamedTuple):
    """Mean and sample standard deviation of a column; None where undefined."""

    mean: float | None
    stddev: float | None

    def apply(
        self, value: Column, with_mean: bool = False, with_std: bool = True
    ) -> Column:
        """Subtract the mean if `with_mean`, and divide by the standard deviation if `with_std`.

        Null and NaN map to null. If `with_std` is set and `stddev` is 0 or None, numbers map to 0.0.
        """
        numeric_value = nan_to_null(value.cast("double"))
        if with_std and not self.stddev:
            return when(numeric_value.isNotNull(), 0.0)
        centred = numeric_value - lit(self.mean) if with_mean else numeric_value
        return centred / self.stddev if with_std else centred


def compute_scaler_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per column with its `mean` and `stddev`, ignoring null and NaN."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        value = nan_to_null(column(field.name).cast("double"))
        # Rounding error from merging partial aggregates can give a constant column a nonzero stddev.
        is_constant = F.min(value) == F.max(value)
        return {
            "mean": avg(value),
            "stddev": when(is_constant, 0.0).otherwise(stddev_samp(value)),
        }

    return aggregate_columns(df.select(*map(quoted, names)), build_aggs)


def collect_scaler_stats(stats_df: DataFrame) -> dict[str, ScalerStats]:
    """Collect new or stored `compute_scaler_stats` output into a dict keyed by column name."""
    return {
        row.column_name: ScalerStats(row.mean, row.stddev) for row in stats_df.collect()
    }


def fit_scalers(df: DataFrame, names: Sequence[str]) -> dict[str, ScalerStats]:
    """Fit a scaler for each of the given columns in a single pass over `df`."""
    return collect_scaler_stats(compute_scaler_stats(df, names))


def standard_scale(
    df: DataFrame,
    name: str,
    output_col: str,
    with_mean: bool = False,
    with_std: bool = True,
) -> DataFrame:
    """Fit a scaler on a column and add the scaled values as `output_col`."""
    scaler = fit_scalers(df, [name])[name]
    return df.withColumn(output_col, scaler.apply(column(name), with_mean, with_std))
