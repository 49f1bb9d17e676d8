"""Statistical models that are fitted once, saved, and loaded to transform new data."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, get, lit

from tallyframe.functions.columns import column, literal_array, alias_columns
from tallyframe.operators.binning import bucketize
from tallyframe.operators.literals import pad_positions
from tallyframe.operators.outliers import (
    DEFAULT_IQR_MULTIPLIER,
    Fences,
    fence_table,
    fit_fences,
    flag_outliers,
)
from tallyframe.operators.quantiles import Distribution
from tallyframe.operators.scaling import compute_scaler_stats, collect_scaler_stats
from tallyframe.storage.versioned import VersionedTable

logger = logging.getLogger(__name__)


class StoredModel:
    """A model stored as a small table. Refitting adds a version, and the latest version is used."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        """Read the fitted statistics."""
        return self._table.read()


class StoredScaler(StoredModel):
    """A standard scaler that stores each column's mean and standard deviation."""

    def fit(self, df: DataFrame, col_names: Sequence[str]) -> DataFrame:
        """Compute and save the scaling statistics for the given columns."""
        return self._table.write(compute_scaler_stats(df, col_names))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `scaled_<column>` (divided by the standard deviation) and `z_<column>` (z-score)."""
        scaler_stats = collect_scaler_stats(self.read())
        return df.withColumns(
            {
                f"{prefix}_{col_name}": stats.apply(
                    column(col_name), with_mean=with_mean
                )
                for prefix, with_mean in (("scaled", False), ("z", True))
                for col_name, stats in scaler_stats.items()
            }
        )


class StoredFences(StoredModel):
    """An outlier detector that stores each column's exact quartiles and IQR fences."""

    def fit(
        self, df: DataFrame, col_names: Sequence[str], k: float = DEFAULT_IQR_MULTIPLIER
    ) -> DataFrame:
        """Compute, log and save the quartiles and fences for the given columns."""
        fences = fit_fences(df, col_names, k)
        for col_name, col_fences in fences.items():
            logger.info("%s: %s", col_name, col_fences)
        return self._table.write(fence_table(df.sparkSession, fences).coalesce(1))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `<column>_out` for each fitted column: 1 outside its fences and 0 within."""
        fences = {
            col_name: Fences(*stats) for col_name, *stats in self.read().collect()
        }
        return flag_outliers(df, fences)


class StoredQuantileCuts(StoredModel):
    """Exact quantile cut points that split one column into equal-frequency bins."""

    def fit(self, df: DataFrame, col_name: str, parts: int) -> DataFrame:
        """Compute and save the cut points. The last one is the column's maximum."""
        cuts = Distribution.of_columns(df, [col_name]).cuts(parts, range(1, parts + 1))
        return self._table.write(cuts)

    def cuts(self) -> list[float]:
        """Return the stored cut points in ascending order, or an empty list if fitted on no values."""
        return sorted(row.quantile for row in self.read().collect())

    def apply(
        self, df: DataFrame, col_name: str, output_col: str = "ranking"
    ) -> DataFrame:
        """Add the bin index, the number of cut points below the value, as `output_col`.

        Values above the fitted maximum get the index `parts`.
        """
        return bucketize(df, col_name, self.cuts(), output_col)

    def drift(
        self, df: DataFrame, col_name: str, samples: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row per bin (`ranking`) with its `upper_cut` and each sample's row count.

        `samples` maps output column names to filter conditions on `df`. Data without drift has the
        same bin distribution as the training data. The result is empty if there are no cut points.
        """
        cuts = self.cuts()
        binned_df = bucketize(df, col_name, cuts, "ranking").select(
            "ranking", *alias_columns(samples)
        )
        upper_cut = get(literal_array(cuts), "ranking").alias("upper_cut")
        # Filter on an aggregate so that Spark cannot push the predicate down and bin each row twice.
        is_valid_bin = (count("ranking") > 0) & lit(bool(cuts))
        return (
            pad_positions(binned_df, "ranking", len(cuts) + 1)
            .groupBy("ranking")
            .agg(
                is_valid_bin.alias("is_rank"),
                *(count_if(sample).alias(sample) for sample in samples),
            )
            .filter("is_rank")
            .select("ranking", upper_cut, *samples)
        )
