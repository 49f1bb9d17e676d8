"""Streaming sales totals with exact distinct counts of customers and invoices.

Spark does not support distinct aggregates on streams. `collect_set` would keep an entire country in
one state row, and `dropDuplicates` would send every line for a skewed customer key to one task.
Instead, each distinct value in each group gets its own state row in a regular aggregation, which
allows partial aggregation before the shuffle. Each batch then increments the stored counts by the
number of first-seen values, so its cost scales with batch size rather than state size.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    grouping,
    least,
    lit,
    when,
)

from tallyframe.retail.monitoring import DISTINCT_MEASURES
from tallyframe.streaming.job import UpsertJob


class DistinctTotalsJob(UpsertJob):
    """Maintains `sales`, `customers` and `invoices` for each combination of `keys`."""

    @abstractmethod
    def keyed_sales(self, lines_df: DataFrame) -> DataFrame:
        """Return the sales stream, including the grouping columns in `keys`."""

    def aggregate(self, lines_df: DataFrame) -> DataFrame:
        distinct_columns = list(DISTINCT_MEASURES.values())
        grouping_sets = [
            [*self.keys],
            *([*self.keys, column] for column in distinct_columns),
        ]
        is_group_total = least(*map(grouping, distinct_columns)) == 1
        # In a stream, current_timestamp() is the batch time, which Spark logs and reuses on replay.
        sales_df = self.keyed_sales(lines_df).withColumn(
            "batch_time", current_timestamp()
        )
        return sales_df.groupingSets(grouping_sets, *self.keys, *distinct_columns).agg(
            when(is_group_total, F.sum("total_amount")).alias("running_sales"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        is_new = col("is_new")
        df = changes_df.select(
            *self.keys,
            lit(True).alias("is_changed"),
            "running_sales",
            *(
                (is_new & col(column).isNotNull()).cast("bigint").alias(measure)
                for measure, column in DISTINCT_MEASURES.items()
            ),
        )
        if self.table.exists(through=batch_id - 1):
            previous_totals_df = self.table.read(through=batch_id - 1)
            df = df.unionByName(previous_totals_df, allowMissingColumns=True)
        totals_df = df.groupBy(*self.keys).agg(
            bool_or("is_changed").alias("is_changed"),
            F.max("running_sales").alias("sales"),
            *(F.sum(measure).alias(measure) for measure in DISTINCT_MEASURES),
        )
        super().store(totals_df.filter("is_changed").drop("is_changed"), batch_id)
