"""Global row numbering and top-k selection, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyframe.functions.columns import (
    column,
    literal_array,
    quoted,
    unique_column_name,
)
from tallyframe.storage.scratch import checkpoint

Order = Sequence[Column | str]


def number_rows(
    df: DataFrame,
    order: Order,
    output_col: str = "row_no",
    *,
    order_is_unique: bool = False
) -> DataFrame:
    """Sort the DataFrame globally and add a 1-based row number as the first column.

    An unpartitioned `row_number()` would move all rows into one task. Instead, each range partition
    numbers its own rows, offset by the row count of the preceding partitions. The data is shuffled
    once and the result is sorted. Set `order_is_unique` to skip the tiebreaker.
    """
    partition_col = unique_column_name("part", df.columns)
    row_id_col = unique_column_name("position", df.columns)
    partitioned_df = (
        df.repartitionByRange(*order)
        if order_is_unique
        else _range_partition_with_tiebreak(df, order)
    )
    id_exprs = {
        partition_col: spark_partition_id(),
        row_id_col: monotonically_increasing_id(),
    }
    indexed_df = checkpoint(
        partitioned_df.sortWithinPartitions(*order).withColumns(id_exprs)
    )
    partition_stats = sorted(
        indexed_df.groupBy(partition_col).agg(F.min(row_id_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    row_number = col(row_id_col) + literal_array(offsets, "bigint")[col(partition_col)]
    return indexed_df.select(row_number.alias(output_col), *map(quoted, df.columns))


def top_k(
    df: DataFrame, order: Order, k: int = 20, output_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows, sorted and numbered. Each task emits only its local top `k`."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return (
        df.orderBy(*order)
        .limit(k)
        .select(row_number.alias(output_col), "*")
        .orderBy(column(output_col))
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    k: int = 20,
    output_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered within the group.

    Spark applies a `row_number()` limit to each input partition before the shuffle, so a skewed
    group sends only `k` rows per partition to its task. This optimization applies only up to
    `windowGroupLimitThreshold`; for a larger `k`, the per-partition limit runs as a separate stage.
    """

    def rank_and_limit(input_df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*map(quoted, keys)).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    rank_col = unique_column_name("number", df.columns)
    partition_col = unique_column_name("source", df.columns)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn(partition_col, spark_partition_id()), *by, partition_col
        )
    return (
        rank_and_limit(df, *by)
        .withColumn(output_col, col(rank_col))
        .drop(rank_col, partition_col)
    )


def _range_partition_with_tiebreak(df: DataFrame, order: Order) -> DataFrame:
    """Range partition by `order` and input partition ID, so tied rows can span partitions."""
    partition_col = unique_column_name("source", df.columns)
    # Tied rows compress so well that Spark would coalesce their partitions without an explicit count.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_df = df.withColumn(partition_col, spark_partition_id())
    return tagged_df.repartitionByRange(num_partitions, *order, partition_col).drop(
        partition_col
    )
