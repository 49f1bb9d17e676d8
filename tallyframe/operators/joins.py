"""Joins that keep partitions balanced when join keys are skewed.

Salts are derived from row content and the input partition, never from arrival order or random
numbers, so a task retried after executor loss assigns the same salts.
"""

import logging
import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    greatest,
    isnan,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tallyframe.functions.columns import (
    column,
    literal_array,
    quoted,
    unique_column_name,
)
from tallyframe.operators.binning import bucketize
from tallyframe.storage.scratch import checkpoint

logger = logging.getLogger(__name__)

BROADCAST_LIMIT_BYTES = 32 * 2**20
ROWS_PER_TASK = 200_000

# Number of salts per key for a streaming join whose lookup is too large to broadcast.
_STREAM_SALT_BUCKETS = 32
# Maximum number of bins in a range join.
_RANGE_JOIN_BINS = 1024
# The salt plan for hot keys is itself joined as a lookup. If it is too large to broadcast, that
# join is salted recursively, raising the skew threshold by this factor until a plan fits.
_SKEW_THRESHOLD_MULTIPLIER = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` with one aggregation, erring on the high side."""
    row_size = lit(16 * (len(df.columns) + 1))
    for field in df.schema:
        value = column(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += coalesce(octet_length(value), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += 4 * coalesce(octet_length(value.cast("string")), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join the non-key columns of `lookup_df` onto a much larger table or a stream.

    The lookup's size is estimated first, so checkpoint it if it is expensive to compute. It is
    broadcast up to `broadcast_limit` bytes. Otherwise a shuffle join is used: keys with more than
    `rows_per_task` fact rows are salted across tasks, and only their lookup rows are replicated.
    """
    _require_left_or_inner(how)
    existing_cols = fact_df.columns + lookup_df.columns
    key_aliases = {
        key: unique_column_name(f"key_{i}", existing_cols) for i, key in enumerate(keys)
    }
    equals = equal_null if match_nulls else operator.eq
    predicates = [equals(column(key), col(alias)) for key, alias in key_aliases.items()]
    predicates += [] if condition is None else [condition]
    salt_col = unique_column_name("salt", existing_cols)
    replica_col = unique_column_name("copy", existing_cols)
    if estimate_size_bytes(lookup_df) <= broadcast_limit:
        lookup_df = broadcast(lookup_df)
    else:
        logger.info(
            "the lookup on %s is too large to broadcast; salting the join", list(keys)
        )
        fact_df, lookup_df = _with_salt_counts(
            fact_df, lookup_df, keys, salt_col, rows_per_task
        )
        fact_df = fact_df.withColumn(salt_col, _hash_salt(fact_df, col(salt_col)))
        lookup_df = lookup_df.withColumn(
            replica_col, explode(_all_salts(col(salt_col)))
        ).drop(salt_col)
        predicates.append(col(salt_col) == col(replica_col))
    joined_df = fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        reduce(operator.and_, predicates),
        how,
    )
    return joined_df.drop(salt_col, replica_col, *key_aliases.values())


def range_join(
    df: DataFrame,
    input_col: str,
    ranges_df: DataFrame,
    lower_col: str,
    upper_col: str,
    how: str = "left",
    *,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join each row to every row of `ranges_df` where `lower_col <= input_col < upper_col`.

    Ranges may have overlaps, duplicates and gaps. Null and NaN values or bounds never match.

    With only inequality predicates, Spark would use a nested loop join. Instead, values and ranges
    are binned using the range bounds and hash joined on the bin.
    """
    value = column(input_col)
    low = column(lower_col)
    high = column(upper_col)
    valid_ranges_df = ranges_df.filter((low < high) & ~isnan(high))
    bounds_df = valid_ranges_df.select(explode(array(low, high)).alias("bound"))
    # With few ranges, every bound is a bin edge; with many, bounds are spread evenly across bins.
    probabilities = literal_array(
        [step / _RANGE_JOIN_BINS for step in range(1, _RANGE_JOIN_BINS)]
    )
    quantiles = bounds_df.agg(
        percentile_approx(col("bound").cast("double"), probabilities)
    ).first()[0]
    edges = sorted(set(quantiles or []))

    existing_cols = df.columns + ranges_df.columns
    bin_col, first_bin, last_bin = (
        unique_column_name(name, existing_cols)
        for name in ("cell", "first_cell", "last_cell")
    )
    spans_df = bucketize(
        bucketize(valid_ranges_df, lower_col, edges, first_bin),
        upper_col,
        edges,
        last_bin,
    )
    binned_ranges_df = spans_df.withColumn(
        bin_col, explode(sequence(first_bin, last_bin))
    ).drop(first_bin, last_bin)
    # With a nullable join key, Spark would compute each row's bin twice, once just to filter nulls.
    binned_df = bucketize(df, input_col, edges, bin_col).withColumn(
        bin_col, coalesce(bin_col, lit(-1))
    )
    return lookup_join(
        binned_df,
        binned_ranges_df,
        [bin_col],
        how,
        condition=(value >= low) & (value < high),
        broadcast_limit=broadcast_limit,
    ).drop(bin_col)


def skewed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    *,
    right_is_unique: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute `left.join(right, key, how)` for two large tables with hot keys on either side.

    Keys are counted exactly on both sides. A key that would produce more than `rows_per_task`
    rows is split into a 2D grid of salt buckets of that size: each side is salted along one axis
    and replicated along the other. Adaptive query execution cannot do this for the right side of
    a left join, or for skew caused only by join fan-out. Set `right_is_unique` to skip counting
    the right side.
    """
    _require_left_or_inner(how)
    existing_cols = left.columns + right.columns
    grid_col, right_salt_col, left_salt_col, matched_col = (
        unique_column_name(name, existing_cols)
        for name in ("grid", "across", "down", "matched")
    )
    right_keys = right.select(column(key)).dropna()
    counts_df = _key_counts(
        left.select(column(key)), right_keys.limit(0) if right_is_unique else right_keys
    )
    salt_plan = checkpoint(
        _plan_salt_grids(counts_df, rows_per_task).toDF(key, grid_col)
    )
    num_buckets = salt_plan.agg(
        F.sum(col(grid_col).left_parts * col(grid_col).right_parts)
    ).first()[0]
    if not num_buckets:
        return left.join(right, key, how)

    logger.info("cutting the hot values of %s into %d tiles", key, num_buckets)
    # Salt buckets have small inputs but large outputs. Set the partition count explicitly so that
    # Spark does not coalesce them.
    num_partitions = num_buckets + int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        axis: coalesce(col(grid_col)[field].cast("int"), lit(1))
        for axis, field in (
            (left_salt_col, "left_parts"),
            (right_salt_col, "right_parts"),
        )
    }

    def salt_and_replicate(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        planned_df = _join_salt_plan(side, salt_plan, [key], rows_per_task)
        return (
            _with_round_robin_salt(planned_df, key, salt_counts[salt_col], salt_col)
            .withColumn(replica_col, explode(_all_salts(salt_counts[replica_col])))
            .repartition(num_partitions, column(key), left_salt_col, right_salt_col)
        )

    salted_right = salt_and_replicate(
        right.filter(column(key).isNotNull()), right_salt_col, left_salt_col
    ).drop(grid_col)
    joined_df = salt_and_replicate(left, left_salt_col, right_salt_col).join(
        salted_right.withColumn(matched_col, lit(True)),
        [key, left_salt_col, right_salt_col],
        how,
    )
    # A replicated left row always matches in some salt bucket, so drop its unmatched replicas.
    should_keep = col(matched_col).isNotNull() | (salt_counts[right_salt_col] == 1)
    return joined_df.filter(should_keep).drop(
        grid_col, right_salt_col, left_salt_col, matched_col
    )


def join_audit(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Compute the cardinality of a left join from key counts, without running the join.

    Returns one row per `status` that occurs (`null_key`, `left_only`, `right_only`, `one_to_one`
    or `repeated`) with its `key_count`, `left_rows`, `right_rows` and `joined_rows`.
    """
    status = expr("""
        CASE WHEN key IS NULL THEN 'null_key'
             WHEN on_right = 0 THEN 'left_only'
             WHEN on_left = 0 THEN 'right_only'
             WHEN on_left = 1 AND on_right = 1 THEN 'one_to_one'
             ELSE 'repeated' END
    """)
    joined_rows = expr("on_left * if(key IS NULL, 1, greatest(on_right, 1))")
    return (
        _key_counts(left.select(column(key)), right.select(column(key)))
        .groupBy(status.alias("status"))
        .agg(
            count("*").alias("key_count"),
            F.sum("on_left").alias("left_rows"),
            F.sum("on_right").alias("right_rows"),
            F.sum(joined_rows).alias("joined_rows"),
        )
    )


def _key_counts(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Count rows per `key` in two single-column DataFrames, as `on_left` and `on_right`."""
    union_df = left_keys.select("*", lit(1), lit(0)).union(
        right_keys.select("*", lit(0), lit(1))
    )
    return (
        union_df.toDF("key", "on_left", "on_right")
        .groupBy("key")
        .agg(F.sum("on_left").alias("on_left"), F.sum("on_right").alias("on_right"))
    )


def _plan_salt_grids(counts_df: DataFrame, rows_per_task: int) -> DataFrame:
    """Return each hot `key` with its salt count per side.

    Buckets with equal row counts from both sides minimize replication.
    """
    left_rows = greatest("on_left", lit(1))
    right_rows = greatest("on_right", lit(1))
    num_buckets = left_rows.cast("double") * right_rows / rows_per_task
    small_side_salts = ceil(least(left_rows, right_rows) / math.sqrt(rows_per_task))
    large_side_salts = ceil(num_buckets / small_side_salts)
    grid = struct(
        when(left_rows >= right_rows, large_side_salts)
        .otherwise(small_side_salts)
        .alias("left_parts"),
        when(left_rows >= right_rows, small_side_salts)
        .otherwise(large_side_salts)
        .alias("right_parts"),
    )
    return counts_df.filter(num_buckets > 1).select("key", grid)


def _with_salt_counts(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    rows_per_task: int,
) -> list[DataFrame]:
    """Add `output_col` to both DataFrames: the number of salts needed for the key's fact rows."""
    if fact_df.isStreaming:
        # Streaming rows cannot be counted in advance, so treat every key as potentially hot.
        return [
            side.withColumn(output_col, lit(_STREAM_SALT_BUCKETS))
            for side in (fact_df, lookup_df)
        ]
    num_salts = ceil(count("*") / rows_per_task).cast("int").alias(output_col)
    salt_plan = checkpoint(
        fact_df.groupBy(*map(quoted, keys)).agg(num_salts).filter(col(output_col) > 1)
    )
    if salt_plan.isEmpty():
        return [side.withColumn(output_col, lit(1)) for side in (fact_df, lookup_df)]
    return [
        _join_salt_plan(side, salt_plan, keys, rows_per_task).withColumn(
            output_col, coalesce(output_col, lit(1))
        )
        for side in (fact_df, lookup_df)
    ]


def _join_salt_plan(
    df: DataFrame, salt_plan: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    return lookup_join(
        df,
        salt_plan,
        keys,
        match_nulls=True,
        rows_per_task=rows_per_task * _SKEW_THRESHOLD_MULTIPLIER,
    )


def _with_round_robin_salt(
    df: DataFrame, key: str, num_salts: Column, output_col: str
) -> DataFrame:
    """Add a deterministic salt in `[0, num_salts)` that also spreads duplicate rows evenly.

    Each partition sorts its hot-key rows by content hash, then assigns salts round-robin.
    """
    row_hash = xxhash64(struct("*").cast("string"))
    sort_key = struct(xxhash64(column(key)), _stable_hash(df), row_hash)
    row_index = F.hash(spark_partition_id()) + monotonically_increasing_id()
    sorted_df = df.withColumn(
        output_col, when(num_salts > 1, sort_key)
    ).sortWithinPartitions(output_col)
    return sorted_df.withColumn(output_col, pmod(row_index, num_salts).cast("int"))


def _hash_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a deterministic salt in `[0, num_salts)`. The partition ID spreads duplicate rows."""
    return pmod(_stable_hash(df), num_salts).cast("int")


def _stable_hash(df: DataFrame) -> Column:
    """Hash the partition ID and the integer and string columns.

    Floats are excluded because the low-order bits of a sum may change on recomputation.
    """
    stable_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (IntegralType, StringType))
    ]
    return xxhash64(spark_partition_id(), *map(quoted, stable_cols))


def _all_salts(num_salts: Column) -> Column:
    return sequence(lit(0), num_salts - 1)


def _require_left_or_inner(how: str) -> None:
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', got {how!r}")
