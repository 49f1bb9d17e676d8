"""Grouped computations that stay balanced under heavy key skew."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyframe.functions.columns import alias_columns, unique_column_name
from tallyframe.storage.scratch import materialize

# An aggregate function that can merge its own partial results (e.g. `min`, `sum`) and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, AggregateSpec],
    salt_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy `having`.

    A window function would shuffle a whole group into one task. Instead, rows are salted on
    `salt_by` and pre-aggregated per salt, and the final aggregates are replicated only to the salts
    each group uses. `key` must not be null.
    """
    salt_col = unique_column_name("salt", df.columns)
    salted = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    partial_aggs = {name: agg_fn(value) for name, (agg_fn, value) in aggregates.items()}
    final_aggs = {name: agg_fn(col(name)) for name, (agg_fn, _) in aggregates.items()}
    subtotals = salted.groupBy(key, salt_col).agg(*alias_columns(partial_aggs))
    totals = subtotals.groupBy(key).agg(
        *alias_columns(final_aggs), collect_list(salt_col).alias(salt_col)
    )
    if having is not None:
        totals = totals.filter(having)
    return salted.join(
        totals.withColumn(salt_col, explode(salt_col)), [key, salt_col]
    ).drop(salt_col)


def with_shuffled_offsets(
    df: DataFrame, key: str, row_id: Column, amount: Column, out: str, seed: int
) -> DataFrame:
    """Add `out`, the exclusive cumulative sum of `amount` per group in a seeded random order.

    Rows are ordered by a hash of `row_id`. The hash range is split into buckets that are summed
    independently, so the result does not depend on partitioning. `key` must not be null.
    """
    hash_col, bucket_col, offset_col = (
        unique_column_name(prefix, df.columns) for prefix in ("place", "part", "before")
    )
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    hashed = df.withColumn(hash_col, xxhash64(lit(seed), row_id))
    bucketed = hashed.withColumn(bucket_col, shiftright(hash_col, 64 - bucket_bits))

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    buckets = bucketed.groupBy(key, bucket_col).agg(F.sum(amount).alias(offset_col))
    buckets = buckets.withColumn(
        offset_col,
        sum_preceding(col(offset_col), Window.partitionBy(key).orderBy(bucket_col)),
    )
    local_offset = sum_preceding(
        amount, Window.partitionBy(key, bucket_col).orderBy(hash_col, row_id)
    )
    offsets = bucketed.join(buckets, [key, bucket_col]).withColumn(
        out, col(offset_col) + local_offset
    )
    return offsets.drop(hash_col, bucket_col, offset_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes are omitted. Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the graph is a star forest, which takes about log(n) iterations even for a long chain.
    """
    src_col, dst_col = edges.columns
    graph = edges.select(greatest(src_col, dst_col), least(src_col, dst_col)).toDF(
        "node", "root"
    )
    while True:
        graph = materialize(graph.filter("node != root").distinct(), "components")
        if _is_star_forest(graph):
            return graph
        graph = _small_star(materialize(_large_star(graph).distinct(), "components"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    neighbor_aggs = alias_columns({"least": F.min("other"), "degree": count("*")})
    nodes = _symmetrize_edges(edges).groupBy("node").agg(*neighbor_aggs)
    return nodes.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    aggregates = {"least": (F.min, col("other"))}
    neighbors = with_group_totals(_symmetrize_edges(edges), "node", aggregates, "other")
    larger_neighbors = neighbors.filter("other > node")
    return larger_neighbors.select("other", least("least", "node")).toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    smaller_neighbors = with_group_totals(
        edges, "node", {"least": (F.min, col("root"))}, "root"
    )
    return smaller_neighbors.selectExpr("if(root = least, node, root)", "least").toDF(
        "node", "root"
    )
