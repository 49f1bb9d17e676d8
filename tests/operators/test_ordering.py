"""Tests for global row numbering and top-k selection."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, lit, spark_partition_id

from tallyframe.operators import ordering
from tests.compare import assert_rows_equal


def test_row_numbers_follow_sort_order_across_partitions(table):
    values = [None, 5, 3, None, 9, 3, 1, 7] * 20
    rows = ordering.number_rows(
        table("x int", values).repartition(5), [desc("x")]
    ).collect()
    sorted_values = sorted(values, key=lambda x: (x is None, -(x or 0)))
    assert [tuple(row) for row in rows] == list(enumerate(sorted_values, start=1))


def test_number_rows_splits_duplicates_across_partitions(spark):
    duplicates = spark.range(0, 24_000, numPartitions=12).select(lit(1).alias("x"))
    numbered = ordering.number_rows(duplicates, ["x"])
    sizes = [
        size for _, size in numbered.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) <= 10_000
    assert numbered.agg(count_distinct("row_no"), F.max("row_no")).first() == (
        24_000,
        24_000,
    )


def test_top_k_adds_no_rows_for_ties(table):
    df = table("name string, x int", [("c", 2), ("a", 1), ("b", 2), ("d", 2)])
    result = ordering.top_k(df, [desc("x"), "name"], k=2)
    assert [tuple(row) for row in result.collect()] == [(1, "b", 2), (2, "c", 2)]


def test_top_k_per_group_keeps_null_group(table):
    df = table("g string, x int", [("a", 1), ("a", 2), ("a", 3), (None, 4)])
    result = ordering.top_k_per_group(df, ["g"], [desc("x")], k=2)
    assert_rows_equal(result, [("a", 3, 1), ("a", 2, 2), (None, 4, 1)])


def test_top_k_per_group_supports_k_above_pushdown_threshold(spark):
    df = spark.range(0, 20_000, numPartitions=3).selectExpr("id < 10 AS g", "id")
    result = ordering.top_k_per_group(df, ["g"], [desc("id")], k=2_500)
    expected = [(False, 20_000 - rank, rank) for rank in range(1, 2_501)]
    assert_rows_equal(
        result, expected + [(True, 10 - rank, rank) for rank in range(1, 11)]
    )
