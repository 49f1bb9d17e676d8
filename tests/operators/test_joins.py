"""Tests that skew-aware joins return the same rows as standard joins."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyframe.operators import joins
from tests.compare import assert_rows_equal, get_physical_plan
from tests.strategies import few_examples, is_number, numbers_with_missing

pytestmark = pytest.mark.usefixtures("spread_out")

keys = st.sampled_from(["hot"] * 6 + ["a", "b", "c", None])


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def largest_partition_share(df):
    sizes = get_partition_sizes(df)
    return max(sizes) / sum(sizes)


@few_examples
@given(
    left=st.lists(st.tuples(keys, st.integers(0, 3)), min_size=3, max_size=25),
    right=st.lists(st.tuples(keys, st.integers(0, 3)), min_size=3, max_size=25),
    how=st.sampled_from(["left", "left", "inner"]),
)
def test_skewed_join_matches_standard_join(table, left, right, how):
    left = table("k string, x int", left)
    right = table("k string, y int", right)
    salted = joins.skewed_join(left, right, "k", how, rows_per_task=2)
    assert_rows_equal(salted, left.join(right, "k", how))


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skewed_join_distributes_duplicate_hot_key_rows(spark, configure, hot_side):
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 0, id) AS k"
    )
    uniform = spark.range(30_000).selectExpr("id AS k")
    left, right = (skewed, uniform) if hot_side == "left" else (uniform, skewed)
    unsalted = left.join(right, "k", "left")
    salted = joins.skewed_join(left, right, "k", rows_per_task=1500)
    assert salted.count() == unsalted.count()
    assert largest_partition_share(salted) < 0.6 * largest_partition_share(unsalted)


@pytest.mark.parametrize(
    "on_left, on_right", [(150_000, 300), (300, 150_000), (8_000, 8_000)]
)
def test_skewed_join_salts_high_fanout_key(spark, configure, on_left, on_right):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    left = spark.range(-on_left + 1, 5_000).selectExpr(
        "greatest(id, 0) AS k", "id AS x"
    )
    right = spark.range(-on_right + 1, 3_000).selectExpr(
        "greatest(id, 0) AS k", "id AS y"
    )
    sizes = get_partition_sizes(joins.skewed_join(left, right, "k"))
    assert sum(sizes) == on_left * on_right + 4_999
    assert max(sizes) < 7 * joins.ROWS_PER_TASK


def test_skewed_join_salts_duplicate_rows_from_single_partition(spark):
    df = spark.range(0, 4_000, numPartitions=1).selectExpr(
        "id div 4000 AS k", "id < 9 AS flag"
    )
    sizes = get_partition_sizes(joins.skewed_join(df, df.select("k"), "k"))
    assert sum(sizes) == 4_000**2 and max(sizes) < 7 * joins.ROWS_PER_TASK


def test_skewed_join_salts_over_a_thousand_hot_keys(spark):
    left = spark.range(0, 1_100 * 40, numPartitions=2).selectExpr(
        "id % 1100 AS k", "id AS x"
    )
    joined = joins.skewed_join(
        left, spark.range(1_100).toDF("k"), "k", rows_per_task=20
    )
    tasks = (
        joined.select("k", spark_partition_id().alias("task"))
        .distinct()
        .groupBy("k")
        .count()
    )
    # Both salt buckets of a key occasionally hash to the same partition.
    assert tasks.filter("count = 2").count() > 1_090


def test_large_lookup_replicates_only_hot_keys(spark):
    facts = spark.range(-999, 500).selectExpr("greatest(id, 0) AS k", "id AS x")
    lookup = spark.range(400).selectExpr("id AS k", "id AS y")
    _, salt_counts = joins._with_salt_counts(
        facts, lookup, ["k"], "ways", rows_per_task=100
    )
    assert_rows_equal(salt_counts.filter("ways != 1"), [(0, 0, 10)])
    joined = joins.lookup_join(
        facts, lookup, ["k"], broadcast_limit=0, rows_per_task=100
    )
    assert_rows_equal(joined, facts.join(lookup, "k", "left"))


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_lookup_is_broadcast_only_within_size_limit(table, limit, match_nulls):
    facts = table("`a.k` string, x int", [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    lookup = table("`a.k` string, y int", [("a", 10), ("a", 11), (None, 12), ("z", 13)])
    joined = joins.lookup_join(
        facts, lookup, ["a.k"], match_nulls=match_nulls, broadcast_limit=limit
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (limit > 0)
    matches = [("a", 1, 10), ("a", 1, 11)] * 2
    assert_rows_equal(
        joined, [*matches, ("b", 2, None), (None, 3, 12 if match_nulls else None)]
    )


def test_lookup_join_supports_streams_above_broadcast_limit(spark, table, tmp_path):
    table("k string", ["a", "a", "b"]).write.parquet(f"{tmp_path}/facts")
    facts = spark.readStream.schema("k string").parquet(f"{tmp_path}/facts")
    lookup = table("k string, y int", [("a", 1)])
    joined = joins.lookup_join(facts, lookup, ["k"], broadcast_limit=0)
    writer = joined.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
    writer.trigger(availableNow=True).start(f"{tmp_path}/joined").awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/joined"), [("a", 1), ("a", 1), ("b", None)]
    )


def test_size_estimate_accounts_for_long_strings_and_arrays(table):
    assert joins.estimate_size_bytes(table("x string", ["x" * 10_000, None])) > 10_000
    assert joins.estimate_size_bytes(table("x array<bigint>", [[1] * 1000])) > 8_000
    assert joins.estimate_size_bytes(table("x string", [])) == 0


@few_examples
@given(
    values=st.lists(numbers_with_missing, min_size=10),
    ranges=st.lists(st.tuples(numbers_with_missing, numbers_with_missing), min_size=8),
    limit=st.sampled_from([0, joins.BROADCAST_LIMIT_BYTES]),
)
def test_range_join_matches_brute_force(table, values, ranges, limit):
    expected = []
    for x in values:
        matches = [
            (lo, hi)
            for lo, hi in ranges
            if all(map(is_number, (lo, x, hi))) and lo <= x < hi
        ]
        expected += [(x, lo, hi) for lo, hi in matches or [(None, None)]]
    df = table("x double", values)
    bounds = table("b double, t double", ranges)
    assert_rows_equal(
        joins.range_join(df, "x", bounds, "b", "t", broadcast_limit=limit), expected
    )


def test_range_join_with_more_ranges_than_bins(spark):
    ranges = spark.range(5_000).selectExpr("id * 2 AS b", "id * 2 + 3 AS t")
    joined = joins.range_join(spark.range(2, 10_000), "id", ranges, "b", "t", "inner")
    expected = [
        (x, lo, lo + 3)
        for x in range(2, 10_000)
        for lo in range(x - 2, x + 1)
        if lo % 2 == 0
    ]
    assert_rows_equal(joined, expected)


def test_join_audit_predicts_output_row_count(table):
    left = table("k string", ["one", "many", "many", "alone", None, None])
    right = table("k string", ["one", "many", "many", "many", "orphan", None])
    audit = joins.join_audit(left, right, "k")
    assert (
        audit.agg(F.sum("joined_rows")).first()[0]
        == left.join(right, "k", "left").count()
    )


def test_skewed_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="'left' or 'inner'"):
        joins.skewed_join(spark.range(1), spark.range(1), "id", "full")
