"""Tests that exact quantiles match those of a sorted list, regardless of partitioning."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tallyframe.operators import quantiles
from tests.compare import assert_rows_equal
from tests.strategies import few_examples, is_number, numbers_with_missing


@pytest.fixture(params=["one slice", "many slices"])
def any_slicing(request):
    if request.param == "many slices":
        request.getfixturevalue("spread_out")


@pytest.mark.usefixtures("any_slicing")
@few_examples
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), numbers_with_missing), min_size=15
    ),
    num_buckets=st.sampled_from([1, 2, 7, 100]),
)
def test_cut_points_match_python_reference(table, rows, num_buckets):
    expected = []
    for group in {group for group, value in rows if is_number(value)}:
        values = sorted(
            value for key, value in rows if key == group and is_number(value)
        )
        for step in range(num_buckets + 1):
            rank = max(-(-step * len(values) // num_buckets), 1)
            expected.append((group, len(values), step, values[rank - 1]))
    distribution = quantiles.Distribution(table("g string, x double", rows), "x", ["g"])
    assert_rows_equal(distribution.cuts(num_buckets, range(num_buckets + 1)), expected)


def test_median_is_lower_middle_value(table):
    assert quantiles.exact_median(table("x int", [4, 1, 3, 2]), "x") == 2
    assert quantiles.exact_median(table("x int", [None]), "x") is None


def test_floating_point_error_does_not_shift_quantile_rank(spark):
    probabilities = [percent / 100 for percent in range(100, 0, -1)]
    result = quantiles.exact_quantiles(spark.range(1, 101), ["id"], probabilities)
    assert result == {"id": list(range(100, 0, -1))}


def test_exact_quantiles_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.exact_quantiles(spark.range(3), ["id"], [50])


@pytest.mark.usefixtures("any_slicing")
def test_quantiles_support_arbitrary_column_names(table):
    df = table(
        "value string, `a.b` string, `group` int", [("k", "l", 1), ("k", "l", 2)]
    )
    medians = quantiles.grouped_quantiles(
        df, "group", ["value", "a.b"], {"median": 0.5}
    )
    assert medians.columns == ["value", "a.b", "value_count", "median"]
    assert_rows_equal(medians, [("k", "l", 2, 1.0)])
    special_names_df = table("value int, column_name int, `a.b` int", [(1, 2, 3)])
    result = quantiles.exact_quantiles(special_names_df, special_names_df.columns, [1])
    assert result == {"value": [1], "column_name": [2], "a.b": [3]}


@pytest.mark.usefixtures("any_slicing")
def test_quantiles_are_global_without_grouping_keys(spark):
    quartiles = quantiles.grouped_quantiles(
        spark.range(1, 9), "id", [], {"q1": 0.25, "q3": 0.75}
    )
    assert_rows_equal(quartiles, [(8, 2.0, 6.0)])


@pytest.mark.usefixtures("spread_out")
def test_skewed_group_is_distributed_across_all_partitions(spark):
    df = spark.range(20_000).withColumn("g", expr("if(id % 10 = 0, id, -1)"))
    partitions = (
        quantiles.Distribution(df, "id", ["g"])
        .counts.groupBy("slice")
        .count()
        .collect()
    )
    assert len(partitions) == 4 and max(size for _, size in partitions) < 7_500
