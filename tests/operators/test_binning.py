"""Tests for bucketing, quantile ranks and histograms."""

import math

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyframe.operators import binning
from tests.compare import assert_rows_equal, column_values
from tests.strategies import few_examples, is_number, numbers_with_missing

EXTREMES = [-math.inf, -1.7976931348623157e308, -5e-324, -0.0, 0.0, 5e-324]
EXTREMES += [1.7976931348623157e308, math.inf]


@few_examples
@given(
    values=st.lists(numbers_with_missing, min_size=10),
    cuts=st.lists(numbers_with_missing),
)
@example(values=EXTREMES, cuts=EXTREMES)
def test_bucket_equals_number_of_cut_points_below_value(table, values, cuts):
    cuts = [cut for cut in cuts if cut is not None]
    result_df = binning.bucketize(table("x double", values), "x", cuts, "bucket")
    expected = [sum(cut < x for cut in cuts) if is_number(x) else None for x in values]
    assert column_values(result_df, "bucket") == expected


def test_temporary_columns_do_not_overwrite_input_columns(table):
    df = table("`a.b` int, _number string, _bucket string", [(5, "mine", "also mine")])
    assert_rows_equal(
        binning.bucketize(df, "a.b", [1], "out"), [(5, "mine", "also mine", 1)]
    )


def test_ties_share_a_rank_and_smallest_values_score_highest(table):
    scored_df = binning.quantile_score(
        table("x int", [1, 1, 1, 2, None]), "x", 4, "score"
    )
    assert_rows_equal(scored_df, [(1, 0, 4)] * 3 + [(2, 3, 1), (None, None, None)])


@pytest.mark.parametrize(
    "values",
    [[0.0, 2.0, 3.0, 10.0], [7.0, 7.0], [0.0], [-3.0], [x * 0.1 for x in range(51)]],
)
def test_histogram_counts_match_pandas(table, values):
    df = table("x double", [*values, None, math.nan]).repartition(3)
    counts = column_values(
        binning.histogram(df, "x", bins=5).orderBy("bin"), "row_count"
    )
    assert counts == list(pd.cut(pd.Series(values), bins=5).value_counts(sort=False))


@pytest.mark.parametrize(
    "values, counts",
    [([1.0, 2.0, math.inf], [1, 0, 2]), ([-math.inf, -math.inf, math.inf], [2, 0, 1])],
)
def test_histogram_counts_infinities_in_first_and_last_bins(table, values, counts):
    rows = (
        binning.histogram(table("x double", values), "x", bins=3)
        .orderBy("bin")
        .collect()
    )
    assert [row.row_count for row in rows] == counts
    assert all(math.isfinite(row.lower_edge + row.upper_edge) for row in rows)


def test_histogram_requires_at_least_one_bin(spark):
    with pytest.raises(ValueError, match="at least one bin"):
        binning.histogram(spark.range(3), "id", bins=0)
